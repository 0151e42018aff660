"""Query plans over the star: reports, BI extracts, dashboard data, analytics and the model."""
