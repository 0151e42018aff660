"""filmlake: a film-catalogue warehouse built on Spark.

Landed crawl responses (listing pages plus details and credits lookups) become
enriched listing records, a star schema (``dim_genre``, ``dim_date``,
``fact_movies``), reports, BI extracts, dashboard aggregates and a random-forest
rating model.  Every step is a DataFrame plan, so the same code runs on a laptop
and on a large cluster.
"""

from filmlake.sources.landing import Landing
from filmlake.operators.warehouse import Star

__all__ = ["Landing", "Star"]
