"""DataFrame operators: crawl parsing, enrichment and the star schema builders."""
