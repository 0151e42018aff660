"""Command line: run a job or print a report over a landing folder.

    python -m filmlake crawl    <landing> <out>     ask the film API for the runs in listing_runs
    python -m filmlake refresh  <landing> <out>     ingest, warehouse, extracts, reports
    python -m filmlake ingest   <landing> <out>     landed JSON/CSV/Parquet records
    python -m filmlake warehouse <landing> <out>    replace the star below <out>/warehouse
    python -m filmlake extracts <landing> <out>     six BI extract files
    python -m filmlake train    <landing> <out>     fit, evaluate and score the rating model
    python -m filmlake copy     <landing> <url>     copy the star to a database over JDBC
    python -m filmlake report   <landing> <name>    print any query of filmlake.queries

On a cluster run it through spark-submit; the master, shuffle partitions and
``spark.checkpoint.dir`` come from the submit configuration.  A crawl reads the API's
address and key from FILMLAKE_API_BASE and FILMLAKE_API_KEY on the executors, a copy the
database login from FILMLAKE_JDBC_USER and FILMLAKE_JDBC_PASSWORD.
"""

from __future__ import annotations

import argparse
import os

from filmlake import queries
from filmlake.operators.warehouse import Star
from filmlake.plans import crawling, jobs, model
from filmlake.session import build_session
from filmlake.sources import jdbc
from filmlake.sources.landing import Landing


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="filmlake")
    parser.add_argument("command", choices=["crawl", "refresh", "ingest", "warehouse", "extracts", "train", "copy", "report"])
    parser.add_argument("landing", help="folder holding the landed tables")
    parser.add_argument("target", help="output folder, the database URL for 'copy' or the query name for 'report'")
    parser.add_argument("--master", default=None)
    parser.add_argument("--per-second", type=float, default=4.0, help="requests a second for 'crawl'")
    parser.add_argument("--rows", type=int, default=50, help="rows to print for 'report'")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    landing = Landing.from_folder(spark, args.landing)
    if args.command == "crawl":
        result = crawling.crawl_catalogue(landing.listing_runs, args.target, per_second=args.per_second)
    elif args.command == "copy":
        names = {"user": "FILMLAKE_JDBC_USER", "password": "FILMLAKE_JDBC_PASSWORD"}
        login = {key: os.environ[name] for key, name in names.items() if name in os.environ}
        result = jdbc.copy_star(Star.build(landing).checkpointed(), args.target, login)
    elif args.command == "refresh":
        result = jobs.refresh_all(landing, args.target)
    elif args.command == "ingest":
        result = jobs.ingest_catalogue(landing, args.target + "/landed").groupBy().count()
    elif args.command == "warehouse":
        result = jobs.build_warehouse(landing, jobs.WarehouseStore(spark, args.target + "/warehouse"))
    elif args.command == "extracts":
        result = jobs.export_bi_extracts(Star.build(landing).checkpointed(), args.target + "/extracts")
    elif args.command == "train":
        result = model.train_rating_model(Star.build(landing).fact, landing.candidate_films, args.target)
    else:
        result = getattr(queries, args.target)(spark, args.landing)
    result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
