"""Command line: list the named jobs, run one over a folder of tables, or start from raw dumps.

    python -m aspectlens list
    python -m aspectlens run business_scorecard /data/tables --out /data/out/scorecard
    python -m aspectlens files corpus --business raw/business.json --review raw/review.json --out /data/out

Under ``spark-submit`` the session comes from the submit settings; run
locally, it uses every core of the machine.
"""

from __future__ import annotations

import argparse
import sys

from aspectlens.plans import jobs
from aspectlens.plans.catalog import QUERIES
from aspectlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aspectlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the names of the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("name", choices=sorted(QUERIES))
    run.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    files = sub.add_parser("files", help="read raw JSON Lines, CSV or Parquet dumps and write a job's files")
    files.add_argument("name", choices=["corpus", "ingest-business", "ingest-reviews"])
    files.add_argument("--business", required=True, help="dump of the businesses")
    files.add_argument("--review", help="dump of the reviews")
    files.add_argument("--input-format", default="json", choices=["json", "csv", "parquet"])
    files.add_argument("--out", required=True, help="folder to write, which must not hold earlier results")
    files.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(QUERIES)))
        return 0
    if args.command == "files" and args.name != "ingest-business" and not args.review:
        parser.error(f"{args.name} needs --review")
    spark = build_session(master=args.master)
    if args.command == "files":
        if args.name == "corpus":
            jobs.review_corpus_job(spark, args.business, args.review, args.out, args.input_format)
        elif args.name == "ingest-business":
            jobs.ingest_business_job(spark, args.business, args.out, args.input_format)
        else:
            jobs.ingest_reviews_job(spark, args.review, args.business, args.out, args.input_format)
        spark.stop()
        return 0
    result = QUERIES[args.name](spark, args.data_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    writer.format(args.format).save(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
