"""Command line: run the build, a recommendation, or any job by name.

    python -m affinity build DATA_DIR
    python -m affinity recommend DATA_DIR MOVIE_ID [--limit N]
    python -m affinity job NAME DATA_DIR [--rows N]

Uses the active cluster session when launched with spark-submit, otherwise a
local one.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from affinity import jobs
from affinity.session import local_session


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
                  and inspect.signature(f).return_annotation == "DataFrame")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m affinity", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="build the item table and the four edge tables")
    b.add_argument("data_dir")
    r = sub.add_parser("recommend", help="titles most like one seed title")
    r.add_argument("data_dir")
    r.add_argument("movie_id", type=int)
    r.add_argument("--limit", type=int, default=20)
    j = sub.add_parser("job", help="run one job and show its rows")
    j.add_argument("name", choices=_job_names())
    j.add_argument("data_dir")
    j.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or local_session()
    if args.command == "build":
        edges = jobs.build_model(spark, args.data_dir)
        edges.groupBy("signal").count().orderBy("signal").show()
    elif args.command == "recommend":
        jobs.recommend_similar(spark, args.data_dir, args.movie_id,
                               limit_count=args.limit).show(args.limit, truncate=False)
    else:
        getattr(jobs, args.name)(spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
