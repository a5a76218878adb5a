"""Command line: run named jobs, predict for one user from raw files, export text, or publish everything.

    python -m tastecircle list
    python -m tastecircle run JOB [JOB ...] --data DATA_DIR --out OUT_DIR
    python -m tastecircle user USER_ID --users USER_FILES --reviews REVIEW_FILES --out RUN_DIR [--mode standard]
    python -m tastecircle export {graph,vectors} --data DATA_DIR --out TEXT_DIR
    python -m tastecircle refresh --data DATA_DIR --out PUBLISH_DIR
    python -m tastecircle update --data DATA_DIR --out PUBLISH_DIR

``run`` writes each job's result to OUT_DIR/JOB as parquet, replacing an earlier run's result (see plans.outputs).
``user`` runs the four file stages for one user id and prints the report lines. ``export`` writes the friend graph as
CREATE statements or all rating vectors as text; like ``user`` it refuses a folder that exists. ``refresh`` rebuilds all results and
switches readers to them at once (see plans.publish). ``update`` applies later dump files to what ``refresh`` published and
prints how many rows changed. Every command takes --master, for example local[8].
"""

from __future__ import annotations

import argparse
import inspect
import os

from pyspark.sql import functions as F

from tastecircle import jobs
from tastecircle.operators.neighbors import COMPAT, STANDARD


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in ("sharing_inputs", "refreshed_tables"))


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tastecircle")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list")
    run = commands.add_parser("run")
    run.add_argument("jobs", nargs="+", choices=job_names(), metavar="JOB")
    user = commands.add_parser("user")
    user.add_argument("user_id")
    user.add_argument("--users", required=True)
    user.add_argument("--reviews", required=True)
    user.add_argument("--mode", choices=[COMPAT, STANDARD], default=COMPAT)
    export = commands.add_parser("export")
    export.add_argument("what", choices=["graph", "vectors"])
    refresh, update = commands.add_parser("refresh"), commands.add_parser("update")
    for command in (run, export, refresh, update):
        command.add_argument("--data", required=True)
    for command in (run, user, export, refresh, update):
        command.add_argument("--out", required=True)
        command.add_argument("--master", default=None)
    return parser


def session(master: str | None):
    from pyspark.sql import SparkSession

    from tastecircle.session import RECOMMENDED_CONF, build_session, ensure_checkpoint_dir

    if master:
        return build_session(master)
    builder = SparkSession.builder.appName("tastecircle")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def main(argv: list[str] | None = None) -> None:
    args = arguments().parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return
    from tastecircle.plans import stages
    from tastecircle.plans.outputs import write_job_result
    from tastecircle.sources import text_files

    spark = session(args.master)
    if args.command == "run":
        with jobs.sharing_inputs():
            for name in args.jobs:
                write_job_result(name, getattr(jobs, name)(spark, args.data), os.path.join(args.out, name))
    elif args.command == "user":
        target = spark.createDataFrame([(args.user_id,)], "user_id string")
        report = stages.run_from_raw_files(spark, args.users, args.reviews, args.out, target, args.mode)
        # One user's report: a line for each friend, and two more.
        for row in report.orderBy(F.col("kind").desc(), "neighbor_id").toLocalIterator():
            print(row["line"])
    elif args.command == "export" and args.what == "graph":
        jobs.friend_graph_cypher(spark, args.data, args.out)
    elif args.command == "export":
        text_files.write_lines(jobs.rating_vectors(spark, args.data), "line", args.out, order_by=["user_id"])
    elif args.command == "update":
        jobs.incremental_refresh(spark, args.data, args.out).groupBy("output", "change").count().orderBy("output", "change").show(truncate=False)
    else:
        jobs.full_refresh(spark, args.data, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
