"""Command line: list the jobs, run one over a folder of stored tables, or keep the live job running.

    python -m tidewater list
    python -m tidewater run events_by_repo_1h --tables /data/tables --out /data/out/w1
    python -m tidewater live --servers broker:9092 --lexicon /data/lexicon.parquet --folder /data/live

``run`` writes the job's result as Parquet to ``--out`` (or shows a few rows
when ``--out`` is not given).  Streaming jobs run until their input is
exhausted and keep checkpoints under ``spark.checkpoint.dir``.

``live`` reads the event topics of a Kafka broker until it is stopped, and resumes where it stopped
when it is started again with the same ``--folder``.  It needs the ``spark-sql-kafka`` package.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater import DEFAULT_TOPIC_PREFIX
from tidewater.plans import batch, streams
from tidewater.sources.topics import kafka_topic_stream
from tidewater.streaming import runners

Job = Callable[[SparkSession, str], DataFrame]

# Helpers of the job modules that read inputs rather than answer a question.
INPUT_READERS = {
    "topic_table", "all_records", "framed_table", "page_table", "events_table", "commits_table",
    "lexicon", "catalog", "archive", "elements", "labelled_commit_rows",
}


def jobs() -> dict[str, Job]:
    """Every job of the batch and stream modules, by name."""
    found: dict[str, Job] = {}
    for module in (batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in INPUT_READERS:
                found.setdefault(name, fn)
    return found


def run_live(args: argparse.Namespace) -> None:
    """Run the live job on a broker's topics until it is stopped or one of its queries fails."""
    spark = SparkSession.builder.appName("tidewater-live").getOrCreate()
    records = kafka_topic_stream(spark, args.servers, args.prefix, args.start, args.max_records)
    queries = runners.start_live_activity(records, spark.read.parquet(args.lexicon), args.folder, args.allowance)
    runners.await_all(queries.values())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder with one Parquet table per name")
    run.add_argument("--out", help="write the result here as Parquet")
    live = sub.add_parser("live", help="keep tables and metrics up to date from a broker")
    live.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    live.add_argument("--lexicon", required=True, help="Parquet table of tokens and their valences")
    live.add_argument("--folder", required=True, help="shared folder for outputs and checkpoints")
    live.add_argument("--prefix", default=DEFAULT_TOPIC_PREFIX, help="topics are <prefix>.<event type>")
    live.add_argument("--from", dest="start", choices=["earliest", "latest"], default="latest", help="where a first start begins")
    live.add_argument("--max-records", type=int, help="most records that one micro-batch takes")
    live.add_argument("--allowance", default=runners.DEFAULT_ALLOWANCE, help="how late an event may come")
    args = parser.parse_args(argv)
    if args.command == "live":
        run_live(args)
        return 0

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m tidewater list'")
    spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
