"""Run the sales jobs from the command line."""

import argparse
import ast
import inspect
import signal
import threading
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.catalog import discover_jobs
from tillworks.plans.publishing.full_run import run_transaction_job, summarize_run
from tillworks.plans.publishing.source_import import import_source_folder
from tillworks.session import build_session, is_single_node
from tillworks.sources.feed import stream_landing_folder
from tillworks.streaming.job import POLL_INTERVAL, stopping
from tillworks.streaming.regions import RegionTotals

PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command. Job errors propagate to the caller."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(discover_jobs().items()):
            options = ", ".join(
                f"{option.name}={option.default}" for option in _get_job_options(name)
            )
            print(f"{name}({options})\n    {inspect.getdoc(job)}")
        return
    if args.command == "run":
        if args.job not in discover_jobs():
            parser.error(f"there is no job {args.job!r}; see the command 'list'")
        if unknown := dict(args.options).keys() - {
            option.name for option in _get_job_options(args.job)
        }:
            parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")
    args.action(SparkSession.getActiveSession() or _start_session(), args)


def _start_session() -> SparkSession:
    spark = build_session()
    if is_single_node(spark):
        # Keep the console output readable: Spark logs a harmless stack trace for every glob path.
        spark.sparkContext.setLogLevel("ERROR")
    return spark


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and their options")

    run_parser = subparsers.add_parser("run", help="run one job on a folder of tables")
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="name=value",
        help="options of the job",
    )
    run_parser.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of previewing it",
    )
    run_parser.set_defaults(action=_run)

    import_parser = subparsers.add_parser(
        "import", help="store the source system's Parquet folder as tables for the jobs"
    )
    import_parser.add_argument("source_dir")
    import_parser.add_argument("data_dir")
    import_parser.set_defaults(
        action=lambda spark, args: import_source_folder(
            spark, args.source_dir, args.data_dir
        )
    )

    transactions_parser = subparsers.add_parser(
        "transactions", help="run the whole transaction job on an exchange folder"
    )
    transactions_parser.add_argument("input_dir", help="holds json/ and parquet/")
    transactions_parser.add_argument("output_dir")
    transactions_parser.set_defaults(action=_run_transactions)

    watch_parser = subparsers.add_parser(
        "watch", help="keep region totals over a landing folder until interrupted"
    )
    watch_parser.add_argument("landing_dir")
    watch_parser.add_argument("output_dir")
    watch_parser.add_argument(
        "--interval", default=POLL_INTERVAL, help="how often to look for new files"
    )
    watch_parser.set_defaults(action=_run_watch)
    return parser


def _get_job_options(job_name: str) -> list[inspect.Parameter]:
    return list(inspect.signature(discover_jobs()[job_name]).parameters.values())[2:]


def _parse_option(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, {"true": True, "false": False}.get(value, value)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = discover_jobs()[args.job](spark, args.data_dir, **dict(args.options))
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(PREVIEW_ROWS, truncate=40)


def _run_transactions(spark: SparkSession, args: argparse.Namespace) -> None:
    summarize_run(run_transaction_job(spark, args.input_dir, args.output_dir)).show(
        PREVIEW_ROWS, truncate=40
    )


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_df = stream_landing_folder(spark, args.landing_dir)
    stop_requested = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_requested.set())
    totals = RegionTotals(spark, args.output_dir)
    with stopping(totals.start(stream_df, args.interval)) as query:
        print(
            f"Watching {args.landing_dir}; snapshots go to {args.output_dir}. Stop with Ctrl+C.",
            flush=True,
        )
        for batch_id in _poll_completed_batches(query, stop_requested):
            snapshot_df = totals.snapshots.read(spark, batch_id)
            print(f"Batch {batch_id}: {snapshot_df.count()} active regions")
            snapshot_df.drop("active_regions").show(PREVIEW_ROWS, truncate=40)


def _poll_completed_batches(
    query: StreamingQuery, stop_requested: threading.Event
) -> Iterator[int]:
    """Poll every second and yield the latest batch id if it is new, until the query ends or a stop is requested."""
    last_batch_id, done = -1, False
    while not done:
        done = query.awaitTermination(timeout=1) or stop_requested.is_set()
        progress = query.lastProgress
        if progress and progress.numInputRows and progress.batchId > last_batch_id:
            last_batch_id = progress.batchId
            yield last_batch_id
