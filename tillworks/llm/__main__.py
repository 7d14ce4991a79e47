"""Run one corpus job on a folder of tables, and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillworks.llm import jobs
from tillworks.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job."""
    jobs_by_name = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__
        and "data_dir" in inspect.signature(job).parameters
    }
    parser = argparse.ArgumentParser(prog="tillworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in jobs_by_name.items():
        job_parser = subparsers.add_parser(name, help=inspect.getdoc(job))
        job_parser.add_argument("data_dir")
        job_parser.add_argument("result", help="a new Parquet folder for the result")
        if "output_dir" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "output_dir", help="the folder for the files that the job writes"
            )

    options = vars(parser.parse_args(argv))
    job, result_path = jobs_by_name[options.pop("job")], options.pop("result")
    job(SparkSession.getActiveSession() or build_session(), **options).write.parquet(
        result_path
    )


if __name__ == "__main__":
    main()
