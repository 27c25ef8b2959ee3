"""Command-line entry point for the corpus jobs. See `python -m dealtape.llm --help`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from dealtape.llm.derivatives import derive_archives
from dealtape.llm.jobs import JOBS
from dealtape.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in (derive_archives, *JOBS)}
    parser = argparse.ArgumentParser(
        prog="dealtape.llm",
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument(
        "data_dir", help="the folder of the corpus tables or web archives"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if (job := jobs[args.job]) is derive_archives:
        job(spark, args.data_dir, args.output)
    else:
        job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
