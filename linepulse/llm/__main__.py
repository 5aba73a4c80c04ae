"""Run a corpus job on a directory of Parquet tables: `python -m linepulse.llm <job> --tables ... --output ...`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linepulse.llm.queries import JOBS
from linepulse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m linepulse.llm",
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of those below")
    parser.add_argument(
        "--tables", required=True, help="the folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](
        SparkSession.getActiveSession() or build_session(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
