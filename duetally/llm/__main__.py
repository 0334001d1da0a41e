"""Run a corpus job on a folder of tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from duetally.catalog import discover_jobs
from duetally.llm import jobs
from duetally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    jobs_by_name = discover_jobs(jobs)
    parser = argparse.ArgumentParser(prog="python -m duetally.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("input", help="folder with the tables that the job reads")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
