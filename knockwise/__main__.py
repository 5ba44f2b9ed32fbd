"""Run one report from the command line and write its rows.

    python -m knockwise REPORT TABLES_FOLDER OUTPUT [--format parquet|csv] [--master local[8]]

REPORT is any job in ``knockwise.jobs`` (for example ``precinct_activity``
or ``walk_totals``); TABLES_FOLDER holds ``<table>.parquet`` for every
table; OUTPUT must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from knockwise import jobs
from knockwise.session import build_session
from knockwise.sources.exports import write_csv


def available_reports() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="knockwise", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=available_reports())
    parser.add_argument("tables_folder")
    parser.add_argument("output")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = getattr(jobs, args.report)(spark, args.tables_folder)
    if args.format == "csv":
        write_csv(df, args.output)
    else:
        df.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
