"""Command line: run one job over a folder of tables.

    python -m entitylog JOB DATA_DIR [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (the rows never pass through the driver).
"""

from __future__ import annotations

import argparse
import inspect

from entitylog import jobs
from entitylog.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="entitylog", description=__doc__)
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", help="Spark master; by default the one spark-submit or the environment gives")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = table[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
