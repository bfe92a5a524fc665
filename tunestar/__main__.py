"""Run one job from the command line.

    spark-submit --py-files tunestar.zip tunestar/__main__.py top_songs /data/landing --show 20
    python -m tunestar run_etl /data/landing --output /shared/results/etl-counts

The job's result is shown (--show) or written as Parquet to a new folder
(--output; an existing folder is an error, nothing is overwritten).
"""

from __future__ import annotations

import argparse
import inspect

from tunestar import jobs
from tunestar.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="tunestar", description="Run a tunestar job over a landing folder.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding the landed datasets as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    spark = build_session(f"tunestar-{args.job}")
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
