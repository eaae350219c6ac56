"""Run one job from the command line.

    python -m fieldbill JOB TABLES_DIR [--out PATH] [--master local[8]]

Without ``--out`` the first rows are shown; with it the whole result is
written to ``PATH`` as Parquet.  ``python -m fieldbill --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from fieldbill import jobs
from fieldbill.session import build_session


def _job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fieldbill", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(_job_names()))
        return
    if args.job not in _job_names() or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
