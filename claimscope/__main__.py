"""Run one job from the command line.

    python -m claimscope <job> <book_folder> [--year YYYY] [--as-of YYYY-MM-DD]
        [--format parquet|csv|tsv] [--out PATH] [--show N] [--master URL]

``<job>`` is a function of ``claimscope.jobs`` or ``claimscope.streaming.jobs``
(``python -m claimscope --list`` prints them).  The result is shown, and with
``--out`` also written as Parquet.  A year, date or format is refused by jobs
that have no use for it.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import DataFrame

from claimscope import jobs
from claimscope.session import build_session
from claimscope.streaming import jobs as stream_jobs


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and \
                    sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="claimscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("book", nargs="?")
    parser.add_argument("--year", type=int)
    parser.add_argument("--as-of", type=dt.date.fromisoformat)
    parser.add_argument("--format", dest="fmt", choices=("parquet", "csv", "tsv"))
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table or not args.book:
        parser.error("give a job from --list and a book folder")
    chosen = {k: getattr(args, k) for k in ("year", "as_of", "fmt") if getattr(args, k) is not None}
    unknown = set(chosen) - set(inspect.signature(table[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session(args.master)
    result = table[args.job](spark, args.book, **chosen)
    result.show(args.show, truncate=False)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
