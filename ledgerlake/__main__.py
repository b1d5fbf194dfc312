"""Run one job from the command line.

    python -m ledgerlake JOB FOLDER [--output PATH] [--format parquet] [--show N]

JOB is a function of :mod:`ledgerlake.jobs` (for example ``warehouse_refresh``
or ``report_purchases``); FOLDER holds one dataset per operational table. The
result is written to ``--output`` when given, otherwise ``--show`` rows are
printed. Session settings come from ``spark-submit`` or ``spark-defaults``.
"""

from __future__ import annotations

import argparse
import inspect

from . import jobs
from .session import build_session


# Helpers of the jobs module that take the same arguments but are not jobs.
HELPERS = {"warehouse_for", "purchase_message_stream"}


def job_names() -> list[str]:
    """Functions of :mod:`ledgerlake.jobs` that take (spark, folder)."""
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_") and name not in HELPERS
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder with one dataset per operational table")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = build_session(f"ledgerlake-{args.job}")
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.format(args.format).mode("overwrite").save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
