"""Run one job from the command line.

    python -m eventlake <job> <tables_dir> [--master local[8]] [--show 20] [--out PATH]

``<job>`` is a job name such as ``gold_events`` or ``daily_event_counts``
(``python -m eventlake --list`` prints them). The result is shown, or written
as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from eventlake.jobs import bronze, ingest, refresh, reports, silver
from eventlake.session import build_session
from eventlake.streaming import jobs as streaming


def available_jobs() -> dict:
    jobs = {}
    for module in (silver, reports, refresh, ingest, bronze, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            required = [p.name for p in inspect.signature(fn).parameters.values()
                        if p.default is inspect.Parameter.empty]
            if required == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
