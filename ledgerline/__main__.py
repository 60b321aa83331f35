"""Run one job over a folder of Parquet tables.

    python -m ledgerline JOB TABLES_DIR [--out PATH] [--master local[8]] [--show N]

``JOB`` is a function name of :mod:`ledgerline.plans.jobs` (for example
``top_dominant_coins``). The result is written as Parquet to ``--out`` when
given, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerline.plans import jobs
from ledgerline.session import build_session


def available_jobs() -> list[str]:
    """Names of the runnable jobs: functions of ``(spark, tables_dir)``."""
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "tables_dir"] and name not in ("table", "staged"):
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = build_session(f"ledgerline-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
