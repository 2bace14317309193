"""Run one named job: ``python -m ticketledger JOB TABLES_DIR [--out PATH] [--show N]``.

Without ``--out`` the result is printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from ticketledger import jobs
from ticketledger.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ticketledger", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
