"""Command line: run one job over a folder of source tables.

    python -m ledgerline list
    python -m ledgerline monthly_trend /data/marketplace [--out /data/out/monthly_trend]

Without ``--out`` the first rows are printed; with it the full result is written
as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

PACKAGES = ["operators", "plans", "sources", "streaming"]


def jobs() -> dict:
    found = {}
    for package in PACKAGES:
        parent = importlib.import_module(f"ledgerline.{package}")
        for module in pkgutil.iter_modules(parent.__path__, f"{parent.__name__}."):
            mod = importlib.import_module(module.name)
            found |= {attr[: -len("_job")]: getattr(mod, attr) for attr in dir(mod) if attr.endswith("_job")}
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="ledgerline")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("base", nargs="?", help="folder holding <table>.parquet sources")
    parser.add_argument("--out", help="write the full result as Parquet here")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args()
    found = jobs()
    if args.job == "list":
        print("\n".join(sorted(found)))
        return
    if args.job not in found or not args.base:
        parser.error(f"unknown job or missing base folder; try: {', '.join(sorted(found)[:8])}, ...")
    from ledgerline.session import get_spark

    spark = get_spark(f"ledgerline-{args.job}", master=args.master)
    df = found[args.job](spark, args.base)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
