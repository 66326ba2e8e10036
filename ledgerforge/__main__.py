"""Command line: run one job or the whole historical load.

    python -m ledgerforge historical-load --feeds DIR --out DIR [--as-of 2017-07-07]
    python -m ledgerforge job NAME --feeds DIR --out DIR

A job's result is written as Parquet under ``--out``. The session comes
from ``spark-submit`` settings, or a local one when run directly.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from ledgerforge.session import RECOMMENDED_CONF, ensure_checkpoint_dir

_MODULES = ["warehouse", "customers", "market", "trading", "audit", "graphs", "sketches",
            "models", "loads", "exports"]


def find_job(name: str):
    for m in _MODULES:
        mod = importlib.import_module(f"ledgerforge.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("build_"):
            return fn
    mod = importlib.import_module("ledgerforge.streaming.jobs")
    if hasattr(mod, name):
        return getattr(mod, name)
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="ledgerforge")
    sub = p.add_subparsers(dest="cmd", required=True)
    h = sub.add_parser("historical-load")
    h.add_argument("--feeds", required=True)
    h.add_argument("--out", required=True)
    h.add_argument("--as-of", default="2017-07-07")
    h.add_argument("--batch-id", type=int, default=1)
    h.add_argument("--message-log", help="log that several loads append to; by default one under --out")
    j = sub.add_parser("job")
    j.add_argument("name")
    j.add_argument("--feeds", required=True)
    j.add_argument("--out", required=True)
    args = p.parse_args(argv)
    builder = SparkSession.builder.appName("ledgerforge")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    if args.cmd == "historical-load":
        from ledgerforge.plans.loads import historical_load
        historical_load(spark, args.feeds, args.out, args.as_of, args.batch_id,
                        message_log=args.message_log).show(50, False)
    else:
        find_job(args.name)(spark, args.feeds).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
