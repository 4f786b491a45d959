"""Command line: list the jobs or run one over a folder of feed tables.

    python -m gamepulse list
    python -m gamepulse run daily_arpu_arppu /data/feeds --show 20
    python -m gamepulse run player_features_last10 /data/feeds --out /data/out/features
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = ["gamepulse.plans.economy", "gamepulse.plans.anticheat", "gamepulse.plans.quality",
               "gamepulse.plans.ingest", "gamepulse.plans.models", "gamepulse.plans.propensity",
               "gamepulse.streaming.economy",
               "gamepulse.streaming.matches"]


def jobs() -> dict:
    """Public ``(spark, root)`` functions of the job modules, by name."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gamepulse")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet feed files")
    run.add_argument("--master", default=None)
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", default=None, help="write the result as Parquet to this new folder instead")
    run.add_argument("--size-shuffles", action="store_true",
                     help="size shuffle partitions and scan splits from the input volume")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    from gamepulse.session import build_session
    spark = build_session(args.master)
    if args.size_shuffles:
        from gamepulse.session import size_for_input
        size_for_input(spark, args.root)
    df = registry[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
