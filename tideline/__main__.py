"""Run one job over a folder of feeds and write its result as Parquet.

    python -m tideline hot_items_top3 /data/feeds /data/out/hot_items
    python -m tideline hot_items_csv_job /data/feeds /data/out/top3 --set lines=/data/UserBehavior.csv
    python -m tideline click_archive_stream /data/feeds /data/out/clicks --set out=/state/clicks
    python -m tideline --list

Jobs are the ``job(spark, folder)`` functions of ``tideline.plans`` and
``tideline.streaming.jobs``. ``--set`` gives a job its further arguments: ``out``,
where the job takes it, is the folder of its own outputs and progress, from which a
stream goes on when it runs again. The Spark session comes from the environment
(``spark-submit`` settings or a local session); set ``spark.checkpoint.dir``
to shared storage when running on a cluster.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = [
    "tideline.plans.behavior",
    "tideline.plans.clicks",
    "tideline.plans.ingest",
    "tideline.plans.lateness",
    "tideline.plans.orders",
    "tideline.plans.patterns",
    "tideline.plans.reconcile",
    "tideline.plans.running",
    "tideline.plans.sensors",
    "tideline.plans.settlement",
    "tideline.plans.shoppers",
    "tideline.plans.text",
    "tideline.plans.visits",
    "tideline.streaming.jobs",
]


def jobs() -> dict[str, object]:
    """Public functions taking ``(spark, folder)`` in the job modules."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "folder"] and len(required) == 2:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tideline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding <feed>.parquet tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--mode", default="errorifexists", help="write mode (default: errorifexists)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings",
                        help="a further argument of the job; may be repeated")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    job, settings = available[args.job], {}
    parameters = inspect.signature(job).parameters
    for setting in args.settings:
        name, given, value = setting.partition("=")
        if not given or name not in list(parameters)[2:]:
            parser.error(f"{args.job} takes no {setting!r}; it takes {', '.join(list(parameters)[2:]) or 'none'}")
        default = parameters[name].default
        settings[name] = value if default is None else type(default)(value)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tideline-{args.job}").getOrCreate()
    job(spark, args.folder, **settings).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
