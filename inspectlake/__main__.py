"""Run one job by name over a folder of stored tables.

    python -m inspectlake most_violations /data/inspections --output /data/out/most_violations
    python -m inspectlake --list

Without ``--output`` the first rows are printed. Jobs are the ``<name>_job``
functions of the ``inspectlake.plans`` and ``inspectlake.streaming`` modules;
``--param key=value`` passes keyword arguments (integers are converted).
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = [
    "inspectlake.plans.rankings",
    "inspectlake.plans.summaries",
    "inspectlake.plans.timelines",
    "inspectlake.plans.history",
    "inspectlake.plans.places",
    "inspectlake.plans.star",
    "inspectlake.plans.ingest",
    "inspectlake.plans.warehouse",
    "inspectlake.plans.models",
    "inspectlake.streaming.jobs",
]


def find_jobs() -> dict[str, object]:
    jobs = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr.removesuffix("_job")] = getattr(module, attr)
    return jobs


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        try:
            return float(text)
        except ValueError:
            return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m inspectlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], help="key=value passed to the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = find_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"inspectlake-{args.job}").getOrCreate()
    params = dict(p.split("=", 1) for p in args.param)
    result = jobs[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
