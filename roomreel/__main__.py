"""Run one job from the command line and write its result.

    python -m roomreel <job> <data_dir> --out <folder> [--format parquet|json|csv]
    spark-submit --master yarn roomreel/__main__.py <job> <data_dir> --out <folder>

``python -m roomreel --list`` prints the job names.

    python -m roomreel load_files <rooms file> --students <file> --store <folder> --out <folder>

adds two JSON files to the dorm tables kept in ``--store`` and exports the dorm reports.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from roomreel import jobs
from roomreel.plans.dorm_files import load_two_files
from roomreel.plans.dorm_load import DormStore
from roomreel.session import build_session


def job_names() -> list[str]:
    """Public functions of ``roomreel.jobs`` that take (spark, data_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            sig = inspect.signature(fn)
            if list(sig.parameters) == ["spark", "data_dir"] and \
                    sig.return_annotation in ("DataFrame", DataFrame):
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roomreel", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="folder to write the result to (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--students", help="students file of load_files")
    parser.add_argument("--store", help="folder of the tables that load_files adds to")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job == "load_files" and args.data_dir and args.students and args.store and args.out:
        already_running = SparkSession.getActiveSession() is not None
        spark = build_session(args.master, app_name="roomreel-load-files")
        load_two_files(spark, args.data_dir, args.students, DormStore(args.store), args.out)
        if not already_running:
            spark.stop()
        return 0
    if args.job not in job_names() or not args.data_dir or not args.out:
        parser.error("give a job name (see --list), a data folder and --out")
    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(args.master, app_name=f"roomreel-{args.job}")
    result = getattr(jobs, args.job)(spark, args.data_dir)
    result.write.mode("overwrite").format(args.format).save(args.out)
    if not already_running:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
