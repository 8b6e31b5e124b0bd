"""Run one job from the command line.

    python -m vigil --list
    python -m vigil critical_zones /data/tables
    python -m vigil kpi_by_saved_filter /data/tables --out /data/out/kpi --format parquet

Without ``--out`` the first rows are shown; with it the whole result is
written (replacing what is there).  Spark settings come from the usual
places (``spark-submit`` options, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from vigil.plans.catalog import jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vigil", description="Run one safety-analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding ppe_checks.parquet and the other tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the whole result here instead of showing rows")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list:
        for name, fn in sorted(table.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in table or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = SparkSession.builder.appName(f"vigil-{args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
