"""Command line: rebuild the warehouse from a folder of raw inputs.

    python -m reviewmart INPUT_DIR OUTPUT_ROOT [--csv] [--permissive-logs]

INPUT_DIR holds log_reviews, movie_review and user_purchase as Parquet
tables (or as CSV files with --csv). OUTPUT_ROOT receives the staging
tables, quarantines, dimensions and the fact, each replaced as a whole, and
the session catalog gets the stg.* and dw.* names. Prints each table's row
count. Run it with spark-submit on a cluster; spark.checkpoint.dir must name
a folder every executor can reach.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans import layout as L
from .plans import warehouse as W


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reviewmart", description="Rebuild the review analytics warehouse.")
    parser.add_argument("input_dir")
    parser.add_argument("output_root")
    parser.add_argument("--csv", action="store_true", help="raw inputs are headed CSV files")
    parser.add_argument("--permissive-logs", action="store_true", help="quarantine malformed log documents instead of failing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("reviewmart-refresh").getOrCreate()
    raw = W.read_raw_csv_inputs(spark, args.input_dir) if args.csv else W.read_raw_inputs(spark, args.input_dir)
    W.refresh_warehouse(spark, raw, L.WarehouseLayout(args.output_root.rstrip("/")), strict_logs=not args.permissive_logs)
    for row in W.table_row_counts(spark, W.WAREHOUSE_TABLES).collect():
        print(f"{row.table_name}\t{row.row_count}")


if __name__ == "__main__":
    main()
