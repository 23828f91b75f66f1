"""Run a configured job by name from the command line (for spark-submit).

    spark-submit --py-files rosterflow.zip rosterflow/cli.py \\
        --job-name staff_report --config s3a://lake/config/job_config \\
        --input s3a://lake/staff/

The job's configuration row is matched on the exact name; an unknown name,
a missing setting or a failed check ends the run with a non-zero exit and
the job's own error.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from rosterflow.plans.jobs import JOB_INPUTS, run_job
from rosterflow.sources.workbooks import list_workbooks


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rosterflow", description="Run a configured rosterflow job.")
    parser.add_argument("--job-name", required=True, help="exact job name in the configuration table")
    parser.add_argument("--config", required=True, help="Parquet job-configuration table")
    parser.add_argument("--input", required=True,
                        help="staff exports (Parquet), seed records (Parquet) or a workbook folder")
    parser.add_argument("--snapshots", help="published report snapshots (Parquet), for validation jobs")
    parser.add_argument("--output-root", help="place the configured output path under this folder")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")

    spark = SparkSession.builder.appName(args.job_name).getOrCreate()
    config = spark.read.parquet(args.config)
    kind = JOB_INPUTS.get(args.job_name, "staff")
    if kind == "workbooks":
        source = list_workbooks(spark, args.input)
    elif kind == "staff_and_snapshots":
        if not args.snapshots:
            parser.error("--snapshots is required for this job")
        source = (spark.read.parquet(args.input), spark.read.parquet(args.snapshots))
    else:
        source = spark.read.parquet(args.input)
    run_job(spark, config, args.job_name, source, output_root=args.output_root)


if __name__ == "__main__":
    main()
