"""Jobs over stored flow CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from flowguard.operators import feature_reports
from flowguard.session import ensure_utc, new_run_dir, stored, table
from flowguard.sources import flow_files as ff


def validate_flow_files(spark: SparkSession, base: str) -> DataFrame:
    """Check every stored flow file; rejected files are written to a quarantine list."""
    report = ff.validate_flow_files(table(spark, base, "flow_csv_files"))
    ff.quarantine_list(report).write.mode("errorifexists").parquet(
        new_run_dir(spark, "flow-file-quarantine"))
    return report


def read_flow_files(spark: SparkSession, base: str) -> DataFrame:
    """Flow rows of every accepted stored file."""
    ensure_utc(spark)
    return ff.read_flow_files(table(spark, base, "flow_csv_files"))


def infer_flow_schema(spark: SparkSession, base: str) -> DataFrame:
    """Inferred type per header name over all files; the schema is saved as JSON."""
    files = table(spark, base, "flow_csv_files")
    if files.limit(1).isEmpty():
        raise ValueError("no flow files to infer a schema from")
    report = ff.infer_flow_schema(files).persist()
    ff.save_schema(spark, ff.schema_from_inference(report), new_run_dir(spark, "flow-schema"))
    return report


def feature_supply(spark: SparkSession, base: str) -> DataFrame:
    """How many arriving flow files lack each model feature; logs a warning that names them."""
    report = stored(feature_reports.feature_supply(table(spark, base, "live_flow_files")), "feature-supply")
    lacking = [r["feature"] for r in report.where("missing_files > 0").orderBy("position").collect()]
    if lacking:
        logging.getLogger(__name__).warning(
            "flow files lack model features, which count as 0: %s", ", ".join(lacking))
    return report
