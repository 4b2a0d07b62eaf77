"""Alert detection whose window counters live in a table instead of stream state.

Each micro-batch adds its partial counters to the table, then merges those of the windows
it touched and writes their alerts. The stream keeps no state, however many windows there
are, and flows count however late they come. The table also lists the files it has counted,
so a job that lost its checkpoint continues on the same alert log.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowguard.config import DetectionConfig
from flowguard.operators import model as ml
from flowguard.operators.detect import scored_targets
from flowguard.operators.rules import alerting_windows, apply_rules
from flowguard.operators.windows import merge_window_parts, window_parts
from flowguard.sources.alerts import AlertTarget, read_alerts, write_alerts
from flowguard.streaming.jobs import checkpoint_started, incoming_flows

PAIR = ("window_start", "src_ip", "dst_ip")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The table of all batches under ``path``, or None before the first."""
    try:
        return spark.read.option("basePath", path).parquet(path).withColumn("batch_id", F.col("batch_id").cast("long"))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def stored_windows(spark: SparkSession, counters: str, batch_id: int | None = None) -> DataFrame:
    """Merged counters of all windows, or those that ``batch_id`` touched, as they stood after it."""
    parts = _read(spark, f"{counters}/parts")
    counted = _read(spark, f"{counters}/files").select("batch_id").distinct()
    if batch_id is None:
        return merge_window_parts(parts.join(counted, "batch_id", "left_semi"))
    own = parts.where(F.col("batch_id") == batch_id)
    days = [row["day"] for row in own.select("day").distinct().collect()]
    touched = own.select(*[F.col(c).alias(f"_{c}") for c in PAIR]).distinct()
    same = F.lit(True)
    for c in PAIR:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    known = parts.where(F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
    return merge_window_parts(known.join(touched, same, "left_semi"))


def _write_batch_alerts(spark: SparkSession, counters: str, batch_id: int, target: AlertTarget,
                        config: DetectionConfig) -> None:
    labelled = apply_rules(stored_windows(spark, counters, batch_id), config.thresholds)
    write_alerts(alerting_windows(labelled), target, batch_id)


def _first_batch(spark: SparkSession, checkpoint: str, counters: str, target: AlertTarget,
                 config: DetectionConfig) -> int:
    """The number that the checkpoint's batch 0 has in the tables.

    A new checkpoint continues after the last counted batch. If the job died before that
    batch's alerts were written, they are written first.
    """
    path = f"{checkpoint}/first_batch"
    if checkpoint_started(spark, checkpoint):
        return spark.read.parquet(path).first()["first"]
    counted = _read(spark, f"{counters}/files")
    last = None if counted is None else counted.agg(F.max("batch_id").alias("last")).first()["last"]
    if last is not None and read_alerts(spark, target).where(F.col("batch_id") == last).isEmpty():
        _write_batch_alerts(spark, counters, last, target, config)
    first = 0 if last is None else last + 1
    spark.range(1).select(F.lit(first).cast("long").alias("first")).write.mode("overwrite").parquet(path)
    return first


def counted_alert_stream(spark: SparkSession, folder: str | DataFrame, hosts: DataFrame, checkpoint: str,
                         target: AlertTarget, counters: str, config: DetectionConfig = DetectionConfig(),
                         model_path: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's changed alerting windows to the alert log, with counters kept at ``counters``.

    Distinct ports are exact and flows count however late they are: ``distinct`` and
    ``watermark`` of ``config`` play no part. A file counts once by its name, also with a
    new checkpoint, which may start at any time on the same log and counters. A replayed
    batch leaves both unchanged.
    """
    first = _first_batch(spark, checkpoint, counters, target, config)
    model = ml.load_classifier(model_path) if model_path is not None else (None, (), ())
    scored, prediction = scored_targets(
        incoming_flows(spark, folder, max_files_per_trigger), hosts, DetectionConfig(target_roles=config.target_roles), *model)

    def write(batch: DataFrame, number: int) -> None:
        session, batch_id = batch.sparkSession, first + number
        counted = _read(session, f"{counters}/files")
        if counted is not None:
            batch = batch.join(counted.where(F.col("batch_id") < batch_id).select("file_name"), "file_name", "left_anti")
        batch = batch.persist(StorageLevel.DISK_ONLY)
        try:
            if batch.isEmpty():
                return
            parts = window_parts(batch, window=config.window, prediction=prediction)
            (parts.withColumn("day", F.to_date("window_start")).write.mode("overwrite").partitionBy("day")
             .parquet(f"{counters}/parts/batch_id={batch_id}"))
            # From here on the files count as done.
            batch.select("file_name").distinct().write.mode("overwrite").parquet(f"{counters}/files/batch_id={batch_id}")
        finally:
            batch.unpersist()
        _write_batch_alerts(session, counters, batch_id, target, config)

    writer = scored.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
