"""Reports on the classifier's features: which ones files lack, and how live values drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.columns import finite_or_zero
from flowguard.operators.prepare import add_missing_features, normalize_names
from flowguard.schema import DISPLAY_OF, MODEL_FEATURES

#: Names besides the snake-case and the display name under which a header may hold a feature.
OTHER_NAMES = {"cwr_flag_count": ["cwe_flag_count"]}


def feature_rows(spark: SparkSession, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """feature and position, one row each."""
    return spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, position int")


def feature_supply(files: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Per feature, how many of ``files`` (file_name, content) have no column for it.

    The header is the first line, split at commas; names match as exact text.
    ``first_missing`` is the smallest name of a file without the feature.
    """
    header = F.split(F.substring_index("content", "\n", 1), ",")
    lacking = F.array(*[F.struct(
        F.lit(f).alias("feature"),
        (~F.arrays_overlap(F.col("header"), F.array(*[
            F.lit(n) for n in (f, DISPLAY_OF.get(f, f), *OTHER_NAMES.get(f, []))]))).alias("missing"),
    ) for f in features])
    per_file = files.select("file_name", header.alias("header")).select("file_name", F.inline(lacking))
    counts = per_file.groupBy("feature").agg(
        F.count(F.lit(1)).alias("files"), F.count_if("missing").alias("missing_files"),
        F.min(F.when(F.col("missing"), F.col("file_name"))).alias("first_missing"))
    return feature_rows(files.sparkSession, features).join(counts, "feature", "left").na.fill(
        0, ["files", "missing_files"])


def feature_moments(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Per feature: mean and sample standard deviation as the model sees the values, with
    NULL, NaN and infinite ones as 0, and the share of rows that had such a value."""
    df = add_missing_features(normalize_names(df), features)
    entries = ", ".join(f"'{f}', try_cast(`{f}` AS double)" for f in features)
    v = F.col("v")
    unusable = v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    return df.selectExpr(f"stack({len(features)}, {entries}) AS (feature, v)").groupBy("feature").agg(
        F.avg(finite_or_zero(v)).alias("mean"),
        F.coalesce(F.stddev_samp(finite_or_zero(v)), F.lit(0.0)).alias("std"),
        F.avg(unusable.cast("double")).alias("filled"))


def feature_drift(live: DataFrame, training: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Live against training values of each feature; drift is the difference of the means in
    training standard deviations, or 0 for a feature that was constant in training.

    Values of a side without rows are NULL.
    """
    sides = feature_rows(live.sparkSession, features)
    for name, df in (("live", live), ("training", training)):
        moments = feature_moments(df, features)
        sides = sides.join(moments.select(
            "feature", *[F.col(c).alias(f"{name}_{c}") for c in ("mean", "std", "filled")]), "feature", "left")
    drift = F.when(F.col("training_std") == 0, F.lit(0.0)).otherwise(
        (F.col("live_mean") - F.col("training_mean")) / F.col("training_std"))
    return sides.select("feature", "position", "live_mean", "training_mean", "live_std", "training_std",
                        drift.alias("drift"), "live_filled", "training_filled")
