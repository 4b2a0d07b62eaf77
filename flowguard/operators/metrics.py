"""Classifier quality per class, one against the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowguard.config import BENIGN, VOTE_COLUMNS, Thresholds
from flowguard.operators.rules import rule_label
from flowguard.session import stored


def confusion_matrix(scored: DataFrame, actual: str = "label",
                     predicted: str = "attack_name") -> DataFrame:
    """Evaluated rows per (actual, predicted) class."""
    return scored.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("flows"))


def _ratio(num: str, den) -> F.Column:
    den = den if isinstance(den, F.Column) else F.col(den)
    return F.when(den != 0, F.col(num).cast("double") / den).otherwise(F.lit(0.0))


def class_metrics(confusion: DataFrame, labels: DataFrame) -> DataFrame:
    """tp, fp, fn, tn, support, precision, recall, F1 and false-positive rate
    for every label in ``labels`` (a ``label`` column), zero divisors giving 0.

    Works from the confusion table, whose size is bounded by the number of
    classes squared. It is stored first, so no evaluated row is scored twice.
    """
    confusion = stored(confusion, "confusion")
    tp = confusion.where(F.col("actual") == F.col("predicted")).select(
        F.col("actual").alias("label"), F.col("flows").alias("tp"))
    by_actual = confusion.groupBy(F.col("actual").alias("label")).agg(F.sum("flows").alias("_act"))
    by_pred = confusion.groupBy(F.col("predicted").alias("label")).agg(F.sum("flows").alias("_pred"))
    per = (labels.select("label").distinct()
           .join(tp, "label", "left").join(by_actual, "label", "left")
           .join(by_pred, "label", "left").fillna(0, ["tp", "_act", "_pred"]))
    # The per-label table holds one row per class, so one window over it is small.
    total = F.sum("_act").over(Window.partitionBy())
    per = per.withColumns({
        "tp": F.col("tp").cast("long"),
        "fp": (F.col("_pred") - F.col("tp")).cast("long"),
        "fn": (F.col("_act") - F.col("tp")).cast("long"),
        "_n": total.cast("long"),
    })
    per = per.withColumn("tn", (F.col("_n") - F.col("tp") - F.col("fp") - F.col("fn")).cast("long"))
    return per.select(
        "label",
        (F.col("tp") + F.col("fn")).alias("support"),
        "tp", "fp", "fn", "tn",
        _ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        _ratio("tp", F.col("tp") + F.col("fn")).alias("recall"),
        F.when(2 * F.col("tp") + F.col("fp") + F.col("fn") != 0,
               2 * F.col("tp").cast("double") / (2 * F.col("tp") + F.col("fp") + F.col("fn")))
        .otherwise(F.lit(0.0)).alias("f1"),
        _ratio("fp", F.col("fp") + F.col("tn")).alias("false_positive_rate"),
    )


def attack_coverage(flows: DataFrame, outcomes: DataFrame, labels: DataFrame) -> DataFrame:
    """Per attack label, how its windows were reported: by that name, another or not at all.

    ``flows`` are labelled flows (ts, src_ip, dst_ip, attack_name), ``outcomes`` their
    10 s windows with rule_attack_name, and ``labels`` the labels to report (label). A
    window with several attacks counts for each.
    """
    attacked = flows.where(F.col("attack_name") != BENIGN).groupBy(
        F.window("ts", "10 seconds")["start"].alias("_start"), F.col("src_ip").alias("_src"),
        F.col("dst_ip").alias("_dst"), F.col("attack_name").alias("label")).agg(F.count(F.lit(1)).alias("_flows"))
    named = attacked.join(
        outcomes.select("window_start", "src_ip", "dst_ip", "rule_attack_name"),
        (F.col("_start") == F.col("window_start")) & F.col("_src").eqNullSafe(F.col("src_ip"))
        & (F.col("_dst") == F.col("dst_ip")))
    outcome = F.col("rule_attack_name")
    missed = outcome == BENIGN
    counts = named.groupBy("label").agg(
        F.sum("_flows").alias("flows"),
        F.count(F.lit(1)).alias("windows"),
        F.count_if(outcome == F.col("label")).alias("same_name"),
        F.count_if((outcome != F.col("label")) & ~missed).alias("other_name"),
        F.count_if(missed).alias("missed"),
        F.sum(F.when(missed, F.col("_flows"))).alias("missed_flows"),
    )
    wanted = labels.where(F.col("label") != BENIGN).select("label").distinct()
    return wanted.join(counts, "label", "left").na.fill(0)


def detector_outcomes(windows: DataFrame, labels: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Windows of each true label, and how many of them the rules alert on with and without votes.

    ``windows`` has the counters and ``true_labels``, the distinct labels of its flows. A
    window counts for each attack label it has, and for BENIGN if it has no other.
    ``labels`` lists the labels to report, each any number of times.
    """
    judged = windows.withColumn("alerted", rule_label(thresholds) != BENIGN).withColumns(
        {c: F.lit(0) for c in VOTE_COLUMNS}).withColumn("volume_alerted", rule_label(thresholds) != BENIGN)
    attacks = F.array_remove("true_labels", BENIGN)
    counted = judged.select(
        F.explode(F.when(F.size(attacks) > 0, attacks).otherwise(F.col("true_labels"))).alias("label"),
        F.lit(1).alias("windows"), F.col("alerted").cast("int"), F.col("volume_alerted").cast("int"))
    wanted = labels.where(F.col("label").isNotNull()).select("label").distinct().select(
        "label", *[F.lit(0).alias(c) for c in ("windows", "alerted", "volume_alerted")])
    return wanted.unionByName(counted).groupBy("label").agg(
        *[F.sum(c).alias(c) for c in ("windows", "alerted", "volume_alerted")])
