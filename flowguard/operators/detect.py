"""The detection chain, flows to labelled windows, for tables and streams alike.

target filter -> event time -> (watermark) -> feature cleaning and scoring
-> thirteen window counters -> ordered rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.config import DetectionConfig
from flowguard.operators import model as ml
from flowguard.operators.prepare import filter_targets, normalize_names
from flowguard.operators.rules import apply_rules
from flowguard.operators.windows import summarize_windows
from flowguard.functions import parse_event_time


def timed_targets(flows: DataFrame, hosts: DataFrame, config: DetectionConfig = DetectionConfig()
                  ) -> DataFrame:
    """Flows to monitored targets with a readable event time ``ts``."""
    flows = normalize_names(flows, "snake")
    flows = filter_targets(flows, hosts, config.target_roles)
    flows = flows.withColumn("ts", parse_event_time("timestamp")).where(F.col("ts").isNotNull())
    if config.watermark:
        flows = flows.withWatermark("ts", config.watermark)
    return flows


def scored_targets(flows: DataFrame, hosts: DataFrame, config: DetectionConfig = DetectionConfig(),
                   model: PipelineModel | None = None, features: Sequence[str] = (),
                   labels: Sequence[str] = ()) -> tuple[DataFrame, str | None]:
    """Timed flows to targets, scored if there is a model, and the column of the predicted name, if any."""
    timed = timed_targets(flows, hosts, config)
    if model is None:
        return timed, None
    return ml.score_flows(timed, model, features, labels), "attack_name"


def detect(flows: DataFrame, hosts: DataFrame, config: DetectionConfig = DetectionConfig(),
           model: PipelineModel | None = None, features: Sequence[str] = (),
           labels: Sequence[str] = ()) -> DataFrame:
    """Labelled window counters (all windows, BENIGN included).

    With a model, each flow is scored and its predicted name casts votes; without
    one the vote counters are 0 and only the port-scan and high-rate rules fire.
    """
    scored, prediction = scored_targets(flows, hosts, config, model, features, labels)
    summary = summarize_windows(scored, window=config.window, distinct=config.distinct, prediction=prediction)
    return apply_rules(summary, config.thresholds)
