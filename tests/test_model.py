"""Classifier: held-out accuracy, save/load equality, naming, metrics and
batch/stream scoring equality."""

import os

import pytest
from pyspark.sql import functions as F

from flowguard.config import UNKNOWN
from flowguard.operators import metrics
from flowguard.operators import model as ml
from flowguard.operators.prepare import prepare_features
from flowguard.schema import MODEL_FEATURES

from conftest import DATA_DIR

SMALL = ml.ForestParams(num_trees=30)


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.read.parquet(os.path.join(DATA_DIR, "sf0.01", "labeled_flows.parquet"))


@pytest.fixture(scope="module")
def fitted(spark, labelled, tmp_path_factory):
    train, test = labelled.randomSplit([0.7, 0.3], seed=7)
    model = ml.train_classifier(train, params=SMALL)
    path = str(tmp_path_factory.mktemp("model") / "rf")
    ml.save_classifier(model, path)
    return model, path, test


def test_held_out_accuracy_beats_majority_class(fitted):
    model, path, test = fitted
    loaded, features, labels = ml.load_classifier(path)
    scored = ml.score_flows(test, loaded, features, labels)
    total = scored.count()
    correct = scored.where(F.col("label") == F.col("attack_name")).count()
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0]
    assert correct / total > majority / total


def test_save_load_gives_identical_scores(fitted):
    model, path, test = fitted
    loaded, features, labels = ml.load_classifier(path)
    assert features == list(MODEL_FEATURES)
    a = ml.score_flows(test, model, MODEL_FEATURES, labels).select("prediction", "probability").collect()
    b = ml.score_flows(test, loaded, features, labels).select("prediction", "probability").collect()
    assert a == b
    probs = [r.probability for r in b]
    assert all(abs(sum(p) - 1) < 1e-9 and p.index(max(p)) == r.prediction for p, r in zip(probs, b))


def test_label_order_follows_the_indexer(spark, labelled):
    # Made-up relabelling that makes the rarest class the most frequent.
    flipped = labelled.withColumn("label", F.when(F.col("label") == "BENIGN", "Heartbleed")
                                  .when(F.col("label") == "Heartbleed", "BENIGN")
                                  .otherwise(F.col("label")))
    model = ml.train_classifier(flipped, params=ml.ForestParams(num_trees=2, max_depth=3))
    assert model.stages[0].labels[0] == "Heartbleed"
    assert "label" in ml.score_flows(flipped, model, MODEL_FEATURES, model.stages[0].labels).columns


def test_unknown_class_index(spark):
    df = spark.createDataFrame([(99,), (0,)], "i int")
    names = [r[0] for r in df.select(ml.label_names(["BENIGN"], F.col("i"))).collect()]
    assert names == [UNKNOWN, "BENIGN"]


def test_missing_feature_column_fails(labelled):
    with pytest.raises(ValueError):
        ml.train_classifier(labelled.drop("idle_min"), params=SMALL)


def test_missing_model_fails(tmp_path):
    with pytest.raises(FileNotFoundError):
        ml.load_classifier(str(tmp_path / "none"))


def test_metrics_match_evaluator_accuracy(spark, fitted):
    _, path, test = fitted
    loaded, features, labels = ml.load_classifier(path)
    scored = ml.score_flows(test, loaded, features, labels)
    confusion = metrics.confusion_matrix(scored)
    per = metrics.class_metrics(confusion, test.select("label")).collect()
    n = test.count()
    assert all(r.tp + r.fp + r.fn + r.tn == n for r in per)
    assert sum(r.tp + r.fp for r in per) == n
    accuracy = sum(r.tp for r in per) / n
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    idx = loaded.stages[0].transform(scored.drop("label_id")).withColumn(
        "prediction", F.col("prediction").cast("double"))
    want = MulticlassClassificationEvaluator(labelCol="label_id", predictionCol="prediction",
                                             metricName="accuracy").evaluate(idx)
    assert accuracy == pytest.approx(want)


def test_scaled_vectors_are_finite_and_constant_features_zero(labelled):
    rows = ml.scaled_vectors(labelled.withColumn("fwd_urg_flags", F.lit(3.0))).select(
        "features_raw", "features").collect()
    pos = MODEL_FEATURES.index("fwd_urg_flags")
    assert all(len(r.features) == 72 and r.features[pos] == 0.0 for r in rows)
    assert all(all(x == x and abs(x) != float("inf") for x in r.features) for r in rows)


def test_model_without_assembler_is_rejected(spark, tmp_path):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer

    df = spark.createDataFrame([("a",), ("b",)], "label string")
    model = Pipeline(stages=[StringIndexer(inputCol="label", outputCol="i")]).fit(df)
    ml.save_classifier(model, str(tmp_path / "m"))
    with pytest.raises(ValueError, match="assembler"):
        ml.load_classifier(str(tmp_path / "m"))


def test_equal_training_rows_spread_over_all_partitions(spark):
    rows = spark.range(40_000).selectExpr("'DDoS' AS label", "1.5D AS x", "IF(id < 3, CAST(NULL AS double), 0D) AS y")
    dealt = ml.deal_rows(rows, 8)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 6_000 and sum(sizes) == 40_000
    assert dealt.where("y IS NULL").count() == 3


def test_training_vectors_hold_what_the_assembler_makes(spark):
    rows = spark.range(600).selectExpr(
        "IF(id % 3 = 0, 'Bot', 'BENIGN') AS label", "CAST(id % 7 AS double) AS x",
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') WHEN 2 THEN double('-Infinity') ELSE 2.5D END AS y")
    vectors = ml.training_vectors(rows, ["x", "y"])
    assert vectors.columns == ["label", "features_raw"]
    assembled = ml.build_pipeline(["x", "y"]).getStages()[1].transform(prepare_features(rows, ["x", "y"]))
    found, wanted = (sorted((r.label, *r.features_raw.toArray()) for r in df.select("label", "features_raw").collect())
                     for df in (vectors, assembled))
    assert found == wanted and len(found) == 600
    # The same rows from other files lie in the same places.
    assert ml.training_vectors(rows.repartition(5), ["x", "y"]).collect() == vectors.collect()


def test_detector_outcomes_by_true_label(spark):
    counters = "0 web_bf_votes, 0 web_xss_votes, 0 web_sql_votes, 0 infiltration_votes, 0 heartbleed_votes, 1 pkt_count"
    windows = spark.createDataFrame(
        [(["BENIGN"], 0, 1, 1), (["BENIGN"], 5, 1, 1), (["BENIGN", "Bot"], 5, 1, 1), (["Bot", "PortScan"], 0, 60, 60)],
        "true_labels array<string>, bot_votes int, unique_dst_ports int, flow_count int").selectExpr("*", *counters.split(", "))
    labels = spark.createDataFrame([("BENIGN",), ("Bot",), ("Bot",), ("PortScan",), ("DDoS",), (None,)], "label string")
    found = {tuple(r) for r in metrics.detector_outcomes(windows, labels).collect()}
    assert found == {("BENIGN", 2, 1, 0), ("Bot", 2, 2, 1), ("PortScan", 1, 1, 1), ("DDoS", 0, 0, 0)}


def test_large_training_tables_take_few_partitions():
    assert [ml.training_partitions(n) for n in (0, 400_000, 4_200_000)] == [8, 8, 12]


def test_class_metrics_compute_the_scores_once(spark):
    scorings = spark.sparkContext.accumulator(0)

    def scored(name):
        scorings.add(1)
        return name

    rows = spark.range(0, 60, 1, 2).selectExpr("IF(id % 3 = 0, 'Bot', 'BENIGN') AS label").withColumn(
        "attack_name", F.udf(scored, "string")("label"))
    found = metrics.class_metrics(metrics.confusion_matrix(rows), rows.select("label")).collect()
    assert {(r.label, r.tp, r.fp) for r in found} == {("Bot", 20, 0), ("BENIGN", 40, 0)}
    assert scorings.value == 60
