"""The flow classifier: training recipe, saving, loading and scoring.

Pipeline: label indexer (most frequent first, ties by label), assembler of the
72 features into ``features_raw``, scaler dividing by the sample standard
deviation without centring (``features``), and a random forest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.config import UNKNOWN
from flowguard.operators import forest
from flowguard.operators.prepare import prepare_features
from flowguard.schema import MODEL_FEATURES


#: Training rows that one partition holds on average, from eight partitions on.
#: Each partition sends its own sums for every node of the forest, so small partitions
#: cost more in sums than they save in rows.
ROWS_PER_PARTITION = 350_000


@dataclass(frozen=True)
class ForestParams:
    """Random forest settings of the training recipe."""

    num_trees: int = 100
    max_depth: int = 12
    max_bins: int = 32
    impurity: str = "gini"
    feature_subset: str = "sqrt"
    subsampling_rate: float = 1.0
    bootstrap: bool = True
    seed: int = 42
    # Execution settings: they change how trees are grown, not the recipe.
    max_memory_mb: int = 1024
    cache_node_ids: bool = True


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"training input lacks feature columns: {missing}")


def build_pipeline(features: Sequence[str] = MODEL_FEATURES, label_col: str = "label",
                   params: ForestParams = ForestParams()) -> Pipeline:
    indexer = StringIndexer(inputCol=label_col, outputCol="label_id",
                            stringOrderType="frequencyDesc", handleInvalid="error")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features_raw",
                                handleInvalid="error")
    scaler = StandardScaler(inputCol="features_raw", outputCol="features",
                            withMean=False, withStd=True)
    classifier = RandomForestClassifier(
        labelCol="label_id", featuresCol="features", numTrees=params.num_trees,
        maxDepth=params.max_depth, maxBins=params.max_bins, impurity=params.impurity,
        featureSubsetStrategy=params.feature_subset, subsamplingRate=params.subsampling_rate,
        bootstrap=params.bootstrap, seed=params.seed, maxMemoryInMB=params.max_memory_mb,
        cacheNodeIds=params.cache_node_ids)
    return Pipeline(stages=[indexer, assembler, scaler, classifier])


def training_partitions(rows: int) -> int:
    """Partitions for that many training rows, the same on any cluster."""
    return max(8, -(-rows // ROWS_PER_PARTITION))


def deal_rows(rows: DataFrame, partitions: int) -> DataFrame:
    """The rows spread and ordered by their values, and equal ones by a number of their own.

    Equal rows are counted and written out again, so the many equal flows of a flood
    spread over all partitions, whatever the layout of the input.
    """
    values = rows.columns
    numbered = rows.groupBy(*values).agg(F.count(F.lit(1)).alias("_n")).select(
        *values, F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_copy"))
    return numbered.repartition(partitions, *values, "_copy").sortWithinPartitions(*values, "_copy").select(*values)


def training_vectors(df: DataFrame, features: Sequence[str] = MODEL_FEATURES, label_col: str = "label") -> DataFrame:
    """Label and ``features_raw`` vector of every row, dealt by their values (see ``deal_rows``).

    The number of partitions follows from that of the rows. Grouping, sorting and storing
    one array take less than half the time that they take over so many columns.
    """
    rows = prepare_features(df, features).select(label_col, F.array(*features).alias("_values"))
    return deal_rows(rows, training_partitions(rows.count())).select(
        label_col, array_to_vector("_values").alias("features_raw"))


def train_classifier(df: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                     label_col: str = "label", params: ForestParams = ForestParams()) -> PipelineModel:
    """Fit the recipe; non-finite and NULL feature values count as 0.

    The training vectors are read by every stage's fit, so they are persisted for
    the fit. They equal the assembler's output, so it has nothing to do here. The forest
    draws its samples per partition, and the vectors are dealt by their own values:
    the same rows give the same model on any cluster and from any file layout.
    """
    require_features(df, features)
    indexer, assembler, scaler, classifier = build_pipeline(features, label_col, params).getStages()
    vectors = training_vectors(df, features, label_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels, scales = indexer.fit(vectors), scaler.fit(vectors)
        trees = classifier.fit(scales.transform(labels.transform(vectors)))
    finally:
        vectors.unpersist()
    return PipelineModel([labels, assembler, scales, trees])


def save_classifier(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_classifier(path: str) -> tuple[PipelineModel, list[str], list[str]]:
    """(model, feature list, label order) of a saved pipeline.

    The feature list comes from the model's own assembler; a model without one
    is rejected.
    """
    try:
        model = PipelineModel.load(path)
    except Exception as exc:
        raise FileNotFoundError(f"no saved classifier at {path}: {exc}") from exc
    assembler = next((s for s in model.stages if isinstance(s, VectorAssembler)), None)
    if assembler is None:
        raise ValueError(f"the classifier at {path} has no feature assembler")
    indexer = next((s for s in model.stages if isinstance(s, StringIndexerModel)), None)
    labels = list(indexer.labels) if indexer is not None else []
    return model, list(assembler.getInputCols()), labels


def label_names(labels: Sequence[str], index: Column) -> Column:
    """Name of a class index in the model's label order, else UNKNOWN."""
    if not labels:
        return F.lit(UNKNOWN)
    lookup = F.create_map(*[x for i, name in enumerate(labels) for x in (F.lit(i), F.lit(name))])
    return F.coalesce(lookup[index], F.lit(UNKNOWN))


def score_flows(df: DataFrame, model: PipelineModel, features: Sequence[str],
                labels: Sequence[str]) -> DataFrame:
    """Add ``prediction`` (int), ``attack_name`` and ``probability`` (array) per flow."""
    clean = prepare_features(df, features)
    scored = forest.transform(clean, model)
    pred = F.col("prediction").cast("int")
    return scored.withColumns({
        "prediction": pred,
        "attack_name": label_names(labels, pred),
        "probability": vector_to_array("probability"),
    })


def scaled_vectors(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """features_raw and scaled features as arrays, with the fitted scaler."""
    clean = prepare_features(df, features)
    assembled = VectorAssembler(inputCols=list(features), outputCol="_raw").transform(clean)
    scaler = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=False, withStd=True)
    scaled = scaler.fit(assembled).transform(assembled)
    return scaled.withColumns({
        "features_raw": vector_to_array("_raw"),
        "features": vector_to_array("_scaled"),
    }).drop("_raw", "_scaled")
