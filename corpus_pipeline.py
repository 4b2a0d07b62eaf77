"""From raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables the stage may
need besides ``docs``, and returns a DataFrame. All but the last return the columns of
documents. Stages are written as Parquet and read again before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowguard.llm import jobs, mixing, pieces, similar_texts, text_grades, text_rules
from flowguard.session import new_run_dir, table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base limits or lie far from the others of their source."""
    return text_rules.keep_good_texts(docs, new_run_dir(spark, "text-rules"))


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are probably poor or toxic, by a model of the rated documents."""
    model = text_grades.train_grades(table(spark, folder, "documents"), jobs.document_ratings(spark, folder))
    return text_grades.select_texts(docs, model)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each class of similar texts."""
    return similar_texts.one_of_each(docs, new_run_dir(spark, "similar-texts"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words."""
    return mixing.mixed_documents(docs, new_run_dir(spark, "mix"))


def piece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents into SentencePiece ids: doc_id and ids."""
    return pieces.encode_pieces(docs, jobs.tokenizer_file("piece_bpe_32k.model"), new_run_dir(spark, "pieces"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; returns the last stage's rows."""
    docs = table(spark, folder, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{new_run_dir(spark, 'corpus')}/{place}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
