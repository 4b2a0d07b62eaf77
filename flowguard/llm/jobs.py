"""Corpus jobs over stored tables: each takes a session and the folder with the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowguard.llm import (
    collocations, fingerprints, languages, licences, mixing, pieces, similar_texts, spellings, text_grades, text_rules,
    token_files, top_vectors, url_filter,
)
from flowguard.session import new_run_dir, table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into SentencePiece ids and decode them again."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(table(spark, folder, "documents"), model, new_run_dir(spark, "pieces"))
    return pieces.decode_pieces(encoded, model).withColumn("n_pieces", F.size("ids"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = table(spark, folder, "embeddings")
    return top_vectors.top_vectors(vectors, vectors.filter("vec_id % 50 = 0"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids in ORC files, and describe what the files hold."""
    path = new_run_dir(spark, "token-ids")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.token_file_digests(spark, path)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share four fifths of their five-word shingles."""
    return similar_texts.similar_texts(table(spark, folder, "documents"), new_run_dir(spark, "similar-texts"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from models of three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.train_languages(docs.filter(~held_out))
    return languages.identify_languages(docs, model).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the base limits and by its distance from others of its source."""
    return text_rules.judge_texts(table(spark, folder, "documents"), new_run_dir(spark, "text-rules"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL."""
    pages = table(spark, folder, "pages")
    model = url_filter.train_url_model(pages, new_run_dir(spark, "url-model"))
    return url_filter.judge_urls(pages, model, new_run_dir(spark, "url-verdicts"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of half as many words again as there are."""
    return mixing.mix_sources(table(spark, folder, "documents"), new_run_dir(spark, "mix"))


def document_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id and grade of the rated documents: 0 for poor texts, 1 for toxic ones, 2 for good ones."""
    return table(spark, folder, "labels").filter("quality IS NOT NULL").select(
        "doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2).alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, learned from the rated ones."""
    docs = table(spark, folder, "documents")
    return text_grades.grade_texts(docs, text_grades.train_grades(docs, document_ratings(spark, folder)))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in every document."""
    return licences.scan_licences(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, folder, "documents"), new_run_dir(spark, "collocations"))


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same SimHash fingerprint."""
    return fingerprints.close_texts(table(spark, folder, "documents"), new_run_dir(spark, "fingerprints"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words with their more frequent one-letter variants."""
    words = spellings.count_words(table(spark, folder, "documents"))
    return spellings.spelling_variants(words, new_run_dir(spark, "spellings"))
