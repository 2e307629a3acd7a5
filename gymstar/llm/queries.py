"""The text operators applied to whole tables with production settings.

Each function takes the session and a folder with one ``<table>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gymstar.llm import (language_model, line_dedup, mixing, near_duplicates, neighbours, personal_data, pieces, quality_classifier,
                         quality_rules, toxicity, vector_codes)
from gymstar.llm.common import labelled_sample, read_table

# Most labelled documents that a model learns from.
QUALITY_DOCUMENTS = 20_000
TOXICITY_DOCUMENTS = 8_000


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fold(folds: int) -> Column:
    """A number under ``folds`` that a document's id decides, to set documents aside for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is never learnt from."""
    docs = read_table(spark, root, "documents")
    labels = labelled_sample(read_table(spark, root, "labels"), "quality", QUALITY_DOCUMENTS, _fold(5) != 0)
    scores = quality_classifier.score_quality(docs, quality_classifier.fit(docs, labels))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and offending spans of every document; a third of the documents is never learnt from."""
    docs = read_table(spark, root, "documents")
    labels = labelled_sample(read_table(spark, root, "labels"), "toxic", TOXICITY_DOCUMENTS, _fold(3) != 1)
    scores = toxicity.score_toxicity(docs, toxicity.fit(docs, labels))
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the target mix of sources takes from every document."""
    return mixing.mix_counts(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents that are labelled as good."""
    return read_table(spark, root, "labels").where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts and keep-or-drop verdict of every document."""
    return quality_rules.judge(read_table(spark, root, "documents"), trusted_documents(spark, root), "lang")


def boilerplate_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return line_dedup.drop_boilerplate_lines(read_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores its text."""
    mark = F.md5(F.coalesce("text", F.lit("")))
    docs = read_table(spark, root, "documents").select("doc_id", "text", mark.alias("mark"))
    decoded = pieces.decode_documents(pieces.encode_documents(docs, piece_model(), ("mark",)), piece_model(), ("mark", "piece_ids"))
    return decoded.select("doc_id", "piece_ids", (mark == F.col("mark")).alias("restored"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def personal_data_found(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    return personal_data.personal_data_report(read_table(spark, root, "documents"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Code of four bytes for every vector, with its error and that of all vectors with its label."""
    return vector_codes.compress_with_errors(read_table(spark, root, "embeddings"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; a fifth of the documents is never learnt from."""
    scores = language_model.score_documents(read_table(spark, root, "documents"), _fold(5) != 1)
    return scores.select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
