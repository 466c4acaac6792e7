"""Queries that run each corpus operator with its production settings on a folder of tables.

The folder holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<table>.parquet``. Where an operator's output is large, the query returns digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns
from orderloom.llm.common.markov import RandomnessModel
from orderloom.llm.decontamination import find_benchmark_passages
from orderloom.llm.embedding_dedup import cluster_embeddings
from orderloom.llm.language import identify_languages, train_language_model
from orderloom.llm.learning.additive import AdditiveModel
from orderloom.llm.packing import pack_documents, sequence_pieces
from orderloom.llm.quality import score_quality, train_quality_model
from orderloom.llm.secret_scan import (
    RANDOM_KIND,
    RULES,
    find_secrets,
    generate_labelled_samples,
)
from orderloom.llm.simhash import fingerprint_hex, cluster_by_simhash
from orderloom.llm.toxicity import score_toxicity, train_toxicity_model

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def piece_digests(sequences: DataFrame) -> DataFrame:
    """Return the position of each packed piece and a checksum of its token ids."""
    return sequence_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens and return the piece digests."""
    return piece_digests(pack_documents(read_table(spark, folder, "documents")))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and cluster (Hamming distance <= 4)."""
    clusters = cluster_by_simhash(read_table(spark, folder, "documents"))
    return clusters.withColumn("fingerprint", fingerprint_hex("fingerprint"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's benchmark contamination by overlapping words and matched items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_benchmark_passages(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        *alias_columns(
            n_items=F.size("item_ids").cast("long"),
            items_sha256=F.sha2(F.array_join("item_ids", ","), 256),
            contaminated=F.col("n_hit") > 0,
        ),
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors within each label at cosine similarity >= 0.93 and flag those to keep."""
    clusters = cluster_embeddings(read_table(spark, folder, "embeddings"))
    return clusters.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, plus rule match counts and a digest.

    Rule findings cover the whole match, so an assignment spans both its name and its value.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scanned = find_secrets(
        docs, RandomnessModel.train(generate_labelled_samples(docs)), whole_matches=True
    )

    def count_findings(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    rule_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scanned.select(
        "doc_id",
        *(count_findings(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        *alias_columns(
            base_sha256=F.sha2(format_spans(rule_spans), 256),
            spans=format_spans(F.col("secrets")),
        ),
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return a predicate for whether ``doc_id`` hashes to the given holdout fold."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", *alias_columns(held_out=held_out, score="score", predicted=predicted)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out, MIN_TOXICITY)


def quality_model(spark: SparkSession, folder: str) -> AdditiveModel:
    """Train a quality model on four fifths of the corpus's labels."""
    labels = read_table(spark, folder, "labels").where(~in_fold(5, 0))
    return train_quality_model(read_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with ``quality_model``."""
    scored = score_quality(
        read_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    return _select_predictions(scored, in_fold(5, 0), MIN_QUALITY)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on a sample from four fifths of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
