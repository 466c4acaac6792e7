"""Five-stage pipeline from raw documents to packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema,
and stages that modify ``text`` also recompute ``n_chars``. The ``sf_dir`` directory contains the
``documents``, ``labels`` and ``benchmark`` tables.

See each stage's operator for how it handles null, empty and very long texts, duplicate rows and
extra columns. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.common.markov import RandomnessModel
from orderloom.llm.decontamination import remove_benchmark_passages
from orderloom.llm.packing import pack_documents, sequence_pieces
from orderloom.llm.quality import filter_quality_documents
from orderloom.llm.queries import MIN_QUALITY, quality_model, read_table
from orderloom.llm.secret_scan import generate_labelled_samples, mask_secrets
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.session import build_session
from orderloom.sources.scratch import materialize, scratch_scope


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the corpus's quality model."""
    return filter_quality_documents(docs, quality_model(spark, sf_dir), MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    return _recompute_n_chars(
        remove_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and other random-looking tokens."""
    return _recompute_n_chars(
        mask_secrets(docs, RandomnessModel.train(generate_labelled_samples(docs)))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk's token ids, checksum and position."""
    return sequence_pieces(pack_documents(docs)).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
