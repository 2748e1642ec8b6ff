"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous one. Results are materialized as Parquet in the
shared directory, so losing an executor does not recompute earlier stages. Every stage except the
last preserves the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.llm import near_duplicates, packing, quality_rules, secret_scan, toxicity
from homereach.llm.queries import get_tokenizer_path
from homereach.session import build_session
from homereach.sources.inputs import read_input
from homereach.workspace import materialize, temporary_scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Null and empty texts fail as too short."""
    text_stats = quality_rules.compute_text_stats(docs)
    cutoffs = quality_rules.fit_cutoffs(text_stats, read_input(spark, sf_dir, "labels"))
    return quality_rules.drop_rejected(
        docs, quality_rules.apply_cutoffs(text_stats, cutoffs)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below their language's toxicity threshold, or all if none is labelled toxic."""
    model = toxicity.fit_toxicity(docs, read_input(spark, sf_dir, "labels"))
    return toxicity.keep_non_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates and duplicate rows, keeping the lowest document ID in each cluster."""
    return near_duplicates.deduplicate_documents(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every document and recompute ``n_chars``. Null text stays null."""
    models = secret_scan.fit_markov_models(secret_scan.generate_labelled_tokens(docs))
    redacted = secret_scan.redact_secrets(docs, models)
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed document chunks with token IDs and positions. Null text yields an end token."""
    tokenizer = packing.DocumentTokenizer.from_file(
        get_tokenizer_path("byte_bpe_50k.json")
    )
    return packing.pack_documents(docs, tokenizer).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, which must also contain ``labels``."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with temporary_scratch(spark):
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
