"""Jobs that take ``(spark, data_dir)`` and run each operator on a directory of corpus tables.

The directory contains ``documents``, ``labels`` and ``embeddings``. Jobs that train a model exclude
one fold of the documents from training and flag it as ``held_out`` for evaluation. Large outputs
are reported as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.llm import bpe, quality_rules, secret_scan
from homereach.llm.class_ngrams import fit_class_model, score_texts
from homereach.llm.expressions import fold_by_id
from homereach.llm.language import fit_languages, identify_languages
from homereach.llm.near_duplicates import find_near_duplicate_clusters
from homereach.llm.packing import DocumentTokenizer, chunk_documents, pack_chunks
from homereach.llm.quality_classifier import fit_quality, score_quality
from homereach.llm.top_k import quantize, top_inner_products
from homereach.llm.toxicity import fit_toxicity, score_toxicity
from homereach.sources.inputs import read_input


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity. ``predicted`` uses a 0.5 threshold, ``flagged`` a per-language one."""
    docs = read_input(spark, data_dir, "documents")
    labels = read_input(spark, data_dir, "labels")
    held_out = fold_by_id(5) == 0
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return scored_df.select(*_prediction_columns(held_out, 0.5), "threshold", "flagged")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every hundredth vector."""
    vectors = quantize(read_input(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with pattern match counts and digest."""
    docs = read_input(spark, data_dir, "documents")
    models = secret_scan.fit_markov_models(secret_scan.generate_labelled_tokens(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(docs, models).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes its language's certified rules."""
    stats_df = quality_rules.compute_text_stats(
        read_input(spark, data_dir, "documents")
    )
    cutoffs = quality_rules.fit_cutoffs(stats_df, read_input(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results_df = quality_rules.apply_cutoffs(stats_df, cutoffs)
    return results_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicate_clusters(read_input(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the unigram and class-based models."""
    docs = read_input(spark, data_dir, "documents")
    held_out = fold_by_id(10) == 0
    model = fit_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using only positive labels. ``predicted`` uses a 0.7 threshold."""
    docs = read_input(spark, data_dir, "documents")
    labels = read_input(spark, data_dir, "labels")
    held_out = fold_by_id(4) == 2
    model = fit_quality(
        docs.filter(~held_out), labels.filter(~held_out & (F.col("quality") == 1))
    )
    return score_quality(docs, model).select(*_prediction_columns(held_out, 0.7))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's nearest language, cosine similarity and low-confidence flag."""
    docs = read_input(spark, data_dir, "documents")
    held_out = fold_by_id(4) == 2
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        F.col("similarity").alias("score"),
        F.col("rejected").alias("beyond_radius"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    tokenizer = DocumentTokenizer.from_file(
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    chunks_df = chunk_documents(read_input(spark, data_dir, "documents"), tokenizer)
    return pack_chunks(chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = bpe.Codec.from_file(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return bpe.round_trip(read_input(spark, data_dir, "documents"), codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
