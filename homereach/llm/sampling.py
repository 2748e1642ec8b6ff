"""Training samples with a fixed size limit, regardless of corpus size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homereach.llm.expressions import sanitize_text


@dataclass(frozen=True)
class SampleBound:
    """Upper limits on a sample's text count and total size in megabytes."""

    texts: int
    megabytes: float


def sample_texts(
    docs: DataFrame, bound: SampleBound, ids_df: DataFrame | None = None
) -> DataFrame:
    """Sample distinct, untruncated ``text`` values from ``docs``, limited to ``ids_df`` if given.

    Texts are selected in hash order, so the sample is independent of ids and partitioning, and
    duplicates count only once. Only the sampled texts are shuffled.
    """
    texts_df = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "lot", F.xxhash64("text")
    )
    hashes_df = texts_df.select(
        "doc_id", "lot", (F.octet_length("text") / 1e6).alias("megabytes")
    )
    if ids_df is not None:
        hashes_df = hashes_df.join(ids_df.select("doc_id"), "doc_id", "left_semi")
    sizes_df = hashes_df.groupBy("lot").agg(F.max("megabytes").alias("megabytes"))
    candidates_df = (
        sizes_df.filter(F.col("megabytes") <= bound.megabytes)
        .orderBy("lot")
        .limit(bound.texts)
    )
    cumulative_mb = F.sum("megabytes").over(Window.orderBy("lot"))
    sampled_df = candidates_df.withColumn("so_far", cumulative_mb).filter(
        F.col("so_far") <= bound.megabytes
    )
    return (
        texts_df.join(F.broadcast(sampled_df.select("lot")), "lot")
        .select("text")
        .distinct()
    )
