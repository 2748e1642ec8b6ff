"""ZIP demand metrics from the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.sources.feeds import load_distinct_requests, clean_requests
from homereach.sources.inputs import read_input
from homereach.workspace import materialize

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_zips_by_day(requests: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate the number of distinct ZIPs requested per day and over a trailing window.

    Requests are scanned once to build a HyperLogLog sketch per day. Only the sketches are
    replicated across the window, so the window length has little effect on cost.
    """
    sketches = (
        requests.groupBy(F.to_date("requested_at").alias("seen_on"))
        .agg(
            F.hll_sketch_agg("zip", _HLL_LG_CONFIG_K).alias("sketch"),
            F.count("zip").alias("rows"),
        )
        .filter(F.col("rows") > 0)
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("age", day_offsets)
        .groupBy(F.date_add("seen_on", "age").alias("day"))
        .agg(
            F.max(daily_estimate).alias("day_zips"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trailing_zips"),
        )
        .dropna(subset=["day_zips"])
    )


def get_most_requested_zips(
    requests: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return exact counts for ZIPs with at least ``min_share`` of the distinct requests.

    Deduplicating requests already requires a shuffle. Map-side aggregation makes exact counts
    cheap by comparison, so a sketch would lose accuracy for no benefit.
    """
    counts = materialize(
        requests.groupBy("zip").agg(F.count("*").alias("estimated_requests"))
    )
    counts = counts.dropna(subset=["zip"])
    total = counts.agg(F.sum("estimated_requests")).scalar()
    return counts.withColumn("total_requests", total).filter(
        F.col("estimated_requests") >= F.col("total_requests") * min_share
    )


def approx_distinct_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct ZIP counts from the request log."""
    return distinct_zips_by_day(
        clean_requests(read_input(spark, data_dir, "zip_requests"))
    )


def frequent_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most requested ZIPs in the log, which are good candidates for caching."""
    return get_most_requested_zips(load_distinct_requests(spark, data_dir))
