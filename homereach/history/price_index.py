"""Monthly state price index that is robust to ZIPs entering or leaving the data.

A ZIP's log value is modelled as a ZIP fixed effect plus a state-month effect, fitted by alternating
least squares. A naive implementation would shuffle all values twice per iteration. However, the ZIP
effect is just the mean of its log values minus the month effects, so it can be substituted out:

    effect[m] = (centred[m] + sum over k of overlap[m][k] * effect[k]) / zips[m]

Over the ZIPs observed in month m, ``centred[m]`` sums the log value minus the ZIP's mean log value,
and ``overlap[m][k]`` sums 1 / (observed month count) for those also observed in month k. These sums
take one pass over the data, and the iterations then run on a month-by-month matrix per state.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.history.series import MonthlySeries

BASE_INDEX = 100


def compute_price_index(series: MonthlySeries, iterations: int = 10) -> DataFrame:
    """Compute each state's monthly price index, rebased to 100 in its first observed month."""
    equations = F.map_from_entries(
        F.collect_list(F.struct("slot", F.struct("zips", "centred", "overlap")))
    )
    equations_df = (
        _month_sums(series).groupBy("state").agg(equations.alias("equations"))
    )

    def update_effects(effects: Column, _iteration: Column) -> Column:
        def compute_effect(_previous: Column, slot: Column) -> Column:
            equation = F.col("equations")[slot]
            weighted_sum = _total(
                F.zip_with(equation["overlap"], effects, lambda a, b: a * b)
            )
            return F.zeroifnull((equation["centred"] + weighted_sum) / equation["zips"])

        return F.transform(effects, compute_effect)

    initial_effects = F.array_repeat(F.lit(0.0), len(series.months))
    fitted_effects = F.aggregate(
        F.array_repeat(F.lit(0), iterations), initial_effects, update_effects
    )
    effects_df = equations_df.withColumn("effects", fitted_effects)
    base_effect = F.get("effects", F.array_min(F.map_keys("equations")))
    return effects_df.select("*", F.explode("equations").alias("slot", "month")).select(
        "state",
        series.month_at("slot").alias("month_end"),
        "month.zips",
        (F.exp(F.get("effects", "slot") - base_effect) * BASE_INDEX).alias(
            "price_index"
        ),
    )


def _month_sums(series: MonthlySeries) -> DataFrame:
    """Aggregate ``zips``, ``centred`` and ``overlap`` per state and observed month."""
    per_slot = series.per_slot
    observed_mask = F.array_join(per_slot("if(values[{slot}] > 0, 'x', '-')"), "")
    # Pre-aggregate by observation pattern: ZIPs observed in the same months contribute the same
    # overlaps, and most ZIPs are observed in every month.
    patterns_df = (
        series.rows.dropna(subset=["state"])
        .groupBy("state", observed_mask.alias("seen"))
        .agg(
            F.count("*").alias("members"),
            per_slot("sum(ln(values[{slot}]))").alias("logs"),
        )
        .withColumn("months", F.size(F.array_compact("logs")))
        .withColumn(
            "mean_log", F.try_divide(_total(F.array_compact("logs")), F.col("months"))
        )
    )
    return (
        patterns_df.select("*", F.posexplode("logs").alias("slot", "log"))
        .dropna(subset=["log"])
        .groupBy("state", "slot")
        .agg(
            F.sum("members").alias("zips"),
            F.sum(F.col("log") - F.col("mean_log")).alias("centred"),
            per_slot("sum(if(logs[{slot}] IS NULL, 0, members / months))").alias(
                "overlap"
            ),
        )
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def state_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly home price index for every state."""
    return compute_price_index(MonthlySeries.current(spark, data_dir))
