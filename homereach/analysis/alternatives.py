"""Find the most affordable similarly priced alternative to each ZIP within its metro.

This is a range-maximum query over prices, and a self-join would be quadratic in the metro's size.
Instead, prices are bucketed into bands slightly narrower than any ZIP's range, so each range covers
a suffix of one band and prefixes of the next one or two. Prefix and suffix maxima are running
aggregates, so one sorted sweep per band and direction answers all queries against that band.
"""

import math
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.model.scoring import INDEX, average_by_zip, score_zip_areas
from homereach.operators.ordering import SlicedWindow
from homereach.workspace import materialize

# Bounds of the similar-price range, as multiples of a ZIP's median home value.
CHEAPEST, DEAREST = 0.9, 1.1

_BAND_WIDTH = 0.99 * math.log(DEAREST / CHEAPEST)
_UPWARDS, _DOWNWARDS = 1, -1


def find_better_zips(indexes: DataFrame) -> DataFrame:
    """For each priced metro ZIP, find the best similarly priced ZIP with a higher index, if any."""
    home_value = F.col("median_home_value")
    zips = materialize(indexes.filter(F.col("metro").isNotNull() & (home_value > 0)))
    low = home_value * CHEAPEST
    high = F.least(home_value * DEAREST, F.lit(sys.float_info.max))

    # Each ZIP is a candidate in both sweeps of its own band and queries the bands in its range.
    events = F.array(
        _sweep_event(_price_band(home_value), _UPWARDS, home_value, asks=False),
        _sweep_event(_price_band(home_value), _DOWNWARDS, home_value, asks=False),
        _sweep_event(_price_band(low), _DOWNWARDS, low, asks=True),
        _sweep_event(_price_band(low) + 1, _UPWARDS, high, asks=True),
        F.when(
            _price_band(high) > _price_band(low) + 1,
            _sweep_event(_price_band(high), _UPWARDS, high, asks=True),
        ),
    )
    window = SlicedWindow(
        by=["metro", "band", "direction"], order=["reach", "asks", "zip"]
    )
    sliced_events = window.slice(
        zips.select("*", F.inline(events)).dropna(subset=["band"])
    )

    candidate = F.struct((-F.col(INDEX)).alias("negated_index"), "zip", home_value)
    query_results = window.min_before(
        sliced_events, "best", F.when(~F.col("asks"), candidate)
    ).filter("asks")
    best_by_zip = query_results.groupBy("zip", "metro", INDEX).agg(
        F.min("best").alias("best")
    )
    alternative = F.when(-F.col("best.negated_index") > F.col(INDEX), F.col("best"))
    return best_by_zip.select(
        "zip",
        "metro",
        INDEX,
        alternative["zip"].alias("better_zip"),
        (-alternative["negated_index"]).alias("better_index"),
        alternative["median_home_value"].alias("better_home_value"),
    )


def _price_band(price: Column) -> Column:
    return F.floor(F.log(price) / _BAND_WIDTH)


def _sweep_event(band: Column, direction: int, price: Column, asks: bool) -> Column:
    return F.struct(
        band.alias("band"),
        F.lit(direction).alias("direction"),
        (price * direction).alias("reach"),
        F.lit(asks).alias("asks"),
    )


def better_zips_in_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a more affordable, similarly priced ZIP in the same metro for each scored metro ZIP."""
    scored = score_zip_areas(spark, data_dir)
    return find_better_zips(average_by_zip(scored, ["metro", "median_home_value"]))
