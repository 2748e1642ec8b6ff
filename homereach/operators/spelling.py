"""Fuzzy join that finds every name pair within edit distance 2, without a cross join.

Each known name is split into segments. Two edits affect at most two segments, so a misspelling
still contains all the others at nearly the same offsets. Both sides mask each pair of segments
and hash the remaining text as a blocking key. Only names that share a hash are compared in full.
The number of hashes per name is constant, regardless of its length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homereach.operators.joins import skew_join
from homereach.workspace import get_shuffle_partitions

MAX_EDITS = 2

# With fewer segments, a common suffix such as " county" would be enough to share a hash.
_SEGMENTS = 8


def fuzzy_match_names(
    input_df: DataFrame, reference_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Match input names to reference names within edit distance 2 in each ``by`` group.

    Both DataFrames need the ``by`` columns, plus a name column: ``typed`` in ``input_df`` and
    ``known`` in ``reference_df``. The result has one row per pair, with these columns and the
    Levenshtein ``distance``.
    """
    index = _explode_masked_segment_pairs(reference_df).select(
        *by, "known", _signature(F.col("known"), F.lit(0), F.lit(0))
    )
    # An edit changes its segment's length by -1, 0 or +1.
    length_delta = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    probes = (
        _explode_masked_segment_pairs(input_df)
        .withColumn("_first_grew", length_delta)
        .withColumn("_second_grew", length_delta)
        .select(
            *by,
            "typed",
            _signature(F.col("typed"), F.col("_first_grew"), F.col("_second_grew"))
        )
    )
    # Use a sort-merge join: Spark's size estimates ignore explode(), so a broadcast could be
    # hundreds of times larger than estimated.
    return (
        skew_join(index, probes.hint("merge"), [*by, "_signature"])
        .select(
            *by,
            "typed",
            "known",
            F.levenshtein("typed", "known", MAX_EDITS).alias("distance")
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _explode_masked_segment_pairs(names: DataFrame) -> DataFrame:
    last_segment = F.lit(_SEGMENTS - 1)
    partitioned = names.repartition(
        get_shuffle_partitions(names.sparkSession), F.xxhash64(*names.columns)
    )
    return partitioned.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_segment - 1))
    ).withColumn("_second", F.explode(F.sequence(F.col("_first") + 1, last_segment)))


def _signature(name: Column, first_delta: Column, second_delta: Column) -> Column:
    """Hash the text before, between and after the masked segments of the unedited name."""
    original_length = F.length(name) - first_delta - second_delta

    def get_offset(segment: Column) -> Column:
        return F.floor(segment * original_length / _SEGMENTS).cast("int")

    first, second = F.col("_first"), F.col("_second")
    prefix = F.substring(name, F.lit(1), get_offset(first))
    middle = F.substring(
        name,
        get_offset(first + 1) + first_delta + 1,
        get_offset(second) - get_offset(first + 1),
    )
    suffix = F.right(name, original_length - get_offset(second + 1))
    return F.xxhash64(original_length, first, second, prefix, middle, suffix).alias(
        "_signature"
    )
