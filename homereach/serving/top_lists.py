"""Top-N lists of the most affordable ZIPs. Tiers are always national, regardless of list scope."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.text import normalize_text
from homereach.model.scoring import INDEX, RATIOS, score_zip_areas
from homereach.model.tables import load_current_tables
from homereach.operators.joins import skew_join, union_all
from homereach.operators.ordering import top_n_per_group, top_n_rows, with_position
from homereach.operators.ranking import with_percentile
from homereach.serving.view import (
    ANSWER_COLUMNS,
    select_answer_columns,
    first_answer_per_zip,
    serving_order,
    view_rows,
    build_zip_answers,
)
from homereach.sources.feeds import load_distinct_top_requests
from homereach.workspace import materialize, get_shuffle_partitions

# Larger results are split into pages and exploded across multiple tasks.
_ROWS_PER_TASK = 10_000


def top_in_state(
    view: DataFrame, state: str, count: int, one_row_per_zip: bool = False
) -> DataFrame:
    """Return a state's top ``count`` rows. By default, a ZIP appears once per rent area."""
    state_rows = view.filter(F.col("state_name") == normalize_text(F.lit(state)))
    answers = (
        first_answer_per_zip(state_rows)
        if one_row_per_zip
        else select_answer_columns(state_rows)
    )
    return _cast_position_to_int(top_n_rows(answers, serving_order(), count))


def top_in_every_state(answers: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most affordable ZIPs per non-null state, given one row per ZIP."""
    with_state = answers.dropna(subset=["state_name"])
    top_zips = top_n_per_group(
        with_state, ["state_name"], [F.desc(INDEX), F.asc("zip")], count
    )
    return top_zips.select("position", *ANSWER_COLUMNS)


def answer_top_requests(
    requests: DataFrame, view: DataFrame, echo: Sequence[str] = ()
) -> DataFrame:
    """Resolve a batch of raw, deduplicated ``(request_id, state_name, top_n)`` requests.

    View rows are numbered once, ordered by state. Each result is then a contiguous range of row IDs
    fetched with an equi-join, so a request's cost scales with its result size, not its state's size.
    A request with no results gets one row at position 0 with the reason in ``status``. Request
    columns listed in ``echo`` are passed through to each output row.
    """
    numbered = with_position(
        select_answer_columns(view), [F.asc("state_name"), *serving_order()]
    )
    numbered = numbered.withColumnRenamed("position", "row_id")
    state_offsets = numbered.groupBy("state_name").agg(
        (F.min("row_id") - 1).alias("rows_before"), F.count("*").alias("available")
    )

    is_valid_top_n = F.coalesce(F.col("top_n").rlike(r"\A[0-9]+\z"), F.lit(False))
    parsed_requests = requests.select(
        "request_id",
        *echo,
        normalize_text("state_name").alias("state_name"),
        # Cast to double because top_n can have enough digits to overflow an integer type.
        F.when(is_valid_top_n, F.col("top_n").cast("double")).alias("wanted"),
    )
    is_resolvable = F.col("wanted").isNotNull() & F.col("available").isNotNull()
    length = F.when(
        is_resolvable, F.least("wanted", "available").cast("long")
    ).otherwise(0)
    status = (
        F.when(F.col("wanted").isNull(), "invalid")
        .when(length > 0, "ok")
        .otherwise("empty")
    )
    request_ranges = skew_join(
        parsed_requests, state_offsets, ["state_name"], "left"
    ).select(
        "request_id",
        *echo,
        "rows_before",
        status.alias("status"),
        length.alias("length"),
    )

    position = F.col("position")
    request_positions = _explode_positions(request_ranges).select(
        "request_id",
        *echo,
        position.cast("int").alias("position"),
        "status",
        F.when(position > 0, F.col("rows_before") + position).alias("row_id"),
    )
    return skew_join(request_positions, numbered, ["row_id"], "left").drop("row_id")


def _explode_positions(request_ranges: DataFrame) -> DataFrame:
    """Explode each request, page by page, into positions 1 to ``length`` (or just 0 if empty)."""
    length = F.col("length")
    start = F.col("page_start")
    page_starts = F.sequence(F.least(length, F.lit(1)), length, F.lit(_ROWS_PER_TASK))
    page_positions = F.sequence(start, F.least(length, start + _ROWS_PER_TASK - 1))
    pages = request_ranges.withColumn("page_start", F.explode(page_starts))
    # Pages are small until exploded, so set the partition count to stop AQE from coalescing them.
    pages = pages.repartition(
        get_shuffle_partitions(request_ranges.sparkSession), "request_id", "page_start"
    )
    return pages.withColumn("position", F.explode(page_positions))


def rank_areas(scored_areas: DataFrame) -> DataFrame:
    """Rank all (ZIP, rent area) rows nationally and add percentiles, before averaging by ZIP."""
    key_columns = ("zip", "hud_area_name", "fips")
    areas = materialize(scored_areas.select(*key_columns, INDEX))
    has_index = F.col(INDEX).isNotNull()
    ranked = with_percentile(
        areas.filter(has_index), INDEX, name="affordability_percentile"
    )
    sort_order = [F.desc_nulls_last(INDEX), *map(F.asc_nulls_last, key_columns)]
    return with_position(union_all([ranked, areas.filter(~has_index)]), sort_order)


def _cast_position_to_int(df: DataFrame) -> DataFrame:
    return df.withColumn("position", F.col("position").cast("int"))


def top_zips_per_state(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the most affordable distinct ZIPs in each state."""
    return top_in_every_state(
        build_zip_answers(load_current_tables(spark, data_dir)), count
    )


def top_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of every logged request for a state's top-N list."""
    requests = load_distinct_top_requests(spark, data_dir)
    return answer_top_requests(
        requests, view_rows(load_current_tables(spark, data_dir))
    )


def top_areas_national(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the most affordable (ZIP, rent area) rows nationwide, before averaging by ZIP."""
    output_columns = ("zip", "city", "state_name", "county_name", "fips", *RATIOS)
    sort_order = [F.desc_nulls_last(INDEX), *map(F.asc_nulls_last, output_columns)]
    areas = score_zip_areas(spark, data_dir).select(*output_columns, INDEX)
    return _cast_position_to_int(top_n_rows(areas, sort_order, count))


def national_area_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (ZIP, rent area) row with its national position and percentile."""
    return rank_areas(score_zip_areas(spark, data_dir))
