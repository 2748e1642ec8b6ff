"""Test the distributed operators against plain Python on data with skewed keys and many ties."""

import itertools
import math
import random
import sys
from functools import reduce
from operator import add

import numpy as np
import pytest
from pyspark.sql import functions as F

from homereach.operators.components import connected_components
from homereach.operators.joins import skew_join
from homereach.operators.keys import find_orphan_keys, find_duplicate_keys
from homereach.operators.means import ordered_array_mean, compute_ordered_means
from homereach.operators.ordering import (
    SlicedWindow,
    top_n_per_group,
    top_n_rows,
    with_position,
)
from homereach.operators.quantiles import exact_quantiles
from homereach.operators.ranking import (
    materialize_with_cut_points,
    compute_percentile_boundaries,
    with_percentile,
)
from homereach.operators.spelling import fuzzy_match_names
from tests.building import create_df, collect_sorted

pytestmark = pytest.mark.usefixtures("many_tasks")

VALUES_SCHEMA = "id int, label string, x double"


def generate_skewed_rows(count, seed=0):
    rng = random.Random(seed)
    edge_cases = [
        0.0,
        -0.0,
        5e-324,
        math.nextafter(7.0, 8),
        sys.float_info.max,
        -math.inf,
        math.inf,
    ]
    samplers = [lambda: 7.0, lambda: float(rng.randrange(20)), lambda: rng.gauss(5, 9)]
    values = edge_cases + [rng.choice(samplers)() for _ in range(count)]
    return [
        (i, rng.choice(["hot", "hot", None, f"g{i % 40}"]), x)
        for i, x in enumerate(values)
    ]


def percentile(x, values):
    num_below = sum(other < x for other in values)
    num_tied = values.count(x)
    return (num_below + (num_tied + 1) / 2) / len(values)


def get_max_partition_fraction(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("by", [[], ["label"]])
def test_percentiles_use_average_rank_for_ties(spark, by):
    rows = generate_skewed_rows(1500)
    ranked_df = with_percentile(create_df(spark, VALUES_SCHEMA, rows), "x", by)
    assert collect_sorted(ranked_df, "id", "percentile") == [
        (
            i,
            percentile(
                x, [y for _, other_label, y in rows if not by or other_label == label]
            ),
        )
        for i, label, x in rows
    ]


@pytest.mark.parametrize(
    ("values", "expected"), [([], []), ([3], [1.0]), ([2] * 4, [0.625] * 4)]
)
def test_percentiles_handle_empty_single_row_and_constant_inputs(
    spark, values, expected
):
    ranked_df = with_percentile(create_df(spark, "x double", zip(values)), "x")
    assert [row.percentile for row in ranked_df.collect()] == expected


def test_ranking_spreads_skewed_value_across_partitions(spark):
    skewed_df = spark.range(40_000, numPartitions=64).selectExpr(
        "if(id % 2 = 0, 1D, id) AS x"
    )
    ranked_df = with_percentile(skewed_df, "x").filter("percentile > 0")
    assert get_max_partition_fraction(ranked_df) < 0.3


def test_percentile_boundaries_match_percentile_ranks(spark):
    rows = generate_skewed_rows(900)
    rows += [
        (0, f"exactly {size}", float(x))
        for size in (1, 2, 10, 30, 70)
        for x in range(size)
    ]
    quantiles = [0.1, 0.4, 0.6, 0.9]
    boundaries = compute_percentile_boundaries(
        create_df(spark, VALUES_SCHEMA, rows), "x", quantiles, ["label"]
    )
    for _, label, x in rows:
        percentile_rank = percentile(
            x, [y for _, other_label, y in rows if other_label == label]
        )
        assert [x <= boundary for boundary in boundaries[label,]] == [
            percentile_rank <= q for q in quantiles
        ]


@pytest.mark.parametrize("small_group_rows", [0, 30, 10_000])
def test_quantiles_are_exact_for_any_small_group_threshold(spark, small_group_rows):
    rows = [row for row in generate_skewed_rows(800) if abs(row[2]) < 1e9] + [
        (1, "alone", 3.0)
    ]
    quantiles = {"least": 0.0, "lower": 0.25, "middle": 0.5, "greatest": 1.0}
    measures = F.array("x", F.when(F.col("id") % 3 == 0, -F.col("x")))
    quantiles_df = exact_quantiles(
        create_df(spark, VALUES_SCHEMA, rows),
        measures,
        ["label"],
        quantiles,
        small_group_rows,
    )
    values_by_group = {}
    for i, label, x in rows:
        values_by_group.setdefault((label, 0), []).append(x)
        if i % 3 == 0:
            values_by_group.setdefault((label, 1), []).append(-x)
    assert {row[:2]: row[2:] for row in quantiles_df.collect()} == {
        group: pytest.approx(
            (len(values), *np.quantile(values, list(quantiles.values())))
        )
        for group, values in values_by_group.items()
    }


def test_ordered_means_are_bitwise_identical_regardless_of_row_order(spark):
    rng = random.Random(2)
    groups = {
        size: rng.choices([rng.uniform(1, 99) for _ in range(size)], k=size)
        for size in [*range(1, 40), 700]
    }
    rows = [(size, x) for size, values in groups.items() for x in [*values, None]] + [
        (0, None)
    ]
    rng.shuffle(rows)
    expected = {
        size: reduce(add, sorted(values)) / size for size, values in groups.items()
    } | {0: None}
    input_df = create_df(spark, "size int, x double", rows).repartition(5)
    assert dict(compute_ordered_means(input_df, ["size"], ["x"]).collect()) == expected
    array_means_df = input_df.groupBy("size").agg(
        ordered_array_mean(F.collect_list("x"))
    )
    assert dict(array_means_df.collect()) == expected


def test_ordered_means_sort_each_column_independently_in_large_group(spark):
    df = spark.range(60_000).selectExpr(
        "id < 0 AS key", "if(id % 3 = 0, 2.1D, sqrt(id)) AS x"
    )
    df = df.withColumn("y", 1 / F.col("x"))
    _, *columns = zip(*df.collect())
    expected = [reduce(add, sorted(values)) / 60_000 for values in columns]
    assert collect_sorted(compute_ordered_means(df, ["key"], ["x", "y"])) == [
        (False, *expected)
    ]


def test_materialize_selects_skewed_value_as_cut_point(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, 0.5D, id) AS x")
    materialized_df, cut_points = materialize_with_cut_points(df, "x")
    assert 0.5 in cut_points and len(cut_points) > 50
    assert collect_sorted(
        with_percentile(materialized_df, "x", cuts=cut_points)
    ) == collect_sorted(with_percentile(df, "x"))


def test_top_n_positions_are_consecutive_when_limit_exceeds_in_memory_input(spark):
    df = create_df(spark, "id int", [(n,) for n in range(9000)])
    numbered_df = top_n_rows(df, [F.desc("id")], 10_000)
    assert collect_sorted(numbered_df) == [(n + 1, 8999 - n) for n in range(9000)]


def test_positions_are_consecutive_across_partitions(spark):
    rows = generate_skewed_rows(500)
    numbered_df = with_position(
        create_df(spark, VALUES_SCHEMA, rows), [F.desc("x"), F.asc("id")]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    assert collect_sorted(numbered_df, "position", "id") == [
        (n, row[0]) for n, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize("count", [0, 3, 1200])
def test_top_n_per_group_handles_small_and_large_limits(spark, count):
    rows = generate_skewed_rows(3000)
    top_df = top_n_per_group(
        create_df(spark, VALUES_SCHEMA, rows), ["label"], [F.desc("id")], count
    )
    expected = [
        (i, sum(other_label == label for _, other_label, _ in rows[i:]))
        for i, label, _ in rows
    ]
    assert collect_sorted(top_df, "id", "position") == [
        row for row in expected if row[1] <= count
    ]


def test_sliced_window_is_correct_across_partitions_after_filtering(spark):
    rows = [
        (i, label, None if i % 5 == 0 else x)
        for i, label, x in generate_skewed_rows(600)[7:]
    ]
    window = SlicedWindow(by=["label"], order=["id"])
    sliced_df = window.slice(create_df(spark, VALUES_SCHEMA, rows))
    assert sliced_df.filter("label = 'hot'").select("_slice").distinct().count() > 2

    result_df = window.row_number(
        sliced_df.filter("id NOT BETWEEN 150 AND 450"), "number"
    )
    result_df = window.min_after(
        window.max_before(result_df, "before", F.col("x")), "after", F.col("x")
    )
    filtered_rows = [row for row in rows if not 150 <= row[0] <= 450]
    expected = []
    for i, label, _ in filtered_rows:
        preceding = [
            x for j, other_label, x in filtered_rows if other_label == label and j < i
        ]
        following = [
            x
            for j, other_label, x in filtered_rows
            if other_label == label and j > i and x is not None
        ]
        preceding_max = max((x for x in preceding if x is not None), default=None)
        expected.append(
            (i, len(preceding) + 1, preceding_max, min(following, default=None))
        )
    assert collect_sorted(result_df, "id", "number", "before", "after") == expected


def test_skew_join_splits_skewed_key_with_adjacent_aggregations(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        }
    )
    skewed_df = spark.range(200_000, numPartitions=16).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(200_000).groupBy(F.col("id").alias("key")).count()
    totals_df = (
        skew_join(skewed_df, lookup_df, ["key"], "left")
        .groupBy("key")
        .sum("id", "count")
    )
    assert len(totals_df.collect()) == 50_000
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_null_join_keys_match_only_when_match_nulls_is_set(spark):
    df = create_df(spark, "key string", [("a",), (None,), ("",)])
    lookup_df = create_df(spark, "key string, n int", [("a", 1), (None, 2)])
    assert collect_sorted(skew_join(df, lookup_df, ["key"])) == [("a", 1)]
    assert collect_sorted(skew_join(df, lookup_df, ["key"], match_nulls=True)) == [
        ("a", 1),
        (None, 2),
    ]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    labels_df = connected_components(create_df(spark, "node int, other int", edges))
    components_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert collect_sorted(components_df.drop("component")) == [
        (0, 200, 201),
        (1000, 1099, 100),
        (2000, 2002, 3),
    ]


def edit_distance(source, target):
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def test_fuzzy_match_finds_all_pairs_within_max_edit_distance(spark):
    rng = random.Random(3)
    alphabet = "abé \U0001f3e0"

    def add_typos(name):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice([*alphabet, "", ""])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    reference_names = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(1, 26)] * 2 + [300]
    }
    input_names = {
        add_typos(name) for name in sorted(reference_names) for _ in range(8)
    }
    matches_df = fuzzy_match_names(
        create_df(
            spark, "state string, typed string", [("x", name) for name in input_names]
        ),
        create_df(
            spark,
            "state string, known string",
            itertools.product("xy", reference_names),
        ),
        ["state"],
    )
    candidate_pairs = (
        (a, b)
        for a in input_names
        for b in reference_names
        if abs(len(a) - len(b)) <= 2
    )
    distances = (("x", a, b, edit_distance(a, b)) for a, b in candidate_pairs)
    assert collect_sorted(matches_df) == sorted(row for row in distances if row[3] <= 2)


def test_duplicate_and_orphan_checks_ignore_null_keys(spark):
    df = create_df(spark, "a string, b int", [("x", 1), ("y", None)] * 2 + [(None, 2)])
    assert collect_sorted(find_duplicate_keys(df, ["a", "b"])) == [("x", 1, 2)]
    assert collect_sorted(
        find_orphan_keys(df, "a", create_df(spark, "key string", [("x",)]), "key")
    ) == [("y", 2)]
