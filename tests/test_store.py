import itertools
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from homereach import files
from homereach.model.tables import RENTS, STATES, ZIPS, Table
from homereach.quality.audit import audit_store
from homereach.store.catalog import Store
from homereach.store.record import DoubleBufferedRecord
from homereach.updates.rents import RENT_VERSIONS
from homereach.workspace import (
    run_concurrently,
    materialize,
    get_checkpoint_dir,
    temporary_scratch,
)
from tests.building import create_df, collect_sorted

MONTHLY_TABLE = Table(
    "monthly", "month int, name string", ("month", "name"), partitions=("month",)
)


def create_states_df(spark, *fips_codes):
    return create_df(
        spark, STATES.schema, [(fips, f"state {fips}") for fips in fips_codes]
    )


def inject_task_failure(df, column):
    return df.repartition(2).withColumn(column, F.raise_error("lost").cast("string"))


def test_replace_supports_self_overwrite_and_empty_input(spark, store):
    assert store.replace(STATES, create_states_df(spark, "01", "02")) == 2
    assert store.replace(STATES, store.read(STATES).filter("state_fips = '02'")) == 1
    assert collect_sorted(store.read(STATES)) == [("02", "state 02")]
    assert store.replace(STATES, store.read(STATES).filter("state_fips = '03'")) == 0
    assert store.read(STATES).isEmpty()


def test_failed_replace_preserves_existing_rows(spark, store):
    store.replace(STATES, create_states_df(spark, "01"))
    with pytest.raises(Exception, match="lost"):
        store.replace(
            STATES, inject_task_failure(create_states_df(spark, "02"), "state_name")
        )
    assert collect_sorted(store.read(STATES)) == [("01", "state 01")]


def test_append_resolves_columns_by_name_and_rejects_missing_columns(spark, store):
    store.append(
        STATES,
        create_states_df(spark, "01").select("state_name", F.lit(1), "state_fips"),
    )
    store.append(STATES, create_states_df(spark, "02"))
    assert collect_sorted(store.read(STATES)) == [
        ("01", "state 01"),
        ("02", "state 02"),
    ]
    with pytest.raises(Exception, match="state_name"):
        store.append(STATES, create_states_df(spark, "03").drop("state_name"))


def test_new_catalog_discovers_stored_tables_but_not_dropped_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path / "it's a store 100%"))
    store.replace(STATES, create_states_df(spark, "01"))
    store.replace(ZIPS, create_df(spark, ZIPS.schema, [("00417",)]))
    store.drop(ZIPS)
    store.drop(RENTS)
    assert store.contents() == {"state_info": "table"}
    store.replace(
        RENT_VERSIONS, create_df(spark, RENT_VERSIONS.schema, [("area", "01001", 1)])
    )

    reopened = Store(spark, store.root, database=f"{store.database}_again")
    assert reopened.contents() == {"state_info": "table", "rent_versions": "table"}
    assert collect_sorted(reopened.read(STATES)) == [("01", "state 01")]
    assert collect_sorted(reopened.read(RENT_VERSIONS), "fips", "version") == [
        ("01001", 1)
    ]
    remaining_files = tmp_path.glob("*/tables/zip_info/*/*.parquet")
    assert not sum(pq.read_metadata(path).num_rows for path in remaining_files)


def test_staged_version_is_not_visible_until_published(spark, store):
    store.replace(STATES, create_states_df(spark, "01"))
    staged_version = store.stage(STATES, create_states_df(spark, "02"))
    assert collect_sorted(Store(spark, store.root).read(STATES), "state_fips") == [
        ("01",)
    ]
    store.publish(staged_version)
    assert store.read(STATES).inputFiles() == staged_version.rows.inputFiles()
    assert collect_sorted(store.read(STATES), "state_fips") == [("02",)]


def test_open_store_sees_changes_from_another_writer(spark, store):
    store.replace(STATES, create_states_df(spark, "01"))
    reader = Store(spark, store.root, database=f"{store.database}_reader")
    for fips_codes in (["02"], ["03", "04"]):
        for fips in fips_codes:
            store.replace(STATES, create_states_df(spark, fips))
        assert collect_sorted(reader.read(STATES), "state_fips") == [(fips_codes[-1],)]
    store.drop(STATES)
    assert reader.read_or_empty(STATES).isEmpty() and not reader.contents()


def test_truncated_record_falls_back_to_previous_version(spark, tmp_path):
    record = DoubleBufferedRecord(spark, str(tmp_path))
    assert record.read() == {}
    for number in (1, 2, 3):
        record.write({"number": number})
    files.write_text(spark, f"{tmp_path}/_record-0.json", '[4, {"num')
    assert record.read() == {"number": 3}


def test_small_batches_do_not_rewrite_large_layer(spark, store):
    totals = Table("totals", "id bigint, n bigint", ("id",))
    table = store.layered(
        totals, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    assert table.read().isEmpty()
    table.add(spark.range(1000).withColumn("n", F.lit(1)), 0)
    base_files = set(table.read().inputFiles())
    for batch_id in [*range(1, 12), 11]:
        table.add(spark.range(2).withColumn("n", F.lit(1)), batch_id)
    assert collect_sorted(table.read()) == [
        (row_id, 12 if row_id < 2 else 1) for row_id in range(1000)
    ]
    current_files = set(table.read().inputFiles())
    assert (
        base_files < current_files
        and len({Path(path).parent for path in current_files}) == 5
    )


def test_database_cannot_be_shared_across_store_roots(spark, store, tmp_path):
    with pytest.raises(ValueError, match="belongs to"):
        Store(spark, str(tmp_path / "other"), store.database)


def test_merge_rewrites_only_affected_partitions(spark, store):
    table = store.partitioned(MONTHLY_TABLE)
    assert table.read().isEmpty()
    table.replace_partitions(
        create_df(spark, MONTHLY_TABLE.schema, [(1, "a"), (2, "b"), (None, "x")])
    )
    unaffected_files = {path for path in table.read().inputFiles() if "month=1" in path}
    changes_df = create_df(
        spark, MONTHLY_TABLE.schema, [(2, "c"), (3, "d"), (None, "y")]
    )

    with pytest.raises(Exception, match="lost"):
        table.merge(
            changes_df,
            lambda target, source: inject_task_failure(target.union(source), "name"),
        )
    table.merge(changes_df, lambda target, source: target.union(source))
    assert collect_sorted(table.read()) == list(zip([1, 2, 2, 3, None, None], "abcdxy"))
    assert unaffected_files < set(table.read().inputFiles())


def test_snapshot_round_trip_is_lossless(spark, store):
    chars = ['"', "\\", ",", "\n", "\r", " ", "#", "a", "\ufeff", "\0"]
    texts = [
        "".join(combo)
        for length in range(4)
        for combo in itertools.product(chars, repeat=length)
    ]
    texts += [
        None,
        "NA",
        "null",
        "hud_area_name",
        "00417",
        "é\U0001f3e0",
        "x" * 100_000,
    ]
    amounts = itertools.cycle(
        [0.1 + 0.2, None, 5e-324, sys.float_info.max, -950.0, 1e23]
    )
    rows = [(text, text, next(amounts), next(amounts), None) for text in texts] + [
        (None,) * 5
    ]

    store.write_snapshot(RENTS.name, create_df(spark, RENTS.schema, [("stale", "row")]))
    original_df = create_df(spark, RENTS.schema, rows)
    store.write_snapshot(RENTS.name, original_df.repartition(3))
    assert collect_sorted(store.read_snapshot(RENTS)) == collect_sorted(original_df)


def test_audit_reports_missing_and_unexpected_tables(spark, store):
    store.replace(STATES, create_states_df(spark, None, *"7654321"))
    store.create(Table("stray", "id int", ("id",)))
    audit = {row.object_name: row[1:] for row in audit_store(store).collect()}
    assert len(audit) == 9
    assert audit["state_info"] == ("table", True, 8, 1, "1|2|3|4|5")
    assert audit["stray"] == ("table", True, 0, None, "")
    assert audit["zip_affordability_view"] == ("view", False, None, None, None)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
        assert Path(get_checkpoint_dir(spark)).name in scoped_file
    assert not files.exists(spark, scoped_file)
    assert unscoped_df.count() == 3


def test_scratch_scope_propagates_to_concurrent_actions_but_not_other_threads(spark):
    with temporary_scratch(spark), ThreadPoolExecutor() as pool:
        other_thread_df = pool.submit(materialize, spark.range(3)).result()
        (scoped_file,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3)).inputFiles()[0]]
        )
    assert not files.exists(spark, scoped_file)
    assert other_thread_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_spark = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
