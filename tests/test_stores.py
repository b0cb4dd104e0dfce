"""Tests for stored tables, covering reruns, duplicate loads and crash recovery."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from footfall.networks.changes import BlockTable
from footfall.period import Period
from footfall.plans.monthly import monthly_table, refresh_months
from footfall.scratch import (
    SHARED_FOLDER_SETTING,
    ScratchTables,
    materialize,
    get_shared_folder,
)
from footfall.session import session_settings
from footfall.sources import schemas
from footfall.sources.company_files import CompanyFiles
from footfall.sources.fact_store import add_facts, fact_store
from footfall.sources.files import Folder
from footfall.sources.partitioned import PartitionedTable
from tests.support import collect_sorted_rows, table

MARCH_1 = date(2016, 3, 1)
MARCH_2 = date(2016, 3, 2)
APRIL_1 = date(2016, 4, 1)


def facts(spark, *rows):
    """Build a facts DataFrame for city 1 from ``(day, cik, count)`` tuples."""
    return table(
        spark,
        [(1, cik, count, day, "NA") for day, cik, count in rows],
        schemas.FACTS_SCHEMA,
    )


def counts(store):
    return collect_sorted_rows(store.read(), "date", "cik", "count")


@pytest.fixture
def store(spark, tmp_path):
    store = fact_store(spark, str(tmp_path / "fact store"))
    store.replace(
        facts(spark, (MARCH_1, "42", 5), (MARCH_2, "42", 6), (APRIL_1, "42", 7))
    )
    return store


def test_read_lists_only_partitions_in_period(store):
    march_df = store.read(Period.parse("2016-03-01", "2016-03-31"))
    assert len(march_df.inputFiles()) == 2
    assert store.read(Period.parse("2016-04-01", "2016-03-01")).isEmpty()


def test_replace_clears_target_partitions_without_new_rows_and_preserves_others(
    spark, store
):
    april_files = store.read([APRIL_1]).inputFiles()
    for _ in range(2):
        store.replace(facts(spark, (MARCH_1, "9", 1)), [MARCH_1, MARCH_2])
        assert counts(store) == [(MARCH_1, "9", 1), (APRIL_1, "42", 7)]
    assert store.read([APRIL_1]).inputFiles() == april_files


def test_loads_are_idempotent_and_store_is_readable_as_plain_parquet(spark, store):
    for load_id in ("first", "second", "first"):
        add_facts(store, facts(spark, (MARCH_1, "42", 10), (MARCH_1, "", 1)), load_id)
    assert counts(store) == [
        (MARCH_1, "", 2),
        (MARCH_1, "42", 25),
        (MARCH_2, "42", 6),
        (APRIL_1, "42", 7),
    ]
    assert spark.read.parquet(store.path).count() == 4


def test_next_load_recovers_interrupted_partition_swap(spark, store, monkeypatch):
    def delete_partition_and_interrupt(self, df, partitions):
        shutil.rmtree(f"{self.path}/date={MARCH_1}")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "_swap_in", delete_partition_and_interrupt)
        add_facts(store, facts(spark, (MARCH_1, "42", 10)), "stopped")

    add_facts(store, facts(spark, (MARCH_1, "42", 100)), "another")
    add_facts(store, facts(spark, (MARCH_1, "42", 10)), "stopped")
    assert counts(store) == [
        (MARCH_1, "42", 115),
        (MARCH_2, "42", 6),
        (APRIL_1, "42", 7),
    ]


def test_backdated_upsert_in_later_feed_does_not_undo_delete(spark, tmp_path):
    block_table = BlockTable(spark, str(tmp_path / "blocks"))
    snapshot = [("10.0.0.0/8", 1, None, None), ("10.1.0.0/16", 2, None, None)]
    block_table.start_from(table(spark, snapshot, schemas.IP_NETWORKS_SCHEMA))
    change_feeds = [
        [
            (1, APRIL_1, "10.0.0.0/8", "delete", None),
            (2, APRIL_1, "11.0.0.0/8", "upsert", None),
        ],
        [
            (3, MARCH_1, "10.0.0.0/8", "upsert", 3),
            (4, MARCH_1, "10.1.0.0/16", "rename", 3),
        ],
    ]
    for feed in change_feeds:
        block_table.merge(
            table(spark, feed, schemas.NETWORK_CHANGES_SCHEMA),
            str(tmp_path / "rejected"),
        )

    assert collect_sorted_rows(block_table.read()) == [
        ("10.1.0.0/16", 2, None),
        ("11.0.0.0/8", None, 2),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert collect_sorted_rows(rejected_df, "change_id", "reason") == [
        (4, "unknown_change_type")
    ]


def test_merge_cleans_up_scratch_tables(spark, store):
    shared_folder = Folder(spark, get_shared_folder(spark))
    scratch_files = []

    def capture_scratch_files(existing_df, new_df):
        scratch_files.extend(new_df.inputFiles())
        return new_df

    store.merge(facts(spark, (MARCH_1, "42", 1)), capture_scratch_files)
    assert scratch_files and not any(
        shared_folder.has(file.split("/")[-3]) for file in scratch_files
    )


def test_materialize_writes_to_shared_folder(spark):
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or get_shared_folder(spark)
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(folder.removeprefix("file:") in file for file in files)


def test_missing_shared_folder_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_tables_are_deleted_when_replaced_or_on_context_exit(spark):
    with ScratchTables() as scratch:
        first_df = scratch.keep(spark.range(3))
        first_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
        assert first_file.exists()
        second_df = scratch.keep(first_df.filter("id > 0"), replacing=first_df)
        second_file = Path(second_df.inputFiles()[0].removeprefix("file://"))
        assert second_df.count() == 2 and not first_file.exists()
    assert not second_file.exists()


def test_overlapping_session_settings_restore_original_value(spark):
    key = "spark.sql.files.openCostInBytes"
    session = spark.newSession()
    original_value = session.conf.get(key)
    first_override = session_settings(session, {key: "1k"})
    second_override = session_settings(session, {key: "2k"})
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert session.conf.get(key) == "2k"
    assert session.conf.get(key) == original_value


def test_company_files_are_evenly_sized_and_pruned_on_read(spark, tmp_path):
    days = list(Period.parse("2016-03-01", "2016-03-10"))
    fact_rows = [(city, "10", 2, day, "NA") for day in days for city in (2, 10)]
    fact_rows += [(1, "", 1, MARCH_1, None), (1, "9", 5, APRIL_1, "NA")]
    company_files = CompanyFiles(spark, str(tmp_path))
    company_files.rebuild(
        table(spark, fact_rows, schemas.FACTS_SCHEMA), facts_per_file=3
    )
    assert collect_sorted_rows(
        company_files.rebuild(
            table(spark, fact_rows, schemas.FACTS_SCHEMA), facts_per_file=10
        )
    ) == [
        (1, "", MARCH_1, 1, "10", days[4], 2, 10, 19),
        (2, "10", days[4], 10, "10", days[9], 2, 10, 20),
        (3, "10", days[9], 10, "9", APRIL_1, 1, 2, 7),
    ]
    assert len(list(tmp_path.glob("files/*/*.parquet"))) == 3
    for day, n_files in ((days[1], 1), (days[4], 2)):
        result_df = company_files.read("10", Period(day, day))
        assert (
            collect_sorted_rows(result_df)
            == [(city, "10", 2, day, "NA") for city in (2, 10)]
            and len(result_df.inputFiles()) == n_files
        )


def test_append_missing_deduplicates_and_splits_large_partitions_across_tasks(
    spark, tmp_path
):
    store = fact_store(spark, str(tmp_path))
    skewed_rows = [(MARCH_1, f"{cik:03}", 1) for cik in range(200)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.append_missing(
            facts(
                spark,
                *skewed_rows,
                *skewed_rows,
                (MARCH_2, None, 1),
                (MARCH_2, None, 1),
            )
        )
    assert (
        len(list(tmp_path.glob(f"date={MARCH_1}/part-*")))
        > len(list(tmp_path.glob(f"date={MARCH_2}/part-*")))
        == 1
    )

    store.append_missing(
        facts(spark, skewed_rows[0], (MARCH_2, None, 1), (MARCH_2, "", 1))
    )
    store.append_missing(facts(spark))
    assert counts(store) == [*skewed_rows, (MARCH_2, None, 1), (MARCH_2, "", 1)]
