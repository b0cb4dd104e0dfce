"""Tests for erasing a synthetic visitor from the typed log, the quarantine table and the fact store."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from footfall.plans.erasure import erase_visitor, summarise_stores
from footfall.plans.rollup import parse_requests, roll_up
from footfall.plans.typed_log import write_typed_log
from footfall.sources.fact_store import fact_store
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.schemas import ACCESS_LOG_SCHEMA
from tests.support import request, collect_sorted_rows, table

VISITOR_IP = "10.1.2.out"


def test_interrupted_erasure_completes_on_retry_and_rewrites_only_affected_partitions(
    spark, index, locations, tmp_path, monkeypatch
):
    visitor_rows = [
        request(ip=VISITOR_IP, time="noon"),
        *(request(day, ip=VISITOR_IP) for day in ("2016-03-01", "2016-03-02", "x")),
    ]
    other_rows = [
        request(),
        request(time="noon"),
        request("2016-03-03"),
        request("x", ip=None),
    ]
    log = table(spark, visitor_rows + other_rows, ACCESS_LOG_SCHEMA)
    folder = str(tmp_path)
    store = fact_store(spark, str(tmp_path / "facts"))
    write_typed_log(log, folder)
    store.replace(roll_up(parse_requests(log), index, locations))
    unaffected_files = set(tmp_path.glob("*/*=2016-03-03/*.parquet"))
    original_swap_in = PartitionedTable._swap_in

    def interrupt_quarantine_swap(self, *args):
        if self.path.endswith("rejected"):
            raise KeyboardInterrupt
        original_swap_in(self, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "_swap_in", interrupt_quarantine_swap)
        erase_visitor(VISITOR_IP, folder, store, index, locations)
    erase_visitor(VISITOR_IP, folder, store, index, locations)

    assert collect_sorted_rows(summarise_stores(folder, store)) == [
        ("facts", date(2016, 3, 1), "42", 1, 2),
        ("facts", date(2016, 3, 3), "42", 1, 1),
        ("quarantine", None, None, None, 1),
        ("quarantine", date(2016, 3, 1), None, None, 1),
        ("typed", date(2016, 3, 1), "42", None, 1),
        ("typed", date(2016, 3, 3), "42", None, 1),
    ]
    files = set(tmp_path.rglob("*.parquet"))
    assert len(unaffected_files) == 2 and unaffected_files <= files
    assert not any(
        VISITOR_IP in str(pq.ParquetFile(path).read().to_pylist()) for path in files
    )
    erase_visitor(VISITOR_IP, folder, store, index, locations)
    assert set(tmp_path.rglob("*.parquet")) == files
