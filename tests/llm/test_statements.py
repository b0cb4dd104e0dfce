"""Check the corpus queries that can be expressed in plain SQL against their reference SQL."""

import pyarrow.parquet as pq
import pytest

from footfall.crosscheck import statement
from footfall.llm import queries
from tests.awkward import arrow_table
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows, run_sql, get_sample_folder

STATEMENTS = {
    "contamination_counts": queries.benchmark_contamination,
    "shingle_components": queries.near_duplicate_groups,
    "page_records": queries.archived_pages,
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    item_text = generate_text(1, 20)
    source = generate_text(2, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        source,
        f"{source} {item_text}",
        f"{item_text} {source} {item_text}",
        source,
        "ONE",
        item_text,
    ]
    doc_rows = [
        *enumerate(texts),
        (None, source),
        (None, "alone"),
        (3, "another text"),
        *[(40, f"{item_text} one")] * 30,
    ]
    benchmark_rows = [
        (10, item_text),
        (9, item_text),
        (9, "One"),
        (None, "two three"),
        (5, None),
    ]
    page_rows = [(page_id, None, html) for page_id, html in doc_rows]
    folder = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        arrow_table(doc_rows, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        arrow_table(benchmark_rows, "item_id bigint, text string"),
        folder / "benchmark.parquet",
    )
    pq.write_table(
        arrow_table(page_rows, "page_id bigint, url string, html string"),
        folder / "pages.parquet",
    )
    return {"awkward": str(folder), "sample": get_sample_folder("sf0.001")}


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_query_matches_reference_sql(spark, folders, name, tables):
    assert_same_rows(
        STATEMENTS[name](spark, folders[tables]).toArrow(),
        run_sql(folders[tables], statement(name)),
    )
