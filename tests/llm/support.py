"""Helpers for building small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_sample_folder, table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "É é İ ß ǅ \N{KELVIN SIGN} 日本語 😀😀 a\N{COMBINING ACUTE ACCENT}",
    "no\N{NO-BREAK SPACE}break\x85next \x1c file \N{IDEOGRAPHIC SPACE}wide  two   three \n\n end ",
    "nul\0inside\0",
    "It's 12,345.6 we'll I'M 'd under_score [x]",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: Iterable[str] = ()
) -> DataFrame:
    """Build a three-partition DataFrame of IDs and texts, adding a literal "mine" column per ``clashing`` name."""
    return (
        table(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(3)
        .withColumns({name: lit("mine") for name in clashing})
    )


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with stop words."""
    rng = random.Random(seed)
    syllables = "ba ker lo min ste ra tion vu del po sha né".split()
    stop_words = "the of and a to in is it".split()
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


def sample_rows(table_name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read the given columns of a sample table as a list of row tuples."""
    arrow_table = pq.read_table(
        f"{get_sample_folder(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders IDs with nulls last."""
    return doc_id is None, doc_id
