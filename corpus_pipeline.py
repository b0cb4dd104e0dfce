"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last preserve the input columns. Intermediate results are written to shared storage,
so losing an executor only requires rerunning its own tasks.

The first stage drops null and empty texts, and the second drops duplicate rows; later stages pass
such rows through if they receive them. Texts are never truncated, and empty input yields empty output.
Null ids and arbitrary extra columns are preserved; the last stage keeps only the id from its input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from footfall.llm import bpe
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.jaccard_join import drop_near_duplicates
from footfall.llm.pseudonyms import pseudonymise_column
from footfall.llm.quality_rules import drop_low_quality
from footfall.llm.settings import (
    PSEUDONYM_KEY_SETTING,
    load_default_ranks,
    get_pseudonym_key,
    limit_arrow_batch_size,
)
from footfall.llm.tables import read_table
from footfall.scratch import ScratchTables, materialize
from footfall.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents based on a vote of the quality rules."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII and update ``n_chars`` if the column exists."""
    limit_arrow_batch_size(spark)
    updates = {"text": pseudonymise_column("text", get_pseudonym_key(spark))}
    if "n_chars" in docs.columns:
        updates["n_chars"] = col("n_chars") + coalesce(
            length(updates["text"]) - length("text"), lit(0)
        )
    return docs.withColumns(updates)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and encode/decode round-trip check."""
    limit_arrow_batch_size(spark)
    return bpe.round_trip(docs.select("doc_id", "text"), load_default_ranks()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip_ok"),
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("pii", replace_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchTables() as scratch:
        for _, stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line or ``spark-submit``. The public trial key requires ``--trial``."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training tokens."
    )
    parser.add_argument(
        "data", help="folder with the tables documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new Parquet folder for the tokens")
    parser.add_argument(
        "--trial",
        action="store_true",
        help="do without a secret key, so anyone can undo pseudonyms",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if not args.trial and not spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        parser.error(f"set {PSEUDONYM_KEY_SETTING} to a secret key, or give --trial")
    run(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
