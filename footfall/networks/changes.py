"""Apply the change feed of upserts and deletes to the IP geolocation database."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    get,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from footfall.functions.addresses import ADDRESS_BITS
from footfall.operators.blocks import (
    AddressIndex,
    join_containing_blocks,
    parse_blocks,
    parse_valid_blocks,
)
from footfall.operators.filters import drop_nulls
from footfall.operators.joins import MAX_BROADCAST_ROWS
from footfall.plans.rollup import attach_country, locate_hits, total_by
from footfall.scratch import materialize, collect_scalar
from footfall.sources.files import ValidationResult
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.schemas import FACT_COLUMNS, FACT_KEY

UPSERT = "upsert"
DELETE = "delete"

# Deleted blocks are kept as tombstones so that a backdated upsert in a later feed can't restore them.
_STATE_COLUMNS = ("effective_date", "change_id", "is_present", "geoname_id")
_TABLE_SCHEMA = "network string, effective_date date, change_id bigint, is_present boolean, geoname_id bigint, octet int"


def validate_changes(changes: DataFrame) -> ValidationResult:
    """Convert upserts and deletes of valid blocks to block states, and reject other rows with a ``reason``."""
    is_known_type = col("change_type").isin(UPSERT, DELETE).eqNullSafe(True)
    validated = parse_blocks(changes).withColumn(
        "reason", coalesce("reason", when(~is_known_type, "unknown_change_type"))
    )
    is_present = col("change_type") == UPSERT
    states = validated.filter(col("reason").isNull()).withColumns(
        {"is_present": is_present, "geoname_id": when(is_present, col("geoname_id"))}
    )
    rejected = validated.filter(col("reason").isNotNull()).select(
        *changes.columns, "reason"
    )
    return ValidationResult(states.select("network", *_STATE_COLUMNS), rejected)


class BlockTable:
    """The stored geolocation database, partitioned by first octet so a merge rewrites only affected partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark, path, _TABLE_SCHEMA, partition_by="octet", sort_by=("network",)
        )

    def start_from(self, networks: DataFrame) -> None:
        """Overwrite the table with the valid blocks of a snapshot."""
        self._table.overwrite(_with_octet(_get_initial_states(networks)))

    def merge(self, changes: DataFrame, rejected_path: str) -> None:
        """Upsert and delete blocks. The merge is idempotent, and feeds may arrive out of order."""
        validation = validate_changes(changes)
        validation.rejected.write.mode("overwrite").parquet(rejected_path)
        self._table.merge(
            _with_octet(validation.accepted),
            lambda existing, updates: _with_octet(
                _get_latest_states(existing.unionByName(updates))
            ),
        )

    def read(self) -> DataFrame:
        """Return the active blocks, each with the ``change_id`` that set its current state, if any."""
        return _filter_active_blocks(self._table.read())


def get_current_blocks(networks: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the active blocks after applying the changes, without writing a :class:`BlockTable`."""
    return _filter_active_blocks(_get_latest_states(_get_all_states(networks, changes)))


def build_block_history(networks: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per block and continuous period with the same city.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means unbounded. If a block has
    several changes on one date, the one with the highest ``change_id`` applies.
    """
    state = struct("is_present", "geoname_id")
    date_window = Window.partitionBy("network").orderBy(
        asc_nulls_first("effective_date")
    )
    return (
        _get_all_states(networks, changes)
        .groupBy("network", "effective_date")
        .agg(F.max(struct("change_id", state.alias("state")))["state"].alias("state"))
        .withColumn("before", lag("state").over(date_window))
        .filter(~col("state").eqNullSafe(col("before")))
        .withColumn("valid_to", lead("effective_date").over(date_window))
        .filter("state.is_present")
        .select(
            "network",
            col("effective_date").alias("valid_from"),
            "valid_to",
            "state.geoname_id",
        )
    )


def roll_up_as_of(
    requests: DataFrame, history: DataFrame, locations: DataFrame
) -> DataFrame:
    """Aggregate requests into facts, using a point-in-time lookup of the blocks valid on each request's date.

    Each request is matched once, to the most specific block that ever contained its address. That
    block carries its own versions and those of its enclosing blocks, and the first version valid
    on the date gives the city. This avoids join fan-out and regrouping before the final aggregation.
    """
    covering_blocks = materialize(_collect_covering_blocks(history))
    can_broadcast = (
        collect_scalar(covering_blocks, F.sum(size("holders"))) or 0
    ) <= MAX_BROADCAST_ROWS
    # Alias the block ID as geoname_id so that the index returns a block instead of a city.
    block_ids = covering_blocks.select("network", col("block").alias("geoname_id"))
    index = (
        AddressIndex(block_ids)
        if can_broadcast
        else AddressIndex(block_ids, max_broadcast_blocks=0)
    )

    def is_valid_on_date(version: Column) -> Column:
        request_date = col("date")
        start = version["valid_from"]
        end = version["valid_to"]
        return (start.isNull() | (start <= request_date)) & (
            end.isNull() | (request_date < end)
        )

    located = (
        locate_hits(requests, index)
        .withColumnRenamed("geoname_id", "block")
        .join(
            covering_blocks.select("block", "holders").hint(
                "broadcast" if can_broadcast else "merge"
            ),
            "block",
        )
        .select(
            get(F.filter("holders", is_valid_on_date), 0)["geoname_id"].alias(
                "geoname_id"
            ),
            "cik",
            "date",
            "count",
        )
    )
    counts = total_by(drop_nulls(located, "geoname_id"), *FACT_KEY, name="count")
    return attach_country(counts, locations).select(*FACT_COLUMNS)


def _collect_covering_blocks(history: DataFrame) -> DataFrame:
    """Return each ``network`` with a ``block`` ID and its covering block versions (``holders``), longest prefix first."""
    versions = materialize(parse_valid_blocks(history))
    blocks = versions.select(
        "network",
        (col("first_address") * (ADDRESS_BITS + 1) + col("prefix_len")).alias("block"),
        substring_index("network", "/", 1).alias("address"),
        col("prefix_len").alias("own_len"),
    )
    version = struct("prefix_len", "valid_from", "valid_to", "geoname_id")
    return (
        join_containing_blocks(blocks.distinct(), versions.drop("network"))
        .filter(col("prefix_len") <= col("own_len"))
        .groupBy("network", "block")
        .agg(sort_array(collect_list(version), asc=False).alias("holders"))
    )


def _get_initial_states(networks: DataFrame) -> DataFrame:
    null_columns = {
        "effective_date": lit(None).cast("date"),
        "change_id": lit(None).cast("long"),
    }
    return (
        parse_valid_blocks(networks)
        .withColumns({**null_columns, "is_present": lit(True)})
        .select("network", *_STATE_COLUMNS)
    )


def _get_all_states(networks: DataFrame, changes: DataFrame) -> DataFrame:
    return _get_initial_states(networks).unionByName(validate_changes(changes).accepted)


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return each block's latest state by date, then change ID. Any change supersedes the undated initial state."""
    return (
        states.groupBy("network")
        .agg(F.max(struct(*_STATE_COLUMNS)).alias("state"))
        .select("network", "state.*")
    )


def _filter_active_blocks(states: DataFrame) -> DataFrame:
    return states.filter("is_present").select("network", "geoname_id", "change_id")


def _with_octet(states: DataFrame) -> DataFrame:
    return states.withColumn(
        "octet", substring_index("network", ".", 1).try_cast("int")
    )
