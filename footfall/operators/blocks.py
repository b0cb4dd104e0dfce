"""CIDR block validation, flattening of nested blocks, and IP address lookup."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    floor,
    greatest,
    inline,
    last,
    lead,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring_index,
    when,
)

from footfall.functions.addresses import address_number, block_size, prefix_length
from footfall.operators.filters import with_pushdown_barrier
from footfall.operators.joins import broadcast_if_few_rows
from footfall.scratch import materialize
from footfall.sources.files import write_table

# Nesting is resolved within shards of 2**16 addresses, each containing at most 2**17 blocks.
SHARD_BITS = 16
# Lookups join on cells (range join bins) of 2**12 addresses: sixteen /24 networks each, 2**20 cells in total.
CELL_BITS = 12
# An index has at most two rows per block plus one per cell, which is under 500 MB at this limit.
MAX_BROADCAST_BLOCKS = 4_000_000


def parse_blocks(networks: DataFrame) -> DataFrame:
    """Parse the ``network`` column, adding ``prefix_len``, ``first_address``, ``last_address`` and ``reason``.

    ``reason`` holds the validation error, and is null for a valid block.
    """
    network = col("network")
    first_address = col("first_address")
    size = block_size(col("prefix_len"))
    reason = when(col("prefix_len").isNull(), "not_ipv4_block").when(
        first_address % size != 0, "host_bits_set"
    )
    start = address_number(
        substring_index(network, "/", 1), is_valid=col("prefix_len").isNotNull()
    )
    parsed = networks.withColumn("prefix_len", prefix_length(network)).withColumn(
        "first_address", start
    )
    parsed = with_pushdown_barrier(parsed, "prefix_len", "first_address")
    return parsed.withColumns(
        {"last_address": first_address + size - 1, "reason": reason}
    )


def parse_valid_blocks(networks: DataFrame) -> DataFrame:
    """Parse blocks with :func:`parse_blocks` and drop the invalid ones."""
    return parse_blocks(networks).filter(col("reason").isNull()).drop("reason")


def to_disjoint_ranges(blocks: DataFrame) -> DataFrame:
    """Flatten nested blocks into disjoint ranges, each assigned to its most specific block.

    A sweep line over the block boundaries tracks the nesting depth. The range between two
    consecutive boundaries belongs to the block most recently opened at the current depth.

    Columns: ``shard``, ``first_address``, ``last_address``, ``network``, ``geoname_id``.
    """
    start_event = struct(col("first_address").alias("position"), lit(1).alias("step"))
    end_event = struct(
        (col("last_address") + 1).alias("position"), lit(-1).alias("step")
    )
    events = _split_ranges(blocks, SHARD_BITS, "shard").select(
        "shard",
        "prefix_len",
        "network",
        "geoname_id",
        inline(array(start_event, end_event)),
    )
    order_cols = ["position", "step", "prefix_len", "geoname_id"]
    sweep_window = Window.partitionBy("shard").orderBy(*order_cols)
    depth_window = Window.partitionBy("shard", "depth").orderBy(*order_cols)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    opened_block = when(col("step") == 1, struct("network", "geoname_id"))
    return (
        events.withColumns(
            {
                "depth": F.sum("step").over(sweep_window.rowsBetween(*running_frame)),
                "next": lead("position").over(sweep_window),
            }
        )
        .withColumn(
            "owner",
            last(opened_block, ignorenulls=True).over(
                depth_window.rowsBetween(*running_frame)
            ),
        )
        .filter((col("depth") > 0) & (col("next") > col("position")))
        .select(
            "shard",
            col("position").alias("first_address"),
            (col("next") - 1).alias("last_address"),
            "owner.network",
            "owner.geoname_id",
        )
    )


def join_containing_blocks(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each row to all blocks that contain its ``address``. ``blocks`` may be nested or duplicated.

    Each block is binned into at most sixteen cells, with the cell size chosen by prefix length.
    Each address is looked up once per cell size.
    """
    # Cell sizes in bits for prefixes of /16 and longer, /8 to /15, and /0 to /7.
    cell_sizes = [CELL_BITS, CELL_BITS + 8, CELL_BITS + 16]
    block_cell_size = lit(cell_sizes)[
        greatest(2 - floor(col("prefix_len") / 8), lit(0))
    ]

    def to_cell_id(address_col: str) -> Column:
        return call_function("shiftright", col(address_col), col("cell_bits"))

    binned_blocks = materialize(
        blocks.withColumn("cell_bits", block_cell_size).withColumn(
            "cell",
            explode(sequence(to_cell_id("first_address"), to_cell_id("last_address"))),
        )
    )
    return (
        _with_address_number(df)
        .withColumn("cell_bits", explode(lit(cell_sizes)))
        .withColumn("cell", to_cell_id("address_number"))
        .join(broadcast_if_few_rows(binned_blocks), ["cell_bits", "cell"])
        .filter(_is_in_range())
        .drop("address_number", "cell_bits", "cell")
    )


class AddressIndex:
    """Longest-prefix match index, implemented as a single join that matches each row at most once.

    ``networks`` has the columns ``network`` and ``geoname_id``; invalid blocks are ignored. Its
    rows are counted eagerly to choose the join strategy. Up to ``max_broadcast_blocks``, the index
    is broadcast and lookups need no shuffle. Above that, a sort-merge join is used and adaptive
    query execution splits partitions skewed by high-traffic clients. Set ``reused`` to materialize
    the index once for multiple jobs or micro-batches, or :meth:`save` it for other applications.
    """

    def __init__(
        self,
        networks: DataFrame,
        reused: bool = False,
        max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
    ):
        cells = _split_ranges(
            to_disjoint_ranges(parse_valid_blocks(networks)).drop("shard"),
            CELL_BITS,
            "cell",
        )
        self._use(
            materialize(cells) if reused else cells,
            networks.count() <= max_broadcast_blocks,
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
    ) -> Self:
        """Load an index written by :meth:`save`, without validating or flattening the blocks again."""
        index = cls.__new__(cls)
        cells = spark.read.parquet(f"{folder}/cells")
        index._use(cells, cells.count() <= 2 * max_broadcast_blocks)
        return index

    def save(self, folder: str) -> None:
        """Write the index as the Parquet table ``folder/cells``, overwriting any existing one."""
        write_table(self._cells, f"{folder}/cells")

    def _use(self, cells: DataFrame, is_broadcast: bool) -> None:
        self.is_broadcast = is_broadcast
        self._cells = cells.hint("broadcast" if is_broadcast else "merge")

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add the ``network`` and ``geoname_id`` of the longest-prefix match for ``address``, or nulls if unmatched."""
        return _join_cells(df, self._cells, "left")

    def keep_located(self, df: DataFrame) -> DataFrame:
        """Add ``geoname_id``, and drop the rows whose ``address`` has no city."""
        return _join_cells(
            df,
            self._cells.filter(col("geoname_id").isNotNull()).drop("network"),
            "inner",
        )


def _split_ranges(ranges: DataFrame, bits: int, bin_col: str) -> DataFrame:
    """Split address ranges at every multiple of ``2**bits``, storing the bin ID in ``bin_col``."""
    bin_ids = sequence(
        shiftright("first_address", bits), shiftright("last_address", bits)
    )
    bin_start = shiftleft(bin_col, bits)
    return ranges.withColumn(bin_col, explode(bin_ids)).withColumns(
        {
            "first_address": greatest("first_address", bin_start),
            "last_address": least("last_address", bin_start + (2**bits - 1)),
        }
    )


def _join_cells(df: DataFrame, cells: DataFrame, how: str) -> DataFrame:
    """Equi-join on the address's cell, with a range predicate to select among the few ranges in that cell."""
    join_condition = (
        shiftright("address_number", CELL_BITS) == col("cell")
    ) & _is_in_range()
    return (
        _with_address_number(df)
        .join(cells, join_condition, how)
        .drop("address_number", "cell", "first_address", "last_address")
    )


def _with_address_number(df: DataFrame) -> DataFrame:
    return with_pushdown_barrier(
        df.withColumn("address_number", address_number(col("address"))),
        "address_number",
    )


def _is_in_range() -> Column:
    return col("address_number").between(col("first_address"), col("last_address"))
