"""Near-duplicate detection using an exact Jaccard self-join on word shingle sets.

The join searches count-vector R-trees; see ``count_tree``. Instead of indexing the whole corpus in
one tree, it uses blocking, with every similar pair guaranteed to share a block:

1. Deduplicate identical shingle sets, so exact duplicates add no further work.
2. Prune sets that share too few shingles with the rest of the corpus to meet the threshold.
3. Apply prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): with shingles sorted by ascending
   frequency, similar sets must share a shingle in their prefixes. A shingle's blocking key is the
   smallest id of any set with that shingle in its prefix, so a cluster of near duplicates shares a few
   blocks and boilerplate creates none.
4. Split large blocks into tiles of bounded size, which run in parallel; see ``tiles``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from footfall.llm.columns import (
    join_by_document_key,
    document_key,
    prepare_lookup,
    document_sort_key,
    exclude_documents,
)
from footfall.llm.shingles import (
    shingle_fingerprint,
    count_shared_shingles,
    shingle_list,
)
from footfall.llm.tiles import SETS_PER_PART, TileSearch
from footfall.operators.components import connected_components
from footfall.operators.joins import broadcast_if_small_in_bytes
from footfall.scratch import ScratchTables, materialize, collect_scalar

SHINGLE_WORDS = 5
MIN_PERCENT = 80

_CLASS_BYTES = 128


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    count_links: bool = False,
    sets_per_part: int = SETS_PER_PART,
) -> DataFrame:
    """Assign each row of ``docs`` to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``is_linked``, ``key`` and ``first_key`` per row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``min_percent``.
    ``component_id`` is the smallest id in the row's component, including its own, and ``first_key`` is
    that document's key. Nulls sort last, so ``component_id`` is null only if all of the component's ids
    are. Text that is null or has no words has no shingles and is never linked. Duplicate rows link to
    each other. Text is never truncated, and empty input gives empty output.

    ``count_links`` adds ``n_links``, the number of other rows each row is linked to. The components are
    unchanged, but the cost becomes quadratic in the number of distinct near duplicates in a cluster.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    doc_sets = materialize(
        docs.select(
            document_key().alias("key"),
            shingle_fingerprint("text", shingle_words).alias("set"),
        )
    )
    with ScratchTables() as scratch:
        sets = scratch.keep(_distinct_sets(docs, doc_sets, shingle_words))
        candidates = sets.filter(100 * col("n_shared") >= min_percent * col("set.size"))
        first_docs = join_by_document_key(
            docs.select("doc_id", "text"),
            candidates.select("first.key", "number", "copies"),
        )
        shingled = first_docs.filter(col("number").isNotNull()).select(
            "number", "copies", shingle_list("text", shingle_words).alias("shingles")
        )
        shingled = scratch.keep(shingled.dropDuplicates(["number"]))
        assignments = _assign_blocks(shingled, min_percent, scratch)
        search = TileSearch(shingled, min_percent, sets_per_part, scratch)
        edges = (
            search.all_links(assignments)
            if count_links
            else search.connections(assignments)
        )
        components = broadcast_if_small_in_bytes(
            materialize(_resolve_components(sets, edges, scratch)), lit(_CLASS_BYTES)
        )
    first_key = coalesce("first_key", "key")
    return doc_sets.join(components, "set", "left").select(
        col("key.id").alias("doc_id"),
        col("set.size").alias("n_shingles"),
        first_key["id"].alias("component_id"),
        col("n_links").isNotNull().alias("is_linked"),
        "key",
        first_key.alias("first_key"),
        *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep only the document with the smallest id in each component from :func:`find_near_duplicates`.

    If that document has duplicate rows, only one is kept. Documents with no words are always kept.
    """
    linked = find_near_duplicates(docs, shingle_words, min_percent).filter("is_linked")
    key_counts = linked.groupBy(
        "key", (col("key") == col("first_key")).alias("stays")
    ).count()
    excluded_keys = materialize(key_counts.filter(~col("stays") | (col("count") > 1)))
    duplicate_first_keys = excluded_keys.filter("stays").select("key")
    if duplicate_first_keys.isEmpty():
        return exclude_documents(docs, excluded_keys)
    duplicates = docs.select(
        document_key().alias("key"), struct("*").alias("row")
    ).join(duplicate_first_keys, "key")
    deduplicated = duplicates.groupBy("key").agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return exclude_documents(docs, excluded_keys).union(deduplicated.select("row.*"))


def _distinct_sets(
    docs: DataFrame, doc_sets: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each distinct non-empty ``set`` with its ``number``, ``first`` document, ``copies`` and ``n_shared``."""
    grouped = doc_sets.filter(col("set.size") > 0).groupBy("set")
    shared_counts = count_shared_shingles(
        docs, shingle_words, collect_scalar(doc_sets, F.sum("set.size")) or 0
    )
    return (
        grouped.agg(
            F.min(document_sort_key("key")).alias("first"), count("*").alias("copies")
        )
        .join(shared_counts, col("set.high") == col("high"), "left")
        .select(
            "set",
            monotonically_increasing_id().alias("number"),
            "first",
            "copies",
            "n_shared",
        )
    )


def _assign_blocks(
    shingled: DataFrame, min_percent: int, scratch: ScratchTables
) -> DataFrame:
    """Assign sets to blocks, returning ``number``, ``size``, ``block`` and ``reach`` (an upper bound on overlap)."""
    size = F.size("shingles").cast("long").alias("size")
    exploded = shingled.select("number", size, explode("shingles").alias("shingle"))
    shingle_counts = scratch.keep(
        exploded.groupBy("shingle").count().filter(col("count") > 1)
    )
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    with_counts = exploded.join(shingle_counts.hint("shuffle_hash"), "shingle")
    shared = with_counts.groupBy("number", "size").agg(
        sorted_shingles.alias("shared"), count("*").alias("n_shared")
    )
    # Shingles unique to one set would sort first and never match, so they only shorten the prefix.
    prefix_length = greatest(
        col("n_shared") - ceil(col("size") * min_percent / 100) + 1, lit(0)
    )
    prefix = posexplode(F.slice("shared", 1, prefix_length.cast("int"))).alias(
        "position", "shingle"
    )
    prefixes = scratch.keep(
        shared.select("number", "size", "n_shared", prefix), replacing=shingle_counts
    )

    blocks = prefixes.groupBy("shingle").agg(
        F.min("number").alias("block"),
        F.min("size").alias("least_size"),
        count("*").alias("sets"),
    )
    # Positional filter: two sets' overlap is bounded by the shingles each has from their first common one onward.
    max_overlap = col("n_shared") - col("position")
    assignments = (
        prefixes.join(
            prepare_lookup(blocks.filter(col("sets") > 1), scratch), "shingle"
        )
        .filter(
            100 * max_overlap
            >= min_percent * (col("size") + col("least_size") - max_overlap)
        )
        .groupBy("number", "size", "block")
        .agg(F.max(max_overlap).alias("reach"))
    )
    return scratch.keep(assignments, replacing=prefixes)


def _resolve_components(
    sets: DataFrame, edges: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return each ``set`` that has duplicates or links, with its component's ``first_key`` and ``n_links`` found."""
    components = connected_components(
        edges.select(col("number").alias("a"), col("root").alias("b"))
    )
    link_counts = edges.groupBy("number").agg(F.sum("n_links").alias("to_other_sets"))
    link_counts = link_counts.join(
        components.withColumnRenamed("node", "number"), "number"
    )
    linked_sets = scratch.keep(
        sets.join(link_counts, "number", "left")
        .withColumn("component", coalesce("component", "number"))
        .withColumn("n_links", coalesce("to_other_sets", lit(0)) + col("copies") - 1)
        .filter(col("n_links") > 0)
    )
    first_keys = linked_sets.groupBy("component").agg(
        F.min("first")["key"].alias("first_key")
    )
    return linked_sets.join(prepare_lookup(first_keys, scratch), "component").select(
        "set", "first_key", "n_links"
    )
