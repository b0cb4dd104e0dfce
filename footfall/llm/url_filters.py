"""Point-in-time URL blocklists and allowlists, using only built-in Spark functions.

A list is stored as a change log. Each row sets the ``action`` of a ``pattern`` to "block" or "allow",
or clears it with "remove", effective from ``listed_at``. A pattern is a domain with an optional path,
and also matches subdomains and subpaths: ``example.org`` or ``example.org/forum``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    lead,
    lit,
    lower,
    max_by,
    octet_length,
    regexp_extract,
    rtrim,
    size,
    split,
    struct,
    to_date,
    trim,
)

from footfall.llm.columns import indices, unpack_struct, unique_column_name
from footfall.operators.joins import broadcast_if_small_in_bytes
from footfall.scratch import materialize

# In ascending precedence, used to break ties between changes with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_SCHEME = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?"
_ENTRY_BYTES = 96


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Return each normalised ``pattern`` and its ``action`` over ``[valid_from, valid_to)``; a null end is unbounded.

    Changes without a domain, a timestamp or a known action are ignored, and duplicates count once.
    """
    precedence = array_position(lit(list(ACTIONS)), lower(trim("action")))
    valid_changes = changes.filter(
        (precedence > 0)
        & col("listed_at").isNotNull()
        & (size(_host_labels("pattern")) > 0)
    )
    pattern = _build_pattern(_host_labels("pattern"), _path_segments("pattern"))
    versions = valid_changes.groupBy(
        pattern.alias("pattern"), col("listed_at").alias("valid_from")
    )
    action = element_at(lit(list(ACTIONS)), F.max(precedence).cast("int"))
    versions = versions.agg(action.alias("action")).withColumn(
        "day", to_date("valid_from")
    )

    # Partition by day to limit skew from hot patterns; the cross-day window sees only each day's first change.
    next_day_change = lead(F.min("valid_from")).over(
        Window.partitionBy("pattern").orderBy("day")
    )
    day_boundaries = versions.groupBy("pattern", "day").agg(
        next_day_change.alias("bridge")
    )
    same_day_change = lead("valid_from").over(
        Window.partitionBy("pattern", "day").orderBy("valid_from")
    )
    return (
        versions.join(day_boundaries, ["pattern", "day"])
        .select(
            "pattern",
            "valid_from",
            "action",
            coalesce(same_day_change, "bridge").alias("valid_to"),
        )
        .filter(col("action") != "remove")
    )


def apply_blocklist(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Match each capture's ``url`` against the list as of its ``fetched_at``.

    Adds ``blocked`` and the matched entry: ``pattern``, ``action``, ``valid_from`` and ``valid_to``.
    The longest active domain takes precedence, then the longest path. Captures with no match, host or
    timestamp are not blocked and have a null entry. Each input row yields one output row, regardless of
    duplicates or URL length. Existing columns are preserved unless they share a name with an added one.
    """
    intervals = materialize(validity_intervals(changes))
    max_depths = intervals.agg(
        F.max(size(_host_labels("pattern"))), F.max(size(_path_segments("pattern")))
    ).first()
    capture_key = struct("url", "fetched_at")
    candidates = _candidate_patterns(
        captures.select(capture_key.alias("capture")),
        *(depth or 0 for depth in max_depths)
    )
    fetched_at = col("capture.fetched_at")
    matches = candidates.join(
        _entries_by_day(candidates, intervals), ["pattern", "day"]
    ).filter(
        (fetched_at >= col("valid_from"))
        & (col("valid_to").isNull() | (fetched_at < col("valid_to")))
    )
    fields = ["pattern", "action", "valid_from", "valid_to"]
    key_col = unique_column_name(captures, "capture")
    entry_col = unique_column_name(captures, "entry")
    best_matches = matches.groupBy(col("capture").alias(key_col)).agg(
        max_by(struct(*fields), "depth").alias(entry_col)
    )
    joined = unpack_struct(
        captures.join(
            materialize(best_matches), capture_key == col(key_col), "left"
        ).drop(key_col),
        entry_col,
        fields,
    )
    return joined.withColumn("blocked", col("action").eqNullSafe("block"))


def _host_labels(url_col: str) -> Column:
    host = regexp_extract(
        url_col, _SCHEME + r"(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)", 1
    )
    return array_remove(split(lower(host), r"\."), "")


def _path_segments(url_col: str) -> Column:
    return array_remove(
        split(rtrim(regexp_extract(url_col, _SCHEME + "[^/?#]*([^?#]*)", 1)), "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _candidate_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each capture into every ``pattern`` that could match it, up to the list's maximum depths."""
    n_labels = col("fewer_labels") + 1
    n_segments = col("n_segments")
    return (
        captures.select(
            "capture",
            _host_labels("capture.url").alias("labels"),
            _path_segments("capture.url").alias("segments"),
        )
        .withColumn(
            "fewer_labels", explode(indices(size(F.slice("labels", 1, max_labels))))
        )
        .withColumn(
            "n_segments",
            explode(indices(size(F.slice("segments", 1, max_segments)) + 1)),
        )
        .select(
            "capture",
            to_date("capture.fetched_at").alias("day"),
            _build_pattern(
                F.slice("labels", -n_labels, n_labels),
                F.slice("segments", 1, n_segments),
            ).alias("pattern"),
            struct(n_labels, n_segments).alias("depth"),
        )
    )


def _entries_by_day(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the intervals overlapping each ``day`` on which their pattern is a candidate.

    Adding the day to the join key spreads a hot site across tasks and avoids joining each capture to
    the pattern's full history. At most one interval per pattern extends past the end of any given day.
    """
    first_day = to_date("valid_from")
    last_day = to_date("valid_to")
    is_intraday = last_day.eqNullSafe(first_day)
    candidate_intervals = (
        candidates.select("pattern", "day")
        .distinct()
        .join(intervals.filter(~is_intraday), "pattern")
    )
    multi_day = candidate_intervals.filter(
        col("day").between(first_day, coalesce(last_day, "day"))
    )
    entries = materialize(
        multi_day.unionByName(
            intervals.filter(is_intraday).withColumn("day", first_day)
        )
    )
    return broadcast_if_small_in_bytes(entries, octet_length("pattern") + _ENTRY_BYTES)
