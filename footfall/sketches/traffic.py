"""Heavy hitters and response sizes per month."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    percentile_approx,
    pmod,
    trunc,
)

from footfall.operators.filters import drop_nulls

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Each month's addresses are hashed into this many buckets, whose sketches are merged independently.
_MERGE_GROUPS = 8
# A frequent-items sketch tracking n items has an error below _ERROR_FACTOR / n of its input row count.
_ERROR_FACTOR = 3.5


def find_heavy_hitters(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all addresses with at least ``min_share`` of a month's requests, and none below half that share.

    Tasks shuffle frequent-items sketches instead of per-address counts. Regardless of row order,
    the estimation error is below ``min_share / 4`` of the month's requests.
    """
    max_error = min_share / 4
    max_items_tracked = math.ceil(_ERROR_FACTOR / max_error)
    top_addresses = call_function(
        "approx_top_k",
        col("address"),
        lit(math.ceil(2 / min_share)),
        lit(max_items_tracked),
    )
    return (
        drop_nulls(requests, "date", "address")
        .groupBy(
            trunc("date", "month").alias("month"),
            pmod(F.hash("address"), lit(_MERGE_GROUPS)),
        )
        .agg(count("*").alias("rows"), top_addresses.alias("items"))
        .groupBy("month")
        .agg(
            F.sum("rows").alias("month_rows"),
            flatten(collect_list("items")).alias("items"),
        )
        .select("month", "month_rows", inline("items").alias("address", "requests"))
        .filter(col("requests") >= col("month_rows") * (min_share - max_error))
        .select("month", "address", "month_rows", "requests")
    )


def estimate_size_quantiles(
    requests: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Return the response count, maximum size and approximate size quantiles per month and HTTP status.

    Each quantile is an observed size with a relative rank error of at most ``rank_error``.
    """
    quantiles = percentile_approx(
        "bytes", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        drop_nulls(requests, "date", "bytes")
        .groupBy(trunc("date", "month").alias("month"), "status")
        .agg(
            count("*").alias("responses"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
            F.max("bytes").alias("max_bytes"),
        )
    )
