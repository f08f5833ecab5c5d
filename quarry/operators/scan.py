"""Running aggregates along each key's timeline without one task per key.

``Window.partitionBy(key).orderBy(time)`` puts every row of a key in a single
task. When one key (a bot account, a hot currency) holds a large share of all
rows, that task holds the same share of the data. ``running_scan`` computes the
same running aggregates in two levels instead:

1. rows are cut into (key, time bucket) partitions and scanned locally with an
   ordinary window;
2. each (key, bucket) is reduced to one summary row; a window over those
   summaries (at most one row per bucket per key, so small even for the
   hottest key) gives the prefix of all earlier buckets;
3. the prefix is joined back on (key, bucket) and combined with the local scan.

Supported aggregates are the associative ones: ``sum`` and ``max`` (``max``
over a struct whose first field is monotone in the order gives "last value").

The result equals the single-partition window over the full order
``order_cols`` (which must be a total order within the key for ``rows``
frames to be deterministic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def running_scan(df: DataFrame, by: list[str], time_us: Column, order_cols: list[Column],
                 aggs: dict[str, tuple[Column, str]], inclusive: bool = True,
                 bucket_us: int = HOUR_US) -> DataFrame:
    """Add one column per ``aggs`` entry: the running ``sum``/``max`` of the expression over
    all rows of the same ``by`` key that come before the row (and the row itself when
    ``inclusive``) in the order ``order_cols``.

    ``time_us`` is a LONG column that the order starts with; it defines buckets.
    """
    tmp = {name: f"_scan_v_{name}" for name in aggs}
    df = df.withColumn("_scan_b", F.floor(time_us / F.lit(bucket_us)))
    for name, (expr, _) in aggs.items():
        df = df.withColumn(tmp[name], expr)

    local_frame = (Window.partitionBy(*by, "_scan_b").orderBy(*order_cols)
                   .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))

    def agg_fn(kind: str):
        return {"sum": F.sum, "max": F.max}[kind]

    # bucket summaries -> exclusive prefix over earlier buckets of the same key
    summary = df.groupBy(*by, "_scan_b").agg(
        *[agg_fn(kind)(F.col(tmp[name])).alias(tmp[name]) for name, (_, kind) in aggs.items()])
    prefix_frame = Window.partitionBy(*by).orderBy("_scan_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(
        *by, "_scan_b",
        *[agg_fn(kind)(F.col(tmp[name])).over(prefix_frame).alias(f"_scan_p_{name}")
          for name, (_, kind) in aggs.items()])

    joined = df.join(prefix, on=[*by, "_scan_b"], how="left")
    out_cols = []
    for name, (_, kind) in aggs.items():
        local = agg_fn(kind)(F.col(tmp[name])).over(local_frame)
        pre = F.col(f"_scan_p_{name}")
        if kind == "sum":
            out = F.coalesce(pre, F.lit(0)) + F.coalesce(local, F.lit(0))
        else:
            out = F.when(pre.isNull(), local).when(local.isNull(), pre).otherwise(F.greatest(pre, local))
        out_cols.append(out.alias(name))
    keep = [c for c in df.columns if not c.startswith("_scan_")]
    return joined.select(*keep, *out_cols)


def micros(col: str | Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)
