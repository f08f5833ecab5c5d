"""Top-k rows per group without funnelling a whole group into one task.

A plain ``row_number() OVER (PARTITION BY g ORDER BY ...)`` sends every row of
a group to one task, which fails when a group holds a large share of the data
(few groups, or one hot group). Here each group is first split into
``n_salts`` sub-groups by a hash of ``salt_col``; each sub-group keeps only its
own top k, and the final ranking runs over at most ``k * n_salts`` candidates
per group. The result is exact: every global top-k row is in the top k of its
own sub-group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_col: str | None = None, n_salts: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` (a total order), numbered 1..k."""
    if salt_col is not None and n_salts > 1:
        salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(n_salts))
        w_local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
        df = (df.withColumn("_salt", salt)
              .withColumn("_local_rn", F.row_number().over(w_local))
              .where(F.col("_local_rn") <= k)
              .drop("_salt", "_local_rn"))
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
