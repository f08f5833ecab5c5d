"""Reference audit of the star schema, run before reports are built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources.tables import Tables

#: (table, referring column, table referred to, its key)
REFERENCES = (
    ("nation", "n_regionkey", "region", "r_regionkey"),
    ("customer", "c_nationkey", "nation", "n_nationkey"),
    ("supplier", "s_nationkey", "nation", "n_nationkey"),
    ("orders", "o_custkey", "customer", "c_custkey"),
    ("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ("lineitem", "l_partkey", "part", "p_partkey"),
    ("lineitem", "l_suppkey", "supplier", "s_suppkey"),
)


def audit_references(tables: Tables, quarantine: str) -> DataFrame:
    """One row per referring column with its rows, nulls and orphans.

    Orphan rows, whose non-null value is no key of the table referred to, are written to
    ``quarantine/column_name=<column>`` with their columns as they are. The counts of orphans come from
    there, so only the few broken rows are counted by value.
    """
    out = None
    for table, column, parent, key in REFERENCES:
        rows = getattr(tables, table)
        keys = getattr(tables, parent).select(F.col(key).alias("known"))
        path = f"{quarantine}/column_name={column}"
        rows.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("known"), "left_anti").write.parquet(path)
        orphans = tables.spark.read.schema(rows.schema).parquet(path).agg(
            F.count(F.lit(1)).alias("n_orphan"), F.count_distinct(column).alias("n_orphan_keys"))
        whole = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(column).isNull()).alias("n_null"))
        line = (whole.withColumn("column_name", F.lit(column)).join(orphans.withColumn("column_name", F.lit(column)), "column_name")
                .select("column_name", "n_rows", "n_null", "n_orphan", "n_orphan_keys"))
        out = line if out is None else out.unionByName(line)
    return out


def star_reference_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_references(Tables(spark, base_dir), scratch_path(spark, "broken_references"))


STAR_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
       count({column}) FILTER ({column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS n_orphan,
       count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS n_orphan_keys
FROM {table}""" for table, column, parent, key in REFERENCES)
