"""Declared schemas of every input table and a reader that applies them.

Reading with a declared schema (never an inferred one) keeps types stable
across files and lets the Parquet scan prune columns: ``read_table`` with
``columns`` selects right after the scan so only those columns are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_NTZ, _TS, _B = T.TimestampNTZType(), T.TimestampType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # star schema (timestamps carry no zone)
    "region": _schema(("r_regionkey", _I), ("r_name", _S)),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "customer": _schema(("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I),
                        ("c_acctbal", _D), ("c_mktsegment", _S)),
    "supplier": _schema(("s_suppkey", _L), ("s_name", _S), ("s_nationkey", _I), ("s_acctbal", _D)),
    "part": _schema(("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S),
                    ("p_size", _I), ("p_retailprice", _D)),
    "orders": _schema(("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S),
                      ("o_totalprice", _D), ("o_orderdate", _NTZ), ("o_orderpriority", _S)),
    "lineitem": _schema(("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L),
                        ("l_linenumber", _I), ("l_quantity", _D), ("l_extendedprice", _D),
                        ("l_discount", _D), ("l_tax", _D), ("l_returnflag", _S),
                        ("l_linestatus", _S), ("l_shipdate", _NTZ)),
    "events": _schema(("event_id", _L), ("ts", _NTZ), ("user_id", _L), ("event_type", _S),
                      ("value", _D), ("props", _S)),
    # text and vector tables
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I)),
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
    "benchmark": _schema(("item_id", _L), ("text", _S)),
    "labels": _schema(("doc_id", _L), ("quality", _I), ("toxic", _I)),
    "conversations": _schema(("conv_id", _L), ("turn", _L), ("role", _S), ("text", _S)),
    # event bus, account feed, crawl and their side tables (UTC instants)
    "event_log": _schema(("event_id", _L), ("source_partition", _I), ("source_offset", _L),
                         ("ingest_time", _TS), ("event_time", _TS), ("user_id", _L),
                         ("device", _S), ("event_type", _S), ("page_url", _S), ("value", _D),
                         ("currency", _S), ("props", _S)),
    "account_changes": _schema(("change_seq", _L), ("user_id", _L), ("op", _S), ("changed_at", _TS),
                               ("email", _S), ("display_name", _S), ("country", _S), ("plan", _S),
                               ("marketing_opt_in", _B)),
    "web_fetches": _schema(("fetch_id", _L), ("url", _S), ("fetched_at", _TS), ("http_status", _I),
                           ("content_type", _S), ("redirect_to", _S), ("html", _S)),
    "text_labels": _schema(("judgment_id", _L), ("fetch_id", _L), ("annotator_id", _I),
                           ("quality", _I), ("toxic", _I), ("judged_at", _TS)),
    "vector_items": _schema(("vec_id", _L), ("source_id", _L), ("model", _S),
                            ("embedding", T.ArrayType(T.FloatType())), ("category", _I),
                            ("created_at", _TS)),
    "chat_turns": _schema(("conv_id", _L), ("turn_index", _I), ("role", _S), ("text", _S),
                          ("sent_at", _TS), ("channel", _S)),
    "eval_items": _schema(("item_id", _L), ("suite", _S), ("passage", _S)),
    "fx_rates": _schema(("currency", _S), ("valid_from", _TS), ("units_per_eur", _D)),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``name`` from ``base_dir`` with its declared schema, optionally pruned to ``columns``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy accessor: ``Tables(spark, dir).orders`` reads orders with its declared schema."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.base_dir = spark, base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, columns)
