"""Write a table as CSV, JSON lines and ORC and read it back with its declared schema.

Options that make the text formats lossless:
* CSV: a header, every field quoted, a null marker distinct from the empty
  string, multi-line records on read (text may hold newlines), UTF-8;
* white space around a text is kept, and a text that begins with a backslash gets
  one more, so that it can't be taken for the null marker;
* timestamps without zone written with all six fractional digits;
* doubles are written by the JVM's shortest round-trip representation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_NULL = "\\N"

CSV_OPTIONS = {"header": "true", "quoteAll": "true", "escape": '"', "nullValue": CSV_NULL,
               "timestampNTZFormat": TS_NTZ_FORMAT, "timestampFormat": TS_FORMAT, "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}
JSON_OPTIONS = {"timestampNTZFormat": TS_NTZ_FORMAT, "timestampFormat": TS_FORMAT, "encoding": "UTF-8"}
JSON_READ_OPTIONS = {**JSON_OPTIONS, "mode": "FAILFAST"}


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with the text columns that begin with a backslash changed."""
    return df.select(*[F.when(F.col(f.name).startswith("\\"), change(F.col(f.name))).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema])


def write_format(df: DataFrame, fmt: str, path: str) -> None:
    w = df.write.mode("overwrite")
    if fmt == "csv":
        escaped = _texts(df, lambda c: F.concat(F.lit("\\"), c))
        escaped.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        w.options(**JSON_OPTIONS).json(path)
    elif fmt == "orc":
        w.orc(path)
    else:
        raise ValueError(fmt)


def read_format(spark: SparkSession, fmt: str, path: str, schema: T.StructType) -> DataFrame:
    r = spark.read.schema(schema)
    if fmt == "csv":
        return _texts(r.options(**CSV_READ_OPTIONS).csv(path), lambda c: F.substring(c, 2, 1 << 30))
    if fmt == "json":
        return r.options(**JSON_READ_OPTIONS).json(path)
    if fmt == "orc":
        return r.orc(path)
    raise ValueError(fmt)


class RoundTripMismatch(AssertionError):
    pass


def assert_same_rows(original: DataFrame, copy: DataFrame, fmt: str) -> None:
    """Fail unless both hold the same multiset of rows (null-safe, exact values)."""
    extra, missing = copy.exceptAll(original).limit(5).collect(), original.exceptAll(copy).limit(5).collect()
    if extra or missing:
        raise RoundTripMismatch(f"{fmt}: rows changed; read back {extra}, source {missing}")
