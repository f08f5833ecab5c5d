"""CSV, JSON lines and ORC round trips keep every value."""

from __future__ import annotations

import datetime
import tempfile

import pytest

from quarry.plans import star
from quarry.sources.formats import RoundTripMismatch, assert_same_rows

SCHEMA = ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
          "o_orderdate timestamp_ntz, o_orderpriority string")


def test_awkward_values_survive(spark):
    # made-up rows: empty vs null text, quotes, commas, newlines, non-ASCII, microseconds, exact doubles
    rows = [(1, None, "", 1.0000000000000002, datetime.datetime(2026, 3, 1, 1, 2, 3, 4), 'a,"b"\nc é'),
            (2, 5, None, None, None, ""), (3, 7, "\\", -0.1, datetime.datetime(1970, 1, 1), "日本\r\nx")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = star.format_roundtrip(spark, df, df.schema, tempfile.mkdtemp(prefix="rt-"))
    got = sorted((r.fmt, *r[1:]) for r in out.collect())
    exp = sorted((f, *r) for f in star.ROUNDTRIP_FORMATS for r in rows)
    assert got == exp


def test_difference_fails(spark):
    a = spark.createDataFrame([(1, "x")], "k long, v string")
    b = spark.createDataFrame([(1, "y")], "k long, v string")
    with pytest.raises(RoundTripMismatch):
        assert_same_rows(a, b, "csv")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_orders_roundtrip(spark, request, folder):
    out = star.orders_format_roundtrip(spark, request.getfixturevalue(folder))
    counts = {r.fmt: r["count"] for r in out.groupBy("fmt").count().collect()}
    n = spark.read.parquet(request.getfixturevalue(folder) + "/orders.parquet").count()
    assert counts == {"csv": n, "json": n, "orc": n}
