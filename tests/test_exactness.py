"""Small made-up inputs on which rounding, white space, broken JSON or missing labels used to change a result."""

from __future__ import annotations
from quarry.plans.events import typed_props
from quarry.plans.star import above_customer_average
from quarry.plans.vectors import category_classifier
from quarry.sources.formats import assert_same_rows, read_format, write_format


def test_equal_prices_are_not_above_their_mean(spark):
    orders = spark.createDataFrame([(1, 1, 1000.01), (2, 1, 1000.01), (3, 1, 1000.01), (4, 2, 1.0), (5, 2, 2.0)],
                                   "o_orderkey int, o_custkey int, o_totalprice double")
    assert [r.o_orderkey for r in above_customer_average(orders).collect()] == [5]


def test_csv_keeps_odd_texts(spark, tmp_path):
    texts = [" a ", "b\r", "\\N", "\\\\N", "", None, 'q"uote', "two\nlines", "\\"]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    write_format(table, "csv", str(tmp_path / "t"))
    assert_same_rows(table, read_format(spark, "csv", str(tmp_path / "t"), table.schema), "csv")


def test_only_json_objects_are_valid_props(spark):
    props = ["{'product_id': 5}", '{"product_id": 5} junk', '\n {"product_id": 5}', '{"price": "12.5d"}', '{"price": "NaN"}',
             '{"price": " 12.5"}', '{"price": 3}', "[1]", None]
    raw = spark.createDataFrame([(i, 0, i, p) for i, p in enumerate(props)],
                                "event_id long, source_partition int, source_offset long, props string")
    got = {r.event_id: (r.props_valid, r.product_id, r.price) for r in typed_props(raw).collect()}
    assert got == {0: (False, None, None), 1: (False, None, None), 2: (True, 5, None), 3: (True, None, None),
                   4: (True, None, None), 5: (True, None, 12.5), 6: (True, None, 3.0), 7: (False, None, None), 8: (False, None, None)}


def test_vectors_of_unlabelled_models_keep_their_rows(spark, tmp_path):
    rows = [(i, m, (i % 2 if m == "a" else None), [float(i % 2), 1.0]) for m, s in (("a", 0), ("b", 100)) for i in range(s, s + 40)]
    v = spark.createDataFrame(rows, "vec_id long, model string, category int, u array<double>")
    got = category_classifier(spark, v, str(tmp_path / "m"))
    assert got.count() == 80 and got.where("model = 'b' and pred is null").count() == 40
    assert category_classifier(spark, v.where("false"), str(tmp_path / "n")).count() == 0
