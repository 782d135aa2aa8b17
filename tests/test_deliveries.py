"""Comparison of two deliveries on hand-written rows."""

from strata.plans import deliveries
from strata.plans.deliveries import compare_deliveries

LAYOUT = "k string, a int, b string"


def test_records_compare_as_sets_of_rows(spark):
    same = [("same", 1, "x"), ("same", 2, None), ("same", 2, None)]
    older = [*same, ("gone", 1, "x"), ("repeat", 1, "x"), ("value", 1, "x"), ("moved", 1, "x"), ("moved", 2, "y"), (None, 1, "x")]
    newer = [*same[::-1], ("new", 1, None), ("repeat", 1, "x"), ("repeat", 1, "x"), ("value", 1, None), ("moved", 1, "y"),
             ("moved", 2, "x"), (None, 3, "x"), (None, 1, "x"), ("", 1, "x")]
    table = lambda rows: spark.createDataFrame(rows, LAYOUT)
    found = compare_deliveries({"t": table(older), "u": table(older)}, {"t": table(newer), "u": table(older)}).collect()
    assert {r.record_key: tuple(r)[2:] for r in found} == {
        "gone": ("removed", 1, 0, []), "new": ("added", 0, 1, []), "": ("added", 0, 1, []),
        "repeat": ("changed", 1, 2, ["k", "a", "b"]), "value": ("changed", 1, 1, ["b"]),
        "moved": ("changed", 2, 2, []), None: ("changed", 1, 2, ["k", "a", "b"])}
    assert {r.table_name for r in found} == {"t"} and len(found) == 7
    none = table([])
    assert compare_deliveries({"t": none}, {"t": none}).count() == 0


def test_rows_are_shuffled_once_and_large_records_spread(spark, monkeypatch):
    older = spark.range(300).selectExpr("if(id < 200, null, cast(id as string)) as k", "cast(id as int) as a", "'x' as b")
    newer = older.selectExpr("k", "a", "if(a % 10 = 0, 'y', b) as b")
    compared = compare_deliveries({"t": older}, {"t": newer})
    assert compared._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    expected = {(None, 200, ("b",))} | {(str(k), 1, ("b",)) for k in range(200, 300, 10)}
    seen = lambda df: {(r.record_key, r.rows_after, tuple(r.changed_columns)) for r in df.collect()}
    assert seen(compared) == expected
    monkeypatch.setattr(deliveries, "RECORD_ROWS", 50)
    assert seen(compare_deliveries({"t": older}, {"t": newer})) == expected
