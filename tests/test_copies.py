"""A copy of a table against the table, row by row."""

from __future__ import annotations

from clearbook.operators.copies import copy_differences

SCHEMA = "id long, a string, b int, memo string"


def test_missing_extra_and_changed_rows(spark):
    rows = [(i, f"r{i}" if i % 3 else None, i if i % 4 else None, "m" * (i % 50)) for i in range(-400, 600)]
    other = [r for r in rows if r[0] != 7] + [(1_000, None, None, None)]
    # NULL moved to the other column, a space added, and a value that became NULL.
    changes = {12: (12, None, 0, "m" * 12), 13: (13, "r13 ", 13, "m" * 13), 14: (14, None, None, "m" * 14)}
    other = [changes.get(r[0], r) for r in other]
    original, copy = (spark.createDataFrame(r, SCHEMA).repartition(4) for r in (rows, reversed(other)))
    got = {r.id: (r.difference, r.changed_columns) for r in copy_differences(original, copy, "id", 64).collect()}
    assert got == {7: ("missing", None), 1_000: ("extra", None), 12: ("changed", ["b"]),
                   13: ("changed", ["a"]), 14: ("changed", ["a", "b"])}


def test_equal_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "a", 1, None), (2, None, None, "x")], SCHEMA)
    assert copy_differences(table, table.orderBy("a"), "id").count() == 0
    assert [r.difference for r in copy_differences(table, table.limit(0), "id").collect()] == ["missing"] * 2
    assert copy_differences(table.limit(0), table.limit(0), "id").count() == 0
