"""The stored history of a master table against a plain version, over made-up deliveries."""

from __future__ import annotations

import random
from collections import Counter

from shoplens.plans.history import apply_delivery, read_history
from shoplens.sources import snapshots

SCHEMA = "user_id long, age string, state_name string"


def plain(deliveries):
    """(row, from, to) of every longest run of deliveries that hold the row."""
    last = len(deliveries)
    for row in {r for d in deliveries for r in d}:
        held = [n for n in range(1, last + 1) if row in deliveries[n - 1]]
        for start in (n for n in held if n - 1 not in held):
            stop = next(n for n in range(start, last + 2) if n not in held) - 1
            yield (*row, start, None if stop == last else stop)


def test_versions(spark):
    draw = random.Random(6)
    deliveries = []
    for _ in range(5):
        # Null ids and values, text that differs in case or padding only, and repeated rows.
        rows = [(i, draw.choice(["30", " 30", None]), draw.choice(["Tokyo", "tokyo"])) for i in [None, *range(25)] if draw.random() < 0.7]
        deliveries.append(rows + rows[:3])
    for number, rows in enumerate(deliveries, start=1):
        found = apply_delivery(spark.createDataFrame(rows, SCHEMA), number, "history_test")
        assert Counter(map(tuple, found.collect())) == Counter(plain(deliveries[:number]))

    path = snapshots.current_path(spark, "history_test")
    for number in (5, 2):  # applied before
        apply_delivery(spark.createDataFrame(deliveries[number - 1], SCHEMA), number, "history_test")
    assert snapshots.current_path(spark, "history_test") == path
    # The same rows as a new delivery leave all versions as they are.
    before = Counter(map(tuple, read_history(spark, "history_test").collect()))
    again = apply_delivery(spark.createDataFrame(deliveries[-1], SCHEMA), 6, "history_test")
    assert Counter(map(tuple, again.collect())) == before
    # Nobody is left after an empty delivery.
    ended = apply_delivery(spark.createDataFrame([], SCHEMA), 8, "history_test")
    assert ended.where("to_delivery IS NULL").count() == 0 and ended.count() == sum(before.values())


def test_closed_versions_are_not_rewritten(spark):
    rows = [(1, "20", "a"), (2, "30", "b")]
    for number, held in enumerate([rows, rows[:1], rows, rows], start=1):
        apply_delivery(spark.createDataFrame(held, SCHEMA), number, "closed_test")
    stored = snapshots.read_published_set(spark, "closed_test", ["closed"])["closed"]
    assert stored.count() == 0 and read_history(spark, "closed_test").where("to_delivery IS NOT NULL").count() == 1
    assert read_history(spark, "never_delivered") is None
