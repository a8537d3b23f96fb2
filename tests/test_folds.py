"""The order-dependent operators against a plain sequential model."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kirana.operators.allocation import allocate_first_expiry
from kirana.operators.folds import floored_level

moves = st.lists(st.integers(min_value=-20, max_value=20), min_size=1, max_size=12)


def _sequential_floor(opening, steps):
    level = opening
    for m in steps:
        level = max(0, level + m)
    return level


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=10), moves), min_size=1, max_size=4))
def test_floored_level_matches_stepwise_floor(spark, batches):
    data = [(k, opening, i, m) for k, (opening, steps) in enumerate(batches) for i, m in enumerate(steps)]
    df = spark.createDataFrame(data, "k int, opening int, i int, m int")
    level, _ = floored_level(F.col("opening"), F.col("m"), ["k"], ["i"])
    got = {r["k"]: r["level"] for r in df.withColumn("level", level).groupBy("k")
           .agg(F.max_by("level", "i").alias("level")).collect()}
    assert got == {k: _sequential_floor(o, s) for k, (o, s) in enumerate(batches)}


def test_worked_floor_case(spark):
    df = spark.createDataFrame([(1, 5, 0, -8), (1, 5, 1, 4)], "k int, opening int, i int, m int")
    level, _ = floored_level(F.col("opening"), F.col("m"), ["k"], ["i"])
    assert [r[0] for r in df.select(level).orderBy("i").collect()] == [0, 4]


def _sequential_allocation(batches, lines):
    remaining = {b: q for b, _, q in batches}
    order = [b for b, _, _ in sorted(batches, key=lambda x: (x[1] or dt.date.max, x[0]))]
    out = {}
    for lid, q in lines:
        out[lid] = None
        for b in order:
            if remaining[b] >= q:
                remaining[b] -= q
                out[lid] = b
                break
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(min_value=0, max_value=30)),
                          st.integers(min_value=0, max_value=12)), min_size=1, max_size=4),
       st.lists(st.integers(min_value=1, max_value=9), min_size=1, max_size=10))
def test_allocation_matches_sequential_greedy(spark, batch_specs, qtys):
    base = dt.date(2027, 1, 1)
    batches = [(i + 1, None if e is None else base + dt.timedelta(days=e), q) for i, (e, q) in enumerate(batch_specs)]
    lines = [(100 + i, q) for i, q in enumerate(qtys)]
    bdf = spark.createDataFrame([(b, 7, e, D(q)) for b, e, q in batches],
                                "batch_id long, item_id long, exp_date date, qty decimal(12,3)")
    ldf = spark.createDataFrame([(lid, 7, D(q), dt.datetime(2027, 1, 2) + dt.timedelta(minutes=lid))
                                 for lid, q in lines],
                                "line_id long, item_id long, qty decimal(12,3), entered_at timestamp_ntz")
    got = {r["line_id"]: r["batch_id"] for r in allocate_first_expiry(bdf, ldf).collect()}
    assert got == _sequential_allocation(batches, lines)


def test_allocation_worked_case(spark):
    bdf = spark.createDataFrame([(1, 7, dt.date(2027, 2, 1), D(2)), (2, 7, dt.date(2027, 3, 1), D(10))],
                                "batch_id long, item_id long, exp_date date, qty decimal(12,3)")
    ldf = spark.createDataFrame([(10, 7, D(3), dt.datetime(2027, 1, 1, 9)), (11, 7, D(2), dt.datetime(2027, 1, 1, 10)),
                                 (12, 7, D(8), dt.datetime(2027, 1, 1, 11))],
                                "line_id long, item_id long, qty decimal(12,3), entered_at timestamp_ntz")
    got = {r["line_id"]: r["batch_id"] for r in allocate_first_expiry(bdf, ldf).collect()}
    assert got == {10: 2, 11: 1, 12: None}


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=10), moves, st.integers(min_value=1, max_value=4)),
                min_size=1, max_size=4))
def test_chunked_floor_matches_stepwise_floor(spark, batches):
    from kirana.operators.folds import floored_final_level

    data = [(k, opening, i, i // width, m) for k, (opening, steps, width) in enumerate(batches)
            for i, m in enumerate(steps)]
    df = spark.createDataFrame(data, "k int, opening int, i int, c int, m int")
    out = floored_final_level(df, ["k"], ["i"], F.col("c"), "m", F.col("opening"), "decimal(18,3)")
    got = {r["k"]: int(r["level"]) for r in out.collect()}
    assert got == {k: _sequential_floor(o, s) for k, (o, s, _) in enumerate(batches)}
