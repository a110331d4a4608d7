"""The best-value list against comparing every offer with every other."""

from __future__ import annotations

import random

import pytest

from vitrina.operators.front import undominated


@pytest.mark.parametrize("block_rows", [7, 50_000])
@pytest.mark.parametrize("spread", [6, 1000])
def test_front_matches_comparing_all(spark, block_rows, spread):
    pick = random.Random(spread)
    rows = [tuple(pick.randrange(spread) for _ in range(3)) for _ in range(700)]
    df = spark.createDataFrame([*rows, *rows[:50], (None, 1, 1), (0, None, 5)], "price int, speed int, frames int").repartition(5)
    got = undominated(df, ["price"], ["speed", "frames"], block_rows)
    want = {r for r in rows if not any(o != r and o[0] <= r[0] and o[1] >= r[1] and o[2] >= r[2] for o in rows)}
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert got.columns == ["price", "speed", "frames"]


def test_no_rows(spark):
    assert undominated(spark.createDataFrame([], "price int, speed int"), ["price"], ["speed"]).collect() == []
