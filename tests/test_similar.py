"""The search for close pairs against comparing every record with every other."""

from __future__ import annotations

import random

import pytest

from vitrina.operators.similar import close_pairs, offered_parts, sought_parts


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, above = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(above[j] + (x != y), above[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("percent,crowded", [(30, 1000), (30, 3), (0, 0), (45, 0), (20, 10)])
def test_every_close_pair_is_found(spark, percent, crowded):
    pick = random.Random(percent + crowded)
    seeds = ["".join(pick.choices("abcж😀", k=n)) for n in range(1, 16)]

    def edited() -> str:
        text = list(pick.choice(seeds))
        for _ in range(pick.randint(0, 4)):
            at = pick.randint(0, len(text))
            text[at:at + pick.randint(0, 1)] = pick.choices("abж", k=pick.randint(0, 1))
        return "".join(text)

    rows = [(k, edited(), edited()) for k in range(130)]
    df = spark.createDataFrame([*rows, (900, None, "a"), (901, "a", None)], "id long, x string, y string")
    want = {(i, j, distance(a, c), distance(b, d)) for i, a, b in rows for j, c, d in rows if i < j
            and distance(a, c) * 100 <= percent * max(len(a), len(c)) and distance(b, d) * 100 <= percent * max(len(b), len(d))}
    got = [tuple(r) for r in close_pairs(df, "id", "x", "y", percent, crowded).collect()]
    assert sorted(got) == sorted(want) and want


def test_share_of_edits_is_bounded(spark):
    with pytest.raises(ValueError):
        close_pairs(spark.createDataFrame([], "id long, x string, y string"), "id", "x", "y", 50)


def test_few_unlike_names_are_compared():
    pick = random.Random(1)  # names made up from syllables
    names = ["".join(pick.choices(["ka", "ro", "mi", "len", "sat", "vor", "du", "bel", "ni", "go"], k=3)) + "."
             + "".join(pick.choices(["an", "ber", "to", "lis", "mo", "ra", "zen", "fi", "gu", "pet"], k=3)) for _ in range(400)]
    offered, sought = ([set(parts(n, 30)) for n in names] for parts in (offered_parts, sought_parts))
    compared = sum(not a.isdisjoint(b) for a in offered for b in sought) - len(names)
    assert compared < 0.1 * len(names) ** 2


def test_parts_are_sought_once_for_all_lengths():
    pick = random.Random(2)  # names made up from letters
    names = ["".join(pick.choices("abcdefghij.", k=pick.randint(8, 16))) for _ in range(200)]
    sought = [sought_parts(n, 30) for n in names]
    assert all(len(parts) == len(set(parts)) for parts in sought)
    assert sum(map(len, sought)) < 32 * len(names)
