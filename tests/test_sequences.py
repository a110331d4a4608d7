"""Jobs that follow rows in time order, compared with plain loops over small tables."""

from __future__ import annotations

import datetime as dt
import random
from hashlib import sha256

import pytest

from tests.tables import ts
from vitrina.operators.sequence import with_earlier
from vitrina.plans.research import predecessors
from vitrina.schema import schema_of

START = dt.datetime(2025, 3, 1)


@pytest.mark.parametrize("partitions", [1, 5, 13])
def test_with_earlier_across_partitions(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.choice("aaaab"), i, i if rng.random() < 0.2 else None) for i in range(200)]
    got = with_earlier(spark.createDataFrame(rows, "g string, t int, v int"), ["g"], ["t"], "v", "e", partitions)
    want, last = {}, {}
    for group, time, value in rows:
        want[time] = last.get(group)
        last[group] = last.get(group) if value is None else value
    assert {r.t: r.e for r in got.collect()} == want


def session_loop(rows: list[tuple], right: dict, gap: dt.timedelta, least: int) -> set[tuple]:
    sessions: dict[str, list[list[tuple]]] = {}
    for row in sorted((r for r in rows if r[1] is not None), key=lambda r: (r[3], r[0])):
        of_email = sessions.setdefault(row[1], [])
        if not of_email or row[3] - of_email[-1][-1][3] > gap:
            of_email.append([])
        of_email[-1].append(row)
    found = set()
    for email, of_email in sessions.items():
        for session in of_email:
            failures, breach = 0, (None, None)
            for _, _, password, at in session:
                if password is None or right.get(email) != password:
                    failures += 1
                elif failures >= least and breach[0] is None:
                    breach = (at, 7)
            if failures >= least:
                found.add((email, session[0][3], session[-1][3], len(session), failures, *breach))
    return found


def test_predecessor_is_never_the_product_itself(spark):
    """A product registered after its own release follows the newest other product."""
    day = [ts(f"2024-01-0{d}") for d in range(1, 8)]
    products = spark.createDataFrame(
        [(1, 5, day[0], day[1]), (2, 5, day[4], day[2]), (2, 6, day[4], day[3]), (3, 5, day[3], day[5]),
         (4, 5, None, day[0])], schema_of("products"))
    models = spark.createDataFrame([(i, "monitors", "L") for i in (1, 2, 3)] + [(4, "monitors", None)],
                                   "id long, kind string, model_line string")
    # Product 2 was sent twice with different release days; a release at the very moment doesn't count.
    assert {tuple(r) for r in predecessors(products, models).collect()} == {(2, day[4], 1), (3, day[3], 2)}
