"""Links between reviewers against a query over all pairs; rings against what they promise."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark
from vitrina.operators.communities import communities, components
from vitrina.plans.rings import bot_rings, joint_reviewers
from vitrina.sources.tables import read_table

LINKS_SQL = """
WITH r AS (SELECT DISTINCT user_id, product_id, created_at FROM reviews WHERE created_at IS NOT NULL)
SELECT x.user_id AS a, y.user_id AS b, count(DISTINCT x.product_id) AS weight
FROM r x JOIN r y ON x.product_id = y.product_id AND x.user_id < y.user_id
 AND abs(epoch_us(x.created_at) - epoch_us(y.created_at)) <= {days} * 86400000000
GROUP BY ALL HAVING count(DISTINCT x.product_id) >= {products}
"""


def check_rings(links: list[tuple[int, int, int]], ring: dict[int, int]) -> None:
    into = defaultdict(lambda: defaultdict(int))
    inside = defaultdict(set)
    for a, b, weight in links:
        into[a][ring[b]] += weight
        into[b][ring[a]] += weight
        if ring[a] == ring[b]:
            inside[a].add(b)
            inside[b].add(a)
    assert set(ring) == set(into)
    for node, weights in into.items():
        assert max(weights.values()) == weights[ring[node]], node
    for name in set(ring.values()):
        members = {n for n, r in ring.items() if r == name}
        reached, open_ends = {name}, [name]
        while open_ends:
            new = inside[open_ends.pop()] - reached
            reached |= new
            open_ends += new
        assert reached == members and min(members) == name and len(members) > 1


@pytest.mark.parametrize("folder,days,products", [("sf001", 30, 2), ("odd", 30, 2), ("sf001", 400, 3), ("sf001", 90, 1)])
def test_links_and_rings_of_reviewers(spark, folder, days, products, request):
    data_dir = request.getfixturevalue(folder)
    links = rows_of_duck(duck(data_dir), LINKS_SQL.format(days=days, products=products))
    assert_same_rows(rows_of_spark(joint_reviewers(read_table(spark, data_dir, "reviews"), days, products)), links)
    if days == 30:
        rings = bot_rings(spark, data_dir, days, products).collect()
        ring = {r.user_id: r.ring_id for r in rings}
        assert links and len(ring) == len(rings)
        check_rings(links, ring)
        assert all(r.ring_size == sum(x == r.ring_id for x in ring.values()) for r in rings)


def test_communities_keep_their_promise(spark):
    pick = random.Random(4)
    links = {}
    for _ in range(500):  # five loose groups with links between them
        a, b = pick.randrange(100), pick.randrange(100)
        if a != b and (a % 5 == b % 5 or pick.random() < 0.3):
            links[min(a, b), max(a, b)] = pick.randint(1, 5)
    rows = [(a, b, w) for (a, b), w in links.items()]
    found = communities(spark.createDataFrame(rows, "a long, b long, weight long"))
    ring = {r.node: r.community for r in found.collect()}
    check_rings(rows, ring)
    assert len(set(ring.values())) > 1
    again = communities(spark.createDataFrame(rows[::-1], "a long, b long, weight long").repartition(3))
    assert {r.node: r.community for r in again.collect()} == ring


def test_components_of_long_ways(spark):
    chain = [(k, k + 1) for k in range(0, 40)] + [(100, 90), (90, 95)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {90: 90, 95: 90, 100: 90}
