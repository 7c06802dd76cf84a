import random

from apptally.llm.components import connected_components


def test_chains_stars_and_rings(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)]
    links += [(2000 + i, 2000 + (i + 1) % 9) for i in range(9)] + [(5, 5), (3000, 3000), (4000, None)]
    rng.shuffle(links)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()}
    groups = {}
    for node, root in got.items():
        groups.setdefault(root, set()).add(node)
    assert sorted(groups.values(), key=min) == [set(range(201)), set(range(1000, 1300)), set(range(2000, 2009))]


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0
