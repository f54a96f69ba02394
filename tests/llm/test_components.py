import random

import pytest

from vatio.llm.components import connected_components


def plain_components(links):
    """Each linked node's smallest reachable node, link by link."""
    root = {node: node for link in links for node in link}
    for a, b in links:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = {node: new if at == old else at for node, at in root.items()}
    return root


def random_links(nodes, count):
    draw = random.Random(nodes)
    return [(draw.randrange(-nodes, nodes), draw.randrange(-nodes, nodes)) for _ in range(count)]


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(5, 1), (1, 7), (1, 5), (-3, -9)],  # hang below their roots from the start
        [(i, i + 1) for i in range(40)],
        [(50, i) for i in range(100) if i != 50],
        random_links(60, 70),
    ],
    ids=["none", "stars", "chain", "hub", "random"],
)
def test_components_match_plain_search(spark, links):
    links = [(a, b) for a, b in links if a != b]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r["node"], r["root"]) for r in found) == sorted(plain_components(links).items())
