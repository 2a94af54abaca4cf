"""Test connected components when the edges do not fit in a single task."""

from random import Random

from crowdgauge.llm import linking
from tests.llm.support import find_connected_components
from tests.support import collect_sorted_rows, table


def test_chain_star_and_random_edges_across_partitions(monkeypatch):
    monkeypatch.setattr(linking, "_LINKS_PER_TASK", 150)
    rng = Random(1)
    nodes = rng.sample(range(10**12), 900)
    edges = [
        *zip(nodes[:300], nodes[1:300]),
        *((leaf, nodes[300]) for leaf in nodes[301:600]),
    ]
    edges += [tuple(rng.sample(nodes[600:], 2)) for _ in range(150)]
    rng.shuffle(edges)
    labels = dict(
        collect_sorted_rows(linking.link_components(table("a long, b long", *edges)))
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert labels.keys() == expected.keys()
    for node, component in expected.items():
        assert {other for other in labels if labels[other] == labels[node]} == component
