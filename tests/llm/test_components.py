"""Connected components: any graph, and no more rounds than it needs."""

import random

import pytest

from farelake.llm import components as module


def _grouped(edges: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest node reachable from each node, by plain merging of sets."""
    group: dict[int, set[int]] = {}
    for a, b in edges:
        if a != b:
            both = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(both, both))
    return {node: min(nodes) for node, nodes in group.items()}


def _found(spark, edges: list[tuple]) -> dict[int, int]:
    rows = module.components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_random_graph_with_repeats_loops_and_nulls(spark):
    draw = random.Random(5)
    edges = [(draw.randrange(-150, 150), draw.randrange(-150, 150)) for _ in range(130)]
    path = [(i, i + 1) for i in range(1000, 1040)]
    hub = [(5000, i) for i in range(4900, 4960)]
    edges += edges[:20] + [(b, a) for a, b in edges[20:40]] + [(7000, 7000)] + path + hub
    assert _found(spark, [*edges, (None, 1), (8000, None)]) == _grouped(edges)


@pytest.mark.parametrize(("edges", "written"), [([], 1), ([(1, 2), (3, 1), (7, 8)], 1), ([(1, 2), (2, 3)], 2), ([(1, 2), (2, 3), (3, 4)], 3)])
def test_stops_as_soon_as_components_are_stars(spark, monkeypatch, edges, written):
    count, saved = [], module.saved
    monkeypatch.setattr(module, "saved", lambda df: count.append(1) or saved(df))
    assert _found(spark, edges) == _grouped(edges)
    assert len(count) == written


def test_links_of_a_crowd_with_many_centres_are_kept_once(spark, monkeypatch):
    """240 nodes have 16 smaller neighbours each: the first round leaves one link for every node."""
    count, saved = [], module.saved
    monkeypatch.setattr(module, "saved", lambda df: count.append(saved(df)) or count[-1])
    edges = [(centre, node) for centre in range(16) for node in range(100, 340)]
    assert _found(spark, edges) == _grouped(edges)
    assert [stars.count() for stars in count] == [240 + 15]
