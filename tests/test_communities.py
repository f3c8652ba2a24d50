"""Communities against exact modularity: planted groups, single moves, and the graph of topics."""

import random
from collections import Counter, defaultdict

import pytest

from tessera.operators.communities import modularity, modularity_communities
from tessera.plans import citations


def exact_modularity(edges, label):
    total, inside, degree = sum(w for _, _, w in edges), Counter(), Counter()
    for a, b, w in edges:
        degree[label[a]] += w
        degree[label[b]] += w
        inside[label[a]] += w * (label[a] == label[b])
    return sum(inside[c] / total - (degree[c] / (2 * total)) ** 2 for c in degree)


def check_laws(edges, label, tolerance=0.001):
    """No single vertex gains more than ``tolerance`` in a neighbour's community."""
    near, degree, groups = defaultdict(Counter), Counter(), Counter()
    total = sum(w for _, _, w in edges)
    for a, b, w in edges:
        near[a][label[b]] += w
        near[b][label[a]] += w
        degree[a] += w
        degree[b] += w
    for vertex, k in degree.items():
        groups[label[vertex]] += k
    for vertex, k in degree.items():
        own = label[vertex]
        for other in near[vertex].keys() - {own}:
            gain = (near[vertex][other] - near[vertex][own]) / total - k * (groups[other] - groups[own] + k) / (2 * total**2)
            assert gain <= tolerance, (vertex, own, other)
    members = defaultdict(list)
    for vertex, community in label.items():
        members[community].append(vertex)
    assert all(min(own) == community for community, own in members.items())


def components(edges, vertices):
    label = {v: v for v in vertices}

    def root(v):
        while label[v] != v:
            v = label[v]
        return v
    for a, b, _ in edges:
        label[max(root(a), root(b))] = min(root(a), root(b))
    return {v: root(v) for v in vertices}


def test_planted_groups_are_found(spark):
    rng = random.Random(4)
    names = [f"{g}{k:02}" for g in "abcdef" for k in range(12)]
    edges = [(a, b, rng.randrange(1, 4)) for i, a in enumerate(names) for b in names[i + 1:]
             if rng.random() < (0.6 if a[0] == b[0] else 0.02)]
    table = spark.createDataFrame(edges, "src string, dst string, weight bigint")
    vertices = spark.createDataFrame([(v,) for v in [*names, "alone"]], "id string")
    found = modularity_communities(vertices, table)
    label = {r.id: r.community for r in found.collect()}
    assert label.pop("alone") == "alone"
    assert label == {v: f"{v[0]}00" for v in names}
    assert modularity(table, found) == pytest.approx(exact_modularity(edges, label))


def test_topic_communities_keep_their_laws(spark, sf001):
    edges = [tuple(r) for r in citations.topic_cooccurrence_counts(spark, sf001).collect()]
    label = {r.topic: r.community for r in citations.topic_communities(spark, sf001).collect()}
    check_laws(edges, label)
    parts = components(edges, label)
    assert all(parts[topic] == parts[community] for topic, community in label.items())
    assert exact_modularity(edges, label) > exact_modularity(edges, parts) + 0.05


def test_graph_without_edges(spark):
    vertices = spark.createDataFrame([("a",), ("b",)], "id string")
    none = spark.createDataFrame([], "src string, dst string, weight bigint")
    assert {tuple(r) for r in modularity_communities(vertices, none).collect()} == {("a", "a"), ("b", "b")}
    assert modularity(none, vertices.selectExpr("id", "id as community")) is None
