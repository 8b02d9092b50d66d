"""Compare graph algorithms with brute-force results, using small chunks so each task sees only a small subgraph."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest import mock

import pytest

from paperloom.operators.graph import distances
from paperloom.operators.graph.communities import find_communities
from paperloom.operators.graph.components import connected_components
from paperloom.operators.graph.distances import nearest_sources
from paperloom.operators.graph.numbering import number_graph
from paperloom.operators.graph.overlaps import find_overlapping_sets
from paperloom.operators.graph.pagerank import entity_pagerank
from paperloom.plans import graph_sql
from paperloom.sources.inputs import read_table
from tests.support import assert_matches_sql, make_df, rows

pytestmark = pytest.mark.usefixtures("small_hubs")


def make_skewed_edges(chain_length: int) -> list[tuple[int, int]]:
    """Build edges for a hub, an attached chain with random node IDs, and sparse disconnected components."""
    rng = random.Random(5)
    chain = [0, *rng.sample(range(1000, 5000), chain_length)]
    sparse_edges = [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(70)
    ]
    return (
        [(0, leaf) for leaf in range(1, 150)]
        + list(zip(chain, chain[1:]))
        + sparse_edges
    )


def compute_shortest_distances(start, edges) -> dict:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distance, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distance.keys():
            distance[neighbour] = distance[node] + 1
            queue.append(neighbour)
    return distance


def collect_components(node_labels) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in node_labels:
        members[label].add(node)
    return set(map(frozenset, members.values()))


def test_connected_components_handle_long_chains_across_chunks(spark):
    edges = sorted(make_skewed_edges(600))
    result = connected_components(make_df("a bigint, b bigint", edges), chunk_size=16)
    assert collect_components(rows(result)) == {
        frozenset(compute_shortest_distances(a, edges)) for a, _ in edges
    }


def test_nearest_sources_breaks_ties_by_smallest_source_id(spark):
    edges = sorted(make_skewed_edges(9))
    sources = [(1, 7), (2, -3), (2, 4), (edges[-1][0], 9), (edges[160][0], 2**62)]
    candidates_by_node = defaultdict(list)
    for start, source in sources:
        for node, distance in compute_shortest_distances(start, edges).items():
            candidates_by_node[node].append((distance, source))
    result = nearest_sources(
        make_df("a bigint, b bigint", edges),
        make_df("node bigint, source bigint", sources),
        chunk_size=4,
    )
    assert rows(result) == sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_long_chain_across_partitions_converges_in_few_passes(spark, as_on_a_cluster):
    edges = make_skewed_edges(3000)
    edges_df = make_df("a bigint, b bigint", edges).repartition(8)
    with mock.patch.object(
        distances, "map_link_chunks", wraps=distances.map_link_chunks
    ) as map_chunks_spy:
        result = nearest_sources(
            edges_df, make_df("node bigint, source bigint", [(1, 1)])
        )
    assert rows(result.drop("source")) == sorted(
        compute_shortest_distances(1, edges).items()
    )
    assert map_chunks_spy.call_count <= 6


@pytest.mark.parametrize(
    ("min_shared", "min_similarity"), [(1, 0.0), (3, 0.0), (2, 0.3)]
)
def test_prefix_filtering_finds_all_matching_pairs(spark, min_shared, min_similarity):
    rng = random.Random(min_shared)
    sets = [{0, *rng.choices(range(40), k=rng.randint(1, 14))} for _ in range(60)] + [
        set(range(60))
    ]
    frequency = Counter(item for items in sets for item in items)
    members = [
        (n, len(items), item, frequency[item])
        for n, items in enumerate(sets)
        for item in items
    ]
    expected = [
        (m, n, len(a & b))
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= min_shared and len(a & b) / len(a | b) >= min_similarity
    ]
    members_df = make_df(
        "set bigint, size bigint, item bigint, frequency bigint", members
    )
    result = find_overlapping_sets(members_df, min_shared, min_similarity, tile_size=4)
    assert rows(result.select("set_a", "set_b", "n_shared")) == expected


def test_pagerank_matches_sql_when_hubs_are_split(spark, awkward_dir):
    graph = number_graph(read_table(spark, awkward_dir, "graph_edges"))
    assert_matches_sql(
        entity_pagerank(graph, part_size=3), awkward_dir, graph_sql.ENTITY_PAGERANK
    )


def test_communities_are_modular_connected_and_deterministic(request, spark, large_dir):
    edges_df = read_table(spark, large_dir, "graph_edges")
    assignments = rows(find_communities(number_graph(edges_df)))
    community = {row[:3]: row[3] for row in assignments}
    edges = {
        (("entity", e, c), ("document", d, ""))
        for e, c, d in rows(edges_df.select("entity", "category", "doc_id"))
    }
    assert len(assignments) == len(community) and community.keys() == {
        node for edge in edges for node in edge
    }

    n_internal_edges = sum(
        community[entity] == community[document] for entity, document in edges
    )
    entity_degrees, doc_degrees = (
        Counter(community[edge[side]] for edge in edges) for side in (0, 1)
    )
    expected_internal_edges = sum(
        entity_degrees[label] * doc_degrees[label] for label in entity_degrees
    ) / len(edges)
    assert (n_internal_edges - expected_internal_edges) / len(edges) > 0.5

    component = {}
    for node in community:
        if node not in component:
            component |= dict.fromkeys(compute_shortest_distances(node, edges), node)
    assert all(
        len({component[node] for node in group}) == 1
        for group in collect_components(community.items())
    )

    request.getfixturevalue("as_on_a_cluster")
    assert rows(find_communities(number_graph(edges_df))) == assignments
