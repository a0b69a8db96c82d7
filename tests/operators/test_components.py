import random
from collections import defaultdict
from itertools import pairwise

from tallymill.operators.components import connected_components
from tests.helpers import reference_components, collect_rows


def group_by_component(labels_df):
    members = defaultdict(list)
    for node, component in collect_rows(labels_df):
        members[component].append(node)
    assert all(component in nodes for component, nodes in members.items())
    return sorted(map(sorted, members.values()))


def make_mixed_graph():
    rng = random.Random(1)
    chain = pairwise(rng.sample(range(100), 100))
    star = ((200, leaf) for leaf in range(201, 260))
    sparse = ((rng.randrange(300, 400), rng.randrange(400, 500)) for _ in range(90))
    return [*chain, *star, *sparse, (201, 200), (200, 200)]


def test_components_match_flood_fill_reference(table):
    edges = make_mixed_graph()
    labels_df = connected_components(table("a int, b int", edges))
    assert group_by_component(labels_df) == reference_components(edges)


def test_high_degree_node_is_contracted_with_salted_joins(table, as_if_large):
    edges = [(str(a), str(b)) for a, b in make_mixed_graph()]
    labels_df = connected_components(table("a string, b string", edges))
    assert group_by_component(labels_df) == reference_components(edges)


def test_long_chain_of_ascending_ids_forms_one_component(table):
    edges = list(pairwise(range(3000)))
    assert group_by_component(
        connected_components(table("a int, b int", edges))
    ) == reference_components(edges)


def test_self_loops_and_edges_with_null_endpoints_are_ignored(table):
    assert connected_components(table("a int, b int", [(1, 1), (2, None)])).isEmpty()
