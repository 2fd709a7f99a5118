from itertools import combinations, pairwise, product
from random import Random

import pytest

from hoopmart.operators import graphs
from hoopmart.operators.names import find_similar_names
from tests.building import frame
from tests.comparing import collect_tuples


def test_finds_connected_components_in_long_chains_and_hubs(spark):
    chain = Random(0).sample(range(1000), 300)
    edges = [
        *pairwise(chain),
        *((5000, spoke) for spoke in range(2000, 2200)),
        (7000, 7001),
        (7001, 7000),
        (8000, 8000),
    ]
    expected_components = [chain, [*range(2000, 2200), 5000], [7000, 7001]]

    components_df = graphs.find_connected_components(
        frame(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert sorted(collect_tuples(components_df)) == sorted(
        (node, min(component), len(component))
        for component in expected_components
        for node in component
    )


def test_resolves_pointer_chains_and_detects_cycles(spark):
    chain_edges = list(pairwise(range(300)))
    cyclic_edges = [(1000, 1001), (1001, 1002), (1002, 1003), (1003, 1001)]
    resolved_df = graphs.resolve_pointer_chains(
        frame(spark, "id bigint, next_id bigint", chain_edges + cyclic_edges)
    )
    assert sorted(collect_tuples(resolved_df)) == [
        *((node, next_node, 299, 299 - node, False) for node, next_node in chain_edges),
        *((node, next_node, None, None, True) for node, next_node in cyclic_edges),
    ]


def test_hop_distances_use_shortest_path_in_ring(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LEVELS_PER_TABLE", 3)
    ring = [
        (member, group % 12) for member in range(12) for group in (member, member + 1)
    ]
    memberships_df = frame(spark, "member int, squad int", [*ring, (50, 50)])
    distances_df = graphs.compute_hop_distances(
        memberships_df, frame(spark, "member int", [(0,)]), ["member"], ["squad"]
    )
    assert sorted(collect_tuples(distances_df)) == list(
        enumerate([1, 1, 2, 3, 4, 5, 6, 6, 5, 4, 3, 2])
    )


@pytest.mark.parametrize("few_spellings", [0, 12])
def test_similar_names_match_brute_force_comparison(spark, monkeypatch, few_spellings):
    monkeypatch.setattr("hoopmart.operators.names.FEW_SPELLINGS", few_spellings)
    names = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("aж😀", repeat=length)
    ] + ["aa", "AA"]

    def edit_distance(left, right):
        if not left or not right:
            return len(left + right)
        if left[0] == right[0]:
            return edit_distance(left[1:], right[1:])
        return 1 + min(
            edit_distance(left[1:], right),
            edit_distance(left, right[1:]),
            edit_distance(left[1:], right[1:]),
        )

    pairs = [
        (a, b, 2020, edit_distance(names[a].lower(), names[b].lower()))
        for a, b in combinations(range(len(names)), 2)
    ]
    players_df = frame(
        spark, "player_id bigint, display_first_last string", enumerate(names)
    ).selectExpr("*", "2020 AS from_year")
    assert sorted(collect_tuples(find_similar_names(players_df))) == [
        pair for pair in pairs if pair[3] <= 1
    ]
