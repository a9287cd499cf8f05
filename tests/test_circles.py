from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from feedlens.operators.circles import messenger_circles
from tests.support import make_df, collect_sorted_tuples


def brute_force_circles(edges):
    neighbors = defaultdict(set)
    for sender, receiver in edges:
        if sender != receiver and (receiver, sender) in edges:
            neighbors[sender].add(receiver)
    rows, unvisited = [], set(neighbors)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbor for user in frontier for neighbor in neighbors[user]
            } - component
        unvisited -= component
        rows += [
            (user, len(neighbors[user]), min(component), len(component))
            for user in component
        ]
    return sorted(rows)


@pytest.mark.usefixtures("many_tasks")
def test_connected_components_match_brute_force_for_long_chains_and_hubs(spark):
    shuffled_ids = random.Random(0).sample(range(1000, 1200), 200)
    hub_edges = [(10**6, leaf) for leaf in range(2000, 2600)]
    edges = [
        *pairwise(range(-50, 100)),
        *pairwise(shuffled_ids),
        *hub_edges,
        (2599, 1100),
    ]
    directed_edges = {
        *edges,
        *((b, a) for a, b in edges),
        (99, 1000),
        (5000, 5000),
        (5001, None),
    }
    messages_df = make_df(spark, "user_id bigint, receiver_id bigint", directed_edges)
    assert collect_sorted_tuples(messenger_circles(messages_df)) == brute_force_circles(
        directed_edges
    )
