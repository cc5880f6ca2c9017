"""Test connected components against union-find, and fuzzy name matching against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from stumpline.operators.components import connected_components
from stumpline.operators.fuzzy import find_similar_names
from stumpline.plans.teams import teammate_groups_query
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_records,
    run_sql,
    collect_tuples,
)


def union_find(nodes, edges) -> list[tuple]:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    sizes = Counter(map(find_root, parent))
    return [(node, find_root(node), sizes[find_root(node)]) for node in parent]


def edit_distance(a: str, b: str) -> int:
    prev_row = range(len(b) + 1)
    for i, char_a in enumerate(a, start=1):
        row = [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("archive", ["sample_dir", "messy_dir", "empty_dir"])
def test_teammate_groups(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    sql = "SELECT player_id, match_id, player_team FROM player_match WHERE player_id IS NOT NULL"
    appearances = collect_tuples(run_sql(sql, data_dir))
    lineups = defaultdict(set)
    for player, *lineup_key in appearances:
        if None not in lineup_key:
            lineups[tuple(lineup_key)].add(player)
    edges = {pair for lineup in lineups.values() for pair in combinations(lineup, 2)}

    expected = union_find({row[0] for row in appearances}, edges)

    assert_same_rows(teammate_groups_query(spark, data_dir), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_handles_long_chain_star_and_isolated_nodes(spark):
    edges = [(n + 1, n) for n in range(1_000)] + [
        (5_000, n) for n in range(2_000, 2_500)
    ]
    edges += [(-3, -3), (-2, -1), (-1, -2)]
    nodes = [node for edge in edges for node in edge] + [7_000]

    components = connected_components(
        make_dataframe(spark, "id bigint", [{"id": node} for node in nodes]),
        make_dataframe(spark, "a bigint, b bigint", make_records("a b", *edges)),
    )

    assert_same_rows(components, union_find(nodes, edges))


def test_find_similar_names_matches_brute_force_across_lengths(spark):
    rng = random.Random(11)

    def add_typos(name: str, alphabet: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            insertion = rng.choice(["", rng.choice(alphabet)])
            num_deleted = rng.randint(0, 1)
            name = name[:pos] + insertion + name[pos + num_deleted :]
        return name

    blocks = []
    for alphabet in ("ab", "abcdefghijklmnopqrstuvwxyz0123456789 "):
        for length in (1, 2, 3, 8, 38, 39, 40, 41, 42, 43, 44, 160):
            original = "".join(rng.choices(alphabet, k=length))
            blocks.append({add_typos(original, alphabet) for _ in range(14)} - {""})
    rows = [
        {"block": block, "name": name}
        for block, names in enumerate(blocks)
        for name in names
    ]
    expected = [
        (block, a, b, distance)
        for block, names in enumerate(blocks)
        for a, b in combinations(sorted(names), 2)
        if (distance := edit_distance(a, b)) <= 2
    ]

    actual = find_similar_names(
        make_dataframe(spark, "block int, name string", rows + rows[:20]), "block"
    )

    assert_same_rows(actual, expected)


def test_long_names_are_compared_without_truncation(spark):
    prefix = "ab cd ef 12 " * 2_000
    names = [f"{prefix}{suffix}" for suffix in ("kkk", "kkm", "zzz")]
    df = make_dataframe(
        spark, "block int, name string", [{"block": 0, "name": name} for name in names]
    )
    assert collect_tuples(find_similar_names(df, "block")) == [(0, *names[:2], 1)]
