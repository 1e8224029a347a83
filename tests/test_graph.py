"""Tests that compare graph and overlap operators with brute-force implementations."""

import random
import string
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    collect_sorted_rows,
    sql_rows,
)
from tillstar.operators import graph, overlap
from tillstar.queries.customers import duplicate_accounts
from tillstar.queries.sales import book_rank


def reference_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def test_connected_components_on_sorted_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = [*pairwise(range(-100, 100)), *((5000, leaf) for leaf in range(1000, 1400))]
    edges += [(rng.randrange(200, 500), rng.randrange(500, 800)) for _ in range(300)]
    result_df = graph.connected_components(
        make_df(spark, "a bigint, b bigint", edges + edges[:9] + [(9, 9)])
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component))
        for node, component in reference_components(edges).items()
    )


@pytest.mark.parametrize("shop", ["sample_shop", "odd_shop"])
def test_duplicate_accounts_match_brute_force(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    users = sql_rows(
        data_dir, "SELECT id, email, social_security_number FROM oltp_users"
    )
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    normalized_users = [
        (user, (email or "").strip(" ").translate(lowercase_map), ssn)
        for user, email, ssn in users
    ]
    edges = [(user, user) for user, _, _ in users] + [
        (a, b)
        for (a, email_a, ssn_a), (b, email_b, ssn_b) in combinations(
            normalized_users, 2
        )
        if (email_a == email_b and "@" in email_a) or (ssn_a and ssn_a == ssn_b)
    ]
    expected = [
        (user, min(component), len(component))
        for user, component in reference_components(edges).items()
    ]
    assert collect_sorted_rows(duplicate_accounts(spark, data_dir)) == sorted(expected)


def test_follow_chains_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = list(pairwise(range(301)))
    cycle = [*pairwise(range(400, 464)), (463, 400)]
    nonterminating = [*cycle, (500, 500), (600, 601), (601, 410)]
    result_df = graph.follow_chains(
        make_df(spark, "node bigint, next bigint", chain + nonterminating)
    )
    expected = [(node, 300, 300 - node) for node, _ in chain] + [
        (node, None, None) for node, _ in nonterminating
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


@pytest.mark.parametrize("shop", ["sample_shop", "odd_shop"])
def test_book_rank_matches_reference_power_iteration(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    ordered_sales_sql = """SELECT user_id, book_id FROM oltp_transactions
                  ORDER BY user_id, timestamp, transaction_id"""
    sales = sql_rows(data_dir, ordered_sales_sql)
    weights = defaultdict(Counter)
    for (user, book), (next_user, next_book) in pairwise(sales):
        if user == next_user and book != next_book:
            weights[book][next_book] += 1
    assert_same_rows(
        collect_rows(book_rank(spark, data_dir)),
        reference_pagerank({book for _, book in sales}, weights, 20),
    )


def test_pagerank_redistributes_scores_of_dangling_and_isolated_nodes(spark):
    edges_df = make_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(0, 1, 3), (0, 2, 1), (1, 2, 1)],
    )
    result_df = graph.page_rank(
        spark.range(4).toDF("node"), edges_df, iterations=7, damping=0.85
    )
    assert_same_rows(
        collect_rows(result_df),
        reference_pagerank(range(4), {0: Counter({1: 3, 2: 1}), 1: Counter([2])}, 7),
    )


def reference_pagerank(nodes, weights, iterations):
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in weights
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, targets in weights.items():
            for target, weight in targets.items():
                next_scores[target] += 0.85 * scores[source] * weight / targets.total()
        scores = next_scores
    return list(scores.items())


@pytest.fixture
def groups_by_item(monkeypatch):
    """Return clusters of near-duplicate sets of varying size, with two groups shared by most items."""
    monkeypatch.setattr(overlap, "TILE_SIDE", 4)
    monkeypatch.setattr(overlap, "CROWDED_GROUP", 15)
    rng = random.Random(8)
    base_sets = [
        rng.sample(range(150), size) for size in (1, 2, 3, 4, 5, 6, 8, 13, 30, 60)
    ]
    return {
        item: {
            group for group in [*rng.choice(base_sets), -1, -2] if rng.random() < 0.6
        }
        for item in range(160)
    }


def make_memberships_df(spark, groups_by_item):
    rows = [
        (item, group) for item, groups in groups_by_item.items() for group in groups
    ]
    return make_df(spark, "item bigint, group bigint", rows, partitions=3)


def test_frequent_pairs_match_brute_force(spark, groups_by_item):
    pairs = [
        (a, b, len(x & y)) for (a, x), (b, y) in combinations(groups_by_item.items(), 2)
    ]
    result_df = overlap.find_frequent_pairs(make_memberships_df(spark, groups_by_item))
    assert collect_sorted_rows(result_df) == [pair for pair in pairs if pair[2] >= 2]


@pytest.mark.parametrize(("threshold", "min_groups"), [(0.3, 5), (0.5, 1), (0.1, 2)])
def test_similar_pairs_match_brute_force(spark, groups_by_item, threshold, min_groups):
    eligible = [
        (item, groups)
        for item, groups in groups_by_item.items()
        if len(groups) >= min_groups
    ]
    pairs = [
        (a, b, len(x), len(y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible, 2)
    ]
    result_df = overlap.find_similar_pairs(
        make_memberships_df(spark, groups_by_item), threshold, min_groups
    )
    assert collect_sorted_rows(result_df) == [
        pair for pair in pairs if pair[4] >= threshold
    ]


def test_group_containing_all_items_is_not_expanded_into_pairs(spark):
    """Enumerating the group's five billion pairs would prevent this test from finishing."""
    memberships_df = spark.range(100_000).selectExpr(
        "id AS item", "explode(array(-1, id div 2)) AS group"
    )
    assert collect_sorted_rows(
        overlap.find_frequent_pairs(memberships_df).groupBy("shared").count()
    ) == [(2, 50_000)]
    assert overlap.find_similar_pairs(memberships_df, 0.6, 2).count() == 50_000


def test_groups_containing_all_items_add_no_candidate_pairs(spark, monkeypatch):
    """Each item has three global and five rare groups; the first 1,000 items pair up on a rare one."""
    generate_candidates = overlap._meetings
    candidate_dfs = []

    def capture_candidates(prefixes, can_pair):
        candidate_dfs.append(generate_candidates(prefixes, can_pair))
        return candidate_dfs[0]

    monkeypatch.setattr(overlap, "_meetings", capture_candidates)
    rare_groups_expr = "if(id < 1000, id div 2 * 10, id * 5), id * 5 + 1, id * 5 + 2, id * 5 + 3, id * 5 + 4"
    groups_expr = f"explode(array(-1, -2, -3, {rare_groups_expr})) AS group"
    memberships_df = spark.range(100_000).selectExpr("id AS item", groups_expr)
    similar_pairs = collect_sorted_rows(
        overlap.find_similar_pairs(memberships_df, 0.3, 5)
    )
    assert similar_pairs == [
        (item, item + 1, 8, 8, 1 / 3) for item in range(0, 1000, 2)
    ]
    assert candidate_dfs[0].count() == 500
