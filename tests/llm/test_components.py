"""Test connected components of duplicate graphs against a naive set-union reference."""

import random

import pytest

from tests.llm import corpus
from tests.support import make_df, collect_sorted_rows
from tillstar.llm import components


@pytest.mark.parametrize("edges_at_once", [20, components.EDGES_AT_ONCE])
def test_finds_chain_star_and_pair_components_regardless_of_task_edge_limit(
    spark, monkeypatch, edges_at_once
):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", edges_at_once)
    nodes = random.Random(6).sample(range(600), 600)
    chain = nodes[:300]
    star = nodes[300:500]
    pairs = nodes[500:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], n) for n in star),
        *zip(pairs, reversed(pairs)),
    ]
    result = components.components(
        make_df(spark, "a bigint, b bigint", edges, partitions=3)
    )
    assert collect_sorted_rows(result) == list(
        enumerate(corpus.expected_component_ids(range(600), edges))
    )
