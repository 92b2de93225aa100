"""Tests for connected components and PageRank on graphs with known results."""

import numpy as np
import pytest

from cartwise.operators import graph
from tests.comparison import assert_rows


def test_connected_components_of_long_path_star_and_isolated_node(spark):
    edges = [(n, n + 1) for n in range(299)] + [(n, 400) for n in range(300, 400)]
    nodes = spark.range(402).toDF("node")
    result = graph.connected_components(
        nodes, spark.createDataFrame(edges, "left long, right long")
    )
    expected = [(n, 0, 300) for n in range(300)] + [
        (n, 300, 101) for n in range(300, 401)
    ]
    assert_rows(result, [*expected, (401, 401, 1)])


def test_page_rank_with_split_hub_matches_linear_system_solution(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_SLICE", 3)
    edges = [(0, n, n) for n in range(1, 9)] + [(1, 2, 5), (9, 10, 7), (10, 11, 1)]
    weights = np.zeros((12, 12))
    for left, right, weight in edges:
        weights[left, right] = weights[right, left] = weight
    transition_matrix = weights / weights.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(12) - 0.85 * transition_matrix, np.full(12, 0.15 / 12)
    )

    result = graph.page_rank(
        spark.createDataFrame(edges, "left long, right long, n long"), "n"
    )

    assert [score for _, score in sorted(result.collect())] == pytest.approx(
        expected, rel=1e-8
    )
