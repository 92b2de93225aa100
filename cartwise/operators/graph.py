"""Co-occurrence graph algorithms. Undirected edges are rows of ``left`` and ``right``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    xxhash64,
)

from cartwise.operators.groups import union_all
from cartwise.operators.joins import lookup_join, materialize_unless_small
from cartwise.operators.pairs import symmetrize_pairs
from cartwise.sources.scratch import materialize

STEPS_PER_JOB = 7
LINKS_PER_SLICE = 100_000


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's minimum node (``cluster_id``) and ``cluster_size``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each iteration maps every node to
    the first of itself and its neighbours in a new random order, then drops self-loops. The graph
    shrinks by a constant factor each time, so long chains need no more iterations than compact
    clusters.
    """
    links = materialize(links.select("left", "right"))
    mappings = []
    while not links.isEmpty():
        adjacency = links.selectExpr(
            "stack(4, left, right, right, left, left, left, right, right)"
        )
        representative = min_by("near", xxhash64(lit(len(mappings)), "near"))
        mapping = materialize_unless_small(
            adjacency.toDF("old", "near")
            .groupBy("old")
            .agg(representative.alias("new"))
        )
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(links, "left", mapping), "right", mapping
        ).filter("left != right")
        normalized = contracted.selectExpr(
            "least(left, right) AS left", "greatest(left, right) AS right"
        )
        links = materialize(normalized.distinct())

    labelled = nodes.withColumn("label", col("node"))
    for mapping in mappings:
        labelled = _relabel_nodes(labelled, "label", mapping)
    labelled = materialize(labelled)
    clusters = labelled.groupBy("label").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(labelled, clusters, ["label"]).drop("label")


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, mapping.toDF(column, "new"), [column], "left")
    return joined.withColumn(column, coalesce("new", column)).drop("new")


def page_rank(
    links: DataFrame, weight_col: str, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` in ``links``; scores sum to 1.

    The transition matrix of an undirected graph has real eigenvalues, so Chebyshev acceleration
    applies (Golub and Varga, 1961) and needs under a third of the steps of plain power iteration.
    Iteration stops once no score has a relative change greater than ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    directed_edges = symmetrize_pairs(
        materialize(links.select("left", "right", weight_col)), "node", "target"
    )
    outgoing = directed_edges.groupBy("node").agg(
        F.sum(weight_col).alias("total"),
        ceil(count("*") / LINKS_PER_SLICE).alias("slices"),
    )
    nodes = materialize(outgoing)
    node_count, max_slices = nodes.selectExpr("count(*)", "max(slices)").first()
    transitions = _transition_weights(directed_edges, nodes, weight_col)

    uniform_score = 1 / max(1, node_count)
    initial_state = [
        f"{uniform_score!r}D AS score",
        f"{uniform_score!r}D AS before",
        "1D AS stride",
    ]
    scores = nodes.selectExpr("node", "slices", *initial_state)
    max_change = 1.0
    while node_count and max_change > tolerance:
        for _ in range(STEPS_PER_JOB):
            scores = _propagate_scores(
                scores,
                transitions,
                max_slices > 1,
                damping,
                (1 - damping) * uniform_score,
            )
        scores = materialize(scores)
        (max_change,) = scores.selectExpr(
            "max(try_divide(abs(score - before), abs(score)))"
        ).first()
    return scores.select("node", "score")


def _transition_weights(
    directed_edges: DataFrame, nodes: DataFrame, weight_col: str
) -> DataFrame:
    """Compute the transition probability (``share``) from each node to each ``target``.

    Edges of high-degree nodes (hubs) are salted into slices. Each node also gets a self-loop with a
    null share, which carries its state into the next iteration.
    """
    transitions = lookup_join(directed_edges, nodes, ["node"]).selectExpr(
        "node",
        "target",
        "pmod(xxhash64(target), slices) AS slice",
        f"{weight_col} / total AS share",
    )
    self_loops = nodes.selectExpr("node", "node AS target", "0L AS slice")
    return materialize(union_all([transitions, self_loops]))


def _propagate_scores(
    scores: DataFrame,
    transitions: DataFrame,
    has_hubs: bool,
    damping: float,
    teleport: float,
) -> DataFrame:
    """Run one PageRank iteration.

    Without hubs this takes a single shuffle, as scores are still partitioned by node from the
    previous iteration.
    """
    if has_hubs:
        replicated = scores.selectExpr(
            "*", "explode(sequence(0L, slices - 1)) AS slice"
        )
        contributions = transitions.join(replicated.hint("merge"), ["node", "slice"])
    else:
        contributions = transitions.join(scores.hint("merge"), "node")
    state_exprs = [
        expr(f"max(if(share IS NULL, {c}, NULL)) AS {c}") for c in scores.columns[1:]
    ]
    aggregated = contributions.groupBy("target").agg(
        expr("sum(share * score) AS inflow"), *state_exprs
    )
    return aggregated.selectExpr(
        "target AS node",
        "slices",
        f"before + stride * ({teleport!r}D + {damping!r}D * inflow - before) AS score",
        "score AS before",
        f"1 / (1 - {damping**2!r}D * if(stride = 1, 2, stride) / 4) AS stride",
    )
