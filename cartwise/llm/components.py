"""Connected components of a graph with 64-bit integer node ids."""

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from cartwise.llm.tasks import map_partitions
from cartwise.operators.joins import lookup_join
from cartwise.sources.scratch import materialize

LINKS_PER_TASK = 250_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` in the ``left``-``right`` edge list with its component ``label``.

    Each iteration runs union-find on bounded-size edge partitions and contracts each local
    component to its first node in a new random order. If a node has different roots in different
    partitions, those roots are connected in the next iteration. Each iteration eliminates a
    constant fraction of the nodes regardless of graph diameter, and the edge count never grows.
    """
    label_mappings = []
    edges = materialize(edges.select("left", "right"))
    while True:
        n_partitions = ceil(edges.count() / links_per_task)
        arcs = _orient_edges(edges, seed=len(label_mappings))
        partitioned_arcs = (
            arcs.repartitionByRange(n_partitions, "later", "first")
            if n_partitions > 1
            else arcs.coalesce(1)
        )
        roots = materialize(
            map_partitions(partitioned_arcs, _find_local_roots, "node long, root long")
        )
        if n_partitions <= 1:
            break
        mapping = materialize(roots.groupBy("node").agg(F.min("root").alias("label")))
        label_mappings.append(mapping)
        conflicts = lookup_join(roots, mapping, ["node"]).filter("root != label")
        edges = materialize(
            conflicts.selectExpr("root AS left", "label AS right").distinct()
        )

    labels = roots.toDF("node", "label")
    for mapping in reversed(label_mappings):
        propagated_df = lookup_join(
            mapping, labels.toDF("label", "final"), ["label"], "left"
        )
        labels = materialize(
            propagated_df.select("node", coalesce("final", "label").alias("label"))
        )
    return labels


def _orient_edges(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), column).alias("rank"), col(column).alias("node"))
        for column in ("left", "right")
    ]
    return edges.select(
        greatest(*endpoints).alias("later"), least(*endpoints).alias("first")
    )


def _find_local_roots(arcs: Iterator[dict]) -> Iterator[tuple[int, int]]:
    """Run union-find on one partition's edges and return ``(node, root)`` pairs."""
    parents: dict[int, int] = {}
    ranks: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for arc in arcs:
        ranks.update((endpoint["node"], endpoint["rank"]) for endpoint in arc.values())
        low_root, high_root = sorted(
            (find_root(endpoint["node"]) for endpoint in arc.values()), key=ranks.get
        )
        parents[high_root] = low_root
    return ((node, find_root(node)) for node in ranks)
