"""Distributed connected components for graphs of any size or topology."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, struct, xxhash64

from fairline.operators.skew import skew_join
from fairline.session import materialize

# Approximate limit on the number of edges a task holds in memory at once.
MAX_EDGES_PER_BATCH = 250_000


def connected_components(
    edges: DataFrame, groups: Sequence[str], at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` that has an edge with the ID of its connected ``component``.

    ``edges`` holds undirected edges between ``node`` and ``other`` within a group. Each task first
    contracts its own edges to star graphs. While more than ``at_once`` edges remain, each iteration
    merges every node into its lowest-ranked neighbour under a newly seeded hash. This shrinks the
    graph by a constant factor on average, so even a long chain needs only O(log n) iterations
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).

    Spark retains every iteration's plans and task metadata in driver memory. To limit this, the
    last ``at_once`` edges are resolved in one step regardless of topology, and lineage is truncated
    between iterations.
    """

    def contract(df: DataFrame) -> DataFrame:
        star_edges = _contract_local_components(
            df.filter("node != other"), groups, at_once
        )
        return materialize(star_edges.filter("node != other"))

    both_directions = expr("stack(2, node, other, other, node) AS (node, other)")
    remaining_edges = contract(edges)
    label_mappings = []
    while remaining_edges.count() > at_once:
        ranks = [
            struct(
                xxhash64(lit(len(label_mappings)), endpoint).alias("rank"),
                col(endpoint).alias("node"),
            )
            for endpoint in ("node", "other")
        ]
        representative = F.min(least(*ranks))["node"].alias("component")
        neighbours = remaining_edges.select(*groups, both_directions).groupBy(
            *groups, "node"
        )
        label_mappings.append(materialize(neighbours.agg(representative)))
        for endpoint in ("node", "other"):
            remaining_edges = _relabel(
                remaining_edges, endpoint, label_mappings[-1], groups
            )
        remaining_edges = contract(remaining_edges)

    # Propagate labels from the last (smallest) graph back to the first to keep the joins small.
    labels = _contract_local_components(
        remaining_edges.coalesce(1), groups, at_once
    ).withColumnRenamed("other", "component")
    while label_mappings:
        labels = _relabel(
            label_mappings.pop(), "component", materialize(labels), groups
        )
    return labels


def _contract_local_components(
    edges: DataFrame, groups: Sequence[str], at_once: int
) -> DataFrame:
    """Map each ``node`` to ``other``, the smallest node it reaches within its partition.

    A node may map to itself. Connectivity is preserved. Partitions with more than ``at_once`` edges
    are processed in chunks.
    """
    keys = [*groups, "node"]

    def find_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
        parents = np.arange(num_nodes)
        while endpoints.size:
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
            endpoints = parents[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return parents

    def contract_chunk(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        chunk = pa.Table.from_batches(batches)
        endpoint_tables = [
            chunk.select([*groups, endpoint]).rename_columns(keys)
            for endpoint in ("node", "other")
        ]
        endpoints = pa.concat_tables(endpoint_tables)
        node_ids = np.zeros(len(endpoints), np.int64)
        for column in endpoints.columns:
            ranks = pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)
            composite_keys = node_ids * len(endpoints) + ranks
            _, first_indices, node_ids = np.unique(
                composite_keys, return_index=True, return_inverse=True
            )
        nodes = endpoints.take(first_indices)
        roots = nodes["node"].take(find_roots(node_ids.reshape(2, -1), len(nodes)))
        return nodes.append_column("other", roots).to_batches()

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges > at_once:
                yield from contract_chunk(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield from contract_chunk(buffer)

    edges = edges.select(*keys, "other")
    return edges.mapInArrow(contract_partition, edges.schema)


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Replace nodes in ``column`` with their component labels, leaving unlabelled nodes unchanged.

    The labels are never broadcast: they grow with the graph, and each iteration has its own set.
    """
    lookup_df = labels.selectExpr(*groups, f"node AS {column}", "component AS label")
    joined_df = skew_join(df, lookup_df.hint("merge"), *groups, column, how="left")
    return joined_df.withColumn(column, coalesce("label", column)).select(df.columns)
