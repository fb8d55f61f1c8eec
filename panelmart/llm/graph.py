"""Connected components of graphs with integer node ids."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from panelmart.operators.aliases import connected_components
from panelmart.scratch import save_step_with_metrics

LINK_SCHEMA = "node long, root long"


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids of an in-memory edge list and the minimum id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def to_star_links(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Convert an edge list to star graphs, linking each non-root node to the minimum id in its component."""
    nodes, roots = local_connected_components(src, dst)
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def find_component_roots(
    links_df: DataFrame, scratch_dir: str, task_links: int = 1 << 20
) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum id in its component. Input links use the same two columns.

    Each task first contracts up to `task_links` links at a time into star graphs. The distributed
    algorithm then needs only a few iterations to merge the stars across tasks.
    """
    links_df, metrics = save_step_with_metrics(
        links_df.select("node", "root"), scratch_dir, n=count("*")
    )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= task_links:
                yield _contract_links(buffer)
                buffer = []
        if buffer:
            yield _contract_links(buffer)

    n_partitions = max(math.ceil(metrics["n"] / task_links), 1)
    return connected_components(
        links_df.coalesce(n_partitions).mapInArrow(contract_partition, LINK_SCHEMA)
    )


def _contract_links(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    links = pa.concat_batches(batches)
    return to_star_links(links["node"].to_numpy(), links["root"].to_numpy())
