"""Connected components using the alternating large-star/small-star algorithm.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): the number of iterations
is logarithmic in path length, and the edge count never increases.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fechadia.operators.skew import lookup_join
from fechadia.storage.filesystem import ScratchDirectory
from fechadia.storage.workspace import new_workspace_path


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest id, ``root``, given a two-column edge list.

    Root nodes and nodes with only self-loops are excluded.
    """
    spark = links.sparkSession
    edges = _canonicalize_edges(links)
    previous_dir = None
    for iteration in count():
        # Unlike a checkpoint, a Parquet round trip also resets the size estimates that joins inflate.
        scratch_dir = ScratchDirectory(
            spark, new_workspace_path(spark, f"components-{iteration}")
        )
        edges.write.mode("append").parquet(scratch_dir.uri)
        edges = spark.read.schema(edges.schema).parquet(scratch_dir.uri)
        if previous_dir:
            previous_dir.remove()
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = (_small_star if iteration % 2 else _large_star)(edges)
        previous_dir = scratch_dir


def compress_links_locally(links: DataFrame, near: str) -> DataFrame:
    """Collapse the components within each Arrow batch into star graphs, preserving connectivity.

    ``links`` has two id columns and the partition column named by ``near``. The more of a
    component's edges share a partition key, the fewer iterations ``find_connected_components`` needs.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node_ids, endpoints = np.unique(
                np.concatenate(batch.columns), return_inverse=True
            )
            roots = np.arange(len(node_ids))
            low, high = np.sort(endpoints.reshape(2, -1), axis=0)
            # Union-find: attach each root to its smallest adjacent root, then compress paths.
            while (low < high).any():
                np.minimum.at(roots, high, low)
                while (roots[roots] < roots).any():
                    roots = roots[roots]
                low, high = np.sort([roots[low], roots[high]], axis=0)
            yield pa.record_batch([node_ids, node_ids[roots]], ["node", "root"])

    partitioned = links.hint("rebalance", near).sortWithinPartitions(near).drop(near)
    endpoints = partitioned.select(
        [F.col(name).cast("long") for name in partitioned.columns]
    )
    return endpoints.mapInArrow(compress_partition, "node long, root long")


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    id_columns = links.columns
    edges = links.select(
        F.greatest(*id_columns).alias("high"), F.least(*id_columns).alias("low")
    )
    return edges.filter(F.col("high") > F.col("low")).distinct()


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among the node and its neighbours."""
    joined = lookup_join(edges, _get_min_neighbours(edges, "low"), "low")
    return _canonicalize_edges(
        joined.select("high", F.coalesce("lowest", "low").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _get_min_neighbours(edges, "high"), "high", "inner")
    other = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _canonicalize_edges(joined.select(other.alias("other"), "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or(F.col("end") == "high") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
