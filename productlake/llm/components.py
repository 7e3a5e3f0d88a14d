"""Distributed connected components for graphs that may not fit on a single machine."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.llm.workspace import Workspace
from productlake.operators.keyed import lookup_join
from productlake.session import task_rows

EDGE_SCHEMA = "node long, root long"


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each node of the ``(node, root)`` edges to its component's minimum node as ``root``, omitting the roots.

    ``links`` is evaluated twice. Two steps alternate until every component is a star, following Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): each task contracts a bounded partition of the edges into
    stars, then pointer jumping redirects each edge to its root's root. Edges are partitioned by ``node`` rather than
    ``root``, so the edges of a high-degree root are spread across all tasks.
    """
    rows_per_task = task_rows(links.sparkSession)
    while True:
        partition_id = F.pmod(
            F.xxhash64("node"), F.lit(max(1, ceil(links.count() / rows_per_task)))
        )
        stars = workspace.hold(
            links.withColumn("share", partition_id)
            .groupBy("share")
            .applyInArrow(_contract_to_stars, EDGE_SCHEMA)
        )
        assignments = stars.union(stars.select("root", "root"))
        if (
            assignments.groupBy("node")
            .agg(F.expr("min(root) <> max(root) AS torn"))
            .filter("torn")
            .count()
            == 0
        ):
            return stars.distinct()
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "above")
        links = (
            lookup_join(stars, parents, ["root"])
            .select("node", F.coalesce("above", "root").alias("root"))
            .distinct()
        )
        links = workspace.hold(links)


def _contract_to_stars(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    is_non_root = nodes[roots] != nodes
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})
