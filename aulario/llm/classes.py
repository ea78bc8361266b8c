"""Group near-duplicate pairs into equivalence classes using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aulario.operators.graph import connected_components
from aulario.operators.partitioning import SizedFrame


def smallest_reachable(
    edges: DataFrame, node_column: str, label_column: str
) -> SizedFrame:
    """Label both endpoints of every ``source, target`` edge with the smallest id in their connected component.

    The result holds the node id in ``node_column`` and the smallest id in ``label_column``.
    """
    components = connected_components(edges)
    min_ids = SizedFrame.of(
        components.groupBy("component").agg(F.min("node").alias(label_column))
    )
    labelled = min_ids.attach_to(components, "component", salt_by="node")
    return SizedFrame.of(labelled.select(col("node").alias(node_column), label_column))
