"""Label the connected components of a near-duplicate graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.tasks import store
from airledger.operators.skew import lookup


def with_component_minimum(
    nodes: DataFrame, components: DataFrame, value_col: str
) -> DataFrame:
    """Replace ``value_col`` with its minimum per ``component``; nodes without one are unchanged."""
    members = nodes.join(components, "node")
    minimums = store(members.groupBy("component").agg(F.min(value_col).alias("least")))
    node_minimums = lookup(components, minimums, ["component"], "inner").select(
        "node", "least"
    )
    joined = nodes.join(node_minimums, "node", "left")
    return joined.withColumn(value_col, F.coalesce("least", value_col)).drop("least")
