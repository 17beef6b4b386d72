"""Identity resolution: group customer records transitively linked by a shared id or email."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.text import normalise
from sortyard.operators.components import with_component_id
from sortyard.operators.skew import lookup_join
from sortyard.operators.staging import Measured, stage


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Return each record's ``group_id`` (the lowest ``record_id`` in its group) and ``group_size``.

    Records sharing an id or email are represented by the first of them rather than joined pairwise,
    so even a placeholder value shared by a third of all records is a single node in the graph.
    """
    match_keys = customers.select("record_id", "id", normalise("email").alias("email"))
    with_representatives = match_keys
    for key in ("id", "email"):
        shared_keys = _find_multi_record_groups(match_keys.where(F.col(key) != ""), key)
        representatives = shared_keys.select(key, F.col("first").alias(f"by_{key}"))
        with_representatives = lookup_join(
            with_representatives, representatives, [key], keys_from=match_keys
        )
    node = F.coalesce("by_id", "by_email", "record_id")
    nodes = stage(
        with_representatives.select("record_id", node.alias("node"), "by_email")
    ).rows
    members = with_component_id(nodes, nodes.selectExpr("node AS a", "by_email AS b"))
    return lookup_join(
        members, _find_multi_record_groups(members, "component"), ["component"]
    ).select(
        "record_id",
        F.coalesce("first", "record_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def _find_multi_record_groups(records: DataFrame, key: str) -> Measured:
    groups = records.groupBy(key).agg(
        F.min("record_id").alias("first"), F.count("*").alias("size")
    )
    return stage(groups.where(F.col("size") > 1))
