"""Subscriber graph analysis: household entity resolution and call graph metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.billing.ledger import compute_subscriber_debt
from airledger.functions.formats import ascii_lower
from airledger.functions.money import zero_if_null, total
from airledger.operators.graph import (
    connected_components,
    find_nearest_sources,
    page_rank,
)
from airledger.operators.skew import lookup, materialize_if_large
from airledger.sources.scratch import materialize

PAGERANK_ITERATIONS = 10
PAGERANK_DAMPING = 0.85


def get_flagged_subscribers(notifications: DataFrame) -> DataFrame:
    """Return the IDs of subscribers ever sent a fraud alert, regardless of delivery status."""
    alerts = notifications.filter(F.col("notification_type") == "Fraud alert")
    return alerts.select("subscriber_id").distinct()


def resolve_households(subscribers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each subscriber's household (connected component), with its size and total debt.

    Subscribers match on e-mail address (ASCII case-insensitive), or on full name and date of birth.
    Each is linked only to the lowest ID with the same match key, so common keys do not cause an
    all-pairs join.
    """
    email = ascii_lower(F.col("email_address"))
    name_and_dob = F.array(
        "first_name", "last_name", F.col("date_of_birth").cast("string")
    )
    match_keys = F.array(
        F.when(email.isNotNull(), F.array(email)),
        F.when(F.col("date_of_birth").isNotNull(), name_and_dob),
    )
    subscriber_keys = subscribers.select(
        F.col("subscriber_id").alias("src"), F.explode(match_keys).alias("detail")
    ).dropna()
    shared_keys = (
        subscriber_keys.groupBy("detail")
        .agg(F.min("src").alias("dst"), F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
    )
    components = connected_components(
        lookup(subscriber_keys, materialize_if_large(shared_keys), ["detail"], "inner")
    )
    members = materialize(
        subscribers.join(
            components.toDF("subscriber_id", "component"), "subscriber_id", "left"
        )
        .join(compute_subscriber_debt(invoices), "subscriber_id", "left")
        .select(
            "subscriber_id",
            F.coalesce("component", "subscriber_id").alias("group"),
            "debt",
        )
    )
    households = members.groupBy("group").agg(
        F.min("subscriber_id").alias("group_id"),
        F.count("*").alias("group_size"),
        total("debt").alias("group_debt"),
    )
    return lookup(members, households, ["group"], "inner").drop("group", "debt")


def build_call_graph(subscribers: DataFrame, cdrs: DataFrame) -> DataFrame:
    """Build edges between subscriber IDs, excluding self-loops; ``weight`` counts outbound CDRs."""
    caller = F.col("subscriber_msisdn")
    callee = F.col("destination_number")
    edges = (
        cdrs.filter((F.col("call_direction") == "OUTBOUND") & (caller != callee))
        .groupBy(caller, callee)
        .agg(F.count("*").alias("weight"))
    )
    for join_key, id_column in (
        ("destination_number", "dst"),
        ("subscriber_msisdn", "src"),
    ):
        id_lookup = subscribers.select("msisdn", "subscriber_id").toDF(
            join_key, id_column
        )
        edges = lookup(edges, id_lookup, [join_key], "inner", costly=True)
    return edges.select("src", "dst", "weight")


def compute_distance_to_flagged(
    subscribers: DataFrame, cdrs: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Count hops from each subscriber to the nearest flagged one in the undirected call graph."""
    subscriber_ids = subscribers.select("subscriber_id")
    nearest_sources = find_nearest_sources(
        build_call_graph(subscribers, cdrs),
        get_flagged_subscribers(notifications).toDF("node"),
    )
    distances = nearest_sources.toDF("subscriber_id", "hops", "nearest_flagged_id")
    return subscriber_ids.join(distances, "subscriber_id", "left")


def compute_subscriber_pagerank(subscribers: DataFrame, cdrs: DataFrame) -> DataFrame:
    """Compute each subscriber's PageRank ``score`` and in-degree (``callers``) in the call graph."""
    edges = materialize(build_call_graph(subscribers, cdrs))
    nodes = subscribers.select(F.col("subscriber_id").alias("node"))
    in_degrees = edges.groupBy(F.col("dst").alias("node")).count()
    return (
        page_rank(nodes, edges, PAGERANK_ITERATIONS, PAGERANK_DAMPING)
        .join(in_degrees, "node", "left")
        .select(
            F.col("node").alias("subscriber_id"),
            "score",
            zero_if_null("count").alias("callers"),
        )
    )
