"""Identity resolution across leads and visitors, and audience overlap estimation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.bookings.channels import get_marketing_source
from funnel_analytics.functions.text import normalize_email
from funnel_analytics.operators.graph import connected_components
from funnel_analytics.operators.joins import skew_aware_join, salted_join
from funnel_analytics.sources.scratch import materialize

# Up to 2^14 hashes per audience: exact below that, with a standard error of 0.8% above.
_SKETCH_BITS = 14
# Each scan task builds one sketch per audience. These are merged in two stages over this many tasks.
_MERGE_TASKS = 256


def resolve_contacts(
    owners: DataFrame, feed: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Map each linked lead, visitor and email to a contact, with its node and booking counts.

    Leads and visitors link only to emails, and usually to just one. Each is first collapsed into
    its minimum email, so connected components are computed only for the few emails that share a
    lead or visitor.
    """

    def build_edges(
        df: DataFrame, node_type: str, key_col: str, email_col: str
    ) -> DataFrame:
        node = F.concat(F.lit(f"{node_type}:"), key_col)
        return df.select(node.alias("node"), _email_node(email_col)).dropna()

    edges = build_edges(owners, "lead", "lead_id", "lead_email").union(
        build_edges(feed, "visitor", "visitor_key", "email")
    )
    edges = materialize(edges.distinct(), "contact-links")
    min_emails = edges.groupBy("node").agg(F.min("email").alias("anchor"))
    email_edges = skew_aware_join(edges, min_emails, "node", "inner").select(
        "email", "anchor"
    )
    components = connected_components(email_edges.toDF("a", "b"))

    def with_contact_id(df: DataFrame, id_col: str) -> DataFrame:
        # 'email:' sorts before the other prefixes, so a contact's minimum node is its minimum email.
        joined = salted_join(
            df, components.toDF("email", "component"), "email", "left", id_col
        )
        return joined.select(
            id_col, F.coalesce("component", "email").alias("contact_id")
        )

    emails = edges.select(F.col("email").alias("node"), "email").distinct()
    nodes = with_contact_id(emails.union(min_emails), "node")
    invitees = bookings.select(_email_node("invitee_email"), "booking_id").dropna()
    contact_bookings = with_contact_id(invitees, "booking_id")
    node_counts = nodes.groupBy("contact_id").agg(F.count("*").alias("contact_nodes"))
    booking_counts = (
        contact_bookings.distinct()
        .groupBy("contact_id")
        .agg(F.count("*").alias("contact_bookings"))
    )
    totals = node_counts.join(booking_counts, "contact_id", "left").fillna(0)
    return skew_aware_join(nodes, totals, "contact_id", "inner").select(
        "node", *totals.columns
    )


def estimate_audience_overlap(bookings: DataFrame, feed: DataFrame) -> DataFrame:
    """Estimate union and intersection sizes for each pair of audiences (the sources and 'video').

    Each audience is aggregated into one theta sketch, which avoids a self-join on individual emails.
    """
    audience_emails = bookings.select(
        get_marketing_source(), normalize_email("invitee_email")
    ).union(feed.select(F.lit("video"), normalize_email("email")))
    sketches = materialize(
        audience_emails.toDF("audience", "email")
        .dropna()
        .groupBy("audience", F.spark_partition_id() % _MERGE_TASKS)
        .agg(F.theta_sketch_agg("email", _SKETCH_BITS).alias("sketch"))
        .groupBy("audience")
        .agg(F.theta_union_agg("sketch", _SKETCH_BITS).alias("sketch")),
        "audiences",
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        sketches.toDF("audience_a", "a")
        .withColumn("names", sketches.agg(F.collect_list("audience")).scalar())
        .withColumn(
            "audience_b",
            F.explode(F.filter("names", lambda b: b > F.col("audience_a"))),
        )
        .join(sketches.toDF("audience_b", "b"), "audience_b")
        .select(
            "audience_a",
            "audience_b",
            union_size.alias("union_size"),
            F.least(intersection_size, union_size).alias("shared"),
        )
    )


def _email_node(email_col: str) -> Column:
    return F.concat(F.lit("email:"), normalize_email(email_col)).alias("email")
