"""Buyer accounts linked through shared contact emails.

A group is a connected component of accounts, named by its smallest user id.
Every account is linked with the smallest one that used the same email, so an
email that a third of all users share gives one link per user and is combined
before it is shuffled. ``components`` then joins the links in a number of
rounds that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.operators.components import components
from tillroll.operators.narrow import settled

# Leading or trailing white space of any kind (Unicode-aware).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalised_email(c: str = "contact_email"):
    return F.lower(F.regexp_replace(F.col(c), _EDGE_SPACE, ""))


def contact_edges(feed: DataFrame) -> DataFrame:
    """Distinct (user_id, email) links from records with both a user and a non-empty contact email."""
    return (
        feed.where(F.col("user_id").isNotNull() & F.col("contact_email").isNotNull())
        .select("user_id", normalised_email().alias("email"))
        .where(F.col("email") != "")
        .distinct()
    )


def connected_users(edges: DataFrame) -> DataFrame:
    """``(user_id, label)``: the smallest user id reachable through shared emails."""
    edges = settled(edges)
    smallest = edges.groupBy("email").agg(F.min("user_id").alias("b"))
    links = edges.join(smallest, "email").select(F.col("user_id").alias("a"), "b")
    moved = components(links).withColumnRenamed("id", "user_id")
    users = edges.select("user_id").distinct()
    return users.join(moved, "user_id", "left").select("user_id", F.coalesce("component_id", "user_id").alias("label"))


def shared_contact_user_groups(feed: DataFrame) -> DataFrame:
    """Users in groups of two or more linked accounts: group id (smallest member) and group size."""
    labels = connected_users(contact_edges(feed))
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return (
        labels.join(sizes.where(F.col("group_size") >= 2), "label")
        .select("user_id", F.col("label").alias("group_id"), "group_size")
    )


def shared_contact_user_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return shared_contact_user_groups(tables.order_feed(spark, folder))
