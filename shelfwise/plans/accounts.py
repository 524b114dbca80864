"""Customer accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import normalize_email
from shelfwise.operators.components import connected_components
from shelfwise.session import materialize


def linked_customer_accounts(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """The person behind each customer id of either table, deleted ones included.

    Accounts belong together if any of their rows, old or new, share an email
    (case and outer spaces aside), also through other accounts. Missing and empty
    emails link nothing. Returns customer_id, person_id (the person's smallest
    customer_id) and accounts (how many ids the person has).
    """
    seen = customers.select("customer_id", normalize_email("email").alias("email"))
    seen = materialize(seen.union(changes.select("customer_id", normalize_email("email"))).distinct(), "accounts")
    # Each email ties its accounts to the smallest of them, not to each other.
    named = seen.where("email != ''")
    smallest = named.groupBy("email").agg(F.min("customer_id").alias("b"))
    links = named.join(smallest, "email").select(F.col("customer_id").alias("a"), "b")
    people = connected_components(links).select(F.col("node").alias("customer_id"), F.col("component").alias("person_id"))
    ids = seen.select("customer_id").distinct().join(people, "customer_id", "left")
    ids = ids.select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))
    return ids.join(ids.groupBy("person_id").agg(F.count("*").alias("accounts")), "person_id").select("customer_id", "person_id", "accounts")
