"""Identity resolution across customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import left_join
from tillhouse.sources.scratch import materialise


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customer ids that are transitively linked by shared email addresses.

    Returns each `customer_id` with its cluster's smallest id, id count and email count.
    Addresses without '@' are ignored.
    """
    customer_id = col("customer_id")
    owner = col("owner")
    valid_email = when(col("email").contains("@"), col("email")).alias("email")
    customer_emails = customers.select(customer_id, valid_email).distinct()

    # Link each account to the email's owner (its smallest id) to avoid generating all pairs.
    email_owners = customer_emails.groupBy("email").agg(
        F.min(customer_id).alias("owner")
    )
    edges = left_join(customer_emails, {"email": email_owners}, "many_to_one").select(
        customer_id, owner
    )
    edges = materialise(edges, "identity-links")
    components = connected_components(edges.toDF("a", "b")).toDF(
        "customer_id", "component"
    )

    # Count each email only for its owner, so that cluster totals do not double-count it.
    accounts = edges.groupBy(customer_id).agg(
        count_if(customer_id == owner).alias("emails")
    )
    members = accounts.join(components, "customer_id", "left").withColumn(
        "component", coalesce("component", "customer_id")
    )
    clusters = members.groupBy("component").agg(
        F.min(customer_id).alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.sum("emails").alias("cluster_emails"),
    )
    clusters = materialise(clusters, "identity-clusters")
    return left_join(members, {"component": clusters}, "many_to_one").drop(
        "component", "emails"
    )
