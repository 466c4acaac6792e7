"""Identity resolution across the duplicate contact records created by sales channels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns
from orderloom.operators.graphs import connected_components
from orderloom.skew.joins import skew_join
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, Tables

MIN_PHONE_DIGITS = 8


def _identity_keys() -> Column:
    """Return a contact's normalized email and phone number, with placeholders set to null."""
    email = F.lower(F.trim("email"))
    phone = F.regexp_replace("phone", "[^0-9]+", "")
    return F.array(
        F.when(F.col("email").contains("@"), email),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
    )


def contact_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each contact to a cluster of contacts transitively linked by email or phone.

    Contacts that share a key are linked to the lowest contact ID rather than pairwise, so a
    relay address used by millions adds only one edge per contact.
    """
    contacts = Tables.open(spark, source).contact
    contact_keys = contacts.select(
        F.col("contact_id").alias("src"), F.explode(_identity_keys())
    )
    contact_keys = contact_keys.toDF("src", "key").where("key IS NOT NULL")
    key_stats = contact_keys.groupBy("key").agg(
        *alias_columns(dst=F.min("src"), users=F.count("*"))
    )
    edges = skew_join(contact_keys, key_stats.where("users > 1"), "key").where(
        "src != dst"
    )

    node_components = materialize(
        connected_components(materialize(edges.select("src", "dst")))
    )
    clusters = node_components.groupBy("component").agg(
        *alias_columns(lowest=F.min("node"), size=F.count("*"))
    )
    members = skew_join(node_components, clusters, "component").withColumnRenamed(
        "node", "contact_id"
    )
    return contacts.join(members, "contact_id", "left").selectExpr(
        "contact_id",
        "coalesce(lowest, contact_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )
