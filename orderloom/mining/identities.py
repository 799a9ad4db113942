"""Identity resolution: find the accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from orderloom.operators.components import connected_components
from orderloom.operators.dedup import POSITION_COLUMN
from orderloom.operators.joins import Lookup, enrich
from orderloom.storage.scratch import materialize


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by shared buyer ids.

    Returns each account with its `identity_id` (the group's smallest account id) and the group's account
    and buyer id counts. Accounts that share a buyer id are linked only to the smallest of them (`holder`),
    so the number of edges grows linearly rather than quadratically.
    """
    customer_ids = customers.select(
        POSITION_COLUMN, "customer_id", "customer_unique_id"
    ).dropna(subset="customer_id")
    min_accounts = (
        customer_ids.dropna()
        .groupBy("customer_unique_id")
        .agg(F.min("customer_id").alias("holder"))
    )
    with_min_account = enrich(
        customer_ids,
        Lookup(min_accounts, "customer_unique_id"),
        spread_by=POSITION_COLUMN,
    )
    edges = materialize(with_min_account.drop(POSITION_COLUMN).distinct())
    components = connected_components(
        edges.filter("customer_id != holder").select("customer_id", "holder")
    )
    accounts = materialize(
        edges.groupBy("customer_id")
        .agg(count_if(col("customer_id") == col("holder")).alias("held"))
        .join(components.toDF("customer_id", "component"), "customer_id", "left")
        .withColumn("component", coalesce("component", "customer_id"))
    )
    identities = accounts.groupBy("component").agg(
        F.min("customer_id").alias("identity_id"),
        count("*").alias("account_count"),
        F.sum("held").alias("buyer_id_count"),
    )
    return enrich(
        accounts, Lookup(identities, "component"), spread_by="customer_id"
    ).drop("component", "held")
