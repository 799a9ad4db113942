"""Mining jobs that read an extract's `raw_` tables from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.mining.copurchases import (
    mine_category_itemsets,
    compute_product_centrality,
    find_product_pairs,
)
from orderloom.mining.identities import resolve_identities
from orderloom.sources.extract import Extract


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into customer identities by shared buyer ids."""
    return resolve_identities(Extract.from_parquet(spark, data_dir).customers)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs, which the fact table can't show because it has one product per order."""
    return find_product_pairs(Extract.from_parquet(spark, data_dir).items)


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return compute_product_centrality(Extract.from_parquet(spark, data_dir).items)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category itemsets of any size that frequently occur in the same order."""
    extract = Extract.from_parquet(spark, data_dir)
    return mine_category_itemsets(extract.items, extract.products)
