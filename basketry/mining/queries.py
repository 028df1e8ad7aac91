"""Query entry points that run the mining jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from basketry.mining import anchors, cart_flow, itemsets, lookalikes, pairs
from basketry.mining.baskets import gather_baskets
from basketry.sources.datasets import read_lines


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for all product pairs that share at least five baskets."""
    return pairs.pair_affinity(gather_baskets(read_lines(spark, data_dir)))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into communities connected by strong co-purchase links."""
    return pairs.product_communities(gather_baskets(read_lines(spark, data_dir)))


def anchor_product_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three products most often bought with each anchor product (the first item added to a cart)."""
    return anchors.top_products_per_anchor(read_lines(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to four products."""
    return itemsets.frequent_itemsets(gather_baskets(read_lines(spark, data_dir)))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find association rules for cross-selling with a confidence of at least 25%."""
    return itemsets.association_rules(gather_baskets(read_lines(spark, data_dir)))


def cart_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of products over add-to-cart transitions."""
    return cart_flow.cart_flow_rank(read_lines(spark, data_dir))


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers whose product sets have a Jaccard similarity of at least 40%."""
    return lookalikes.similar_customers(read_lines(spark, data_dir))
