"""Market-basket analytics on Spark: baskets, frequent itemsets, rules and recommendations."""

__version__ = "0.1.0"
