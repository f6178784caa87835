"""basketmine: frequent-itemset (market-basket) mining as Spark DataFrame jobs.

Transactions come in as text lines, scan rows or list-valued baskets; the
library prepares them into baskets, counts and ranks items, mines every
frequent itemset with its exact support (globally, per key, or around a
chosen item) and writes the results. All work runs as Spark SQL plans.
"""

from basketmine.operators.mining import frequent_itemsets

__all__ = ["frequent_itemsets"]
