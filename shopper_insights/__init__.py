"""Shopper Insights: clickstream analytics for an online multi-category shop, on Spark.

The library turns raw view, cart, remove-from-cart and purchase events into
conversion funnels, revenue and product rankings, purchase and discount timing,
session baskets, spend / loyalty / price-band segments and k-means shopper
clusters. Every operator is a pure ``DataFrame -> DataFrame`` function built from
Spark SQL built-ins; jobs in :mod:`shopper_insights.plans` and
:mod:`shopper_insights.streaming` add sources, sinks and scheduling.
"""

__version__ = "0.1.0"
