"""cartwheel: clickstream analytics for an online shop, built on Spark DataFrames.

The library cleans raw logs of views, favourites, cart additions and purchases,
keeps per-user summary tables, and computes conversion funnels, hour-of-day
profiles, next-day retention, best-selling categories, RFM customer segments and
report-ready KPI tables.  Every operator is a ``DataFrame -> DataFrame`` function
built from native Spark expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
