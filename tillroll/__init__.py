"""tillroll: retail sales analytics on Spark.

Raw retail extracts (products, stores, a city lookup, a calendar and sales lines) are
cleaned, validated, loaded into a star schema in full or incrementally, and summarised
as revenue, quantity and margin KPIs, data-quality profiles and distribution tables.
Every job is a DataFrame plan that Spark partitions and shuffles; nothing is gathered
on the driver beyond scalar statistics and small reports.
"""

__all__ = ["session", "schemas"]
