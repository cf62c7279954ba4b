"""Retail sales cleaning and reporting on Spark.

The package turns the raw feeds of a coffee retailer (customer roster,
product catalogue, point-of-sale files, file manifest, city directory) into
typed tables, audits them, merges duplicate customers, repairs sale amounts
against catalogue prices and reports on cities, products, customers and
months.  Every step is a function from DataFrames to DataFrames, so Catalyst
plans each report end to end.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
