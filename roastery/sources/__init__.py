"""Readers of the raw feeds, the typed loads and the table writers."""

from roastery.sources.loads import load_cities, load_customers, load_products, load_sales
from roastery.sources.raw import RawTables, read_raw_tables
from roastery.sources.tables import read_table, write_table

__all__ = [
    "RawTables", "load_cities", "load_customers", "load_products", "load_sales",
    "read_raw_tables", "read_table", "write_table",
]
