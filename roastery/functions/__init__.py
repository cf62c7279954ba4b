"""Column expressions shared by the jobs: exact ratios, name matching, dates."""

from roastery.functions.dates import parse_sale_date
from roastery.functions.measures import quotient, ratio
from roastery.functions.names import name_key

__all__ = ["name_key", "parse_sale_date", "quotient", "ratio"]
