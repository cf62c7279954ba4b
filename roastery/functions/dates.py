"""Parsing of the exported month/day/year sale dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month and day take one or two digits; the year takes exactly four and isn't 0000.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}$"
US_DATE_FORMAT = "M/d/yyyy"


def parse_sale_date(col: Column | str, fmt: str = US_DATE_FORMAT, pattern: str = US_DATE_PATTERN) -> Column:
    """A DATE from month/day/year text; NULL for anything else.

    Impossible dates (2/30/2024), ISO text, blanks around the text, empty
    text and the ``\\N`` marker all give NULL instead of failing the job.
    """
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.rlike(pattern), F.try_to_date(text, fmt)).cast("date")
