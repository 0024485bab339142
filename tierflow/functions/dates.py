"""Long English dates such as ``January 7, 2018``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve English month names, January to December, as written in full in the exports.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

LONG_DATE_TEXT = r"\A(?:" + "|".join(MONTH_NAMES) + r") [0-9]{1,2}, [0-9]{4}\z"
LONG_DATE_PATTERN = "MMMM d, yyyy"


def is_long_date_text(c: Column | str) -> Column:
    """True when the text has the long date form: month name, 1-2 digit day, comma, 4-digit year."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(LONG_DATE_TEXT)


def long_date_to_date(c: Column | str) -> Column:
    """Parse a long English date; other forms, abbreviations, impossible days or spaces at the
    ends give NULL. Spark's parser is strict, so ``February 30, 2018`` is rejected."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_long_date_text(c), F.try_to_date(c, LONG_DATE_PATTERN))
