"""Column expressions shared by every job.

Each helper returns a ``Column`` built only from Spark's own functions, so the
expressions stay inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is stored as an exact decimal so that sums do not depend on row order.
MONEY = "decimal(12,2)"

# A date written exactly as yyyy-MM-dd; whether it is a real day is left to the cast.
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Season of each month number: December, January and February are winter.
SEASONS = ["Winter", "Winter", "Spring", "Spring", "Spring", "Summer", "Summer", "Summer",
           "Fall", "Fall", "Fall", "Winter"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c: str | Column) -> Column:
    """Price text with the currency sign and thousands separators removed."""
    return F.translate(_col(c), "$,", "")


def parse_money(c: str | Column) -> Column:
    """Parse price text such as ``$1,250.00`` into ``decimal(12,2)``; null when it is not a number."""
    return money_text(c).try_cast(MONEY)


def is_money(c: str | Column) -> Column:
    """True when the text is a price that :func:`parse_money` accepts (null input gives false)."""
    return F.coalesce(parse_money(c).isNotNull(), F.lit(False))


def parse_iso_date(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date; malformed text and impossible days give null.

    The layout is checked first (one-digit months, blanks and other layouts fail);
    the cast then rejects days that do not exist. This is several times cheaper per
    row than parsing with a date pattern.
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE_TEXT), c.try_cast("date"))


def id_text(c: str | Column) -> Column:
    """An integer id as decimal text, never through a floating point value."""
    return _col(c).cast("bigint").cast("string")


def flag_to_int(c: str | Column) -> Column:
    """Calendar flag: ``t`` gives 1, ``f`` gives 0, anything else null."""
    c = _col(c)
    return F.when(c == "t", F.lit(1)).when(c == "f", F.lit(0)).otherwise(F.lit(None).cast("int"))


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "MM")


def months_touched(start: str | Column, end: str | Column) -> Column:
    """Month numbers of every calendar month from ``start``'s month to ``end``'s month, in order.

    Both ends are cut to the first of their month before stepping, so 31 January to
    1 February gives ``[1, 2]``; a span longer than a year repeats numbers.
    """
    steps = F.sequence(month_start(start), month_start(end), F.expr("INTERVAL 1 MONTH"))
    return F.transform(steps, lambda m: F.month(m))


def season_of_month(m: str | Column) -> Column:
    """Season name of a month number (1-12)."""
    return F.element_at(F.array(*[F.lit(s) for s in SEASONS]), _col(m))


def local_date(as_of: str | Column, tz: str) -> Column:
    """Calendar date of a UTC instant in the time zone ``tz``."""
    instant = F.lit(as_of).cast("timestamp_ntz") if isinstance(as_of, str) else as_of
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), instant))
