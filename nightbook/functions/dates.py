"""Date parsing and elapsed-time helpers, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    extract,
    lit,
    timestamp_add,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

# A plain cast would also accept partial dates such as "2020-03", and the year 0.
_ISO_DATE_PATTERN = r"^ *+(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?+ *+\z"


def parse_date_text(text: Column, pattern: str | None = None) -> Column:
    """Parse ``text`` as a timestamp, returning null if it is invalid.

    Accepts ``YYYY-MM-DD`` and ``YYYY-MM-DD HH:MM:SS`` by default; pass a Spark datetime
    ``pattern`` to use instead. Leading and trailing spaces are ignored.
    """
    if pattern:
        # Parse as UTC, which has no daylight saving gaps, then drop the time zone.
        instant = try_to_timestamp(concat(trim(text), lit(" Z")), lit(f"{pattern} X"))
        return timestamp_add(
            "MICROSECOND", unix_micros(instant), start_of_day(date(1970, 1, 1))
        )
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods, so 15:00 to 10:00 the next day is 0."""
    return extract(lit("DAY"), end - start).cast("long")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")
