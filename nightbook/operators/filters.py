"""User-facing filters for reports and exports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from nightbook.functions.dates import start_of_day
from nightbook.schemas import BOOKING_DATE_COLUMNS, BOOKING_MONTH, FACET_COLUMNS


def in_date_range(
    column: str, start: date | None = None, end: date | None = None
) -> Column:
    """Return whether ``column`` is between 00:00 on ``start`` and 00:00 on ``end``, inclusive.

    Both bounds are optional. Null dates never match.
    """
    timestamp = col(column)
    condition = (
        timestamp.isNotNull() if start is None else timestamp >= start_of_day(start)
    )
    return condition if end is None else condition & (timestamp <= start_of_day(end))


def filter_date_range(
    df: DataFrame, column: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep rows matching ``in_date_range``, pruning booking-month partitions where possible."""
    if column == "booked_on" and BOOKING_MONTH in df.columns:
        first_month = (start or date.min).replace(day=1)
        df = df.filter(
            col(BOOKING_MONTH).between(str(first_month), str(end or date.max))
        )
    return df.filter(in_date_range(column, start, end))


def matches_facets(selections: Mapping[str, Sequence[str]]) -> Column:
    """Return whether a row matches every selection. An empty selection matches any non-null value."""
    condition = lit(True)
    for name, values in selections.items():
        condition &= col(name).isin(list(values)) if values else col(name).isNotNull()
    return condition


def filter_facets(df: DataFrame, selections: Mapping[str, Sequence[str]]) -> DataFrame:
    """Keep rows that satisfy ``matches_facets``."""
    return df.filter(matches_facets(selections))


@dataclass(frozen=True)
class BookingFilter:
    """A date range and facet selections. The default matches rows with non-null date and facets."""

    start: date | None = None
    end: date | None = None
    channels: Sequence[str] = ()
    statuses: Sequence[str] = ()
    room_types: Sequence[str] = ()
    date_column: str = "booked_on"

    def __post_init__(self) -> None:
        if self.date_column not in BOOKING_DATE_COLUMNS:
            raise ValueError(
                f"The date column must be one of {BOOKING_DATE_COLUMNS}, not {self.date_column!r}"
            )

    @property
    def _facets(self) -> dict[str, Sequence[str]]:
        return dict(zip(FACET_COLUMNS, (self.channels, self.statuses, self.room_types)))

    def condition(self) -> Column:
        """Return this filter as a predicate on enriched bookings."""
        return in_date_range(self.date_column, self.start, self.end) & matches_facets(
            self._facets
        )

    def apply(self, enriched: DataFrame) -> DataFrame:
        """Return the enriched bookings that match this filter."""
        date_filtered = filter_date_range(
            enriched, self.date_column, self.start, self.end
        )
        return filter_facets(date_filtered, self._facets)

    def narrow(self, enriched: DataFrame) -> DataFrame:
        """Filter like ``apply``, but allow nulls in date and facet columns with no criteria set."""
        if self.start or self.end:
            enriched = filter_date_range(
                enriched, self.date_column, self.start, self.end
            )
        return filter_facets(
            enriched, {name: v for name, v in self._facets.items() if v}
        )


NO_FILTER = BookingFilter()
