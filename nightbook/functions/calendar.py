"""Calendar features for a date column: date parts, cyclic encodings and public holidays."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, cos, dayofmonth, dayofyear, sin

from nightbook.functions.numbers import snap_to_zero


@dataclass(frozen=True)
class Holidays:
    """Annually recurring holiday rules, plus one-off dates."""

    month_and_day: Sequence[tuple[int, int]] = ()
    month_and_nth_monday: Sequence[tuple[int, int]] = ()
    extra_dates: Sequence[date] = ()

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse fixed-date, n-th Monday and one-off rules, e.g. ``12-25,02-mon1,2020-04-10``."""
        fixed_dates, nth_mondays, extra_dates = [], [], []
        for rule in text.replace(",", " ").split():
            if monday_match := re.fullmatch(r"(0[1-9]|1[0-2])-mon([1-5])", rule):
                nth_mondays.append((int(monday_match[1]), int(monday_match[2])))
            elif re.fullmatch(r"\d\d-\d\d", rule):
                leap_year_date = date.fromisoformat(f"2000-{rule}")
                fixed_dates.append((leap_year_date.month, leap_year_date.day))
            else:
                extra_dates.append(date.fromisoformat(rule))
        return cls(tuple(fixed_dates), tuple(nth_mondays), tuple(extra_dates))

    def __str__(self) -> str:
        fixed_dates = [f"{month:02}-{day:02}" for month, day in self.month_and_day]
        nth_mondays = [
            f"{month:02}-mon{nth}" for month, nth in self.month_and_nth_monday
        ]
        return ",".join([*fixed_dates, *nth_mondays, *map(str, self.extra_dates)])


# Mexico's seven annual statutory holidays.
MEXICAN_HOLIDAYS = Holidays(
    month_and_day=((1, 1), (5, 1), (9, 16), (12, 25)),
    month_and_nth_monday=((2, 1), (3, 3), (11, 3)),
)


def _matches_month_pair(
    day: Column, ordinal: Column, pairs: Sequence[tuple[int, int]]
) -> Column:
    return (F.month(day) * 100 + ordinal).isin([month * 100 + n for month, n in pairs])


def is_movable_holiday(day: Column, holidays: Holidays = MEXICAN_HOLIDAYS) -> Column:
    """Return whether ``day`` is a holiday defined as the n-th Monday of a month."""
    week_of_month = ceil(dayofmonth(day) / 7)
    return (F.weekday(day) == 0) & _matches_month_pair(
        day, week_of_month, holidays.month_and_nth_monday
    )


def is_holiday(day: Column, holidays: Holidays = MEXICAN_HOLIDAYS) -> Column:
    """Return whether ``day`` is a holiday. Rules are evaluated inline to avoid a calendar join."""
    is_fixed = _matches_month_pair(day, dayofmonth(day), holidays.month_and_day)
    return (
        is_fixed
        | is_movable_holiday(day, holidays)
        | day.isin(list(holidays.extra_dates))
    )


def calendar_parts(day: Column) -> dict[str, Column]:
    """Return the weekday (Monday is 0), month, day of year and a 0/1 weekend flag."""
    weekday = F.weekday(day)
    return {
        "weekday": weekday,
        "month": F.month(day),
        "day_of_year": dayofyear(day),
        "is_weekend": (weekday >= 5).cast("int"),
    }


def cyclic_encode(name: str, value: Column, period: int) -> dict[str, Column]:
    """Encode ``value`` as sine and cosine, so the end of a period is adjacent to its start."""
    angle = value * (2 * math.pi) / period
    return {
        f"{name}_sin": snap_to_zero(sin(angle)),
        f"{name}_cos": snap_to_zero(cos(angle)),
    }


def calendar_columns(
    day: Column, holidays: Holidays = MEXICAN_HOLIDAYS
) -> dict[str, Column]:
    """Return all date-derived features, keyed by column name."""
    parts = calendar_parts(day)
    return {
        **parts,
        **cyclic_encode("weekday", parts["weekday"], 7),
        **cyclic_encode("month", parts["month"], 12),
        "is_holiday": is_holiday(day, holidays).cast("int"),
    }
