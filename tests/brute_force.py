"""Naive reference implementations of the parsers and models that share no code with the library."""

import calendar
import csv
import json
import math
import re
from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal
from statistics import fmean

import numpy as np

from tests.support import Record


def classify_request(payload: str) -> tuple[str, int | None, int | None]:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def is_finite_array(value: object, depth: int) -> bool:
        if depth == 0:
            return isinstance(value, float) and math.isfinite(value)
        return isinstance(value, list) and all(
            is_finite_array(item, depth - 1) for item in value
        )

    try:
        data = json.loads(payload, parse_int=float, parse_constant=reject_constant)[
            "data"
        ]
    except (ValueError, TypeError, KeyError):
        data = None
    if not is_finite_array(data, 3):
        return "bad_body", None, None
    widths = [[len(day) for day in sequence] for sequence in data]
    return (
        "ok" if widths == [[10] * 15] else "bad_shape",
        len(data),
        sum(map(sum, widths)),
    )


def parse_extract_line(line: str, types: Sequence[str]) -> list | None:
    """Parse an extract line into typed values, or return None if it is malformed."""
    try:
        (fields,) = csv.reader([line], strict=True)
    except csv.Error:
        return None
    values = []
    for field, dtype in zip(fields, types):
        if field in ("", "NULL", "NaN"):
            values.append(None)
        elif dtype == "string":
            values.append(field)
        elif dtype == "bigint" and re.fullmatch(r"-?[0-9]+(\.0)?", field):
            values.append(int(Decimal(field)))
        elif dtype != "bigint" and re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", field):
            values.append(Decimal(field))
        else:
            return None
    return values if len(fields) == len(types) and values[1] is not None else None


def predict_lstm(model: Record, sequence: Sequence[Sequence[float]]) -> float:
    units = model["units"]
    input_weights = np.reshape(model["input_weights"], (-1, 4 * units))
    recurrent_weights = np.reshape(model["recurrent_weights"], (units, 4 * units))
    h = c = np.zeros(units)
    for x in sequence:
        i, f, g, o = np.split(
            x @ input_weights + h @ recurrent_weights + model["gate_bias"], 4
        )
        c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
        h = np.tanh(c) / (1 + np.exp(-o))
    return float(h @ model["output_weights"] + model["output_bias"])


def convert_weights_to_arrays(model: Record) -> Record:
    """Convert the weight lists to NumPy arrays up front, making ``predict_lstm`` much faster."""
    return {
        name: np.array(v) if isinstance(v, list) else v for name, v in model.items()
    }


def holidays(year: int) -> set[date]:
    def nth_monday(month: int, n: int) -> date:
        mondays = [week[0] for week in calendar.monthcalendar(year, month) if week[0]]
        return date(year, month, mondays[n - 1])

    fixed = {date(year, 1, 1), date(year, 5, 1), date(year, 9, 16), date(year, 12, 25)}
    return fixed | {nth_monday(2, 1), nth_monday(3, 3), nth_monday(11, 3)}


def features(day: Record) -> list[float]:
    stay_date = day["stay_date"]
    weekday_angle = 2 * math.pi * stay_date.weekday() / 7
    month_angle = 2 * math.pi * stay_date.month / 12
    return [
        *(day[name] for name in ("guests", "adults", "children")),
        *(
            math.sin(weekday_angle),
            math.cos(weekday_angle),
            math.sin(month_angle),
            math.cos(month_angle),
        ),
        stay_date.timetuple().tm_yday,
        stay_date.weekday() >= 5,
        stay_date in holidays(stay_date.year),
    ]


def forecast_series(
    model: Record, series: Sequence[Record], horizon: int
) -> list[Record]:
    """Return the daily forecast for one series, or an empty list if its history is insufficient."""
    days = sorted(series, key=lambda day: day["stay_date"])
    adult_ratios: dict[int, list[float]] = {}
    for day in days:
        if day["guests"]:
            adult_ratios.setdefault(day["stay_date"].weekday(), []).append(
                day["adults"] / day["guests"]
            )
    sequence_length = model.get("sequence_length", 15)
    if len(days) < sequence_length or len(adult_ratios) < 7:
        return []

    feature_matrix = np.array([features(day) for day in days], dtype=float)
    mins = feature_matrix.min(axis=0)
    maxs = feature_matrix.max(axis=0)
    ranges = np.where(maxs > mins, maxs - mins, 1)
    history = list((feature_matrix - mins) / ranges)
    forecast = []
    for step in range(1, horizon + 1):
        stay_date = days[-1]["stay_date"] + timedelta(days=step)
        scaled = predict_lstm(model, history[-sequence_length:])
        guests = float(scaled * (maxs[0] - mins[0]) + mins[0])
        adults = guests * fmean(adult_ratios[stay_date.weekday()])
        guest_counts = {"guests": guests, "adults": adults, "children": guests - adults}
        day = {"step": step, "stay_date": stay_date, **guest_counts}
        history.append([scaled, *((features(day) - mins) / ranges)[1:]])
        forecast.append(day)
    return forecast


def compute_guests_and_revenue(day: Record, rate: float = 1200) -> tuple[int, float]:
    return round(day["guests"]), round(day["guests"] * rate, 2)


def group_by_hotel(rows: Sequence[Record]) -> dict[int, list[Record]]:
    rows_by_hotel: dict[int, list[Record]] = {}
    for row in sorted(rows, key=lambda row: row["property_id"]):
        rows_by_hotel.setdefault(row["property_id"], []).append(row)
    return rows_by_hotel
