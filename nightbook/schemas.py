"""Table schemas and the column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY_TYPE = DecimalType(18, 2)
MONEY_TOTAL_TYPE = DecimalType(28, 2)


def fields(data_type: DataType, *names: str) -> list[StructField]:
    """Build a nullable field of ``data_type`` for each name."""
    return [StructField(name, data_type) for name in names]


def with_alt_columns(*names: str) -> tuple[str, ...]:
    """Return the given measure columns followed by their auxiliary ``alt_`` columns."""
    return (*names, *(f"alt_{name}" for name in names))


HOTEL_KEYS = ("property_id",)
HEADCOUNT_COLUMNS = ("guests", "adults", "children")
BOOKING_DATE_COLUMNS = ("booked_on", "arrival", "departure")
AUDIT_DATE_COLUMNS = (
    "extracted_on",
    "registered_on",
    "registered_at",
    "booked_at",
    "arrival_at",
    "departure_at",
    "changed_on",
    "changed_at",
)
DATE_COLUMNS = BOOKING_DATE_COLUMNS + AUDIT_DATE_COLUMNS
TEXT_COLUMNS = (
    "booked_raw",
    "arrival_raw",
    "departure_raw",
    "registered_raw",
    "changed_raw",
    "booking_flag",
    "alt_booking_flag",
    "source_code",
    "booking_code",
    "state_code",
    "postal_code",
    "guest_email",
    "guest_name",
    "currency_code",
    "channel_name",
    "remarks",
)
PII_COLUMNS = ("guest_email", "guest_name")
BOOKING_MEASURES = (*HEADCOUNT_COLUMNS, "nights", "rooms", "amount")
RAW_MEASURES = with_alt_columns(*BOOKING_MEASURES, "guest_slots")
CONTINUOUS_MEASURES = with_alt_columns(*HEADCOUNT_COLUMNS, "nights", "amount")
CHANNEL_PAIR_COLUMNS = ("channel_id", "channel_name")
FACET_COLUMNS = ("channel", "status", "room_type")
# Partition column of the enriched bookings: ``booked_on`` truncated to the first of the month.
BOOKING_MONTH = "booking_month"

_BOOKING_FIELDS = [
    *fields(LongType(), "booking_id", "property_id"),
    *fields(StringType(), *BOOKING_DATE_COLUMNS),
    *fields(
        LongType(), *HEADCOUNT_COLUMNS, "nights", "rooms", "room_type_id", "channel_id"
    ),
    *fields(MONEY_TYPE, "amount"),
    *fields(LongType(), "country_id", "package_id", "agency_id", "status_id"),
]
_FALLBACK_FIELDS = fields(LongType(), "alt_adults", "alt_children")

BOOKING_COLUMNS = tuple(field.name for field in _BOOKING_FIELDS)
CLEANING_INPUT_COLUMNS = tuple(
    field.name for field in _BOOKING_FIELDS + _FALLBACK_FIELDS
)

RESERVATIONS = StructType(
    _BOOKING_FIELDS
    + fields(LongType(), "segment_id", "alt_guests")
    + _FALLBACK_FIELDS
    + fields(LongType(), "alt_nights", "alt_rooms")
    + fields(MONEY_TYPE, "alt_amount")
    + fields(LongType(), "guest_slots", "alt_guest_slots")
    + fields(StringType(), *AUDIT_DATE_COLUMNS, *TEXT_COLUMNS)
)
CHANNELS = StructType(
    fields(LongType(), "channel_id") + fields(StringType(), "channel_code", "channel")
)
STATUSES = StructType(
    fields(LongType(), "status_id") + fields(StringType(), "status_code", "status")
)
ROOM_TYPES = StructType(
    fields(LongType(), "room_type_id")
    + fields(StringType(), "room_type_code", "room_type")
    + fields(LongType(), "capacity")
    + fields(StringType(), "room_class")
)

EXTRACT_LINES = StructType(
    fields(LongType(), "line_id")
    + fields(StringType(), "file_name")
    + fields(LongType(), "line_no")
    + fields(StringType(), "line_text")
)
EXTRACT_RECORD = StructType(
    _BOOKING_FIELDS
    + _FALLBACK_FIELDS
    + fields(StringType(), "guest_name", "changed_at")
)
CURRENT_BOOKINGS = StructType(
    _BOOKING_FIELDS
    + _FALLBACK_FIELDS
    + fields(TimestampNTZType(), "changed_at")
    + fields(StringType(), "origin")
    + fields(LongType(), "line_id")
)
DAILY_OCCUPANCY = StructType(
    fields(LongType(), *HOTEL_KEYS)
    + fields(DateType(), "stay_date")
    + fields(LongType(), *HEADCOUNT_COLUMNS, "stays")
)

SCORING_REQUESTS = StructType(
    fields(LongType(), "request_id")
    + fields(TimestampNTZType(), "received_at")
    + fields(LongType(), "property_id")
    + fields(StringType(), "payload")
)
WEIGHT_COLUMNS = ("input_weights", "recurrent_weights", "gate_bias", "output_weights")
MODEL_FIELDS = (
    fields(IntegerType(), "units")
    + fields(ArrayType(DoubleType()), *WEIGHT_COLUMNS)
    + fields(DoubleType(), "output_bias")
)
# Per-series models also record the length of their lookback window, in days.
SERIES_MODEL_FIELDS = MODEL_FIELDS + fields(IntegerType(), "sequence_length")
MODEL_VERSIONS = StructType(
    fields(LongType(), "model_version")
    + fields(TimestampNTZType(), "saved_at")
    + MODEL_FIELDS
)
