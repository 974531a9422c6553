"""Regular expressions for validating CSV records and their numeric fields."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.types import DataType, DecimalType, IntegralType

NULL_MARKERS = ("NULL", "NaN", "")

# Spark CSV options for escaping quotes by doubling them. Backslash and NUL are then not escapes.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# A quoted, unquoted or empty field. Possessive quantifiers prevent stack overflow on long fields.
ANY_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
ANY_RECORD_PATTERN = rf"^{ANY_FIELD_PATTERN}(?:,{ANY_FIELD_PATTERN})*+\z"


def field_pattern(data_type: DataType) -> str:
    """Return a regex matching a nullable field of ``data_type``.

    Integers may end in ``.0``, as written by tools without nullable integer types. Numbers are limited
    to 30 integer digits, excluding leading zeros, so that they fit the widest decimal type.
    """
    if isinstance(data_type, IntegralType):
        fraction = r"(?:\.0)?"
    elif isinstance(data_type, DecimalType):
        fraction = rf"(?:\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
    else:
        return ANY_FIELD_PATTERN
    unquoted = "|".join([rf"-?0*\d{{1,30}}+{fraction}", *NULL_MARKERS])
    return f'(?:{unquoted}|"(?:{unquoted})")'


def record_pattern(field_patterns: Iterable[str]) -> str:
    """Return a regex matching a line with exactly the given fields."""
    return rf"^{','.join(field_patterns)}\z"


def is_present(text: Column) -> Column:
    """Return whether a field holds a value other than a null marker."""
    return ~text.isin(*NULL_MARKERS)
