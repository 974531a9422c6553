"""Column expressions for strings, arrays and spans."""

import codecs
import string
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_prepend,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if nested lambdas reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster ``lower`` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def exclusive_prefix_sum(numbers: Column) -> Column:
    """Return the sum of all preceding elements for each element of an integer array.

    Each append copies the array, so long arrays are processed in blocks.
    """
    zero = lit(0).cast("long")

    def scan(values: Column, initial: Column) -> Column:
        totals = aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return F.slice(totals, 1, size(values))

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        block_sums = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
        )
        return flatten(zip_with(blocks, scan(block_sums, zero), scan))

    return let(let(numbers, split_into_blocks), scan_blocks)


def regex_search(text: Column, regex: str, **extra_fields: Column) -> Column:
    """Return a struct of the regex ``matches``, the ``gaps`` around them and any extra fields.

    The regex must not produce empty matches.
    """
    fields = {
        "matches": regexp_extract_all(text, lit(regex), 0),
        "gaps": split(text, regex),
    }
    return struct(
        *[column.alias(name) for name, column in (fields | extra_fields).items()]
    )


def match_starts(search_result: Column) -> Column:
    """Return the start offset, in code points, of each match in a ``regex_search`` result."""
    matches = search_result.matches
    gaps = search_result.gaps
    segment_lengths = transform(
        matches, lambda match, i: length(gaps[i]) + length(match)
    )
    return transform(
        exclusive_prefix_sum(segment_lengths),
        lambda offset, i: (offset + length(gaps[i])).cast("int"),
    )


def redact(text: Column, *span_lists: Column) -> Column:
    """Replace each span (a struct of ``kind``, ``start`` and ``end``) in ``text`` with ``[KIND]``.

    Offsets are in code points. Overlapping spans are merged and take the kind of the earliest
    span, with ties going to the longest.
    """

    def to_sort_key(span: Column) -> Column:
        fields = {
            "start": span.start,
            "shortness": -span.end,
            "end": span.end,
            "kind": span.kind,
        }
        return struct(*[field.alias(name) for name, field in fields.items()])

    def replace_spans(spans: Column, utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def render_segment(span: Column, prev_end: Column) -> Column:
            label = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= prev_end, concat(slice_text(prev_end, span.start), label)
            )

        # A span starts a new merged interval if every span that started before it has ended.
        ends = sort_array(spans.end)
        prev_ends = F.slice(array_prepend(ends, 0), 1, size(spans))
        head = array_join(zip_with(spans, prev_ends, render_segment), "")
        return concat(head, slice_text(array_max(ends), length(text)))

    def redact_if_needed(spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not have to scan from the start of the string.
        redacted = let(encode(text, "UTF-32"), partial(replace_spans, spans))
        return when(size(spans) > 0, redacted).otherwise(text)

    all_spans = concat(*[transform(spans, to_sort_key) for spans in span_lists])
    return let(sort_array(all_spans), redact_if_needed)
