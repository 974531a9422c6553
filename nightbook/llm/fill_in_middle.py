"""Fill-in-the-middle (FIM) transformation of training text (Bavarian et al.).

Each batch of texts is indexed by one wavelet matrix over its character classes. A unit ends after
a delimiter character, so summing the ranks of the delimiter classes gives the unit count, and a
binary search on that sum finds the two split points. Random values depend only on the seed and the
document id, so no shuffle is needed and task retries produce the same output.
"""

import re
from dataclasses import dataclass
from itertools import permutations, product
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    left,
    lit,
    sha2,
    split,
    substr,
    substring,
    when,
)

from nightbook.llm import arrays
from nightbook.llm.frames import unique_column_name
from nightbook.llm.succinct import WaveletMatrix

# A character's class is assigned to its last UTF-8 byte; any earlier bytes are _UNFINISHED.
_OTHER, _UNFINISHED, _SPACE, _LINE_BREAK = range(4)
_UNIT_DELIMITERS = {
    "line": (_LINE_BREAK,),
    "word": (_LINE_BREAK, _SPACE),
    "character": (_LINE_BREAK, _SPACE, _OTHER),
}
_PARTS = ("prefix", "middle", "suffix")
_PART_ORDERS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class FimConfig:
    """Split granularity, sampling rates and sentinel tokens for the FIM transformation.

    A line ends after a line feed, and a word after any ASCII whitespace. ``percent`` of the texts
    are transformed, and ``spm_percent`` of those use suffix-prefix-middle order.
    """

    unit: Literal["line", "word", "character"] = "line"
    percent: int = 100
    spm_percent: int = 50
    seed: int = 7
    prefix_mark: str = "<P>"
    middle_mark: str = "<M>"
    suffix_mark: str = "<S>"

    def __post_init__(self) -> None:
        if self.unit not in _UNIT_DELIMITERS:
            raise ValueError(
                f"The unit must be one of {list(_UNIT_DELIMITERS)}, not {self.unit!r}"
            )
        sentinels = self.marks.values()
        suffixes = [
            sentinel[i:] for sentinel in sentinels for i in range(1, len(sentinel))
        ]
        is_nested = any(inner in outer for inner, outer in permutations(sentinels, 2))
        if is_nested or any(
            sentinel.startswith(suffix)
            for sentinel, suffix in product(sentinels, suffixes)
        ):
            raise ValueError(
                "Marks that can overlap could not be told from the text between them"
            )

    @property
    def marks(self) -> dict[str, str]:
        return dict(zip(_PARTS, (self.prefix_mark, self.middle_mark, self.suffix_mark)))


def fill_in_middle(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Apply FIM to ``text`` and add ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars``.

    Both split points are sampled uniformly from all unit boundaries, including the start and end
    of the text, and may coincide. ``form`` is ``psm`` or ``spm``, depending on the part order. It
    is ``plain`` if the text is not sampled, is null or empty, or already contains a sentinel; such
    texts are left unchanged and have null lengths.

    All rows are preserved. Rows with the same id get the same random values, and a null id is
    treated as an empty string. Long texts need no special handling: time is linear and memory use
    is a few bytes per input byte. Empty input produces empty output.
    """
    text = col("text")
    splits_col = unique_column_name(docs, "cuts")
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    digest = sha2(concat(lit(f"{config.seed}:"), doc_id), 256)
    split_rand_a, split_rand_b, sample_rand, order_rand = (
        conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    )
    delimiters = _UNIT_DELIMITERS[config.unit]

    @arrow_udf("n_units long, prefix long, middle long")
    def compute_splits(texts: pa.Array, rand_a: pa.Array, rand_b: pa.Array) -> pa.Array:
        random_values = np.stack([rand_a.to_numpy(), rand_b.to_numpy()])
        chunks = [
            _compute_split_points(texts[rows], random_values[:, rows], delimiters)
            for rows in arrays.iter_slices(texts)
        ]
        return pa.concat_arrays(chunks)

    has_sentinel = greatest(
        *[text.contains(sentinel) for sentinel in config.marks.values()]
    )
    should_transform = (
        (text != "") & ~has_sentinel & (sample_rand % 100 < config.percent)
    )
    form = when(order_rand % 100 < config.spm_percent, "spm").otherwise("psm")
    with_splits = docs.withColumns(
        {
            splits_col: compute_splits(text, split_rand_a, split_rand_b),
            "form": when(should_transform, form).otherwise("plain"),
        }
    )
    lengths = when(col("form") != "plain", col(splits_col))
    columns = {
        "text": _rearrange_text(text, col("form"), col(splits_col), config.marks),
        "n_units": col(splits_col).n_units,
        "prefix_chars": lengths.prefix,
        "middle_chars": lengths.middle,
    }
    return with_splits.withColumns(columns).drop(splits_col)


def restore_text(text: Column, form: Column, config: FimConfig = FimConfig()) -> Column:
    """Invert ``fill_in_middle``, recovering the original text from the output text and form."""
    segments = split(text, "|".join(map(re.escape, config.marks.values())))
    by_form = [
        when(
            form == name, concat(*[segments[1 + order.index(part)] for part in _PARTS])
        )
        for name, order in _PART_ORDERS.items()
    ]
    return coalesce(*by_form, text)


def _rearrange_text(
    text: Column, form: Column, lengths: Column, sentinels: dict[str, str]
) -> Column:
    prefix_len = lengths.prefix.cast("int")
    middle_len = lengths.middle.cast("int")
    parts = {
        "prefix": left(text, prefix_len),
        "middle": substr(text, prefix_len + 1, middle_len),
        "suffix": substr(text, prefix_len + middle_len + 1),
    }
    tagged_parts = {part: concat(lit(sentinels[part]), parts[part]) for part in _PARTS}
    by_form = [
        when(form == name, concat(*map(tagged_parts.get, order)))
        for name, order in _PART_ORDERS.items()
    ]
    return coalesce(*by_form, text)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    class_by_byte = np.full(256, _OTHER, np.uint8)
    class_by_byte[list(b" \t\v\f\r")], class_by_byte[ord("\n")] = _SPACE, _LINE_BREAK
    classes = np.frombuffer(bytearray(data).translate(class_by_byte), np.uint8)
    classes[:-1][data[1:] & 0xC0 == 0x80] = _UNFINISHED
    return classes


def _compute_split_points(
    texts: pa.Array, random_values: np.ndarray, delimiters: tuple[int, ...]
) -> pa.Array:
    """Return each text's unit count and its prefix and middle lengths in characters."""
    data, offsets = arrays.flatten(texts)
    matrix = WaveletMatrix(_classify_bytes(data), 2)
    starts = offsets[:-1]
    ends = offsets[1:]
    # The last byte of a text always ends a unit, regardless of its class.
    is_nonempty = ends > starts
    n_units = matrix.count(delimiters, starts, ends - is_nonempty) + is_nonempty
    middle_start, middle_end = (
        matrix.select(delimiters, starts, ends, rank)
        for rank in np.sort(random_values % (n_units + 1), axis=0)
    )
    columns = {
        "n_units": n_units,
        "prefix": matrix.count(_UNIT_DELIMITERS["character"], starts, middle_start),
        "middle": matrix.count(_UNIT_DELIMITERS["character"], middle_start, middle_end),
    }
    return pa.record_batch(columns).to_struct_array()
