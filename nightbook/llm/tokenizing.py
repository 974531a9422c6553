"""Distributed corpus tokenization using a ``tokenizers`` file."""

import string
from collections.abc import Iterator
from functools import partial
from itertools import chain
from operator import attrgetter
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from nightbook.llm import arrays
from nightbook.sources.files import StoragePath

if TYPE_CHECKING:
    from tokenizers import Tokenizer

CACHE_BYTES = 90_000_000
_BYTES_PER_CACHE_ENTRY = 150
_MAX_CACHED_CHUNK_LENGTH = 32
# Non-combining Latin and Cyrillic letters, and the delimiters that end a word.
_LETTERS = string.ascii_letters + "".join(
    filter(
        str.isalpha,
        map(chr, [*range(0xC0, 0x130), *range(0x131, 0x180), *range(0x400, 0x480)]),
    )
)
_WORD_DELIMITERS = b' \n.,;:!?)"#$%&*'
# Synthetic text used to check that chunking does not change any token id.
_PROBE_TEXT = (
    f"It's  a tést, of 12 345 camelCase.words .\n\n  ΟΔΟΣ end.\nNew\nline x\u00a0 y \u0301z "
    f"日本 語 \t- é. {_LETTERS} {' '.join(_LETTERS)} "
)


class TokenEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    Most tokenizers never merge across word boundaries, so texts are split into chunks there. Each
    distinct chunk is encoded once, and plain words go directly to the tokenizer's model. If a probe
    shows that chunking changes the ids, the encoder falls back to whole texts. The tokenizer file
    is read once and broadcast, so executors do not need access to it. Each Python worker caches
    about ``cache_bytes`` of chunks.
    """

    def __init__(self, spark: SparkSession, path: str, cache_bytes: int = CACHE_BYTES):
        self._max_remembered = cache_bytes // _BYTES_PER_CACHE_ENTRY
        definition = StoragePath(spark, path).read_text()
        # Workers reuse a broadcast value across tasks, so this dict doubles as a per-worker cache.
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self.n_ids = max(self.tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        self._spelling = _build_char_mapping(self.tokenizer)
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [_PROBE_TEXT, *(f"a {token} b{token}." for token in added_tokens)]
        )
        self._may_cut = np.array_equal(self._in_chunks(probe)[0], self._whole(probe)[0])

    @property
    def tokenizer(self) -> "Tokenizer":
        """The tokenizer, with any truncation or padding configured in its file disabled."""
        # Import lazily so that operators that do not tokenize work without this optional package.
        from tokenizers import Tokenizer

        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = Tokenizer.from_str(worker_state["definition"])
            worker_state["tokenizer"].no_truncation()
            worker_state["tokenizer"].no_padding()
        return worker_state["tokenizer"]

    def encode(self, docs: DataFrame, end_id: int) -> DataFrame:
        """Return ``doc_id``, a text ``digest``, ``n_tokens`` and ``ids`` packed as ``dtype``.

        Each row ends with ``end_id``; a null or empty text yields only that id.
        """
        if not 0 <= end_id <= np.iinfo(self.dtype).max:
            raise ValueError(f"The end id {end_id} does not fit this tokenizer's ids")

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches(batches, "text"):
                ids, offsets = (self._in_chunks if self._may_cut else self._whole)(
                    batch["text"]
                )
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                encoded = [np.diff(offsets), arrays.binary_column(ids, offsets)]
                names = ["doc_id", "digest", "n_tokens", "ids"]
                yield pa.record_batch(
                    [batch["doc_id"], batch["digest"], *encoded], names
                )

        digest = xxhash64("text").alias("digest")
        return docs.select(col("doc_id").cast("long"), digest, "text").mapInArrow(
            encode_batches, "doc_id long, digest long, n_tokens long, ids binary"
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self.tokenizer.encode, add_special_tokens=False)
        id_lists = [
            encode(text or "").ids for text in texts.to_numpy(zero_copy_only=False)
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), self.dtype)
        return ids, arrays.lengths_to_offsets(list(map(len, id_lists)))

    def _plain_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(
            bytes(arrays.flatten(words)[0]).decode().encode("utf-16-le"), "<u2"
        )
        data, offsets = arrays.flatten(self._spelling.take(code_points))
        offsets = offsets[arrays.lengths_to_offsets(pc.utf8_length(words).to_numpy())]
        normalized = arrays.binary_column(data, offsets).cast(pa.string())
        tokenize = self.tokenizer.model.tokenize
        get_id = attrgetter("id")
        ids = []
        id_offsets = [0]
        for word in normalized.to_numpy(zero_copy_only=False):
            ids += map(get_id, tokenize(word))
            id_offsets.append(len(ids))
        return np.array(ids, self.dtype), np.array(id_offsets)

    def _in_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks, chunk_offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        packed = pa.array(self._recall(dict_encoded.dictionary), pa.binary())
        ids, offsets = arrays.flatten(packed.take(dict_encoded.indices), self.dtype)
        return ids, offsets[chunk_offsets]

    def _recall(self, chunks: pa.Array) -> np.ndarray:
        """Return the packed ids of distinct chunks, encoding only those not in the worker cache."""
        cache = self._shared.value.setdefault("chunks", {})
        keys = chunks.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(cache.get, keys), object, len(keys))
        misses = np.flatnonzero(np.equal(packed, None))
        texts = chunks.take(misses).cast(pa.string())
        is_word = pc.match_substring_regex(texts, f"^ ?[{_LETTERS}]+$")
        is_word = is_word.to_numpy(zero_copy_only=False)
        for encode, mask in ((self._plain_words, is_word), (self._whole, ~is_word)):
            encoded = arrays.binary_column(*encode(texts.filter(mask)))
            packed[misses[mask]] = encoded.to_numpy(zero_copy_only=False)
        if len(cache) < self._max_remembered:
            cacheable = misses[
                pc.binary_length(texts).to_numpy() <= _MAX_CACHED_CHUNK_LENGTH
            ]
            cache.update(zip(keys[cacheable], packed[cacheable]))
        return packed


def _build_char_mapping(tokenizer: "Tokenizer") -> pa.Array:
    """Map the code points of letters and the space to their normalized, pre-tokenized form."""

    def preprocess(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        if tokenizer.pre_tokenizer is None:
            return text
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )

    return pa.array(
        [preprocess(f"a{chr(code)}a")[1:-1] for code in range(ord(max(_LETTERS)) + 1)]
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts after words, before spaces and at line starts.

    Returns the chunks and the index of each text's first chunk. A run of whitespace is never split,
    because its tokens depend on what follows it.
    """
    data, offsets = arrays.flatten(texts)
    letter_end_table = np.zeros((256, 256), bool)
    for *lead, last in map(str.encode, _LETTERS):
        letter_end_table[lead or slice(None), last] = True
    is_letter = letter_end_table.take(np.roll(data, 1).astype(np.uint16) << 8 | data)
    is_visible = is_letter | ((data > 0x20) & (data < 0x7F))
    is_delimiter = np.isin(np.arange(256), list(_WORD_DELIMITERS)).take(data)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_letter[:-1] & is_delimiter[1:]) | (
        is_visible[:-1] & (data[1:] == 0x20)
    )
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == 0x0A) & is_visible[2:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.binary_column(data, boundaries), np.searchsorted(boundaries, offsets)
