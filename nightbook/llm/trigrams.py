"""A trigram inverted index and Boolean queries that prefilter a regex search (based on Cox).

A trigram is three bytes of ASCII-lowercased UTF-8, packed into one integer.
"""

import re
from collections.abc import Collection, Iterator, Mapping
from re import _constants as nodes
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set

from nightbook.llm import arrays
from nightbook.llm.frames import KEY_FIELD_DDL, row_key

# Conjunctive normal form: a match has a trigram from every clause. An empty query allows any text.
TrigramQuery = frozenset[frozenset[int]]

# A subpattern that expands to more strings than this is treated as unknown.
_MAX_EXACT_STRINGS = 32
_REPEAT_OPS = (nodes.MAX_REPEAT, nodes.MIN_REPEAT, nodes.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPS = (nodes.AT, nodes.ASSERT, nodes.ASSERT_NOT)


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query a text must satisfy to contain a match of ``pattern`` under ``re.ASCII``."""
    return frozenset(_extract_clauses(_parser.parse(pattern, re.ASCII)))


def build_trigram_index(
    docs: DataFrame, only: Collection[int] | None = None
) -> DataFrame:
    """Return one posting (``trigram``, document ``key``) per distinct trigram of each text.

    Pass ``only`` to restrict the index to the trigrams that will be queried.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = np.full(1 << 24, only is None)
        is_indexed[list(only or ())] = True
        for batch in arrays.split_batches(batches, "text"):
            data, offsets = arrays.flatten(pc.ascii_lower(batch["text"]))
            data = data.astype(np.int32)
            trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
            positions = np.flatnonzero(is_indexed[trigrams])
            rows = np.searchsorted(offsets, positions, side="right") - 1
            pairs = np.unique(
                (rows << 24 | trigrams[positions])[positions + 3 <= offsets[rows + 1]]
            )
            columns = [
                (pairs & 0xFFFFFF).astype(np.int32),
                batch["key"].take(pairs >> 24),
            ]
            yield pa.record_batch(columns, ["trigram", "key"])

    texts = docs.select(row_key().alias("key"), "text")
    return texts.mapInArrow(build_postings, f"trigram int, {KEY_FIELD_DDL}")


def search_index(index: DataFrame, queries: Mapping[int, TrigramQuery]) -> DataFrame:
    """Return (``key``, ``query``) pairs where the document satisfies every clause of the query."""
    terms = [
        (trigram, query_id, clause_id, len(query))
        for query_id, query in queries.items()
        for clause_id, clause in enumerate(query)
        for trigram in clause
    ]
    schema = "trigram int, query int, clause int, n_clauses int"
    hits = index.join(
        broadcast(index.sparkSession.createDataFrame(terms, schema)), "trigram"
    )
    matched_clauses = hits.groupBy("key", "query", "n_clauses").agg(
        collect_set("clause").alias("met")
    )
    return matched_clauses.filter("size(met) = n_clauses").select("key", "query")


def _expand_sequence(sequence: list) -> set[bytes] | None:
    """Return all strings a subpattern can match, or None if they are unknown or too many."""
    strings = {b""}
    for opcode, value in sequence:
        suffixes = _expand_node(opcode, value)
        if suffixes is None or len(strings) * len(suffixes) > _MAX_EXACT_STRINGS:
            return None
        strings = {prefix + suffix for prefix in strings for suffix in suffixes}
    return strings


def _expand_node(opcode: int, value: object) -> set[bytes] | None:
    if opcode is nodes.LITERAL:
        return {chr(value).encode().lower()}
    if opcode in _ZERO_WIDTH_OPS:
        return {b""}
    if opcode is nodes.RANGE and value[1] - value[0] < _MAX_EXACT_STRINGS:
        return {chr(code).encode().lower() for code in range(value[0], value[1] + 1)}
    if opcode is nodes.IN:
        alternatives = [[member] for member in value]
    elif opcode in _REPEAT_OPS and value[1] <= 4:
        alternatives = [
            list(value[2]) * count for count in range(value[0], value[1] + 1)
        ]
    elif opcode in _REPEAT_OPS or not (alternatives := _required_parts(opcode, value)):
        return None
    expansions = [_expand_sequence(alternative) for alternative in alternatives]
    return None if None in expansions else set().union(*expansions)


def _required_parts(opcode: int, value: object) -> list[list]:
    """Return subpatterns of which any match of this node must contain one; empty if unknown."""
    if opcode is nodes.BRANCH:
        return value[1]
    if opcode is nodes.SUBPATTERN and not value[1] & re.UNICODE:
        return [value[3]]
    if opcode is nodes.ATOMIC_GROUP:
        return [value]
    if opcode in _REPEAT_OPS and value[0]:
        return [list(value[2]) * min(value[0], 3)]
    return []


def _extract_clauses(sequence: list) -> set[frozenset[int]]:
    """Greedily group nodes into runs that expand to exact strings, and convert each to clauses."""
    clauses, run = set(), []
    for node in sequence:
        if _expand_sequence([*run, node]) is not None:
            run.append(node)
            continue
        clauses |= _strings_to_clauses(_expand_sequence(run))
        run = [] if _expand_sequence([node]) is None else [node]
        branches = [
            sorted(_extract_clauses(branch), key=sorted)
            for branch in _required_parts(*node)
        ]
        clauses |= _or_clauses(branches)
    return clauses | _strings_to_clauses(_expand_sequence(run))


def _strings_to_clauses(strings: set[bytes]) -> set[frozenset[int]]:
    return _or_clauses(
        [[{int.from_bytes(s[i : i + 3])} for i in range(len(s) - 2)] for s in strings]
    )


def _or_clauses(branches: list[list[Collection[int]]]) -> set[frozenset[int]]:
    """Return clauses that hold if any branch matches, each a union of one clause per branch."""
    if not branches or not all(branches):
        return set()
    return {
        frozenset().union(*(branch[i % len(branch)] for branch in branches))
        for i in range(max(map(len, branches)))
    }
