# All conversations in this file are synthetic test data.
import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, octet_length

from nightbook.llm import jobs, prefix_trie
from nightbook.llm.frames import with_row_number
from nightbook.llm.prefix_trie import BAND_DEPTH, build_prefix_trie
from tests.llm import corpus
from tests.support import index_by_key, make_df, collect_records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_report(conversations):
    """Yield the expected report rows, computed from an in-memory trie of dicts."""

    def add_node(parent, text):
        depth = parent["depth"] + 1 if parent else 0
        nodes.append({"parent": parent, "depth": depth, "text": text, "children": {}})
        nodes[-1].update(members=[], ends=[], leaves=0, saved=0)
        return nodes[-1]

    nodes = []
    root = add_node(None, "")
    for conv_id, turns in sorted(conversations.items()):
        (node := root)["members"].append(conv_id)
        for message in [(role or "", text or "") for role, text in turns]:
            if message not in node["children"]:
                node["children"][message] = add_node(node, message[1])
            (node := node["children"][message])["members"].append(conv_id)
        node["ends"].append(str(conv_id))
    for node in reversed(nodes):
        members, parent, n_children = (
            node["members"],
            node["parent"],
            len(node["children"]),
        )
        node["leaves"] += not n_children
        node["saved"] += (len(members) - 1) * len(node["text"])
        if parent:
            parent["leaves"] += node["leaves"]
            parent["saved"] += node["saved"]
        digest = hashlib.sha256(",".join(node["ends"]).encode()).hexdigest()
        key_fields = members[0], node["depth"], parent and parent["members"][0]
        yield *key_fields, len(members), n_children, node["leaves"], node[
            "saved"
        ], digest


def assert_matches_brute_force(spark, conversations, band=BAND_DEPTH):
    rows = [
        (c, n, *message)
        for c, turns in conversations.items()
        for n, message in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conflicting_columns = {
        name: lit(name) for name in ("path", "tokens", "step", "node", "depth", "place")
    }
    turns_df = make_df(spark, rows, TURNS_SCHEMA).withColumns(conflicting_columns)
    conv_ids_df = make_df(spark, [(c,) for c in conversations], "conv_id long")
    report_df = jobs.trie_report(turns_df, conv_ids_df, band)
    assert corpus.count_rows_by_value(report_df) == Counter(
        brute_force_report(conversations)
    )


@pytest.mark.parametrize("band", [1, 2, BAND_DEPTH])
def test_skewed_prefixes_spanning_many_shards_match_brute_force(spark, band):
    rng = random.Random(0)
    messages = [
        ("user", "hi"),
        ("user", "é🙂"),
        ("bot", "hi"),
        (None, ""),
        ("", None),
        ("u", "serhi"),
    ]
    conversations = [rng.choices(messages, k=rng.randrange(6)) for _ in range(700)]
    conversations += [messages[:2]] * 300 + [messages[:3]] * 100 + [[]] * 80
    conversations += [[messages[0], ("bot", f"answer {n}")] for n in range(200)]
    conv_ids = rng.sample(range(-500, 5000), len(conversations) - 1) + [2**62]
    assert_matches_brute_force(spark, dict(zip(conv_ids, conversations)), band)


def test_very_long_conversations_and_texts(spark):
    long_conv = [("user", f"turn {n % 7}") for n in range(2500)]
    long_text_conv = [("user", "é" * 1_000_000)]
    conversations = [
        long_conv,
        long_conv[:2000],
        [*long_conv[:1000], ("bot", "no")],
        long_text_conv,
        long_text_conv,
    ]
    assert_matches_brute_force(spark, dict(enumerate(conversations)))


def test_conversations_ending_or_diverging_at_band_boundaries(spark):
    long_conv = [("user", f"turn {n % 7}") for n in range(2 * BAND_DEPTH + 50)]
    boundaries = [BAND_DEPTH - 1, BAND_DEPTH, BAND_DEPTH + 1, 2 * BAND_DEPTH]
    conversations = [long_conv[:n] for n in boundaries] + [
        [*long_conv[:n], ("bot", "no"), *long_conv[n:]] for n in boundaries
    ]
    assert_matches_brute_force(
        spark,
        dict(
            enumerate(
                [*conversations, long_conv, long_conv, long_conv[1 : BAND_DEPTH + 1]]
            )
        ),
    )


def test_nodes_and_ids_are_independent_of_band_depth(spark):
    rng = random.Random(1)
    rows = [
        (c, n // 2 or None, "user", rng.choice("aaab"))
        for c in range(40)
        for n in range(c)
    ]
    turns_df = make_df(spark, rows, TURNS_SCHEMA)
    single_band_df, multi_band_df = (
        build_prefix_trie(turns_df, band=band).with_end_digests()
        for band in (BAND_DEPTH, 5)
    )
    assert corpus.count_rows_by_value(multi_band_df) == corpus.count_rows_by_value(
        single_band_df
    )


def test_conversation_of_duplicate_rows_is_split_into_bounded_segments(spark):
    turns_df = make_df(
        spark, [(1, 0, "user", "again")] * 1000 + [(2, 0, "user", "once")], TURNS_SCHEMA
    )
    segments_df = prefix_trie._build_segments(turns_df, None, lit(1), 100).selectExpr(
        "conv_id", "size(tokens)"
    )
    assert corpus.count_rows_by_value(segments_df) == {
        (1, 100): 10,
        (1, 0): 1,
        (2, 1): 1,
    }


def test_row_numbers_are_consistent_for_skewed_and_small_keys(spark):
    sizes = {1: 300, 2: 10, 3: 11, 4: 1}
    rows = [
        (key, n // 4, "x") for key, size in sizes.items() for n in reversed(range(size))
    ]
    df = make_df(spark, rows, "k long, size long, tie string")
    numbered_df = with_row_number(df, "k", ["size"], "place", crowd=10)
    assert numbered_df.columns == [*df.columns, "place"]
    assert corpus.count_rows_by_value(numbered_df) == Counter(
        (key, n // 4, "x", n) for key, size in sizes.items() for n in range(size)
    )


def test_handles_null_and_tied_turn_numbers_and_null_ids(spark):
    turns = [
        (0, "user", "a"),
        (0, "user", "bb"),
        (0, "user", "bb"),
        (None, "system", "rule"),
    ]
    rows = [(1, *row) for row in turns] + [(2, *row) for row in reversed(turns)]
    rows += [(3, 5, "system", "rule"), (None, 0, "user", "lost")]
    trie = build_prefix_trie(
        make_df(spark, rows, TURNS_SCHEMA), tokens=octet_length("text") + 10
    )
    nodes = index_by_key(trie.nodes, "depth")
    assert [nodes[depth]["n_convs"] for depth in range(len(nodes))] == [3, 3, 2, 2, 2]
    assert nodes[0]["saved_tokens"] == 2 * 14 + 11 + 12 + 12
    assert [nodes[n]["parent"] for n in range(5)] == [
        None,
        *(nodes[n]["node"] for n in range(4)),
    ]
    ends = {
        (row["node"], c) for row in collect_records(trie.ends) for c in row["conv_ids"]
    }
    assert ends == {(nodes[4]["node"], 1), (nodes[4]["node"], 2), (nodes[1]["node"], 3)}


def test_empty_input_has_no_root_node(spark):
    assert not collect_records(jobs.trie_report(make_df(spark, [], TURNS_SCHEMA)))
