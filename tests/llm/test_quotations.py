"""Tests for quote parsing, quote linking and reply ordering. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from geoevents.llm.quotations import format_conversations, link_quotations, passages
from geoevents.llm.reply_order import MAX_NODES_PER_ROW, depth_first_order
from geoevents.llm.tables import SCHEMAS
from geoevents.operators.projection import create_literal_df
from tests.llm.corpus import prose
from tests.support import collect_sorted_rows


def messages(spark, rows):
    conflicting_columns = {
        name: lit("mine") for name in ("thread", "node", "position", "quotes")
    }
    return create_literal_df(spark, rows, SCHEMAS["conversations"]).withColumns(
        conflicting_columns
    )


def test_parses_nested_quote_levels_and_preserves_code_blocks(spark):
    text = "Kim wrote:\r\n\r\n> Lee wrote:\n>> deep\n> > deeper\n>near\nown a > b\n```\n>>> 1\n```\nI wrote:\nthis"
    (actual,) = spark.range(1).select(passages(lit(text))).first()
    assert [tuple(passage) for passage in actual] == [
        (0, [""]),
        (2, ["deep", "deeper"]),
        (1, ["near"]),
        (0, ["own a > b", "```\n>>> 1\n```", "I wrote:", "this"]),
    ]


def test_replies_are_threaded_under_quoted_message(spark):
    texts = [
        "Which cave is the deepest? I plan a trip.",
        "Bring a rope\nand a lamp",
        "Kim wrote:\n> WHICH cave is\n> the deepest ?\n\nThe northern one.",
        "> and a lamp\nTwo lamps.",
        "> > Which cave is the deepest?\n> The northern one.\nIt is flooded.",
        "> From a guide book.\n> Said only later.\nIs that so?",
        "Said only later.",
    ]
    rows = [(1, turn * 10, "user", text) for turn, text in enumerate(texts)]
    rows.append((2, 99, "user", "> I plan a trip.\nOh."))
    actual = (
        link_quotations(messages(spark, rows)).orderBy("conv_id", "position").collect()
    )
    assert [
        (row.turn, row.parent_turn, row.depth, row.text, list(map(tuple, row.quotes)))
        for row in actual
    ] == [
        (0, None, 0, texts[0], []),
        (10, 0, 1, texts[1], []),
        (30, 10, 2, "Two lamps.", [(1, 10)]),
        (20, 0, 1, "The northern one.", [(1, 0)]),
        (40, 20, 2, "It is flooded.", [(2, 0), (1, 20)]),
        (50, 40, 3, "Is that so?", [(1, None)]),
        (60, 50, 4, "Said only later.", []),
        (99, None, 0, "Oh.", [(1, None)]),
    ]


def test_links_quoted_sentences_and_lines_in_any_script_but_not_fragments(spark):
    source_text = "Version 2.5 is out. Ο ΔΡΌΜΟΣ ΈΚΛΕΙΣΕ!\tIt rains\nin May. So what\n洞窟は深い。水は冷たい！"
    quotes = [
        "version 2.5 is out",
        "ο δρόμος έκλεισε",
        "It rains in May",
        "in may, so what?",
        "水は冷たい",
        "5 is out",
    ]
    rows = [
        (1, turn, "user", text)
        for turn, text in enumerate([source_text, *(f"> {quote}" for quote in quotes)])
    ]
    actual = (
        link_quotations(messages(spark, rows))
        .selectExpr("turn", "quotes.source_turn")
        .orderBy("turn")
        .collect()
    )
    assert [row.source_turn for row in actual] == [[], [0], [0], [0], [0], [0], [None]]


def test_edge_case_messages_are_formatted_in_bounded_parts(spark):
    long_text = prose(1, 20_000)
    rows = [
        (None, None, None, None),
        (None, 0, "user", ""),
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
    ]
    rows += [
        (1, 1, "b", "tie"),
        (1, 1, "a", "tie"),
        (1, None, None, ">" * 5000 + long_text.replace("\n", " ")),
    ]
    actual = (
        format_conversations(messages(spark, rows), part_messages=3)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [
        (
            row.conv_id,
            row.part,
            [(message.role, message.text) for message in row.messages],
        )
        for row in actual
    ] == [
        (None, 0, [("user", ""), (None, "")]),
        (1, 0, [("user", long_text), ("a", "tie"), ("b", "tie")]),
        (1, 1, [(None, "")]),
    ]
    assert list(map(tuple, actual[-1].messages[0].quotes)) == [(5000, 0)]


def test_reply_order_is_consistent_above_and_below_max_nodes_per_row(spark):
    lengths = {1: 6, 2: MAX_NODES_PER_ROW + 2}
    rows = []
    expected = []
    for conv_id, length in lengths.items():
        # Each message quotes the one two turns earlier, so odd and even turns form separate reply chains.
        rows += [
            (conv_id, turn, "user", f"> Remark {max(turn - 2, 0)}.\nRemark {turn}.")
            for turn in range(length)
        ]
        turns = [0, *range(1, length, 2), *range(2, length, 2)]
        expected += [
            (conv_id, position, turn, (turn + 1) // 2)
            for position, turn in enumerate(turns)
        ]
    assert (
        collect_sorted_rows(
            link_quotations(messages(spark, rows)),
            "conv_id",
            "position",
            "turn",
            "depth",
        )
        == expected
    )


@pytest.mark.parametrize("row_nodes", [199, 200])
def test_order_matches_reference_dfs_for_deep_wide_and_random_trees(
    spark, spread_out, row_nodes
):
    rng = random.Random(0)
    parent_selectors = {
        "deep": lambda node: node - 1,
        "wide": lambda node: 0,
        "random": rng.randrange,
    }
    rows = [
        (thread, node, select_parent(node) if node else None)
        for thread, select_parent in parent_selectors.items()
        for node in range(200)
    ]
    rows.append(("alone", 0, None))
    children, expected = defaultdict(list), []
    for thread, node, parent in rows:
        children[thread, parent].append(node)
    for thread in [*parent_selectors, "alone"]:
        stack, position = [(0, 0)], 0
        while stack:
            node, depth = stack.pop()
            expected.append((thread, node, position, depth))
            stack += [(child, depth + 1) for child in reversed(children[thread, node])]
            position += 1
    nodes = create_literal_df(spark, rows, "thread string, node bigint, parent bigint")
    assert collect_sorted_rows(depth_first_order(nodes, row_nodes)) == sorted(expected)


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(messages(spark, [])).collect() == []
