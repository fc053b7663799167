"""Tests for threading messages into depth-first reply trees by quote. All messages are synthetic."""

import random

from pyspark.sql.functions import lit

from arpent import settings
from arpent.llm.quotes import format_chats, build_threaded_chats, thread_messages
from tests.llm.corpus import to_sorted_tuples, generate_text
from tests.support import configured

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FERRY = "When does the first ferry leave? I have a bike."
TICKETS = "And are tickets sold on board?"
WRAPPED_QUOTE = "> WHEN does the\n> first ferry leave?"
NESTED_QUOTE = f"> > {FERRY}\n> At seven, from the north pier.\nThanks!"
THREAD = [
    (1, 0, "user", FERRY),
    (1, 1, "user", TICKETS),
    (
        1,
        2,
        "assistant",
        f"On Monday, Sam wrote:\n{WRAPPED_QUOTE}\n\nAt seven, from the north pier.",
    ),
    (1, 3, "assistant", f">{TICKETS}\nYes, if 2 > 1."),
    (1, 4, "user", NESTED_QUOTE),
    (1, 5, "user", f">> {TICKETS}\n> A message that was deleted.\nGood to know."),
]


def test_replies_are_threaded_under_quoted_messages(spark):
    edge_case_rows = [
        (
            2,
            0,
            "user",
            f"> {TICKETS}\n> Something said only later.\nA quote from elsewhere.",
        ),
        (2, 1, None, "Something said only later."),
        (2, 1, None, "Something said only later."),
        (2, None, "user", None),
        (None, 7, "user", "<|end|>"),
    ]
    messages = spark.createDataFrame(THREAD + edge_case_rows, MESSAGE_SCHEMA)
    threaded_df = thread_messages(
        messages.withColumns(dict.fromkeys(["key", "position"], lit("mine")))
    )
    columns = ["conv_id", "position", "turn", "reply_to", "quote_level", "text"]
    assert to_sorted_tuples(threaded_df.select(*columns)) == [
        (1, 0, 0, None, None, FERRY),
        (1, 1, 1, 0, None, TICKETS),
        (1, 2, 3, 1, 1, "Yes, if 2 > 1."),
        (1, 3, 5, 1, 2, "Good to know."),
        (1, 4, 2, 0, 1, "At seven, from the north pier."),
        (1, 5, 4, 4, 1, "Thanks!"),
        (2, 0, 0, None, None, "A quote from elsewhere."),
        (2, 1, 1, 0, None, "Something said only later."),
        (2, 2, None, 1, None, ""),
        (None, 0, 7, None, None, "<|end|>"),
    ]
    chats = {
        (row.conv_id, row.part): row for row in format_chats(threaded_df, 4).collect()
    }
    assert [chats[1, part].turns for part in (0, 1)] == [[0, 1, 3, 5], [2, 4]]
    assert (chats[1, 1].n_quote_links, chats[1, 1].n_quoted_lines) == (2, 4)
    expected_suffix = (
        "<|unknown|>\nSomething said only later.<|end|>\n<|user|>\n<|end|>\n"
    )
    assert chats[2, 0].chat.endswith(expected_suffix)
    assert chats[None, 0].chat == "<|user|>\n< |end|><|end|>\n"


def test_large_random_tree_is_ordered_depth_first(spark):
    rng = random.Random(0)
    parents = [
        None,
        *(rng.choice([turn - 1, rng.randrange(turn), 0]) for turn in range(1, 120)),
    ]
    rows = [
        (
            (1, turn, "user", f"{generate_text(turn, 9)}\n> {generate_text(parent, 9)}")
            if parent not in (None, turn - 1)
            else (1, turn, "user", generate_text(turn, 9))
        )
        for turn, parent in enumerate(parents)
    ]

    def traverse_preorder(turn: int) -> list[int]:
        children = [child for child, parent in enumerate(parents) if parent == turn]
        return [
            turn,
            *(
                descendant
                for child in children
                for descendant in traverse_preorder(child)
            ),
        ]

    actual = (
        thread_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
        .orderBy("position")
        .collect()
    )
    assert [row.turn for row in actual] == traverse_preorder(0)
    assert all(actual[row.reply_to].turn == parents[row.turn] for row in actual[1:])


def test_tied_turns_and_long_messages_get_unique_positions(spark):
    long_text = "\n".join(generate_text(n, 8) for n in range(5000))
    quoted_text = "> " + long_text.replace("\n", "\n> ")
    rows = [(1, 0, "user", long_text), (1, 1, "user", quoted_text)]
    rows += [(1, 2, "user", str(n)) for n in range(50)]
    actual = (
        thread_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in actual] == list(range(52))
    assert [(row.text, row.quote_level) for row in actual[:2]] == [
        (long_text, None),
        ("", 1),
    ]


def test_only_skewed_conversations_are_shuffled_twice(spark, capsys):
    def count_shuffles(df) -> int:
        df.explain()
        return capsys.readouterr().out.count("Exchange")

    rows = [
        (conv_id, turn, "user", generate_text(turn, 5))
        for conv_id in (1, None)
        for turn in range(9)
    ]
    messages = spark.createDataFrame(
        [*rows, *rows[:2], (2, None, None, None)], MESSAGE_SCHEMA
    )
    default_df = build_threaded_chats(messages, 4)
    with configured(spark, {settings.HOT_GROUP_ROWS: "3"}):
        skew_split_df = build_threaded_chats(messages, 4)
    assert (count_shuffles(default_df), count_shuffles(skew_split_df)) == (1, 1 + 2)
    turn_chunks = [[0, 1, 2, 3], [4, 5, 6, 7], [8]]
    expected_parts = [
        (conv_id, turns) for conv_id in (1, None) for turns in turn_chunks
    ]
    assert to_sorted_tuples(default_df.select("conv_id", "turns")) == to_sorted_tuples(
        [*expected_parts, (2, [None])]
    )
    assert to_sorted_tuples(skew_split_df) == to_sorted_tuples(default_df)


def test_empty_input_returns_no_chats(spark):
    assert (
        format_chats(
            thread_messages(spark.createDataFrame([], MESSAGE_SCHEMA))
        ).collect()
        == []
    )
