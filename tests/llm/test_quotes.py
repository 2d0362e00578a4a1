"""Tests for quote-based message threading. All messages are synthetic."""

import random

from limnery.llm.quotes import format_conversations, link_replies
from limnery.llm.reply_order import order_depth_first
from tests.llm.corpus import add_conflicting_columns
from tests.support.compare import collect_rows

QUESTION = "Which of the two roads is shorter? I have to know by noon."
ANSWER = "The northern one, by a mile"


def messages(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id LONG, turn LONG, role STRING, text STRING"
        ).coalesce(2)
    )


def test_links_replies_to_quoted_messages_and_strips_quotes(spark):
    long_text = "> an unknown quoted line\n" * 20_000 + "A long sentence. " * 20_000
    rows = [
        (1, 0, "ann", QUESTION),
        (
            1,
            1,
            "bob",
            f"Ann wrote:\r\n\r\n> WHICH of the two\r\n> roads is shorter?\r\n{ANSWER}",
        ),
        (1, 2, "cy", " > I have to know by noon.\nWhy noon? 3 > 2"),
        (1, 2, "cy", " > I have to know by noon.\nWhy noon? 3 > 2"),
        (1, 3, "ann", f"> > {QUESTION}\n> {ANSWER}\nThanks!"),
        (1, 4, None, None),
        (1, 5, "dee", f">> {QUESTION}\n> a reply that was lost\nAgreed."),
        (2, None, "eve", f"> {QUESTION}\n> Something that is only said later."),
        (2, 7, "fay", "Something that is only said later."),
        (None, 0, "gus", long_text),
        (None, 0, "gus", ""),
    ]
    threaded_df = link_replies(messages(spark, rows))
    actual = sorted(collect_rows(threaded_df), key=lambda row: row["position"])
    columns = "turn", "parent_turn", "depth", "quote_level", "n_quotes", "text"
    assert [
        tuple(row[name] for name in columns) for row in actual if row["conv_id"] == 1
    ] == [
        (0, None, 0, None, 0, QUESTION),
        (1, 0, 1, 1, 1, ANSWER),
        (3, 1, 2, 1, 2, "Thanks!"),
        (4, 3, 3, None, 0, ""),
        (2, 0, 1, 1, 1, "Why noon? 3 > 2"),
        (5, 0, 1, 2, 2, "Agreed."),
    ]
    assert [
        (row["turn"], row["quote_level"]) for row in actual if row["conv_id"] == 2
    ] == [(None, None), (7, None)]
    assert sorted(len(row["text"]) for row in actual if row["conv_id"] is None) == [
        0,
        17 * 20_000 - 1,
    ]

    pages = {
        (row["conv_id"], row["page"]): row
        for row in collect_rows(format_conversations(threaded_df, page_messages=4))
    }
    assert pages.keys() == {(1, 0), (1, 1), (2, 0), (None, 0)}
    assert (
        pages[1, 0]["transcript"]
        == f"<|ann|>\n{QUESTION}\n<|bob|>\n{ANSWER}\n<|ann|>\nThanks!\n<|unknown|>\n"
    )
    assert (
        pages[1, 1]["turns"],
        pages[1, 1]["parent_turns"],
        pages[1, 1]["n_linked"],
    ) == ([2, 5], [0, 0], 2)


def test_depth_first_order_of_deep_wide_and_random_trees(spark, as_if_large):
    rng, rows, expected = random.Random(1), [], {}
    for size, pick_parent in (
        (1, None),
        (8, rng.randrange),
        (9, rng.randrange),
        (70, lambda n: n - 1),
        (130, lambda n: 0),
    ):
        root = len(rows)
        parents = {
            root + index: root + pick_parent(index) if index else None
            for index in range(size)
        }
        rows += [(message, parent, size) for message, parent in parents.items()]
        stack = [(root, 0)]
        for position in range(size):
            message, depth = stack.pop()
            expected[message] = (position, depth)
            stack += [
                (reply, depth + 1)
                for reply in reversed(parents)
                if parents[reply] == message
            ]
    actual = order_depth_first(
        spark.createDataFrame(rows, "message LONG, parent LONG, size LONG")
    ).collect()
    assert (
        len(actual) == len(rows)
        and {row.message: (row.position, row.depth) for row in actual} == expected
    )


def test_empty_input_returns_no_conversations(spark):
    assert collect_rows(format_conversations(link_replies(messages(spark, [])))) == []
