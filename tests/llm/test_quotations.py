"""Conversations rebuilt from quotations. All messages are made up for the tests."""

import random
import textwrap

import pytest

from stumpline.llm.quotations import format_chats, link_quotations, parse_message
from tests.llm.corpus import LONG_TEXT, generate_text, add_conflicting_columns
from tests.support import assert_same_rows, make_dataframe, make_records

MESSAGE_SCHEMA = "message_id bigint, sent_at int, author string, text string"
THREAD_COLUMNS = ["message_id", "thread_id", "turn", "parent_id", "text"]


def messages(spark, rows: list[tuple]):
    return make_dataframe(
        spark, MESSAGE_SCHEMA, make_records("message_id sent_at author text", *rows)
    ).coalesce(2)


def quote(text: str) -> str:
    return "On Monday, somebody wrote:\n" + textwrap.indent(
        text, "> ", lambda line: True
    )


def test_parses_nested_quotes_and_drops_attributions():
    body, passages = parse_message(
        "Bo wrote:\r\n\r\n> Al wrote:\r\n>> Is it\r\n> > READY?\r\n> Not yet.\r\n\r\n"
        "  Soon, 2 > 1.\r\n> Why\r\nAs I wrote:\r\nsoon"
    )
    assert body == "  Soon, 2 > 1.\n\nAs I wrote:\r\nsoon"
    assert [passage[1:] for passage in passages] == [
        (2, 9, 9),
        (1, 6, 9),
        (0, 6, 18),
        (1, 3, 9),
        (0, 12, 18),
    ]
    assert passages[0][0] == parse_message("Is it ready")[1][0][0]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_reconstructs_reply_trees(spark):
    """Cover a deep chain, a skewed parent with a third of all replies, and a shared signature."""
    rng, rows, expected = random.Random(10), [], []
    for message_id in range(150):
        candidate_id = 3 if message_id % 3 == 0 else rng.randrange(-20, message_id)
        parent_id = message_id - 1 if message_id < 20 else candidate_id
        body = f"{generate_text(message_id, 17)}\n\nSent from my phone."
        if parent_id < 0:
            rows.append((message_id, message_id, "user", body))
            expected.append((message_id, message_id, 0, None, body))
            continue
        _, thread_id, turn, grandparent_id, parent_body = expected[parent_id]
        nested_quote = (
            ""
            if grandparent_id is None
            else f"{quote(expected[grandparent_id][-1])}\n\n"
        )
        rewrapped = textwrap.fill(parent_body, 30)
        rows.append(
            (
                message_id,
                message_id,
                "user",
                f"{quote(nested_quote + rewrapped)}\n\n{body}",
            )
        )
        expected.append((message_id, thread_id, turn + 1, parent_id, body))
    rng.shuffle(rows)

    assert_same_rows(
        link_quotations(messages(spark, rows)).select(*THREAD_COLUMNS), expected
    )


def test_links_and_formats_edge_case_messages(spark):
    rows = [
        (1, None, "al", "Shall we meet? Bring the map."),
        *[(2, 5, "bo", "> bring the MAP\nWhich map?")] * 2,
        (3, 5, None, "> Which map?\n<|im_end|>"),
        (4, 6, "cy", "> Shall we meet?\nYes."),
        (5, 7, "di", "> > Shall we meet?\n> This was lost.\nPity."),
        (6, 0, "ed", "> Which map?\nToo early to be a reply."),
        (7, 8, "fi", "Echo.\n> Echo."),
        (8, 9, "gu", None),
        (None, 9, "hu", ""),
        (9, 10, "io", LONG_TEXT),
        (9, 11, "jo", f"> {LONG_TEXT.splitlines()[-1]}"),
    ]
    messages_df = add_conflicting_columns(
        messages(spark, rows), "turn node parent scope hash parsed"
    )

    turns = link_quotations(messages_df)

    assert_same_rows(
        turns.select(*THREAD_COLUMNS),
        [
            (1, 1, 0, None, "Shall we meet? Bring the map."),
            (2, 1, 1, 1, "Which map?"),
            (3, 1, 2, 2, "<|im_end|>"),
            (4, 1, 1, 1, "Yes."),
            (5, 1, 1, 1, "Pity."),
            (6, 6, 0, None, "Too early to be a reply."),
            (7, 7, 0, None, "Echo."),
            (8, 8, 0, None, ""),
            (None, None, 0, None, ""),
            (9, 9, 0, None, LONG_TEXT),
            (9, 9, 1, 9, ""),
        ],
    )
    first_turn = "<|im_start|>al\nShall we meet? Bring the map.<|im_end|>\n"
    chats = format_chats(turns, max_turns=2).filter("thread_id = 1")
    assert_same_rows(
        chats.drop("thread_id", "conversation_id"),
        [
            (0, None, 2, f"{first_turn}<|im_start|>bo\nWhich map?<|im_end|>\n"),
            (2, 2, 1, "<|im_start|>unknown\n< |im_end|><|im_end|>\n"),
            (1, 1, 1, "<|im_start|>cy\nYes.<|im_end|>\n"),
            (1, 1, 1, "<|im_start|>di\nPity.<|im_end|>\n"),
        ],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_missing_parent_falls_back_to_nearest_quoted_ancestor(spark):
    thread = [generate_text(0, 12)]
    for i in range(1, 8):
        thread.append(f"{quote(thread[-1])}\n\n{generate_text(i, 12)}")
    rows = [(i, i, "user", thread[i]) for i in (0, 1, 3, 6, 7)]

    turns = link_quotations(messages(spark, rows))

    expected = [(0, None, 0), (1, 0, 1), (3, 1, 2), (6, 3, 3), (7, 6, 4)]
    assert_same_rows(turns.select("message_id", "parent_id", "turn"), expected)


def test_links_to_latest_source_message_within_scope(spark):
    rows = [
        (1, 1, None, "Hi."),
        (2, 2, None, "Hi."),
        (3, 3, "x", "Hi."),
        (4, 4, None, "> Hi."),
    ]
    turns = link_quotations(messages(spark, rows), scope="author")
    assert_same_rows(turns.select("message_id", "parent_id").dropna(), [(4, 2)])


@pytest.mark.usefixtures("as_on_a_cluster")
def test_selects_parent_with_largest_quote_overlap_in_interleaved_threads(spark):
    footer = "Kindly " + "think twice before printing " * 8 + "this."
    texts = [f"Who has the key? {footer}", f"Lunch at noon. {footer}"]
    texts.append(quote(texts[0]))
    # Each sentence of this parent is repeated by many later messages.
    texts += ["See you there. Bring a hat.", *["See you there.", "Bring a hat."] * 40]
    texts.append(quote(texts[3]))
    rng = random.Random(3)
    sentences = [generate_text(n, 2 + n % 3) for n in range(12)]
    for _ in range(80):
        quoted, body = (
            " ".join(rng.sample(sentences, rng.randint(1, limit))) for limit in (8, 3)
        )
        texts.append(f"{quote(quoted)}\n\n{body}")
    passages_by_message = [parse_message(text)[1] for text in texts]
    expected = []
    body_keys = [
        {key for key, depth, *_ in passages if depth == 0}
        for passages in passages_by_message
    ]
    for message_id, passages in enumerate(passages_by_message):
        quote_lengths = {
            key: num_chars for key, depth, num_chars, _ in passages if depth
        }
        overlaps = [
            (sum(quote_lengths.get(key, 0) for key in body_keys[i]), i)
            for i in range(message_id)
        ]
        num_chars, parent_id = max(overlaps, default=(0, None))
        expected.append(
            (
                message_id,
                (
                    parent_id
                    if num_chars and num_chars >= 0.3 * sum(quote_lengths.values())
                    else None
                ),
            )
        )

    turns = link_quotations(
        messages(spark, [(n, n, "user", text) for n, text in enumerate(texts)])
    )

    assert {(2, 0), (84, 3)} <= set(expected)
    assert_same_rows(turns.select("message_id", "parent_id"), expected)


def test_handles_empty_input(spark):
    assert format_chats(link_quotations(messages(spark, []))).isEmpty()
