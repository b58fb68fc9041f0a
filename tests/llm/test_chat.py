"""Round-trip tests for chat formatting. All turns are synthetic, and many try to inject special tokens."""

import hashlib
import random

from pyspark.sql import functions as F

from tallyfall.llm.chat import PART, format_conversations, parse_turns
from tallyfall.llm.queries import chat_digests
from tallyfall.sources.literals import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, with_extra_columns
from tests.support import assert_same_rows, get_executed_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TYPED_TURNS_SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{PART}>"


def digest(conv_id, rows) -> tuple:
    turns = [
        (role or "", text or "")
        for row_conv_id, _, role, text in rows
        if row_conv_id == conv_id
    ]
    loss_text = "".join(text for role, text in turns if role == "assistant")
    serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_turns, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def test_adversarial_turns_round_trip_without_python_udfs(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|image|>",
        "<|newline|>",
        "assistant",
        *"\n<|\\",
        "<\\",
        "é😀",
        "$1",
    ]

    def random_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "assistant", None]
    rows = [
        (
            *divmod(i, 6),
            rng.choice([*roles, random_adversarial_text()]),
            random_adversarial_text(),
        )
        for i in range(600)
    ]
    rows += [
        (None, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    rows += [
        (-2, turn, "assistant", f"turn {turn}") for turn in (*range(-1, 2_500), None)
    ]
    shuffled_df = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), TURNS_SCHEMA
    )
    digests = chat_digests(with_extra_columns(shuffled_df, "parts", "start", "segment"))
    assert_same_rows(
        digests.select(digests.columns[:5]),
        [digest(conv_id, rows) for conv_id in {row[0] for row in rows}],
    )
    assert not [
        operator
        for operator in ("Python", "Arrow")
        if operator in get_executed_plan(digests)
    ]


def test_tied_and_duplicate_turns_are_kept_in_deterministic_order(spark):
    rows = [
        (1, 0, "assistant", "b"),
        *((1, 0, "user", text) for text in "aac"),
        (1, None, "user", "z"),
    ]
    digests = chat_digests(create_local_dataframe(spark, rows[::-1], TURNS_SCHEMA))
    assert digests.first()[:5] == digest(1, rows)


def test_typed_parts_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "é<"},
        {"text": "|image|>"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "done"},
        {"type": "hologram"},
    ]
    rows = [
        (1, 0, "user", user_parts),
        (1, 1, "assistant", assistant_parts),
        (1, 2, "user", None),
        (1, 3, "user", [None]),
    ]
    (result,) = format_conversations(
        create_local_dataframe(spark, rows, TYPED_TURNS_SCHEMA)
    ).collect()
    assert result.text == (
        "<|im_start|>user\né<\\|image|><|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\n<|document|>done<|attachment|><|im_end|>\n"
        + "<|im_start|>user\n<|im_end|>\n" * 2
    )
    encoded = result.text.encode()
    assert [
        (*attachment[:3], encoded[attachment.start :].partition(b">")[0])
        for attachment in result.attachments
    ] == [
        ("image", "a.png", 3, b"<|image|"),
        ("audio", "b.wav", 38, b"<|audio|"),
        ("document", "c.pdf", 512, b"<|document|"),
        ("hologram", None, 1, b"<|attachment|"),
    ]
    assert [encoded[start : start + length] for start, length in result.loss_spans] == [
        b"done"
    ]
    assert result.expanded_tokens == 4 * 3 + (1 + 2 + 3 + 38) + (512 + 1 + 1)


def test_long_conversation_is_split_into_bounded_segments(spark):
    rows = [(1, turn, "user", [{"text": str(turn)}]) for turn in range(25)]
    formatted_df = format_conversations(
        create_local_dataframe(spark, rows, TYPED_TURNS_SCHEMA), turns_per_segment=10
    )
    segments = (
        formatted_df.orderBy("segment")
        .select("n_turns", parse_turns(F.col("text")))
        .collect()
    )
    assert [count for count, _ in segments] == [10, 10, 5]
    assert [turn.text for _, turns in segments for turn in turns] == list(
        map(str, range(25))
    )


def test_many_tied_or_unnumbered_turns_are_split_into_bounded_pages(spark):
    texts = [f"{i // 2:02}" for i in range(25)]
    rows = [
        (None, turn, "user", [{"text": text}])
        for turn in (None, 3)
        for text in texts[::-1]
    ]
    formatted_df = format_conversations(
        create_local_dataframe(
            spark, [*rows, (None, 10, "user", [])], TYPED_TURNS_SCHEMA
        ),
        None,
        10,
    )
    pages = formatted_df.select(
        "segment", "page", parse_turns(F.col("text")).alias("turns")
    ).collect()
    pages.sort(key=lambda row: (row.segment is None, row.segment, row.page))
    assert [len(page.turns) for page in pages] == [10, 10, 5, 1, 10, 10, 5]
    assert [turn.text for page in pages for turn in page.turns] == [*texts, "", *texts]


def test_digest_preserves_page_order(spark):
    rows = [
        *((1, 0, "user", f"{i:04}") for i in range(1_024)),
        (1, 1, "assistant", "last"),
    ]
    assert chat_digests(
        create_local_dataframe(spark, rows[::-1], TURNS_SCHEMA)
    ).first()[:5] == digest(1, rows)


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(create_local_dataframe(spark, [], TURNS_SCHEMA)).collect() == []
