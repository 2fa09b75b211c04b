"""Tests for formatting and parsing conversations. All turns are synthetic."""

import random
from hashlib import sha256

import pytest

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import with_conflicting_columns
from tillbook.frames import create_small_df
from tillbook.llm.chat import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
    parse_conversations,
    unescape,
)

CUSTOM_TEMPLATE = ChatTemplate(
    "<|start|>", "<|says|>", "<|end|>", between_turns="", trained_role="model"
)


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_small_df(spark, rows, schema))


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_formats_turns_with_loss_spans_in_code_points(spark):
    rows = [
        (1, 1, "assistant", "😀 </turn>"),
        (1, 0, "user", "é\\"),
        (2, 0, "assistant", "ok"),
    ]
    assert_rows_equal(
        format_conversations(make_turns_df(spark, rows)).select(
            "conv_id", "formatted", "loss_spans"
        ),
        [
            (
                1,
                "### user: é\\\\</turn>\n### assistant: 😀 <\\/turn></turn>\n",
                [(36, 46)],
            ),
            (2, "### assistant: ok</turn>\n", [(15, 17)]),
        ],
    )


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(1)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *(marker[:-1] for marker in markers),
        *"\\\\#<>: \né",
        template.trained_role,
    ]

    def generate_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    conversations = [
        [(generate_text(2), generate_text(8)) for _ in range(rng.randint(1, 5))]
        for _ in range(400)
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows), template)
    parsed_df = parse_conversations(formatted_df, template)
    assert_rows_equal(parsed_df.select("conv_id", "turns"), enumerate(conversations))
    for conv_id, text, spans in collect_rows(
        formatted_df.select("conv_id", "formatted", "loss_spans")
    ):
        assert (
            text.count(template.opening)
            == text.count(template.closing)
            == len(conversations[conv_id])
        )
        loss_texts = [
            content
            for role, content in conversations[conv_id]
            if role == template.trained_role
        ]
        assert [unescape(text[start:end]) for start, end in spans] == loss_texts


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [(1, None, "user", "last"), (1, 2, "user", "b"), *[(1, 2, "user", "a")] * 2]
    rows += [(1, 2, None, None), (None, 5, "user", "x"), (None, -5, "assistant", "")]
    assert_rows_equal(
        parse_conversations(format_conversations(make_turns_df(spark, rows))).select(
            "conv_id", "turns"
        ),
        [
            (
                1,
                [
                    ("", ""),
                    ("user", "a"),
                    ("user", "a"),
                    ("user", "b"),
                    ("user", "last"),
                ],
            ),
            (None, [("assistant", ""), ("user", "x")]),
        ],
    )


def test_long_conversation_is_split_losslessly_into_bounded_parts(spark):
    turns = [(["user", "assistant"][n % 2], f"turn {n} " * 20) for n in range(3000)]
    turns += [("assistant", "y" * 300_000)] + [("user", "z" * 100)] * 1000
    rows = [(7, n if n <= 3000 else None, *turn) for n, turn in enumerate(turns)]
    input_df = make_turns_df(spark, [*rows, (8, 0, "user", "hi")])
    formatted_df = format_conversations(input_df, max_part_bytes=20_000)

    parts = formatted_df.filter("NOT is_whole").orderBy("part").collect()
    full_text = "".join(f"### {role}: {text}</turn>\n" for role, text in turns)
    assert "".join(part.formatted for part in parts) == full_text
    assert sorted(len(part.formatted) for part in parts)[-2] < 21_000
    assert len({part.part.range for part in parts}) > 20

    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assert_rows_equal(
        audit_conversations(formatted_df),
        [
            (
                7,
                len(turns),
                digest(transcript),
                len(loss_text),
                digest(loss_text),
                len(full_text),
            ),
            (8, 1, digest("user\nhi\n"), 0, digest(""), 20),
        ],
    )


def test_empty_input_returns_no_conversations(spark):
    assert_rows_equal(
        audit_conversations(format_conversations(make_turns_df(spark, []))), []
    )


@pytest.mark.parametrize("marker", ["#", "###", "a\\b"])
def test_rejects_unescapable_marker(marker):
    with pytest.raises(ValueError, match="Marker"):
        ChatTemplate(opening=marker)
