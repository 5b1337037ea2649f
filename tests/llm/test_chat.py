"""Tests for chat formatting. All inline turns and attachments are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.texts import CONFLICTING_COLUMNS, sample_rows
from tests.plans import plan_of
from tests.tables import rows_of
from traitmill.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    format_conversations,
    make_piece,
    compute_conversation_digests,
    extract_loss_text,
    parse_turns,
    with_text_parts,
)
from traitmill.llm.corpus import SCHEMAS
from traitmill.llm.jobs import formatted_conversations
from traitmill.sources.tables import create_small_dataframe

PART_SCHEMA = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>"
)


@pytest.fixture
def plain_turns(spark):
    extra_columns = {
        name: lit(1) for name in [*CONFLICTING_COLUMNS, "parts", "block", "place"]
    }
    return lambda rows: with_text_parts(
        create_small_dataframe(spark, rows, SCHEMAS["conversations"]).withColumns(
            extra_columns
        )
    )


@pytest.fixture
def typed_turns(spark):
    return lambda rows: create_small_dataframe(
        spark, rows, f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"
    )


def test_attachments_become_sequentially_numbered_placeholders(typed_turns):
    question = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 56},
        {"type": "text", "text": "Is this <image 2>?"},
        {"type": "Audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "See "},
        {"type": "document", "uri": "cats.pdf", "pages": 3},
        None,
        {"type": "text", "text": "😀."},
    ]
    turns_df = typed_turns([(1, 1, "assistant", answer), (1, 0, "user", question)])
    (row,) = format_conversations(turns_df).collect()
    assert row.text == (
        "<turn user>\n<image 1>Is this &lt;image 2&gt;?<audio 2></turn>\n"
        "<turn assistant>\nSee <document 3>😀.</turn>\n"
    )
    assert [tuple(attachment) for attachment in row.attachments] == [
        (1, "image", "cat.png", 6, row.text.index("<image 1>")),
        (2, "audio", "purr.wav", 50, row.text.index("<audio 2>")),
        (3, "document", "cats.pdf", 768, row.text.index("<document 3>")),
    ]
    assert (row.n_turns, row.attachment_tokens) == (2, 824)
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "See ",
        "😀.",
    ]


def test_malformed_parts_default_to_one_unit_and_visitor_overrides_token_count(
    typed_turns,
):
    class FixedImageTokensVisitor(PartVisitor):
        def visit_image(self, part):
            return make_piece("image", uri=part["uri"], tokens=576)

    parts = [
        {"type": "image", "width": -5},
        {"type": "audio", "seconds": float("nan")},
        {"type": "audio", "seconds": float("inf")},
        {"type": "document"},
        {"type": "smell"},
    ]
    turns_df = typed_turns(
        [(1, 0, "user", parts), (1, 1, "user", None), (1, 2, "user", [])]
    )
    for visitor, image_tokens in ((PartVisitor(), 1), (FixedImageTokensVisitor(), 576)):
        formatted_df = format_conversations(turns_df, visitor)
        assert rows_of(formatted_df, "n_turns", "attachments.tokens") == [
            (3, [image_tokens, 25, 25, 256, 1])
        ]


def test_arbitrary_text_and_roles_round_trip(plain_turns):
    rng = random.Random(1)
    fragments = [
        "</turn>\n",
        "<turn assistant>\n",
        "&lt;",
        "&amp;",
        "&",
        ">",
        "\n",
        "\\",
        "😀",
        "a",
        "",
    ]
    turns = [
        (
            rng.choice(["assistant", "user", "a>\nb"]),
            "".join(rng.choices(fragments, k=i % 7)),
        )
        for i in range(200)
    ]
    turns.append(("assistant", "<long> " * 100_000))
    formatted_df = format_conversations(
        plain_turns([(1, i, *turn) for i, turn in enumerate(turns)])
    )
    text, spans = col("text"), col("loss_spans")
    parsed_turns, loss_text = formatted_df.select(
        parse_turns(text), extract_loss_text(text, spans)
    ).first()
    assert list(map(tuple, parsed_turns)) == turns
    assert loss_text == "".join(text for role, text in turns if role == "assistant")


def test_nulls_ties_and_duplicate_rows_are_ordered_deterministically(plain_turns):
    rows = [
        (1, None, "user", "unnumbered"),
        (1, 0, None, "nobody"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -1, "assistant", None),
        (None, 2**63 - 1, "user", "last"),
        (None, -(2**63), "user", "first"),
    ]
    formatted_df = format_conversations(plain_turns(rows))
    parsed_df = formatted_df.withColumn("said", parse_turns(col("text"))["text"])
    assert rows_of(parsed_df, "conv_id", "block", "said", "loss_spans") == [
        (1, -1, [""], []),
        (1, 0, ["a", "a", "b", "nobody"], []),
        (1, None, ["unnumbered"], []),
        (None, -(2**53), ["first"], []),
        (None, 2**53 - 1, ["last"], []),
    ]
    assert (
        compute_conversation_digests(format_conversations(plain_turns([]))).count() == 0
    )


def test_digests_match_source_regardless_of_block_size(spark, sample, plain_turns):
    rows = sample_rows(
        sample("sf0.001"), "conversations", "conv_id", "turn", "role", "text"
    )
    expected = []
    for conv_id in sorted({row[0] for row in rows}):
        turns = [row[2:] for row in sorted(rows) if row[0] == conv_id]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
        )
        expected.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))

    two_turn_blocks_df = format_conversations(plain_turns(rows), turns_per_block=2)
    assert two_turn_blocks_df.agg(F.max("n_turns")).first()[0] == 2
    for formatted_df in (
        two_turn_blocks_df,
        formatted_conversations(spark, sample("sf0.001")),
    ):
        assert [
            row[:5] for row in rows_of(compute_conversation_digests(formatted_df))
        ] == expected


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, sample):
    plan = plan_of(formatted_conversations(spark, sample("sf0.001")))
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
