"""Tests for chat formatting. All turns, including the injected special tokens, are synthetic."""

import hashlib
import random

from pyspark.sql.functions import col, lit

from reelstage.llm.chat import TURN_START, audit_examples, expand_examples, parse_turns
from tests.support import to_multiset, frame, physical_plan

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    turns_df = frame(
        spark,
        [(1, n, role, f"🎬{n}") for n, role in enumerate(roles)][::-1],
        TURN_SCHEMA,
    )
    examples_df = expand_examples(turns_df)
    first, second = sorted(examples_df.collect())
    assert first.text == (
        "<|im_start|>system<|im_sep|>🎬0<|im_end|><|im_start|>user<|im_sep|>🎬1<|im_end|>"
        "<|im_start|>assistant<|im_sep|>🎬2<|im_end|>"
    )
    assert second.text.startswith(first.text) and second.is_last and not first.is_last
    assert [e.text[e.loss_start : e.loss_end] for e in (first, second)] == [
        "🎬2",
        "🎬4",
    ]
    assert "Python" not in physical_plan(examples_df)


def test_injected_special_tokens_round_trip(spark):
    rng = random.Random(7)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|im_sep|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "$1",
        "\n",
        "é",
    ]
    roles = ["user", "assistant", "assistant", "<|im_sep|>\n"]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(6))))
            for _ in range(n % 20 + 1)
        ]
        for n in range(100)
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    examples_df = expand_examples(
        frame(spark, rows, TURN_SCHEMA), keep_unanswered=True, examples_per_task=3
    )

    def build_expected_row(conv_id, chat):
        assistant_text = "".join(text for role, text in chat if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        return (
            conv_id,
            len(chat),
            sha256_hex(transcript),
            len(assistant_text),
            sha256_hex(assistant_text),
        )

    audit_df = audit_examples(examples_df).drop("formatted_chars", "n_examples")
    assert to_multiset(audit_df) == to_multiset(
        build_expected_row(*pair) for pair in enumerate(chats)
    )
    assert all(
        e.text.count(TURN_START) == len(chats[e.conv_id])
        for e in examples_df.filter("is_last").collect()
    )


def test_handles_edge_case_rows(spark):
    long_text = "x" * 1_000_000
    rows = [
        (None, None, "assistant", long_text),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 0, None, None)] * 2 + [(2, 0, "user", "unanswered")]
    turns_df = frame(spark, rows, TURN_SCHEMA).withColumns(
        {"turns": lit(1), "first": lit(2)}
    )
    (parsed_row,) = expand_examples(turns_df).select(parse_turns(col("text"))).collect()
    assert parsed_row[0] == [
        ("", ""),
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("assistant", long_text),
    ]
    assert expand_examples(turns_df.limit(0), keep_unanswered=True).isEmpty()
