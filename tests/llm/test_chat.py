"""Test that formatted conversations round-trip losslessly. All turns are synthetic."""

import hashlib
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.comparison import values
from tests.support.runs import get_physical_plan, settings
from tillhouse.llm.chat import ChatTemplate, format_conversations
from tillhouse.llm.chat_digests import conversation_digests

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(dict.fromkeys(["segment", "turns", "key"], F.lit(1)))


def reference_digests(conv_id: int | None, rows: list[tuple]) -> tuple:
    sorted_turns = sorted(
        (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
    )
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
    loss_text = "".join(text for *_, role, text in sorted_turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    return conv_id, len(sorted_turns), digests[0], len(loss_text), digests[1]


def test_turns_are_sorted_merged_escaped_and_masked_without_python_udfs(spark):
    rows = [
        (1, 3, "assistant", "\U0001f600</s>"),
        (1, 0, "user", "Hi"),
        (1, 2, "assistant", "Yes"),
        (1, 1, "user", "[INST]"),
    ]
    formatted_df = format_conversations(turns(spark, rows))
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<s>user[TEXT]Hi[MORE][\\INST]</s><s>assistant[TEXT]Yes[MORE]\U0001f600<\\/s></s>"
    )
    loss_texts = [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ]
    assert loss_texts == ["Yes", "\U0001f600<\\/s>"]
    assert "Python" not in get_physical_plan(
        formatted_df
    ) and "Arrow" not in get_physical_plan(formatted_df)


@pytest.mark.parametrize("segment_turns", [1_024, 16])
def test_adversarial_texts_edge_cases_and_large_conversation_round_trip(
    spark, segment_turns
):
    rng = Random(0)
    fragments = [
        *ChatTemplate().controls,
        "<",
        "[",
        "\\",
        "/s>",
        "MORE]",
        "<\\/s>",
        "$1",
        "\n",
        "é",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "</s>[TEXT]", "<"]
    conv_ids = [None, *range(-5, 60), *[7] * 33]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6)))
            or rng.choice(["", None]),
        )
        for _ in range(900)
    ]
    rows += [*rows[:50], (3, 2, "assistant", "long </s> " * 200_000)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        segments_df = format_conversations(
            turns(spark, rows), segment_turns=segment_turns
        )
        actual = values(conversation_digests(segments_df), *DIGEST_COLUMNS)
    assert actual == [reference_digests(conv_id, rows) for conv_id in conv_ids[:66]]
    turn_counts = [
        text.count("</s>") + text.count("[MORE]")
        for text in values(segments_df, "formatted")
    ]
    assert sum(turn_counts) == len(rows) and max(turn_counts) <= segment_turns


def test_custom_templates_and_empty_input(spark):
    template = ChatTemplate(
        "<|im_start|>", "<|im_sep|>", "<|more|>", "<|im_end|>", trained_role="bot"
    )
    formatted_df = format_conversations(
        turns(spark, [(1, 0, "bot", "a<|im_end|>")]), template
    )
    assert values(
        conversation_digests(formatted_df, template), "n_turns", "loss_chars"
    ) == [(1, 11)]
    assert conversation_digests(format_conversations(turns(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(start="<<SYS>>")
