"""Formats conversations for fine-tuning using only built-in Spark expressions.

Each conversation's turns are collected as structs and sorted. Consecutive turns with the same role
are merged into one block by array aggregation, and blocks are wrapped in the template's delimiters:

    <s>user[TEXT]Hello[MORE]Anyone there?</s><s>assistant[TEXT]Yes.</s>

Control strings in a role or text are escaped with a backslash after the first character, as are
strings that already look escaped. This prevents delimiter injection and makes parsing lossless.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import stored
from tillhouse.operators.joins import broadcast_if_small, lookup_join

TURNS_PER_SEGMENT = 1_024


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for a block's role and texts, plus other reserved strings that must be escaped."""

    start: str = "<s>"
    text: str = "[TEXT]"
    more: str = "[MORE]"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        prefix_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or prefix_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string must start with a character found inside none"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.text, self.more, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opener_before(r"\\*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opener_before(r"\\+") + r"\\", "$1")

    def _opener_before(self, backslashes: str) -> str:
        patterns = (
            f"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})"
            for c in self.controls
        )
        return f"({'|'.join(patterns)})"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Apply the chat template and return `conv_id`, `segment`, `formatted` and `loss_spans`.

    Each span gives the zero-based `start` and `length`, in code points, of one text from the
    trained role. A conversation produces one row (segment 0) unless it exceeds `segment_turns`
    turns. Longer ones are split into well-formed segments so that no task collects all their turns.

    Turns are ordered by `turn` (nulls last), then `role` and `text`. Duplicate rows are kept as
    repeated turns. A null role or text is treated as empty, and rows with a null `conv_id` form one
    conversation. Other columns are ignored. Empty input produces empty output.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn = F.struct(F.col("turn").isNull().alias("is_unnumbered"), "turn", role, text)
    collected = (
        _assign_segments(turns.select("conv_id", turn.alias("turn")), segment_turns)
        .groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )

    def merge_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        new_texts = F.array(template.escape(turn.text))
        prior_blocks = F.slice(blocks, 1, F.size(blocks) - 1)
        merged = F.array_append(
            prior_blocks,
            _message_block(turn.role, F.concat(last_block.texts, new_texts)),
        )
        appended = F.array_append(blocks, _message_block(turn.role, new_texts))
        return F.when(last_block.role == turn.role, merged).otherwise(appended)

    def format_block(block: Column) -> Column:
        """Return each text in the block with its leading and trailing delimiters."""
        header = F.concat(
            F.lit(template.start), template.escape(block.role), F.lit(template.text)
        )
        return F.transform(
            block.texts,
            lambda text, i: F.struct(
                F.when(i == 0, header).otherwise(template.more).alias("before"),
                text.alias("text"),
                F.when(i == F.size(block.texts) - 1, template.end)
                .otherwise("")
                .alias("after"),
                (block.role == template.trained_role).alias("is_trained"),
            ),
        )

    def add_span(acc: Column, piece: Column) -> Column:
        start = acc.chars + F.length(piece.before)
        length = F.length(piece.text)
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(piece.is_trained, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        end = start + length + F.length(piece.after)
        return F.struct(end.alias("chars"), spans.alias("spans"))

    empty_blocks = F.array().cast("array<struct<role: string, texts: array<string>>>")
    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    pieces = F.flatten(
        F.transform(F.aggregate("turns", empty_blocks, merge_turn), format_block)
    )
    rendered = F.transform(
        "pieces", lambda piece: F.concat(piece.before, piece.text, piece.after)
    )
    initial_state = F.struct(F.lit(0).alias("chars"), empty_spans.alias("spans"))
    return collected.withColumn("pieces", pieces).select(
        "conv_id",
        "segment",
        F.array_join(rendered, "").alias("formatted"),
        F.aggregate("pieces", initial_state, add_span, lambda acc: acc.spans).alias(
            "loss_spans"
        ),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into an array of (`role`, `text`) structs, one per original turn."""

    def parse_block(block: Column) -> Column:
        role, texts = (
            F.substring_index(block, template.text, side) for side in (1, -1)
        )
        role = template.unescape(F.substr(role, F.lit(len(template.start) + 1)))
        return F.transform(
            F.split(texts, re.escape(template.more)),
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    blocks = F.filter(
        F.split(formatted, re.escape(template.end)), lambda block: block != ""
    )
    return F.flatten(F.transform(blocks, parse_block))


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(F.substr(formatted, span.start + 1, span.length))

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _message_block(role: Column, texts: Column) -> Column:
    return F.struct(role.alias("role"), texts.alias("texts"))


def _assign_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Add each turn's `segment`. Long conversations are ranked with a distributed range sort."""
    turns = turns.withColumn("key", F.struct("conv_id"))
    oversized_keys = (
        turns.groupBy("key")
        .count()
        .filter(F.col("count") > segment_turns)
        .select("key")
    )
    single_segment = turns.withColumn("segment", F.lit(0).cast("long"))
    if oversized_keys.isEmpty():
        return single_segment
    oversized_keys = broadcast_if_small(stored(oversized_keys, "long-conversations"))

    # A materialized row id lets duplicate rows span partitions and is stable across task retries.
    row_id = F.monotonically_increasing_id()
    oversized = stored(
        turns.join(oversized_keys, "key", "left_semi").withColumn("position", row_id),
        "turns",
    )
    position_cols = {"part": F.spark_partition_id(), "position": row_id}
    ordered = stored(
        oversized.orderBy("key", "turn", "position").withColumns(position_cols), "turns"
    )
    partition_stats = ordered.groupBy("key", "part").agg(
        F.min("position").alias("first"), F.count("*").alias("n")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("key").orderBy("part")
    ) - F.col("n")
    offsets = partition_stats.select(
        "key", "part", (preceding_count - F.col("first")).alias("shift")
    )
    multi_segment = lookup_join(ordered, offsets, ["key", "part"]).withColumn(
        "segment", F.expr(f"(position + shift) div {segment_turns}")
    )
    return single_segment.join(oversized_keys, "key", "left_anti").unionByName(
        multi_segment.select(single_segment.columns)
    )
