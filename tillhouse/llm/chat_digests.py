"""Parses and hashes formatted conversations to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.chat import ChatTemplate, extract_loss_text, parse_turns
from tillhouse.llm.frames import listed, stored

COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
HASHED_FIELDS = ("turns", "loss")
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def conversation_digests(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return counts and SHA-256 digests of each conversation's turns and loss span text.

    Each turn is hashed as its role and its text, each followed by a line feed.
    """
    segments = stored(segments, "chats")
    formatted = F.col("formatted")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed = segments.withColumns(
        {
            "turns": parse_turns(formatted, template),
            "loss": extract_loss_text(formatted, F.col("loss_spans"), template),
        }
    ).select(
        F.col("conv_id").cast("long"),
        "segment",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("turns"),
        F.length("loss").cast("long").alias("loss_chars"),
        "loss",
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    digest_cols = {f"{name}_sha256": F.sha2(name, 256) for name in HASHED_FIELDS}
    segment_digests = parsed.withColumns(digest_cols).select(DIGEST_SCHEMA.names)

    join_key = F.struct(F.col("conv_id").cast("long").alias("conv_id"))
    multi_segment_keys = segments.where("segment = 1").select(join_key)
    if multi_segment_keys.isEmpty():
        return segment_digests
    multi_segment_digests = (
        listed(parsed, join_key, multi_segment_keys)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(_digest_batches, from_arrow_schema(DIGEST_SCHEMA))
    )
    return listed(segment_digests, join_key, multi_segment_keys, "left_anti").union(
        multi_segment_digests
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's segments sequentially, since SHA-256 can't be parallelized."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        totals, hashers = dict.fromkeys(COUNT_COLUMNS, 0), {
            name: hashlib.sha256() for name in HASHED_FIELDS
        }
        for segment in segments:
            totals = {name: total + segment[name] for name, total in totals.items()}
            for name, hasher in hashers.items():
                hasher.update(segment[name].encode())
        digests = {
            f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id} | totals | digests], DIGEST_SCHEMA
        )
