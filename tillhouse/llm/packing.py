"""Pack documents into fixed-length sequences using bulk-synchronous best-fit bin packing.

Best-fit decreasing assigns the longest pending piece to the smallest gap that fits it. Here all
pieces are assigned in parallel, in supersteps:

1. Range-sort pending pieces and open gaps together by descending size, with gaps first on ties.
2. A sequential scan would push gaps onto a stack and pop the best fit for each piece. The stack
   height is a prefix sum, so each row derives its level from its rank and one offset per run of
   equal sizes. Gaps and pieces alternate on each level, and a piece takes the preceding gap. When
   pieces compete for a gap, the first by rank gets it and the next gets the next-best gap.
3. The longest unmatched pieces open new sequences, and the rest remain pending.
4. Reduce each gap by the total size of the pieces assigned to it.

Each superstep completes one size class, so 2,048 tokens need at most 14, regardless of the number
of documents. Only run summaries are collected to the driver: at most two per length plus one per
partition. A level holds at most two rows per length, and a frequent length spans many partitions.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    to_binary_array,
    release_memory,
    iter_slices,
    concat_ranges,
    sanitise_text,
)
from tillhouse.llm.bpe import BpeTokenizer
from tillhouse.llm.frames import temp_column_name, stored
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import create_scratch_folder, materialize_to_parquet

SEQUENCE_TOKENS = 2_048
# Lengths that fit 1, 2, ... 5 times in a sequence each form a size class; smaller classes span a
# factor of two. More classes pack slightly tighter but need more supersteps.
NARROW_CLASSES = 5
RUN_KEYS = ["part", "size", "is_piece"]
RUN_OFFSETS_SCHEMA = pa.schema(
    {"part": pa.int32(), "is_piece": pa.bool_()}
    | dict.fromkeys(
        ["size", "first", "height", "seats", "floor", "opening"], pa.int64()
    )
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split it into pieces of up to `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and the packed 32-bit `token_ids`.
    Only the first piece may be shorter than `capacity`. A null or empty text yields one piece
    containing `eos_id`. Rows are split independently, even if their ids are null or duplicated.
    Other columns are ignored.
    """

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in iter_slices(full_batch["text"])
        ):
            tokens, offsets = tokenizer.encode(batch["text"], eos_id)
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            end = (
                token_counts[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            start = np.maximum(end - capacity, 0)
            token_ids = to_binary_array(
                tokens, np.append(0, offsets[doc_idx] + end)
            ).cast(pa.binary())
            columns = [
                batch["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                start,
                end - start,
                token_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "token_ids"]
            )
        release_memory()

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    return texts.mapInArrow(
        split_documents,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, based on its `length`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length,
    including duplicate rows, are placed in input order. Both columns are null if the length is
    null, below 1 or above `capacity`. Existing `sequence_id` and `offset` columns are replaced,
    and other columns pass through. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    row_id_col = temp_column_name()
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    indexed = stored(indexed, "pieces")
    state = indexed.filter(F.col("length").between(1, capacity)).select(
        F.col("length").cast("long").alias("size"),
        F.lit(True).alias("is_piece"),
        F.col(row_id_col).alias("id"),
    )
    with create_scratch_folder(spark, "packing") as folder:
        step_results, n_sequences, has_pending = [], 0, True
        while has_pending:
            sorted_state, runs = _range_sort(state, folder)
            run_offsets, n_sequences, has_pending = _compute_run_offsets(
                runs, capacity, n_sequences
            )
            with_offsets = sorted_state.join(
                F.broadcast(spark.createDataFrame(run_offsets)), RUN_KEYS
            )
            step_results.append(
                materialize_to_parquet(
                    _match_pieces_to_gaps(with_offsets, capacity), folder
                )
            )
            state = _next_state(sorted_state, step_results[-1], capacity)

        assigned = reduce(DataFrame.union, step_results).filter(
            F.col("sequence_id").isNotNull()
        )
        sequence_window = Window.partitionBy("sequence_id").orderBy(
            F.desc("size"), "id"
        )
        offset = F.sum("size").over(sequence_window) - F.col("size")
        placements = assigned.select(
            F.col("id").alias(row_id_col), "sequence_id", offset.alias("offset")
        )
        placements = stored(placements, "places")
    return indexed.join(broadcast_if_small(placements), row_id_col, "left").drop(
        row_id_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _range_sort(state: DataFrame, folder: Folder) -> tuple[DataFrame, list[Row]]:
    """Return the sorted state with `part` and `position` columns, and its runs in sort order."""
    position_cols = {
        "part": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    sorted_state = materialize_to_parquet(
        state.orderBy(F.desc("size"), "is_piece", "id").withColumns(position_cols),
        folder,
    )
    runs = sorted_state.groupBy(RUN_KEYS).agg(
        F.min("position").alias("first"), F.count("*").alias("rows")
    )
    return sorted_state, sorted(runs.collect(), key=lambda run: run.first)


def _compute_run_offsets(
    runs: list[Row], capacity: int, n_sequences: int
) -> tuple[pa.Table, int, bool]:
    """Return per-run offsets, the updated sequence count, and whether any pieces remain pending.

    `height` is the stack height before the run. Each gap pushes one level per slot (`seats`), the
    number of times the longest piece fits in it, with a minimum of one. Levels up to `floor` are
    never popped. `opening` offsets a piece's rank so that dividing by the number of pieces per
    sequence gives its new sequence id.
    """
    max_size = max((run.size for run in runs if run.is_piece), default=capacity)
    min_per_sequence = capacity // max_size
    next_class_size = (
        capacity // (min_per_sequence + 1)
        if min_per_sequence <= NARROW_CLASSES
        else max_size // 2
    )

    run_offsets, has_pending = [], False
    height = free_slots = free_space = 0
    for run in runs:
        slots = max(1, run.size // max_size)
        run_offsets.append(
            run.asDict() | {"height": height, "seats": slots, "opening": None}
        )
        delta = -run.rows if run.is_piece else run.rows * slots
        n_unmatched = max(0, -delta - free_slots)
        if n_unmatched and run.size > next_class_size:
            # Unmatched pieces fill the `free_space` in the latest sequence, then open new ones.
            per_sequence = capacity // run.size
            n_appended = min(n_unmatched, free_space // run.size)
            run_offsets[-1]["opening"] = (
                n_sequences * per_sequence - n_appended - free_slots
            )
            n_overflow = n_unmatched - n_appended
            n_sequences += -(-n_overflow // per_sequence)
            n_in_last = (n_overflow - 1) % per_sequence + 1
            free_space = (
                capacity - n_in_last * run.size
                if n_overflow
                else free_space - n_appended * run.size
            )
        elif n_unmatched:
            has_pending = True
        height = height + delta
        free_slots = max(0, free_slots + delta)

    for entry in reversed(run_offsets):
        entry["floor"], height = height, min(height, entry["height"])
    return (
        pa.Table.from_pylist(run_offsets, RUN_OFFSETS_SCHEMA),
        n_sequences,
        has_pending,
    )


def _match_pieces_to_gaps(state: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece the `sequence_id` of its best-fit gap, of a new sequence, or null."""
    rank = F.col("position") - F.col("first")
    height = F.col("height")
    slots = F.col("seats")
    top = height + (rank + 1) * slots
    bottom = F.greatest(height + rank * slots, "floor") + 1
    levels = F.when(F.col("is_piece"), F.array(height - rank)).when(
        top >= bottom, F.sequence(bottom, top)
    )
    level_window = Window.partitionBy("level").orderBy("position")
    new_sequence_id = F.expr(f"(position - first + opening) div ({capacity} div size)")
    return (
        state.withColumn("level", F.explode(levels))
        .withColumn(
            "sequence_id", F.coalesce(F.lag("id").over(level_window), new_sequence_id)
        )
        .filter("is_piece")
        .select("size", "id", "sequence_id")
    )


def _next_state(state: DataFrame, matched: DataFrame, capacity: int) -> DataFrame:
    """Return the pending pieces and the remaining gaps in existing and new sequences."""
    is_assigned = F.col("sequence_id").isNotNull()
    previous_gaps = state.filter(~F.col("is_piece")).select(
        "id", F.col("size").alias("room")
    )
    assigned = matched.filter(is_assigned).select(
        F.col("sequence_id").alias("id"), "size"
    )
    free_space = F.coalesce(F.max("room"), F.lit(capacity)) - F.zeroifnull(
        F.sum("size")
    )
    gaps = (
        previous_gaps.unionByName(assigned, allowMissingColumns=True)
        .groupBy("id")
        .agg(free_space.alias("size"))
    )
    return (
        matched.filter(~is_assigned)
        .select("size", F.lit(True).alias("is_piece"), "id")
        .union(gaps.filter(F.col("size") > 0).select("size", F.lit(False), "id"))
    )
