"""Test that packing preserves tokens, respects capacity, and is as dense as best-fit decreasing."""

import bisect
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, library_ids, prose, vocabulary
from tests.support.comparison import values
from tests.support.runs import settings
from tillhouse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces

RNG = np.random.default_rng(0)
LENGTH_DISTRIBUTIONS = {
    "like documents": np.clip(RNG.lognormal(4.2, 0.9, 4_000), 1, 256)
    .astype(int)
    .tolist(),
    "one hot length": [*[70] * 2_000, *RNG.integers(1, 257, 4_000).tolist()],
    "tiny beside long": [*[1] * 3_000, *[129] * 20],
}


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def pieces(spark, lengths):
    return spark.createDataFrame(list(enumerate(lengths)), "id long, length int")


@pytest.mark.parametrize("name", LENGTH_DISTRIBUTIONS)
def test_sequences_are_contiguous_and_count_is_close_to_sequential_best_fit(
    spark, name
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        packed = (
            pack_pieces(pieces(spark, LENGTH_DISTRIBUTIONS[name]), 256)
            .toArrow()
            .to_pandas()
        )
    packed = packed.sort_values(["sequence_id", "offset"])
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert sorted(packed.id) == [*range(len(LENGTH_DISTRIBUTIONS[name]))]
    assert (
        end_offsets == packed.offset + packed.length
    ).all() and end_offsets.max() <= 256
    assert packed.sequence_id.nunique() == packed.sequence_id.max() + 1
    assert packed.sequence_id.nunique() <= 1.003 * sequential_best_fit(
        LENGTH_DISTRIBUTIONS[name], 256
    )


def test_pieces_use_best_fit_and_fall_back_to_next_best_on_conflict(spark):
    packed = pack_pieces(pieces(spark, [51, 70, 80, 20, 19]), 100).toArrow().to_pandas()
    lengths_by_sequence = packed.groupby("sequence_id").length.agg(sorted)
    assert sorted(lengths_by_sequence) == [[19, 70], [20, 80], [51]]


def test_invalid_lengths_get_null_offsets_and_empty_input_returns_no_rows(spark):
    packed_df = pack_pieces(pieces(spark, [None, 0, 11, 10]), 10)
    assert values(packed_df, "id", "offset") == [
        (0, None),
        (1, None),
        (2, None),
        (3, 0),
    ]
    assert pack_pieces(tokenize_and_split(documents(spark, []), vocabulary())).isEmpty()


def test_documents_can_be_reconstructed_from_sequences(spark):
    boundary_texts = [" a" * (num_tokens - 1) for num_tokens in (32, 33, 64)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, prose(Random(0), 20_000)]),
        (None, "no id"),
    ]
    source_df = documents(spark, [*rows, rows[3]], "length", "piece", "token_ids")
    pieces_df = tokenize_and_split(source_df, vocabulary(), capacity=32)
    packed_df = pack_pieces(
        pieces_df.withColumns(dict.fromkeys(["size", "id", "offset"], pieces_df.piece)),
        32,
    )
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "token_ids"))

    sorted_pieces = sorted(packed_df.collect(), key=lambda piece: piece.start)
    for doc_id, text in rows:
        doc_pieces, token_ids = [
            piece for piece in sorted_pieces if piece.doc_id == doc_id
        ], []
        for piece in doc_pieces:
            sequence = np.frombuffer(sequences[piece.sequence_id], "<u4").tolist()
            token_ids += sequence[piece.offset : piece.offset + piece.length]
        assert token_ids == [*library_ids(text), 0] * (2 if doc_id == 3 else 1)
        assert all(piece.length == 32 for piece in doc_pieces if piece.piece > 0)
