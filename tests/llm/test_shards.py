"""Test that shards store each token once, in seeded shuffle order, and resume from any slot."""

import zlib
from pathlib import Path
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, library_ids, prose, vocabulary
from tests.support.comparison import values
from tests.support.runs import settings
from tillhouse.llm.permutation import Permutation
from tillhouse.llm.shards import Shards, shard_index, write_shards

EOS_TOKEN_ID = 60_000
SMALL_SHARD_OPTIONS = {
    "sequence_tokens": 64,
    "shard_sequences": 25,
    "end_id": EOS_TOKEN_ID,
}
TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(Random(0), 3_000),
    *(prose(Random(n), n) for n in range(40)),
]
ROWS = [*enumerate(TEXTS), (3, "one"), (None, "without an id")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("shards") / "epoch 0"
    source_df = documents(spark, ROWS, "token_ids", "turn", "shard")
    write_shards(source_df, vocabulary(), str(path), **SMALL_SHARD_OPTIONS)
    return path


def read_shard_bytes(folder: Path) -> list[bytes]:
    return [file.read_bytes() for file in sorted(folder.glob("*.bin"))]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1_024, 1_025, 99_999])
def test_permutation_is_bijective_and_inverse_round_trips(size):
    indices = np.arange(size)
    permutation = Permutation(size, "key")
    assert (np.sort(permutation(indices)) == indices).all()
    assert (permutation.inverse(permutation(indices)) == indices).all()


def test_different_keys_produce_uncorrelated_permutations_of_large_range():
    indices = np.arange(20_000)
    permuted = [Permutation(10**13, key)(indices) for key in ("a", "b")]
    assert np.abs(np.corrcoef([indices, *permuted]) - np.eye(3)).max() < 0.03
    assert permuted[0].max() < 10**13 and permuted[0].mean() == pytest.approx(
        5e12, rel=0.03
    )


def test_inverting_shuffle_recovers_all_documents(folder):
    shards = Shards.open(str(folder))
    sequences = np.frombuffer(b"".join(read_shard_bytes(folder)), "<u2").reshape(-1, 64)
    stream = sequences[shards.slot_of(np.arange(len(sequences)))].ravel()
    stream, padding = np.split(stream, [shards.n_tokens])
    actual = [
        token_ids[:-1].tolist()
        for token_ids in np.split(stream, np.flatnonzero(stream == EOS_TOKEN_ID) + 1)[
            :-1
        ]
    ]
    assert sorted(actual) == sorted(library_ids(text) for _, text in ROWS)
    assert set(padding) == {EOS_TOKEN_ID} and {
        *map(len, read_shard_bytes(folder)[:-1])
    } == {25 * 64 * 2}


@pytest.mark.parametrize("slot", [0, 1, 25, 60, 10**6])
def test_reading_resumes_at_any_slot(folder, slot):
    actual = b"".join(ids.tobytes() for ids in Shards.open(str(folder)).read(slot))
    assert actual == b"".join(read_shard_bytes(folder))[slot * 128 :]


def test_index_matches_shard_files(spark, folder):
    shards = Shards.open(str(folder))
    index = shard_index(spark, shards).toArrow()
    assert (
        values(index, "slot")
        == values(index, "sequence_id")
        == [*range(shards.n_sequences)]
    )
    assert sum(values(index, "n_tokens")) == shards.n_tokens
    for filename, offset, checksum in values(
        index, "shard", "byte_offset", "ids_crc32"
    ):
        assert (
            zlib.crc32((folder / filename).read_bytes()[offset : offset + 128])
            == checksum
        )


def test_shard_bytes_depend_on_key_but_not_partitioning(spark, folder, tmp_path):
    source_df = documents(spark, ROWS[::-1]).repartition(3)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_shards(
            source_df,
            vocabulary(),
            str(tmp_path / "same"),
            waves=1,
            **SMALL_SHARD_OPTIONS,
        )
        write_shards(
            source_df,
            vocabulary(),
            str(tmp_path / "next"),
            "epoch-1",
            waves=1,
            **SMALL_SHARD_OPTIONS,
        )
    assert (
        read_shard_bytes(tmp_path / "same")
        == read_shard_bytes(folder)
        != read_shard_bytes(tmp_path / "next")
    )


def test_large_token_ids_use_four_bytes(spark, tmp_path):
    shards = write_shards(
        documents(spark, [(1, "one")]), vocabulary(), str(tmp_path), end_id=2**16
    )
    assert next(shards.read())[:3].tolist() == [*library_ids("one"), 2**16, 2**16]


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    shards = write_shards(documents(spark, []), vocabulary(), str(tmp_path))
    assert list(shards.read()) == [] and shard_index(spark, shards).isEmpty()
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, ROWS), vocabulary(), str(tmp_path))
