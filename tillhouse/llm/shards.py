"""Writes token ids to binary shards, pre-shuffled into training order.

Documents are concatenated, each followed by an end-of-text id, and the stream is split into
fixed-length sequences. A keyed Feistel permutation assigns each sequence a global slot, and each
shard stores a range of slots at a fixed stride, without headers. A trainer reads the shards
sequentially and can resume at any slot with one seek. The output depends only on the documents and
the key, not on how the input is partitioned.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)
from tillhouse.llm.bpe import BpeTokenizer, encode
from tillhouse.llm.frames import releasing_shuffles, shuffle_partitions
from tillhouse.llm.permutation import Permutation
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import create_scratch_folder, materialize_to_parquet

MANIFEST = "manifest"
STRIPES_PER_PARTITION = 16


@dataclass(frozen=True)
class Shards:
    """Manifest metadata and reader for a folder of shards. Ids are unsigned little-endian."""

    folder: str
    key: str
    n_tokens: int
    sequence_tokens: int
    shard_sequences: int
    id_bytes: int
    end_id: int

    @classmethod
    def open(cls, folder: str) -> "Shards":
        """Read the manifest, which is written last and so exists only if all shards do."""
        filesystem, path = _resolve_file_system(folder)
        with filesystem.open_input_stream(f"{path}/{MANIFEST}.json") as manifest:
            return cls(**json.loads(manifest.read()) | {"folder": folder})

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_tokens)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_tokens * self.id_bytes

    @property
    def slot_of(self) -> Permutation:
        return Permutation(self.n_sequences, self.key)

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
        """Yield the sequences in slots [`start`, `stop`) in training order, without using Spark."""
        filesystem, path = _resolve_file_system(self.folder)
        slots = range(self.n_sequences)[start:stop]
        for shard_id, shard_slots in groupby(
            slots, lambda slot: slot // self.shard_sequences
        ):
            with filesystem.open_input_file(
                f"{path}/{_shard_file_name(shard_id)}"
            ) as file:
                file.seek(max(start - shard_id * self.shard_sequences, 0) * self.stride)
                for _ in shard_slots:
                    yield np.frombuffer(file.read(self.stride), f"<u{self.id_bytes}")


def write_shards(
    documents: DataFrame,
    tokenizer: BpeTokenizer,
    folder: str,
    key: str = "epoch-0",
    sequence_tokens: int = 2_048,
    shard_sequences: int = 8_192,
    end_id: int | None = None,
    waves: int = 2,
) -> Shards:
    """Tokenize each `text` and write the token ids to `folder`, which must be new or empty.

    `end_id` defaults to the tokenizer's last id and also pads the stream's last sequence. A null
    or empty text produces only `end_id`. Rows with null or duplicate `doc_id` values are included;
    other columns are ignored. Empty input produces a manifest with no shards.

    Shards are written in `waves` passes. Each rereads the materialized ids but shuffles only its
    own slots, so more waves need less local disk. Shard writes are atomic and idempotent under task
    retries. Executors access `folder` through pyarrow's file systems.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder).qualified()
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    end_id = tokenizer.size - 1 if end_id is None else end_id
    id_bytes = 2 if max(tokenizer.size - 1, end_id) < 2**16 else 4
    encoded = encode(documents.select("doc_id", "text"), tokenizer, end_id, id_bytes)

    with create_scratch_folder(spark, "token-stream") as scratch, releasing_shuffles(
        spark
    ):
        stream, n_bytes = _build_token_stream(encoded, key, scratch)
        n_tokens = n_bytes // id_bytes
        shards = Shards(
            target.path,
            key,
            n_tokens,
            sequence_tokens,
            shard_sequences,
            id_bytes,
            end_id,
        )
        wave_size = max(1, -(-shards.n_shards // waves))
        for start in range(0, shards.n_shards, wave_size):
            _write_wave(
                stream, shards, range(start, min(start + wave_size, shards.n_shards))
            )
    target.write_note(MANIFEST, asdict(shards))
    return shards


def shard_index(spark: SparkSession, shards: Shards) -> DataFrame:
    """Scan all shards and return each `slot` with its stream `sequence_id`, location and checksum.

    `n_tokens` excludes padding, while `ids_crc32` covers all the stored bytes.
    """

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            value for batch in batches for value in batch["id"].to_pylist()
        ):
            start = shard_id * shards.shard_sequences
            checksums = [
                zlib.crc32(ids)
                for ids in shards.read(start, start + shards.shard_sequences)
            ]
            positions = np.arange(len(checksums))
            sequence_ids = shards.slot_of.inverse(start + positions)
            remaining_tokens = shards.n_tokens - sequence_ids * shards.sequence_tokens
            yield pa.record_batch(
                {
                    "slot": start + positions,
                    "sequence_id": sequence_ids,
                    "shard": [_shard_file_name(shard_id)] * len(checksums),
                    "byte_offset": positions * shards.stride,
                    "n_tokens": np.minimum(remaining_tokens, shards.sequence_tokens),
                    "ids_crc32": checksums,
                }
            )

    return spark.range(0, shards.n_shards, 1, max(1, shards.n_shards)).mapInArrow(
        index_shards,
        """slot long, sequence_id long, shard string, byte_offset long, n_tokens long,
        ids_crc32 long""",
    )


def _build_token_stream(
    encoded: DataFrame, key: str, scratch: Folder
) -> tuple[DataFrame, int]:
    """Return each document's `token_ids` and `start` byte offset, and the stream's size in bytes.

    Documents are ordered by a keyed hash, whose high bits range-partition the stream into balanced
    stripes without a sampling pass. Offsets are a running sum within each stripe plus the total
    size of the preceding stripes.
    """
    spark = encoded.sparkSession
    stripe_bits = (shuffle_partitions(spark) * STRIPES_PER_PARTITION).bit_length()
    hashed = encoded.withColumn("turn", F.xxhash64(F.lit(key), "doc_id", "token_ids"))
    hashed = hashed.withColumn("stripe", F.shiftrightunsigned("turn", 64 - stripe_bits))
    stripe_window = Window.partitionBy("stripe").orderBy("turn", "token_ids")
    size = F.octet_length("token_ids")
    end = F.sum(size).over(
        stripe_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    striped = materialize_to_parquet(
        hashed.select("stripe", end.alias("end"), "token_ids"), scratch, "zstd"
    )

    stripe_sizes = sorted(striped.groupBy("stripe").max("end").collect())
    *stripe_starts, n_bytes = accumulate((size for _, size in stripe_sizes), initial=0)
    offsets = pa.table(
        {"stripe": [stripe for stripe, _ in stripe_sizes], "before": stripe_starts}
    )
    offsets = F.broadcast(spark.createDataFrame(offsets, "stripe long, before long"))
    start = F.col("before") + F.col("end") - size
    return (
        striped.join(offsets, "stripe").select(start.alias("start"), "token_ids"),
        n_bytes,
    )


def _write_wave(stream: DataFrame, shards: Shards, shard_ids: range) -> None:
    """Split the stream at sequence boundaries, repartition by shard and write `shard_ids`."""

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["token_ids"])
            start = batch["start"].to_numpy()
            end = start + np.diff(offsets)
            first_sequence = start // shards.stride
            counts = (end - 1) // shards.stride - first_sequence + 1
            sequence_id = concat_ranges(first_sequence, counts)
            start = np.maximum(np.repeat(start, counts), sequence_id * shards.stride)
            end = np.minimum(np.repeat(end, counts), (sequence_id + 1) * shards.stride)
            shard_id, position = np.divmod(
                shards.slot_of(sequence_id), shards.shard_sequences
            )
            chunks = {
                "shard": shard_id,
                "at": position * shards.stride + start % shards.stride,
                "ids": to_binary_array(data, lengths_to_offsets(end - start)).cast(
                    pa.binary()
                ),
            }
            in_wave = (shard_id >= shard_ids.start) & (shard_id < shard_ids.stop)
            yield pa.record_batch(chunks).filter(in_wave)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard_id, chunks in groupby(rows, itemgetter(0)):
            _write_shard(shards, shard_id, chunks)
            yield pa.record_batch({"shard": [shard_id]})

    (
        stream.mapInArrow(split_documents, "shard long, at long, ids binary")
        .repartitionById(len(shard_ids), (F.col("shard") - shard_ids.start).cast("int"))
        .sortWithinPartitions("at")
        .mapInArrow(write_partition, "shard long")
        .count()
    )


def _write_shard(
    shards: Shards, shard_id: int, chunks: Iterator[tuple[int, int, bytes]]
) -> None:
    """Write sorted chunks to a temporary file, pad any incomplete sequence, and rename the file."""
    filesystem, path = _resolve_file_system(shards.folder)
    temp_path = f"{path}/.{uuid4().hex}.draft"
    pad_token = shards.end_id.to_bytes(shards.id_bytes, "little")
    with filesystem.open_output_stream(temp_path, buffer_size=2**20) as file:
        written = 0
        for _, offset, ids in chunks:
            written += file.write(
                pad_token * ((offset - written) // shards.id_bytes) + ids
            )
        file.write(pad_token * (-written % shards.stride // shards.id_bytes))
    filesystem.move(temp_path, f"{path}/{_shard_file_name(shard_id)}")


def _shard_file_name(shard_id: int) -> str:
    return f"tokens-{shard_id:08d}.bin"


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), str(Path(folder.removeprefix("file:")).absolute())
