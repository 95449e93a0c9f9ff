"""Byte-level BPE encoding and decoding by forced-boundary splitting.

If a byte pair occurs in no vocabulary token, no token can span it, so the text can safely be split
there, as it can at every pre-tokenizer word boundary. The resulting fragments are independent: each
distinct fragment in a batch is encoded once, and a text's token ids are the concatenation of its
fragments' ids. The output matches the tokenizers library.

Token ids are packed into one binary value of little-endian unsigned integers, readable with
`np.frombuffer(ids, "<u4")`, which Spark can slice, hash and shuffle without unpacking. Neither
encoding nor decoding needs a shuffle.
"""

import heapq
import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    MAX_SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    sliced_udf,
    iter_slices,
    sanitise_text,
)
from tillhouse.llm.pretokens import word_starts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Fragments up to this length use vectorized matrix merging; longer ones use a heap.
MATRIX_BYTES = 48


class BpeTokenizer:
    """A byte-level BPE tokenizer, loaded on the submitting machine and serialized with the tasks.

    `path` is a tokenizer file in the tokenizers library format. It defaults to `DEFAULT_TOKENIZER`
    in the directory given by the TOKENIZER_DIR environment variable.
    """

    def __init__(self, path: str | None = None):
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        self.special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: content for content, token_id in self.special.items()}
        self.size = max(id_to_bytes) + 1
        # An extra empty token represents all out-of-vocabulary ids.
        tokens = [id_to_bytes.get(token_id, b"") for token_id in range(self.size + 1)]
        self.tokens = pa.array(tokens, pa.large_binary())
        self.byte_ids = np.int32(
            [vocab[char] for char in sorted(alphabet, key=alphabet.get)]
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self.pairs = pa.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], pa.int64()
        )
        self.merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self.byte_ranks = self._ranks(self.byte_ids[:, None], self.byte_ids)

        data, offsets = flatten_bytes(self.tokens)
        interior_offsets = np.setdiff1d(np.arange(len(data)), offsets)
        self.never_adjacent = np.ones(256 * 256, bool)
        self.never_adjacent[_byte_pairs(data)[interior_offsets - 1]] = False

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the forced token boundaries in concatenated texts delimited by `offsets`."""
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = True
        special_spans = self._special_spans(data, offsets)
        is_hard_boundary[np.array(special_spans, np.int64)] = True
        is_split = word_starts(data, is_hard_boundary)
        is_split[1:-1] |= self.never_adjacent[_byte_pairs(data)]
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        return np.flatnonzero(is_split)

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending `eos_id` to each text if given."""
        data, offsets = flatten_bytes(texts)
        chunk_offsets = np.union1d(offsets, self._chunk_cuts(data))
        chunks = to_binary_array(data, chunk_offsets)
        encoded = [self._encode_chunks(chunks[rows]) for rows in iter_slices(chunks)]
        ids, id_offsets = flatten_bytes(pa.concat_arrays(encoded or [chunks]))
        ids = ids.view("<u4")
        offsets = id_offsets[np.searchsorted(chunk_offsets, offsets)] // 4
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each value of packed 32-bit token ids to text."""
        ids, offsets = flatten_bytes(packed_ids)
        data, token_offsets = flatten_bytes(
            self.tokens.take(np.minimum(ids.view("<u4"), self.size))
        )
        raw_texts = to_binary_array(data, token_offsets[offsets // 4]).to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in raw_texts], pa.string()
        )

    def _chunk_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return offsets that split very long texts into chunks that can be encoded separately.

        Splitting at a forced boundary just before word-ending whitespace preserves word boundaries.
        """
        splits = [np.empty(0, np.int64)]
        for start in range(MAX_SLICE_BYTES, len(data), MAX_SLICE_BYTES // 2):
            window = data[start : start + MAX_SLICE_BYTES // 2]
            ends_word = (
                (window[:-1] > 0x20)
                & (window[:-1] < 0x80)
                & np.isin(window[1:], list(b" \n"))
            )
            is_forced = self.never_adjacent[_byte_pairs(window)]
            splits.append(start + 1 + np.flatnonzero(ends_word & is_forced)[:1])
        return np.concatenate(splits)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(chunks)
        splits = self.cuts(data, offsets)
        fragments = to_binary_array(data, splits).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._encode_fragments(fragments.dictionary).take(fragments.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(splits, offsets)])

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self.special:
            return []
        longest_first = sorted(self.special, key=len, reverse=True)
        finditer = re.compile(b"|".join(map(re.escape, longest_first))).finditer
        raw, bounds = data.tobytes(), offsets.tolist()
        return [
            match.span()
            for span in zip(bounds, bounds[1:])
            for match in finditer(raw, *span)
        ]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or one past the last rank if it has no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        ranks = pc.index_in(pairs.ravel(), self.pairs).fill_null(len(self.pairs))
        return ranks.to_numpy().reshape(pairs.shape)

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Return the packed token ids of each fragment.

        Ids are first written to a buffer with one slot per input byte, where -1 marks unused slots.
        """
        data, offsets = flatten_bytes(fragments)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), -1, np.int32)
        for content, token_id in self.special.items():
            if (index := fragments.index(content).as_py()) >= 0:
                ids[starts[index]], lengths[index] = token_id, 0
        is_long = lengths > MATRIX_BYTES
        self._merge_in_matrix(data, starts[~is_long], lengths[~is_long], ids)
        if is_long.any():
            ranks = {
                pair: rank for rank, pair in enumerate(self.pairs.to_numpy().tolist())
            }
            for start, end in zip(starts[is_long], offsets[1:][is_long]):
                symbols = self.byte_ids[data[start:end]].tolist()
                ids[start:end] = self._merge_with_heap(symbols, ranks)
        return to_binary_array(
            ids[ids >= 0].astype("<u4"), lengths_to_offsets(ids >= 0)[offsets]
        )

    def _merge_in_matrix(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray
    ) -> None:
        """Apply vectorized BPE merges, one fragment per row, and write the results to `ids`.

        Each step applies every row's lowest-ranked merge, which narrows the matrix by one column
        so that fragments of the next shorter length can be appended. `ranks` holds the rank of
        merging each symbol with the next one.
        """
        max_width = lengths.max(initial=0)
        no_merge = len(self.pairs)
        offsets = starts[:0]
        symbols = ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_offsets = starts[lengths == width]
            raw = data[new_offsets[:, None] + columns]
            offsets = np.concatenate([offsets, new_offsets])
            symbols = np.concatenate([symbols, self.byte_ids[raw]])
            ranks = np.concatenate(
                [ranks, self.byte_ranks[raw, np.roll(raw, -1, axis=1)]]
            )
            ranks[:, -1] = no_merge

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            done, active = np.flatnonzero(min_ranks == no_merge), np.flatnonzero(
                min_ranks < no_merge
            )
            ids[offsets[done, None] + columns] = symbols[done]
            offsets, symbols, ranks, pos = (
                x.take(active, 0) for x in (offsets, symbols, ranks, pos)
            )
            is_before = columns[:-1] < pos[:, None]
            symbols, ranks = (
                np.where(is_before, x[:, :-1], x[:, 1:]) for x in (symbols, ranks)
            )
            if len(active):
                rows = np.arange(len(active))
                changed = np.stack([pos - 1, pos])
                symbols[rows, pos] = self.merged[min_ranks[active]]
                next_symbols = symbols[rows, np.minimum(changed + 1, width - 2)]
                ranks[rows, changed] = self._ranks(symbols[rows, changed], next_symbols)

    def _merge_with_heap(self, symbols: list[int], ranks: dict[int, int]) -> list[int]:
        """Apply BPE merges to one fragment in O(n log n). Consumed symbols are set to -1."""
        length = len(symbols)
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))

        def get_rank(left: int) -> int | None:
            if left < 0 or symbols[left] < 0 or next_pos[left] == length:
                return None
            return ranks.get(symbols[left] << 32 | symbols[next_pos[left]])

        heap = [
            rank * length + pos
            for pos in range(length)
            if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), length)
            if get_rank(left) != rank:
                continue
            right = next_pos[left]
            symbols[left], symbols[right] = int(self.merged[rank]), -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if (rank := get_rank(pos)) is not None:
                    heapq.heappush(heap, rank * length + pos)
        return symbols


def encode(
    documents: DataFrame,
    tokenizer: BpeTokenizer,
    eos_id: int | None = None,
    bytes_per_id: int = 4,
) -> DataFrame:
    """Tokenize `text` without truncation, adding `token_ids` (`bytes_per_id` each) and `n_tokens`.

    Null text is treated as empty. If given, `eos_id` is appended to every text, even an empty one.
    Special token strings in the text are encoded as those tokens. Each input row, including
    duplicates, produces one output row. Other columns pass through, and existing columns with an
    output name are replaced. Task memory scales with the longest text.
    """
    if max(tokenizer.size - 1, eos_id or 0) >= 256**bytes_per_id:
        raise ValueError(f"the ids don't fit in {bytes_per_id} bytes")

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.encode(texts, eos_id)
        return to_binary_array(ids.astype(f"<u{bytes_per_id}"), offsets).cast(
            pa.binary()
        )

    token_ids = sliced_udf(encode_batch, "binary")(sanitise_text("text"))
    n_tokens = (F.octet_length("token_ids") / bytes_per_id).cast("long")
    return documents.withColumn("token_ids", token_ids).withColumn("n_tokens", n_tokens)


def decode(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode packed 32-bit `token_ids` into a `decoded` column, replacing it if it exists.

    Null ids decode to an empty string and unknown ids are skipped. Invalid UTF-8, such as a
    sequence truncated mid-character, is replaced with U+FFFD.
    """
    ids = F.coalesce("token_ids", F.lit(b""))
    return encoded.withColumn("decoded", sliced_udf(tokenizer.decode, "string")(ids))


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Printable Latin-1 maps to itself; other bytes use U+0100 onward."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(0x100 + n): b for n, b in enumerate(unprintable)
    }


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("lstrip", "rstrip", "single_word")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
