"""Test BPE encoding and decoding against the `tokenizers` library."""

import hashlib
import os
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    library_tokenizer,
    vocabulary,
)
from tests.support.comparison import values
from tests.support.runs import get_physical_plan
from tillhouse.llm.batches import flatten_bytes, iter_slices
from tillhouse.llm.bpe import BpeTokenizer, decode, encode
from tillhouse.llm.jobs import token_digests

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\u3000",
    "a" * 30,
    "=" * 70,
    "²",
]
FRAGMENT_STRATEGY = st.sampled_from(
    [*EDGE_CASE_FRAGMENTS, "<|endoftext|>", "<|"]
) | st.text(max_size=3)
TEXT_STRATEGY = st.lists(FRAGMENT_STRATEGY).map("".join)


@given(st.lists(TEXT_STRATEGY, max_size=8))
@settings(max_examples=100, deadline=None, database=None)
def test_encode_matches_tokenizers_library(texts):
    ids, offsets = vocabulary().encode(pa.array(texts, pa.string()))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets)[1:-1]] == [
        *map(library_ids, texts)
    ]


@given(st.lists(st.integers(0, 400) | st.integers(0, 50_300)))
@settings(deadline=None, database=None)
def test_decode_matches_tokenizers_library(ids):
    decoded = vocabulary().decode(pa.array([np.array(ids, "<u4").tobytes()]))
    assert decoded[0].as_py() == library_tokenizer().decode(
        ids, skip_special_tokens=False
    )


def test_splits_words_at_byte_pairs_absent_from_vocabulary():
    byte_pairs = {
        token[i : i + 2]
        for token in vocabulary().tokens.to_pylist()
        for i in range(130)
    }
    assert b"qj" not in byte_pairs and {b"aq", b"ja"} <= byte_pairs
    assert vocabulary().cuts(*flatten_bytes(pa.array(["aqja"]))).tolist() == [0, 2, 4]


def test_edge_case_and_long_texts_round_trip(spark):
    long_word = "".join(Random(0).choices("aeinrst", k=100_000))
    texts = [*EDGE_CASE_TEXTS, long_word, "So it's 1 more. " * 300_000]
    rows = [*enumerate(texts), (None, "x"), (3, "one")]
    source_df = documents(spark, rows, "token_ids", "n_tokens", "decoded")
    result = decode(encode(source_df, vocabulary()), vocabulary()).collect()
    assert [(row.doc_id, row.decoded) for row in result] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    for row in result:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library_ids(row.text)
        assert row.n_tokens * 4 == len(row.token_ids)
    assert decode(encode(source_df.limit(0), vocabulary()), vocabulary()).isEmpty()


def test_handles_invalid_utf8_and_null_token_ids(spark):
    invalid_df = spark.sql(
        "SELECT string(X'61FF62') AS text, binary(NULL) AS token_ids"
    )
    assert decode(invalid_df, vocabulary()).select("decoded").first()[0] == ""
    assert values(
        decode(encode(invalid_df, vocabulary()), vocabulary()).drop("text"), "decoded"
    ) == ["a\ufffdb"]


def test_token_digests_encodes_each_document_once_without_shuffle(spark, data_dir):
    result = token_digests(spark, str(data_dir / "sf0.001"))
    plan = get_physical_plan(result)
    assert plan.count("ArrowEvalPython") <= 2 and "Exchange" not in plan
    expected = [
        (
            row["doc_id"],
            hashlib.sha256(np.array(library_ids(row["text"]), "<u4")).hexdigest(),
        )
        for row in pq.read_table(data_dir / "sf0.001/documents.parquet").to_pylist()
    ]
    assert values(result, "doc_id", "ids_sha256") == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_slices_are_bounded_and_cover_all_rows():
    texts = pa.array(["aa", "", "bb", "c" * 9, "d"])
    assert list(iter_slices(texts, limit=4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]
