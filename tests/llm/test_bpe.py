"""Test BPE encoding against tiktoken on unchunked text, and round-trip decoding."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from lexitally.llm.bpe import SPLIT_PATTERN, BytePairCodec, encode_documents
from lexitally.llm.queries import RANK_FILE, multilingual_codec, token_round_trip
from tests.llm.made_up import DOCS_SCHEMA
from tests.support import (
    make_df,
    get_query_plan,
    collect_sorted,
    sample_tables_dir,
    collect_sql_rows,
)


@pytest.fixture(scope="module")
def rank_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], RANK_FILE)


@pytest.fixture(scope="module")
def plain(rank_file) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "x", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_chunking_at_every_safe_boundary_preserves_tokens(spark, rank_file, plain):
    rng = random.Random(1)
    fragments = [
        *" \t\n\r\x1c\x85\xa0'.,/:1é世あ。\0🌿",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    gaps = [" " * 5000, "\n " * 3000 + "\n"]
    texts += [f"a{gap}{suffix}" for gap in gaps for suffix in ("", "b", "'s")]
    codec = BytePairCodec(spark, rank_file, chunk_chars=1)
    encoded = make_df(spark, enumerate(texts), DOCS_SCHEMA).select(
        "doc_id", codec.encode("text")
    )
    assert [ids for _, ids in collect_sorted(encoded)] == [
        plain.encode_ordinary(text) for text in texts
    ]


def test_edge_case_and_very_long_texts_round_trip(spark):
    texts = [
        None,
        "",
        "same",
        "same",
        "word " * 200_000,
        "ab" * 200_000,
        " " * 1_500_000 + "x",
    ]
    docs = make_df(
        spark, [(None, text, "x") for text in texts], f"{DOCS_SCHEMA}, token_ids string"
    )
    codec = multilingual_codec(spark)
    encoded = encode_documents(docs, codec).withColumn(
        "back", codec.decode("token_ids")
    )
    checks = encoded.selectExpr("string(back) = coalesce(text, '')", "n_tokens > 0")
    assert collect_sorted(checks) == [(True, False)] * 2 + [(True, True)] * 5


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, plain):
    lead_byte_id = plain.encode_single_token(b"\xf0")
    id_lists = [[lead_byte_id], [], None, [1, None], [10**6], [-1]]
    df = make_df(spark, enumerate(id_lists), "number int, ids array<int>")
    decoded = collect_sorted(
        df.select("number", multilingual_codec(spark).decode("ids"))
    )
    assert [content for _, content in decoded] == [b"\xf0", b"", None, None, None, None]


def test_round_trip_query_hashes_ids_and_bytes_and_encodes_once(spark, plain):
    tables_dir = sample_tables_dir("sf0.001")
    expected = []
    for doc_id, text in collect_sql_rows(
        "SELECT doc_id, text FROM documents ORDER BY 1", tables_dir
    ):
        ids = plain.encode_ordinary(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    actual = token_round_trip(spark, tables_dir)
    assert get_query_plan(actual).count("apply_to_texts(") == 1
    assert collect_sorted(actual) == expected
