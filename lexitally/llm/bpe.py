"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.columns import apply_text_udf

# Pre-tokenization pattern for GPT-2 style vocabularies. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters with the Unicode White_Space property, equivalent to \s in SPLIT_PATTERN.
_WHITESPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# Positions where a SPLIT_PATTERN match always ends: before whitespace that follows non-whitespace,
# and before punctuation that follows a Latin letter, a digit, a kana or a Han character.
_SAFE_BOUNDARY = re.compile(
    rf"(?<!{_WHITESPACE})(?={_WHITESPACE})|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[!,./:;?、。，])"
)
# Matches a very long whitespace run the same way SPLIT_PATTERN would. Handled separately because
# it would overflow the stack of tiktoken's backtracking regex engine.
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<!{_WHITESPACE})({_WHITESPACE}{{4096,}})(?={_WHITESPACE}|\Z)"
)

_MAX_RANK_FILE_BYTES = 64 << 20


class _Tokenizer:
    """Encodes and decodes individual texts. Encoders are initialized lazily on the executors."""

    def __init__(self, ranks_broadcast: Broadcast, chunk_chars: int):
        self._rank_lines = ranks_broadcast
        self._chunk_chars = chunk_chars

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        fields = self._rank_lines.value.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _chunks(self, text: str) -> Iterator[tuple[tiktoken.Encoding, str]]:
        """Yield (encoder, chunk) pairs whose concatenated tokens equal those of the full text."""
        parts = (
            _LONG_WHITESPACE_RUN.split(text)
            if len(text) > self._chunk_chars
            else [text]
        )
        for i, part in enumerate(parts):
            if i % 2:
                yield self._unsplit, part
                continue
            start = 0
            while boundary := _SAFE_BOUNDARY.search(part, start + self._chunk_chars):
                yield self._splitting, part[start : boundary.start()]
                start = boundary.start()
            yield self._splitting, part[start:]

    def encode(self, text: bytes) -> np.ndarray:
        chunks = self._chunks(text.decode(errors="replace"))
        ids = [
            encoder.encode_to_numpy(chunk, disallowed_special=())
            for encoder, chunk in chunks
        ]
        return np.concatenate(ids).view(np.int32)

    def decode(self, ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid or ids.values.null_count:
            return None
        try:
            return self._splitting.decode_bytes(ids.values.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None


class BytePairCodec:
    """Column functions that encode and decode text with a BPE vocabulary.

    `rank_file` has one "base64-token rank" line per token and must include all 256 single bytes. It
    is read once on the driver and broadcast to the executors. Texts longer than `chunk_chars`
    characters are encoded in chunks, which bounds encoder memory without changing the tokens.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str | Path, chunk_chars: int = 1 << 16
    ):
        if Path(rank_file).stat().st_size > _MAX_RANK_FILE_BYTES:
            raise ValueError(f"{rank_file} is too large to be a vocabulary")
        ranks_broadcast = spark.sparkContext.broadcast(Path(rank_file).read_bytes())
        self._vocabulary = _Tokenizer(ranks_broadcast, chunk_chars)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array.

        Special token strings are treated as ordinary text. Invalid UTF-8 bytes are encoded as
        U+FFFD.
        """
        return apply_text_udf(self._vocabulary.encode, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to raw bytes, which may not end on a character boundary.

        Returns null if the array is null or contains a null or unknown id.
        """
        tokenizer = self._vocabulary

        def decode_ids(rows: pa.Array) -> pa.Array:
            return pa.array([tokenizer.decode(row) for row in rows], pa.binary())

        return F.arrow_udf(decode_ids, "binary")(ids)


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize the `text` column of `docs`, adding `token_ids` and `n_tokens`.

    Existing columns with these names are replaced. Rows are encoded independently without a
    shuffle, so duplicates are preserved and empty input yields empty output.
    """
    # With a plain projection, the optimizer would rerun the UDF for each expression using the ids.
    encoded_df = docs.withColumn("token_ids", F.explode(F.array(codec.encode("text"))))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))
