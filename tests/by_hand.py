"""Brute-force Python reference implementations shared by multiple test modules."""

import codecs
import gzip
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

from tests.support import sort_nulls_first, split_words

_CHANGE_TYPES = ("put", "append", "delete")


def rejected_ids(changes: Iterable[tuple]) -> list[int]:
    return sorted(
        {id for id, doc, op, *_ in changes if doc is None or op not in _CHANGE_TYPES}
    )


def apply_changes(lines: Iterable[tuple], changes: Iterable[tuple]) -> list[tuple]:
    """Apply `doc_changes` rows to (doc, text) lines and return (word, doc, occurrences)."""
    documents = defaultdict(list)
    for doc, text in lines:
        documents[doc] += split_words(text)
    for _, doc, op, text, *_ in sorted(set(changes), key=lambda row: (row[4], row[0])):
        if op in ("put", "delete"):
            documents[doc] = []
        if op in ("put", "append"):
            documents[doc] += split_words(text)
    documents.pop(None, None)
    return sort_nulls_first(
        (w, doc, n)
        for doc, words in documents.items()
        for w, n in Counter(words).items()
    )


def classify_file(path: str) -> str:
    parts = path.split("/")
    if any(part.startswith(("_", ".")) for part in parts):
        return "hidden"
    return "input" if len(parts) == 2 else "nested"


def decompress_file(path: str, raw_bytes: bytes) -> bytes | None:
    try:
        return gzip.decompress(raw_bytes) if path.endswith(".gz") else raw_bytes
    except (EOFError, OSError, zlib.error):
        return None


def split_lines(content: bytes) -> list[str]:
    *complete_lines, remainder = re.split(
        r"\r\n|\r|\n", content.decode("utf-8-sig", "replace")
    )
    return [*complete_lines, remainder] if remainder else complete_lines


def expected_audit(files: Mapping[str, bytes]) -> list[tuple]:
    input_counts = Counter(
        path.split("/")[-1] for path in files if classify_file(path) == "input"
    )
    report = []
    for path, raw_bytes in files.items():
        doc = path.split("/")[-1]
        status = classify_file(path)
        content = decompress_file(path, raw_bytes)
        stats = [False, None, None, None, None]
        if content is not None:
            lines = split_lines(content)
            is_utf8 = content.decode(errors="replace").encode() == content
            word_count = sum(len(split_words(line)) for line in lines)
            stats = [
                True,
                content.startswith(codecs.BOM_UTF8),
                is_utf8,
                len(lines),
                word_count,
            ]
        report.append(
            (path, doc, status, input_counts[doc] - (status == "input"), *stats)
        )
    return sort_nulls_first(report)
