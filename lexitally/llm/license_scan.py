"""Single-pass detection of license notices and SPDX tags using Aho-Corasick."""

import re
from collections.abc import Mapping

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from lexitally.llm.columns import apply_text_udf
from lexitally.llm.license_terms import (
    UNKNOWN,
    LicenseTerms,
    evaluate_spdx_expression,
    get_restriction,
)

# Maps each license notice phrase to its label.
NOTICES = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
    "apache license": "apache",
    "apache license 2.0": "apache-2.0",
    "apache license, version 2.0": "apache-2.0",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "cc by": "cc-by",
    "cc by-nc": "cc-by-nc",
    "cc by-nd": "cc-by-nd",
    "cc by-sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "creative commons attribution-sharealike": "cc-by-sa",
    "cc0 1.0": "cc0",
    "eclipse public license": "epl",
    "general public license": "gpl",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "gnu free documentation license": "gfdl",
    "isc license": "isc",
    "mit license": "mit",
    "permission is hereby granted, free of charge": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "released into the public domain": "public-domain",
}
SPDX_TAG = "spdx-license-identifier"

_MALFORMED_SPDX_TERMS = LicenseTerms(UNKNOWN, ["malformed-spdx"], [])

# Alphanumeric and non-ASCII bytes are word characters; all other bytes map to spaces.
_TO_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_AFTER_TAG = re.compile(rb"[ \t]*:")


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each row's full `text` and add a `license` struct (n_words, findings, restriction).

    Each finding (word, phrase, label) records the zero-based word offset of a matched notice.
    Matching ignores ASCII case and any ASCII punctuation or whitespace between words. Findings
    are sorted and may overlap. An `SPDX-License-Identifier:` tag produces one finding per license
    in its expression, with a lowercase label, or a single finding labeled `malformed-spdx`.

    `restriction` is the score of the strictest notice or expression. It is 0 if none is found, and
    otherwise increases from public domain up to 1 for all rights reserved. Notices nested in a
    longer notice or in an expression do not affect the score.

    Null or empty text has no words or findings. All rows are preserved, including duplicates, and
    an existing `license` column is overwritten. Empty input returns an empty DataFrame.
    """
    return_type = (
        "struct<n_words: bigint,"
        " findings: array<struct<word: bigint, phrase: string, label: string>>,"
        " restriction: double>"
    )
    return docs.withColumn(
        "license", apply_text_udf(_LicenseScanner(notices).scan, return_type, "text")
    )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORD_BYTES).split()


def _join_with_padding(words: list[bytes]) -> str:
    """Join words with a space on both sides of each, decoding one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


class _LicenseScanner:
    def __init__(self, notices: Mapping[str, str]):
        self._labels = dict(notices)
        self._automaton = ahocorasick.Automaton()
        for phrase in [*notices, SPDX_TAG]:
            if words := _split_words(phrase.encode()):
                self._automaton.add_word(
                    _join_with_padding(words), (phrase, len(words))
                )
        self._automaton.make_automaton()

    def _matches(self, words: list[bytes]) -> list[tuple[int, int, str]]:
        """Return (first word index, last word index, phrase) matches by position, longest first."""
        padded_text = _join_with_padding(words)
        matches = []
        prev_end = 0
        last_word = -1
        for end, (phrase, word_count) in self._automaton.iter(padded_text):
            last_word += padded_text.count(" ", prev_end, end)
            prev_end = end
            matches.append((last_word - word_count + 1, last_word, phrase))
        return sorted(matches, key=lambda match: (match[0], -match[1]))

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, str, str]], float]:
        words = _split_words(text)
        matches = self._matches(words)
        word_ends = (
            _word_end_offsets(text)
            if any(phrase == SPDX_TAG for *_, phrase in matches)
            else []
        )
        findings = set()
        max_restriction = 0.0
        last_covered_word = -1
        for first_word, last_word, phrase in matches:
            if phrase != SPDX_TAG:
                labels = [self._labels[phrase]]
                restriction = (
                    get_restriction(labels[0]) if last_word > last_covered_word else 0.0
                )
            elif colon := _AFTER_TAG.match(text, word_ends[last_word]):
                restriction, labels, tokens = (
                    evaluate_spdx_expression(text, colon.end()) or _MALFORMED_SPDX_TERMS
                )
                last_word += len(_split_words(" ".join(tokens).encode()))
            else:
                continue
            findings.update((first_word, phrase, label) for label in labels)
            max_restriction = max(max_restriction, restriction)
            last_covered_word = max(last_covered_word, last_word)
        return len(words), sorted(findings), max_restriction


def _word_end_offsets(text: bytes) -> list[int]:
    in_word = np.frombuffer(text.translate(_TO_WORD_BYTES) + b" ", np.uint8) != ord(" ")
    return (np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1).tolist()
