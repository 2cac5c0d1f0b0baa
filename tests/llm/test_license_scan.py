"""Test license scanning against a sliding-window search and hand-evaluated SPDX expressions."""

import random
import re

import pyarrow.parquet as pq
import pytest

from lexitally.llm import license_terms as terms
from lexitally.llm.license_scan import scan_licenses
from lexitally.llm.queries import license_notices
from tests.llm.made_up import DOCS_SCHEMA
from tests.support import make_arrow_table, make_df, collect_sorted


@pytest.mark.parametrize(
    ("expression", "restriction", "licenses"),
    [
        ("MIT", terms.PERMISSIVE, "mit"),
        ("GPL-2.0+ or MIT */", terms.PERMISSIVE, "gpl-2.0+ mit"),
        (
            "CC0-1.0 OR MIT AND GPL-3.0-only",
            terms.PUBLIC_DOMAIN,
            "cc0-1.0 mit gpl-3.0-only",
        ),
        (
            "(CC0-1.0 OR MIT) AND GPL-3.0-only",
            terms.COPYLEFT,
            "cc0-1.0 mit gpl-3.0-only",
        ),
        (
            "MIT AND GPL-2.0 WITH Classpath-exception-2.0",
            terms.WEAK_COPYLEFT,
            "mit gpl-2.0",
        ),
        (
            "AGPL-3.0 AND GPL-2.0 WITH Classpath-exception-2.0",
            terms.COPYLEFT,
            "agpl-3.0 gpl-2.0",
        ),
        ("CC-BY-NC-SA-4.0. And so on", terms.LIMITED_USE, "cc-by-nc-sa-4.0"),
        ("LicenseRef-Own)\nOR MIT", terms.UNKNOWN, "licenseref-own"),
        pytest.param(
            "(" * 5000 + "ISC" + ")" * 5000, terms.PERMISSIVE, "isc", id="deep"
        ),
    ],
)
def test_evaluates_spdx_expressions(expression, restriction, licenses):
    assert terms.evaluate_spdx_expression(expression.encode())[:2] == (
        restriction,
        licenses.split(),
    )


@pytest.mark.parametrize(
    "expression",
    ["", "\nMIT", "MIT OR", "AND MIT", "(MIT", "()", "GPL-2.0 WITH (a OR b)"],
)
def test_malformed_spdx_expressions_return_none(expression):
    assert terms.evaluate_spdx_expression(expression.encode()) is None


def test_scan_reports_findings_and_restrictions(spark):
    cases = [
        (None, 0, [], 0),
        ("", 0, [], 0),
        ("permit license, acc by, cc byé", 6, [], 0),
        ("the MIT\n * License", 3, [(1, "mit")], 0.2),
        ("the MIT\n * License", 3, [(1, "mit")], 0.2),
        ("CC BY-NC 4.0", 5, [(0, "cc-by"), (0, "cc-by-nc")], 0.8),
        ("Lesser General Public License", 4, [(0, "lgpl"), (1, "gpl")], 0.4),
        (
            "é🌿 // SPDX-License-Identifier: GPL-2.0 OR ISC",
            9,
            [(1, "gpl-2.0"), (1, "isc")],
            0.2,
        ),
        ("SPDX-License-Identifier: MIT OR CC-BY-NC-4.0", 10, None, 0.2),
        ("SPDX-License-Identifier: (MIT", 4, [(0, "malformed-spdx")], 0.7),
        ("an SPDX license identifier", 4, [], 0),
        (
            "word " * 500_000 + "All rights reserved.",
            500_003,
            [(500_000, "reserved")],
            1,
        ),
    ]
    data = [(doc_id, case[0], "x") for doc_id, case in enumerate(cases)]
    scanned = scan_licenses(make_df(spark, data, f"{DOCS_SCHEMA}, license string"))
    actual = scanned.orderBy("doc_id").select("license.*").collect()
    for row, (_, n_words, findings, restriction) in zip(actual, cases, strict=True):
        assert (row.n_words, row.restriction) == (n_words, restriction)
        assert findings in (
            None,
            [(finding.word, finding.label) for finding in row.findings],
        )


def test_query_finds_all_occurrences_of_core_notices(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "cc",
        "BY",
        "cc by",
        "General public",
        "license",
        "all\0rights",
        "reserved",
        "É",
        "1",
    ]
    texts = [
        "".join(
            part + rng.choice(["", " ", " ", "_", "-\n", "\x7f", "\xa0"])
            for part in parts
        )
        for parts in (rng.choices(fragments, k=rng.randint(0, 40)) for _ in range(300))
    ]
    pq.write_table(
        make_arrow_table(enumerate(texts), DOCS_SCHEMA), tmp_path / "documents.parquet"
    )
    notices = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    for text, row in zip(
        texts, collect_sorted(license_notices(spark, str(tmp_path))), strict=True
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            start: label
            for phrase, label in notices.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        assert row[1:-1] == (len(words), len(matches), *bounds, labels, labels)
