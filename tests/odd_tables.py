"""Small synthetic tables of edge-case rows.

The data is skewed: one document, one folder and one word each account for about a third of the rows.
"""

import gzip
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table

START = datetime(2025, 3, 2, 22, tzinfo=UTC)

SCHEMAS = {
    "corpus_lines": (
        "line_id bigint, folder string, doc string, byte_offset bigint, text string, "
        "written_at timestamp, arrived_at timestamp"
    ),
    "documents": "doc_id bigint, text string, lang string, source string",
    "raw_files": "file_path string, file_bytes binary, modified_at timestamp",
    "doc_changes": (
        "change_id bigint, doc string, change_kind string, text string, changed_at timestamp, "
        "arrived_at timestamp"
    ),
    "stored_index": "run_id bigint, word string, docs array<string>",
    "stored_doc_freq": "run_id bigint, word string, doc_freq int",
    "count_outputs": "run_id bigint, line_no bigint, raw_line string",
    "doc_topics": "doc string, topic string, held_out boolean",
    "saved_searches": "search_id bigint, terms string, without_terms string",
    "word_lists": "list_name string, word string",
}

WORDS = [
    *'The the, THE - ... null 007 a+b .* back\\slash "quoted" it\'s book look boo bok ok'.split(),
    *["a\x0bb", "no\xa0break", "é", "\xe9", "Ａ"],
    *["\U0001f33f", "\U0001f33fa", "end "],
    *["ΟΔΟΣ", "İz", "\ufeffmark", "x" * 300, "x" * 299 + "y"],
    *(f"w{n}" for n in range(150)),
]
DOCS = [
    "A.txt",
    "a.txt",
    "b c+d%.txt",
    "\uff21",
    "\U0001f33f",
    "",
    *(f"d{n}" for n in range(140)),
]


def make_edge_case_text(rng: random.Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice([None, "", " \t ", "\r"])
    words = [
        "the" if rng.random() < 0.3 else rng.choice(WORDS)
        for _ in range(rng.randint(1, 9))
    ]
    if rng.random() < 0.2:
        words.append(rng.choice(WORDS) + rng.choice("ks\U0001f33f"))
    if rng.random() < 0.05:
        words += "once upon a time there was a time".split()[rng.randint(0, 2) :]
    return "".join(
        word + rng.choice([" ", " ", "  ", "\t", "\f", "\r"]) for word in words
    )


def make_edge_case_lines(rng: random.Random, count: int) -> list[tuple]:
    """Generate `corpus_lines` rows covering three weeks with a one-week gap, including duplicates."""
    lines = []
    for line_id in range(count):
        day = rng.choice([0, 1, 2, 7, 8, 9, 22, 23])
        written_at = START + timedelta(days=day, hours=rng.randint(0, 8))
        delay = timedelta(seconds=rng.choice([1, 60, 3600, 3601, 500_000]))
        lines.append(
            (
                line_id,
                rng.choice(["big", "big", "a=b", "x y", "\xe9", "Big"]),
                "hot.txt" if rng.random() < 0.33 else rng.choice([None, None, *DOCS]),
                rng.randint(0, 20),
                make_edge_case_text(rng),
                None if rng.random() < 0.04 else written_at,
                written_at + delay,
            )
        )
    lines.append((count, "apart", "apart.txt", 0, "solitary", START, START))
    lines.append(
        (count + 1, "blank", "wordless.txt", 0, " ", START - timedelta(days=2), START)
    )
    return lines + rng.sample(lines, count // 10) + [lines[3]] * (count // 5)


def make_edge_case_changes(rng: random.Random, count: int) -> list[tuple]:
    """Generate `doc_changes` rows with tied timestamps, unknown change kinds and duplicates."""
    change_kinds = (
        ["put"] * 5 + ["append"] * 7 + ["delete"] * 3 + ["PUT", "touch", None]
    )
    changes = []
    for change_id in rng.sample(range(-5, count), count):
        changed_at = START + timedelta(
            days=rng.choice([35, 36, 43, 57]), hours=rng.randint(0, 3)
        )
        doc = rng.choice(["hot.txt", "hot.txt", "new.txt", "New.txt", None, *DOCS[:9]])
        arrived_at = changed_at + timedelta(days=rng.choice([0, 0, 30]))
        changes.append(
            (
                change_id,
                doc,
                rng.choice(change_kinds),
                make_edge_case_text(rng),
                changed_at,
                arrived_at,
            )
        )
    return changes + rng.sample(changes, count // 5)


def _make_edge_case_files() -> dict[str, bytes]:
    return {
        "one/plain.txt": b"red fox\r\n\r\nred\rRed fox.",
        "one/a b+c%20.txt": b"\xef\xbb\xbfmark p\xffq p\xfeq\n",
        "one/two.gz": gzip.compress(b"\xef\xbb\xbfred ha")
        + gzip.compress(b"re\nowl\n"),
        "one/empty.gz": b"",
        "one/empty": b"",
        "one/what?#*, \xe9 ": b"odd name",
        "one/_a=b": b"hidden",
        "one/.dot": b"hidden",
        "one/old/plain.txt": b"nested",
        "one/k=v/deep.txt": b"nested",
        "t w%o[1]/plain.txt": b"red owl\n",
        "k=v/{braces}.txt": b'say "red"\n',
        "_incoming/cut.gz": gzip.compress(b"hidden " * 99)[:20],
        "top.txt": b"nested",
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    index_rows = [
        (run_id, word, rng.choices([None, *DOCS[:6]], k=rng.randint(0, 6)))
        for run_id, vocab_size in [(1, len(WORDS)), (2, 100), (-3, 4)]
        for word in rng.sample(WORDS, vocab_size)
    ]
    index_rows += rng.sample(index_rows, 30)
    malformed_lines = [
        None,
        "",
        "w1",
        "w1\t",
        "\t1",
        "w1 1",
        "w1\t1\r",
        "w1\t1\n",
        "w1\t1\t1",
        "w1\t-5",
    ]
    malformed_lines += [
        "w1\t0",
        "w1\t+1",
        "w1\t1.0",
        "w1\t2147483648",
        "w1\t" + "9" * 40,
        "w1\t\u0661",
    ]
    valid_lines = [
        "w1\t2147483647",
        "w1\t" + "0" * 30 + "7",
        *(f"{word}\t3" for word in WORDS),
    ]
    output_rows = [
        (run_id, line_no, line)
        for run_id in (1, 2)
        for line_no, line in enumerate(malformed_lines + valid_lines, 1)
    ]
    search_terms = [
        None,
        "",
        " ",
        "the",
        "the",
        "the the",
        "the\tw1",
        "a time",
        "absent the",
        ".*",
    ]
    search_terms += ["once upon a time there was", "w2 w3 w2", "time a"]
    list_entries = [
        None,
        "",
        "the",
        "the",
        "w1",
        "w2 ",
        "w3 w4",
        ".*",
        "absent",
        "\U0001f33f",
        "time",
    ]
    return {
        "corpus_lines": make_edge_case_lines(rng, 600),
        "documents": [
            (
                doc_id,
                make_edge_case_text(rng),
                rng.choice(["en", "de", None]),
                rng.choice(["web", None]),
            )
            for doc_id in range(200)
        ]
        + [(200, None, "fr", "empty")],
        "raw_files": [
            (path, content, START + timedelta(days=2 * i))
            for i, (path, content) in enumerate(_make_edge_case_files().items())
        ],
        "doc_changes": make_edge_case_changes(rng, 80),
        "stored_index": index_rows,
        "stored_doc_freq": [
            (run_id, word, len(docs)) for run_id, word, docs in index_rows
        ],
        "count_outputs": output_rows + rng.sample(output_rows, 60),
        "doc_topics": [
            (doc, rng.choice(["news", "news", "verse", None]), rng.random() < 0.3)
            for doc in [*DOCS[:90], "missing.txt", "wordless.txt"]
        ],
        "saved_searches": [
            (search_id, terms, rng.choice([None, None, "", "w5 w6", "the"]))
            for search_id, terms in enumerate(search_terms * 2)
        ],
        "word_lists": [
            (name, word) for name in ("stop", "watch") for word in list_entries
        ]
        + [("watch", "w7"), ("other", "w8")],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table in `SCHEMAS` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
