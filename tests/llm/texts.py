"""Synthetic text helpers and edge-case rows that every operator must handle."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

SYLLABLES = "ba de fi go hu ja ké li mo nü pa ro si tu vy wa".split()
LONG_TEXT_WORDS = 30_000

# Column names that the operators use internally and that input columns could collide with.
CONFLICTING_COLUMNS = (
    "doc version key line words counts size count kept score host spans pos".split()
)


def make_text(seed: int, n_words: int = 80) -> str:
    """Generate deterministic text that shares no word sequences with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) if position % 5 else "the"
        for position in range(1, n_words + 1)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None, width: int) -> list[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    words = text.split(" ")
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(words)
    )


def sample_rows(source_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(source_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c\n"),
    (4, "one"),
    (5, make_text(5, LONG_TEXT_WORDS)),
    (6, "x" * 100_000),
    (7, make_text(7)),
    (7, make_text(7)),
    (None, make_text(8)),
    (-(2**63), "\x00 😀 İß 字\u00a0\u2003 \x85 é"),
    (2**63 - 1, make_text(9)),
]
