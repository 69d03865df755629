"""Synthetic text helpers and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re

SYLLABLES = ["an", "ber", "ço", "de", "É", "fi", "Go", "hu", "ñ", "ra", "st", "語"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z only, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "one"),
    (-5, "Two\N{NO-BREAK SPACE}halves \x00 😀"),
    (-6, generate_text(-6, 60_000)),
    *[(-7, generate_text(-7, 90))] * 3,
    (-8, generate_text(1008, 30)),
    (-8, generate_text(1009, 30)),
    (None, generate_text(1010, 30)),
    (None, None),
    (-(2**63), generate_text(1011, 25)),
    (2**63 - 1, generate_text(1012, 25)),
]

# Column names that collide with the operators' temporary columns or require quoting.
CLASHING_COLUMNS = [
    "row",
    "key",
    "key_id",
    "size",
    "range",
    "spans",
    "number",
    "blob_id",
    "_salt",
    "a.b",
    "c `d`",
]
