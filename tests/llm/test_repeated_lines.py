"""Removal of repeated lines against a brute-force version; all texts are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest

from souqline.llm import repeated_lines

NO_ID = 1 << 62


def by_brute_force(rows, least=10):
    """(doc_id, kept text, lines, dropped) of every row."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(NO_ID if doc_id is None else doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or min(holders[key(x)]) == (NO_ID if doc_id is None else doc_id)]
        result.append((str(doc_id), "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result)


def found(frame):
    return sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in frame.collect())


@pytest.fixture(scope="module")
def rows():
    shared = "This line stands in many documents"
    rows = [(1, f"{shared}\nonly here, once\n{shared}"), (2, f"  {shared.upper()}\t\nshort\nshort"), (3, None), (4, ""), (5, "\n\n"),
            (6, f"short\n{shared}\r\nÉté à la mer 2024\nlast line of six"), (7, "été à la mer 2024"), (8, " Été à la mer 2024 "),
            (9, "same row twice, same id"), (9, "same row twice, same id"), (10, "another text\nlast line of six"), (10, "last line of six"),
            (None, f"{shared}\nonly without an id"), (None, "only without an id"), (11, "tail " * 60_000 + f"\n{shared}\n" + "x\n" * 50_000)]
    random = np.random.default_rng(7)
    return rows + [(i, "\n".join(f"generated line {n}" for n in random.integers(0, 400, 12))) for i in range(100, 160)]


def test_lines_match_brute_force(spark, rows):
    # Columns with the names of the operator's own helpers do no harm.
    table = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], "doc_id long, text string, owner int, line string, gone string").repartition(5)
    assert found(repeated_lines.drop_repeated_lines(table)) == by_brute_force(rows)


def test_full_filters_lose_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(repeated_lines, "MOST_WORDS", 4)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert found(repeated_lines.drop_repeated_lines(table)) == by_brute_force(rows)


def test_few_single_lines_are_suspected(spark):
    table = spark.createDataFrame([(i, f"this line has number {i}") for i in range(20_000)], "doc_id long, text string").repartition(8)
    again = repeated_lines.repeated_hashes(table)
    hashes = repeated_lines.lines_of(table.toArrow().column("text").combine_chunks(), 10).hashes
    at, bits = repeated_lines.SeenFilters.place(hashes, len(again))
    assert ((again[at] & bits) == bits).mean() < 0.1


def test_no_rows(spark):
    assert repeated_lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
