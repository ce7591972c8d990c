"""Collocations against a brute-force version; all texts are made up."""

from __future__ import annotations

import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from souqline.llm import phrases


def by_brute_force(rows, least, most, longest=3):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    candidates = {k: a for k, a in counts.items() if len(k) > 2 and a >= least}
    inside = lambda short, long: any(long[i:i + len(short)] == short for i in range(len(long) - len(short) + 1))
    result = {}
    for (lang, *words), a in candidates.items():
        if any(len(long) > len(words) + 1 and long[0] == lang and inside(words, list(long[1:])) and 100 * b >= 50 * a for long, b in candidates.items()):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, (l, r) = min((1_000_000 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
        result.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score) for lang, found in result.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1))


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(11)
    words = ["sun", "Rain", "snow", "wind", "é", "日本", "sea", "fog", "ice", "dew", "hail", "mist"]
    fixed = ["New York City", "as soon as", "sun sun sun sun"]
    text = lambda: "".join(str(random.choice([*words, *fixed])) + str(random.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"])) for _ in range(40))
    rows = [(str(random.choice(["en", "de"])) if i % 5 else None, text()) for i in range(60)]
    return [*rows, ("und", "new york city. " * 12), ("fr", None), (None, ""), ("en", " .,\n"), ("en", "long text here " * 30_000), ("xx", "only once")]


@pytest.mark.parametrize("shards, longest", [(1, 3), (4, 3), (2, 4)])
def test_phrases_match_brute_force(spark, rows, shards, longest):
    # A column named like one of the operator's own does no harm.
    table = spark.createDataFrame([(i, t, g, 1) for i, (g, t) in enumerate(rows)], "doc_id long, text string, lang string, words long").repartition(7)
    got = phrases.best_phrases(table, 50, longest=longest, shards=shards).collect()
    assert sorted(map(tuple, got)) == by_brute_force(rows, 10, 50, longest)


def test_shared_slots_miscount_nothing(spark, rows):
    expected = by_brute_force(rows, 10, 50)
    table = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    got = phrases.best_phrases(table, 50, slots=8).collect()
    assert sorted(map(tuple, got)) == expected


def test_scores_of_large_counts_are_exact(spark):
    a, l, r = 900_000_000_000_001, 999_999_999_999_999, 900_000_000_000_007
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(phrases._score(*map(F.col, "alr")).alias("score")).first()
    assert row.score == 1_000_000 * a * a // (l * r)


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_no_buffer_grows_with_the_texts():
    texts = pa.table({"text": ["one two, three four. " * 50_000, "five six; " * 20_000], "lang": ["en", "de"], "part": pa.array([0, 0], pa.int32())})
    rows = pa.Table.from_batches(phrases._write_words(1)(texts.to_batches()))
    assert pc.sum(rows["n"]).as_py() == 240_000
    assert max(map(len, rows["words"].to_pylist())) <= 8 * (phrases.ROW_WORDS + 3)
    many = np.arange(1, 300_001, dtype=np.uint64)
    shared = SimpleNamespace(value=[np.zeros(1024, np.uint8)] * 2)
    words = pa.record_batch({"code": pa.array([7], pa.int64()), "words": pa.array([many.tobytes()], pa.binary())})
    sent = [batch.num_rows for batch in phrases._scan(shared, 1, 2)(iter([words]))]
    assert max(sent) <= phrases.SENT_COUNTS and sum(sent) == 3 * len(many) - 3


def test_leaders_are_found_without_sorting_a_language_in_one_task(spark):
    rows = [(code, [i], i % 700, i % 11) for code in (1, 2) for i in range(6000)]
    table = spark.createDataFrame(rows, "code long, words array<long>, score long, a long")
    expected = [row for row in rows if sum(row[0] == other[0] and row[2:] < other[2:] for other in rows) < 5]
    leaders = phrases._leaders(table, 5)
    assert sorted(map(tuple, leaders.collect())) == sorted(expected)
    assert "hashpartitioning(code" in (plan := leaders._jdf.queryExecution().toString()) and ", part" in plan
