"""Operators checked against brute-force versions on small rows the tests build."""

from __future__ import annotations

import datetime as dt
import difflib
import random

from pyspark.sql import functions as F

from souqline.operators.asof import team_at
from souqline.operators.fuzzy import candidate_pairs, fuzzy_catalog_match, length_band, ratcliff_ratio
from souqline.operators.graph import connected_components
from souqline.operators.ordering import (dense_ids_by_first_seen, dense_ids_by_value,
                                         fill_down_up, first_per_key, global_row_number)

ROSTER_SCHEMA = ("agent string, aliases array<string>, bdm_name string, team string, "
                 "department string, monthly_salary string, joining_date string, "
                 "resign_date date, team_history array<struct<start:date,team:string>>")


def test_fill_down_up_example(spark):
    df = spark.createDataFrame([(i, "w", "t", c) for i, c in
                                enumerate(["", "KSA", "", "UAE", ""])],
                               "row_seq long, workbook string, tab string, country string")
    out = fill_down_up(df, "country", ["workbook", "tab"], "row_seq", "filled")
    got = [r.filled for r in out.orderBy("row_seq").collect()]
    assert got == ["KSA", "KSA", "KSA", "UAE", "UAE"]


def test_fill_down_up_across_chunks_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for tab in ("A", "B"):
        for i in range(300):
            v = rnd.choice(["", None, "KSA", "UAE", " ", "QATAR"])
            rows.append((rnd.randrange(0, 10_000), tab, v))
    rows = list({(r[0], r[1]): r for r in rows}.values())
    df = spark.createDataFrame([(s, "w", t, v) for s, t, v in rows],
                               "row_seq long, workbook string, tab string, country string")
    blank = F.col("country").isNull() | (F.trim("country") == "")
    out = fill_down_up(df, "country", ["workbook", "tab"], "row_seq", "filled", blank=blank,
                       chunk=37)
    got = {(r.tab, r.row_seq): r.filled for r in out.collect()}
    for tab in ("A", "B"):
        seq = sorted((s, v) for s, t, v in rows if t == tab)
        for i, (s, v) in enumerate(seq):
            if v is not None and v.strip():
                want = v
            else:
                prev = [x for _, x in seq[:i] if x is not None and x.strip()]
                nxt = [x for _, x in seq[i + 1:] if x is not None and x.strip()]
                want = prev[-1] if prev else (nxt[0] if nxt else None)
            assert got[(tab, s)] == want


def test_global_row_number_is_dense_and_ordered(spark):
    keys = random.Random(3).sample(range(1_000_000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    out = global_row_number(df, ["k"], "i", partitions=7).collect()
    assert sorted((r.i, r.k) for r in out) == list(enumerate(sorted(keys)))


def test_dense_ids(spark):
    df = spark.createDataFrame([(5, "b"), (1, "c"), (3, "b"), (9, "a")], "seq long, v string")
    first = {r.v: r.id for r in dense_ids_by_first_seen(df, "v", "seq", "id").collect()}
    assert first == {"c": 1, "b": 2, "a": 3}
    by_value = {r.v: r.id for r in dense_ids_by_value(df, "v", "id").collect()}
    assert by_value == {"a": 1, "b": 2, "c": 3}


def test_first_per_key_keeps_smallest(spark):
    df = spark.createDataFrame([("p", 3, "x"), ("p", 1, "y"), ("q", 2, None)],
                               "k string, seq long, v string")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], "seq", ["v"]).collect())
    assert got == [("p", 1, "y"), ("q", 2, None)]


def test_team_at_history(spark):
    roster = spark.createDataFrame(
        [("A", [], None, "RED", "SALES", "1", "01-01-2026", None,
          [(None, "RED"), (dt.date(2026, 3, 31), "BLUE"), (dt.date(2026, 3, 31), "GREEN")])],
        ROSTER_SCHEMA)
    rows = spark.createDataFrame([("A", dt.date(2026, 3, 30)), ("A", dt.date(2026, 3, 31)),
                                  ("B", dt.date(2026, 3, 31))], "agent string, d date")
    got = sorted((r.agent, r.d.isoformat(), r.team)
                 for r in team_at(rows, "agent", "d", roster).collect())
    assert got == [("A", "2026-03-30", "RED"), ("A", "2026-03-31", "BLUE"),
                   ("B", "2026-03-31", "")]


def test_similarity_examples():
    assert round(ratcliff_ratio("AMBER NIGHT", "AMBER NIGT"), 3) == 0.952
    assert ratcliff_ratio("AMBER NIGHT", "AMBER") == 0.625
    a, b = "OUD ROYALE", "ROYAL OUD"
    assert ratcliff_ratio(a, b) == difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


def test_length_band_never_drops_a_reachable_pair():
    for lc in range(1, 40):
        lo, hi = length_band(lc, 0.82)
        for lo_len in range(1, 80):
            reachable = 2 * min(lc, lo_len) / (lc + lo_len) >= 0.82
            assert reachable == (lo <= lo_len <= hi)


def test_fuzzy_catalog_match_matches_brute_force(spark):
    catalogue = [("AMBER NIGHT", "V1"), ("OUD ROYALE", "V2"), ("AMBER NIGHTS", "V3"),
                 ("ROSE", "V1")]
    observed = ["AMBER NIGT", "AMBER", "OUD ROYAL", "ROSE", "", None, "ROSES"]
    obs = spark.createDataFrame([(o,) for o in observed], "p string")
    cat = spark.createDataFrame(catalogue, "entry string, vendor string")
    got = {(r.p, r.vendor): round(r.score, 6)
           for r in fuzzy_catalog_match(obs, "p", cat, "entry", "vendor").collect()}
    want = {}
    for o in observed:
        if not o:
            continue
        for entry, vendor in catalogue:
            s = ratcliff_ratio(entry, o)
            if s >= 0.82:
                want[(o, vendor)] = max(want.get((o, vendor), 0), round(s, 6))
    assert got == want


def test_fuzzy_candidates_reach_every_similar_pair(spark):
    rnd = random.Random(5)
    # Made-up names of few letters, so that many repeat character pairs.
    name = lambda: "".join(rnd.choice("ABA ") for _ in range(rnd.randrange(1, 14)))
    values, entries = {name() for _ in range(250)}, {name() for _ in range(60)}
    for cutoff in (0.82, 0.7, 0.5):
        found = fuzzy_catalog_match(spark.createDataFrame([(v,) for v in values], "p string"), "p",
                                    spark.createDataFrame([(e, e) for e in entries], "entry string, own string"), "entry", "own", cutoff)
        assert {(r.p, r.own) for r in found.collect()} == {(v, e) for v in values for e in entries if ratcliff_ratio(e, v) >= cutoff}


def test_dissimilar_names_of_one_length_are_not_scored(spark):
    values = spark.createDataFrame([("AMBER NIGHT",), ("OUDH ROYALE",)], "_value string")
    entries = spark.createDataFrame([("AMBER LIGHT", "V1"), ("WHITE MUSKS", "V2")], "_entry string, _group string")
    assert [tuple(r)[:2] for r in candidate_pairs(values, entries, 0.82).select("_value", "_entry").collect()] == [("AMBER NIGHT", "AMBER LIGHT")]


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"{n:07d}" for n in rnd.sample(range(10_000_000), 200)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(150)]
    # A long chain, the worst case for label propagation.
    edges += [(nodes[i], nodes[i + 1]) for i in range(40)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}

    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "u string, v string")
    got = {r.node: r.component for r in connected_components(ndf, edf).collect()}
    assert got == want
