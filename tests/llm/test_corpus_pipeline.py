"""The corpus pipeline from end to end."""

from __future__ import annotations

import re

import corpus_pipeline
from souqline.sources.tables import read_table


def test_pipeline_keeps_distinct_texts_that_decode(spark, sf0001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()}
    kept = corpus_pipeline.run(spark, sf0001).select("doc_id", "n_pieces", "restored").collect()
    assert 0 < len(kept) < len(texts) and all(r.restored and r.n_pieces > 0 for r in kept)
    plain = [re.sub("[ \t-\r]+", " ", texts[r.doc_id]) for r in kept]
    assert len(set(plain)) == len(plain)
