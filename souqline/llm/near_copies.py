"""Near copies: documents whose word shingles overlap almost entirely.

The join filters by prefixes: with the shingles of every document in one global
order, rare ones first, two documents that are similar enough share one of their
first few.  Candidates from one order must pass under two other orders as well
before their whole sets are compared: share a prefix shingle there, and have no
more differences within the prefixes than similar sets can have in all.

No group of near copies is spelled out as pairs.  Each shared shingle first
compares its documents with one hub; documents that this leaves in different
components, and only those, are then compared with each other.  So every link
that could connect two components is tested, and the components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqline.llm.sieve import may_be_wanted, packed, sieve
from souqline.llm.textbytes import buffer_of, mix, slices, word_hashes
from souqline.operators.graph import connected_components
from souqline.session import shared_dir
from souqline.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent
# Counters of the shingle frequencies that put rare shingles first.  Shared
# counters only make the order less selective, never wrong.
COUNTER_BITS = 20
COUNTER_SLICE = 1 << 14
# Orders besides the first that candidates must pass.
OTHER_ORDERS = 2


def _by_document(keys: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Order by document, then key."""
    order = np.argsort(keys)
    small = documents.astype(np.uint16) if len(documents) and documents[-1] < 1 << 16 else documents
    return order[np.argsort(small[order], kind="stable")]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct shingles of every text, and their offsets.

    A text of fewer than ``size`` words has its whole word sequence as the only
    shingle, an empty one has none.
    """
    words, at = word_hashes(data, offsets)
    counts = np.diff(at)
    owners = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, np.minimum(counts, 1)))
    starts = at[:-1][owners] + np.arange(len(owners)) - np.searchsorted(owners, owners)
    shingles = np.zeros(len(owners), np.uint64)
    for k in range(size):
        inside = starts + k < at[1:][owners]
        following = words[np.minimum(starts + k, len(words) - 1)] if len(words) else words
        shingles = mix(shingles * np.uint64(3) + np.where(inside, following, np.uint64(k + 1)))
    order = _by_document(shingles, owners)
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(owners), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[new], np.searchsorted(owners[new], np.arange(len(counts) + 1))


def _count_shingles(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << COUNTER_BITS, np.uint32)
        for _, data, offsets in slices(batches):
            shingles, _ = shingle_sets(data, offsets, size)
            totals += np.bincount((shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64),
                                  minlength=len(totals)).astype(np.uint32)
        if totals.any():
            parts = totals.reshape(-1, COUNTER_SLICE)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()),
                                              pa.array([p.tobytes() for p in parts], pa.binary())], names=["part", "counts"])
    return count


def _frequency_levels(parts: pd.DataFrame) -> pd.DataFrame:
    totals = np.zeros(COUNTER_SLICE)
    for counts in parts["counts"]:
        totals += np.frombuffer(counts, np.uint32)
    return pd.DataFrame({"part": [parts["part"].iloc[0]], "levels": [np.floor(2 * np.log2(totals + 1)).astype(np.uint8).tobytes()]})


def shingle_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """Level of frequency (two to a doubling) of each shingle counter, one byte each."""
    parts = (texts.select("text").mapInArrow(_count_shingles(size), "part int, counts binary")
             .groupBy("part").applyInPandas(_frequency_levels, "part int, levels binary").toPandas())
    levels = np.zeros((1 << COUNTER_BITS) // COUNTER_SLICE * COUNTER_SLICE, np.uint8).reshape(-1, COUNTER_SLICE)
    for part, level in zip(parts["part"], parts["levels"]):
        levels[part] = np.frombuffer(level, np.uint8)
    return levels.ravel()


def _fingerprints(shingles: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """128 bits for each set; equal sets have equal ones."""
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(salt)))])[ends] for salt in (0x5bd1, 0xc2b2)]
    both = np.stack([np.diff(s) for s in sums], axis=1)
    return [row.tobytes() for row in np.ascontiguousarray(both)]


def _sign(shared, size: int, similarity: int):
    """Fingerprint, size and prefixes of each set; prefixes once per task for equal sets."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        seen: set[bytes] = set()
        for rows, data, offsets in slices(batches):
            shingles, ends = shingle_sets(data, offsets, size)
            sizes = np.diff(ends)
            nodes = _fingerprints(shingles, ends)
            # Texts are fetched by doc_id later, so a row without one can't stand for its set.
            named = rows.column("doc_id").is_valid().to_pylist()
            first = np.array([n > 0 and known and not (node in seen or seen.add(node)) for node, n, known in zip(nodes, sizes, named)], bool)
            owners = np.repeat(np.arange(len(sizes)), sizes)
            kept = first[owners]
            shingles, owners = shingles[kept], owners[kept]
            level = levels[(shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
            lengths = np.where(first, sizes * (100 - similarity) // 100 + 1, 0)
            cuts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            prefixes = []
            for number in range(1 + OTHER_ORDERS):
                keys = level | (mix(shingles + np.uint64(number)) >> np.uint64(8))
                order = _by_document(keys, owners)
                place = np.arange(len(owners)) - np.searchsorted(owners, owners)
                taken = order[place < lengths[owners]]
                # The other orders keep the leading half of the sort key, which is enough to rule pairs out.
                values = (shingles[taken].view(np.int64) if not number
                          else (keys[taken] >> np.uint64(32)).astype(np.uint32).view(np.int32))
                prefixes.append(pa.ListArray.from_arrays(pa.array(cuts), pa.array(values)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("digest"), pa.array(nodes, pa.binary()), pa.array(sizes.astype(np.int32)), *prefixes],
                                             names=["doc_id", "digest", "node", "n", "prefix", "prefix_2", "prefix_3"])
    return sign


def _hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of every shingle that several sets share, with its first row as the hub.

    Rows come sorted by shingle and place.  Only the last row is carried from
    batch to batch, however many sets share a shingle.
    """
    carried = None
    names = ["token", "node", "place", "n"]
    for batch in batches:
        if not batch.num_rows:
            continue
        # The carried row leads; it was already written if it belonged to a group.
        rows = pa.Table.from_batches([carried[0], batch] if carried else [batch]).combine_chunks()
        tokens = rows.column("token").to_numpy()
        new = np.append(True, tokens[1:] != tokens[:-1])
        starts = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        sizes = np.bincount(group)[group]
        shared = sizes > 1
        # In a group of two the hub has met the only other row.  One that a batch may cut counts as larger.
        larger = (sizes > 2) | (group == group[-1]) | (group == 0)
        hub = starts[group]
        table = rows.select(names[1:])
        hubs = table.take(pa.array(hub))
        if carried:
            same = group == 0
            if carried[1] is not None:  # this group began in an earlier batch: keep its hub, don't repeat the row
                shared[0] = False
                hubs = pa.concat_tables([carried[1].take(pa.array(np.zeros(same.sum(), np.int64))), hubs.slice(int(same.sum()))])
        out = np.flatnonzero(shared)
        result = pa.table([rows.column("token"), *table.columns, *hubs.combine_chunks().columns, pa.array(larger)],
                          names=["token", "node", "place", "n", "hub", "hub_place", "hub_n", "larger"]).take(pa.array(out))
        last = len(tokens) - 1
        in_group = shared[last] or (carried is not None and carried[1] is not None and group[last] == 0)
        row = rows.slice(last, 1).combine_chunks().to_batches()[0]
        carried = (row, hubs.slice(last, 1).combine_chunks() if in_group else None)
        yield from result.combine_chunks().to_batches()


def _possible(place: Column, n: Column, other_place: Column, other_n: Column, similarity: int) -> Column:
    """Whether two sets can be similar if their first common shingle is at these places."""
    apart = place + other_place + F.abs((n - place) - (other_n - other_place))
    return apart * (100 + similarity) <= (n + other_n) * (100 - similarity)


def _pass_orders(similarity: int):
    """Pairs whose prefixes leave them possible under every other order."""
    def possible(a: np.ndarray, b: np.ndarray, most: float) -> bool:
        # Both prefixes are complete below the smaller of their last keys.
        common = np.intersect1d(a, b)
        last = min(a[-1], b[-1])
        apart = sum(len(np.unique(x[x < last])) for x in (a, b)) - 2 * int((common < last).sum())
        return len(common) > 0 and apart <= most

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.ones(batch.num_rows, bool)
            most = (batch.column("u_n").to_numpy() + batch.column("v_n").to_numpy()) * (100 - similarity) / (100 + similarity)
            for name in ("prefix_2", "prefix_3"):
                sides = [(c.flatten().to_numpy().view(np.uint32), np.cumsum(np.append(0, pc.list_value_length(c).to_numpy())))
                         for c in (batch.column(f"u_{name}"), batch.column(f"v_{name}"))]
                for row in np.flatnonzero(kept):
                    a, b = (values[at[row]:at[row + 1]] for values, at in sides)
                    kept[row] = possible(a, b, most[row])
            yield batch.select(["u", "v", "u_doc_id", "v_doc_id"]).filter(pa.array(kept))
    return check


def _similar(size: int, similarity: int):
    """Pairs whose two texts have these fingerprints and enough shingles in common."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "u_text"):
            sides = [shingle_sets(data, offsets, size), shingle_sets(*buffer_of(rows.column("v_text")), size)]
            same = [np.array([a == b for a, b in zip(_fingerprints(*side), rows.column(name).to_pylist())], bool)
                    for side, name in zip(sides, ("u", "v"))]
            kept = same[0] & same[1]
            (a, a_ends), (b, b_ends) = sides
            for row in np.flatnonzero(kept):
                one, other = a[a_ends[row]:a_ends[row + 1]], b[b_ends[row]:b_ends[row + 1]]
                common = len(np.intersect1d(one, other, assume_unique=True))
                kept[row] = 100 * common >= similarity * (len(one) + len(other) - common)
            yield rows.select(["u", "v"]).filter(pa.array(kept))
    return similar


def _links(pairs: DataFrame, signed: DataFrame, texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """The candidate pairs (u, v) that are similar enough: other orders first, then whole sets."""
    pairs = pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct().checkpoint()
    ends = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    prefixes = sieve(signed.filter(F.size("prefix") > 0), ends, "node").select("node", "doc_id", "n", "prefix_2", "prefix_3").dropDuplicates(["node"])
    side = lambda name: prefixes.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("doc_id", "n", "prefix_2", "prefix_3")])
    passed = (pairs.join(side("u"), "u").join(side("v"), "v")
              .mapInArrow(_pass_orders(similarity), "u binary, v binary, u_doc_id long, v_doc_id long").checkpoint())
    # Texts pack better than their shingles, so the sets are made where pairs meet.
    wanted = passed.select(F.explode(F.array("u_doc_id", "v_doc_id")).alias("doc_id")).distinct()
    candidates = sieve(texts, wanted)
    text_of = lambda name: candidates.select(F.col("doc_id").alias(f"{name}_doc_id"), F.col("text").alias(f"{name}_text"))
    return (passed.join(text_of("u"), "u_doc_id").join(text_of("v"), "v_doc_id").select("u", "v", "u_text", "v_text")
            .mapInArrow(_similar(size, similarity), "u binary, v binary").checkpoint())


def _groups(documents: DataFrame, size: int, similarity: int) -> DataFrame:
    """:func:`near_copies` with a column ``digest``, the hash of the row's text."""
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("digest"))
    levels = spark.sparkContext.broadcast(shingle_frequencies(texts, size))
    signed = texts.mapInArrow(_sign(levels, size, similarity),
                              "doc_id long, digest long, node binary, n int, prefix array<long>, prefix_2 array<int>, prefix_3 array<int>").checkpoint()
    shared = (signed.select("node", "n", F.posexplode("prefix").alias("place", "token"))
              .select("token", "node", "place", "n").repartition("token").sortWithinPartitions("token", "place", "node")
              .mapInArrow(_hubs, "token long, node binary, place int, n int, hub binary, hub_place int, hub_n int, larger boolean").checkpoint())
    stars = shared.filter((F.col("node") != F.col("hub")) & _possible(
        F.col("place"), F.col("n"), F.col("hub_place"), F.col("hub_n"), similarity)).select(F.col("hub").alias("u"), F.col("node").alias("v"))
    links = _links(stars, signed, texts, size, similarity)
    linked = links.select(F.explode(F.array("u", "v")).alias("node"))
    groups = connected_components(linked, links).checkpoint()

    def part_of(rows: DataFrame, node: str, name: str) -> DataFrame:
        return (rows.join(groups.select(F.col("node").alias(node), F.col("component").alias(name)), node, "left")
                .withColumn(name, F.coalesce(name, node)))

    placed = part_of(part_of(shared.filter("larger"), "node", "part"), "hub", "hub_part").select(
        "token", "node", "place", "n", "part", "hub_part", "hub_place").checkpoint()
    # Partners stand no further ahead than the hub, which leaves most chance meetings impossible.
    longest = F.col("n") * (100 + similarity) / similarity * (100 - similarity) / (100 + similarity)
    strays = (placed.filter((F.col("part") != F.col("hub_part")) & (F.col("place") + F.col("hub_place") <= longest))
              .select("token", F.col("node").alias("u"), F.col("place").alias("u_place"), F.col("n").alias("u_n"), F.col("part").alias("u_part")))
    others = placed.select("token", F.col("node").alias("v"), "place", "n", "part")
    across = strays.join(others, "token").filter(
        (F.col("part") != F.col("u_part"))
        & _possible(F.col("u_place"), F.col("u_n"), F.col("place"), F.col("n"), similarity)).select("u", "v")
    links = links.unionByName(_links(across, signed, texts, size, similarity))
    groups = connected_components(links.select(F.explode(F.array("u", "v")).alias("node")), links)

    rows = signed.select("doc_id", "digest", "node", "n")
    smallest = (rows.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
                .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    ids = smallest.groupBy("component").agg(F.min("least").alias("component_id"))
    named = smallest.join(ids, "component").select("node", "component_id").checkpoint()
    return rows.join(named, "node", "left").select(
        "doc_id", "digest", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies(documents: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of documents connected by near-equal shingle sets.

    ``documents`` needs doc_id (integer) and text; other columns are ignored.
    Words are split at white space and compared with A-Z as a-z.  Two documents
    are linked when their distinct shingles of ``size`` words have a Jaccard
    similarity of at least ``similarity`` per cent.  Returns one row per input
    row: doc_id, n_shingles, component_id (smallest doc_id that links lead to).
    Null and empty texts have no shingles and are linked with nothing; a row
    without a doc_id is linked only with texts of equal shingles.
    """
    return _groups(documents, size, similarity).drop("digest")


def drop_near_copies(documents: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``documents`` with one of each group of near copies, the one with the smallest doc_id.

    All columns are kept.  Each row is judged by its own text, so a row stays if only
    another one with the same doc_id is a near copy.  Rows without a doc_id stay, and so
    do rows that repeat both doc_id and text of one that stays.
    """
    rows = (_groups(documents, size, similarity).filter("doc_id IS NOT NULL AND n_shingles > 0")
            .select("doc_id", "digest", "component_id").distinct().checkpoint())
    # Several texts of a group may have its smallest doc_id.
    smallest = rows.filter("doc_id = component_id")
    second = (smallest.join(smallest.groupBy("component_id").agg(F.min("digest").alias("first")), "component_id")
              .filter("digest != first"))
    others = rows.filter("doc_id != component_id").unionByName(second.drop("first")).select("doc_id", "digest").checkpoint()
    flagged = may_be_wanted(packed(documents).withColumn("doc_id", F.col("document.doc_id").cast("long")), others.select("doc_id"), "doc_id", "copied")
    kept = flagged.filter("copied").withColumn("digest", F.xxhash64("document.text")).join(others, ["doc_id", "digest"], "left_anti")
    return flagged.filter("NOT copied").select("document").unionByName(kept.select("document")).select("document.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all rows of ``documents``: 90 % of the three-word shingles in common."""
    return near_copies(read_table(spark, root, "documents"), size=3, similarity=90)
