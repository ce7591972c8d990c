"""Approximate nearest neighbours by inner product with multiprobe p-stable hashing.

Each table hashes a vector to the cell of a random grid (Datar et al. 2004).  A
query also visits cells next to its own, in the order in which they are likely
to hold near vectors (Lv et al., "Multi-Probe LSH", 2007), so few tables do.
Vectors first get one more component that gives all of them the same length;
then the largest inner product is the smallest distance.

Vectors and query probes meet by cell.  A cell is worked off in blocks of
bounded size with one matrix product each, and a block returns no more than the
nearest few for each query, so neither a crowded cell nor the pairs within it
are ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqline.session import shared_dir
from souqline.sources.tables import read_table

# Settings of the grid from narrow cells to wide ones: tables, functions, cell width
# in units of the common vector length, probes.  Where near vectors stand out from the
# rest, narrow cells find them among a few per cent of all rows; where they hardly do,
# only wide cells find most of them.
SETTINGS = ((8, 8, 1.0, 64), (8, 6, 1.0, 64), (6, 4, 1.0, 32), (8, 3, 1.0, 16))
# Queries that are compared with every row to choose a setting, and the share of their
# nearest rows that it must find.
TRIAL_QUERIES = 64
TRIAL_RECALL = 0.95
NEIGHBOURS = 20
# Vectors of one cell that are compared at once; a fuller cell has more blocks.
BLOCK_ROWS = 8_192


def probe_sets(functions: int, probes: int) -> list[tuple[int, ...]]:
    """Sets of steps to neighbouring cells, most promising first.

    Step j is the j-th nearest of the 2 * functions cell borders.  The expected
    squared distance to each border orders the sets; no set crosses both borders
    of one function.
    """
    m = functions
    cost = [j * (j + 1) / (4 * (m + 1) * (m + 2)) if j <= m else
            1 - (2 * m + 1 - j) / (m + 1) + (2 * m + 1 - j) * (2 * m + 2 - j) / (4 * (m + 1) * (m + 2))
            for j in range(1, 2 * m + 1)]
    sets = [chosen for size in range(m + 1) for chosen in combinations(range(2 * m), size)
            if not any(2 * m - 1 - j in chosen for j in chosen)]
    return sorted(sets, key=lambda chosen: (sum(cost[j] for j in chosen), chosen))[:probes]


class Grid:
    """The random projections of all tables, the same for one seed everywhere."""

    def __init__(self, dimensions: int, length: float, tables: int, functions: int, width: float, probes: int, seed: int = 5):
        random = np.random.default_rng(seed)
        self.directions = random.standard_normal((dimensions + 1, tables * functions)) / (width * length)
        self.shifts = random.random(tables * functions)
        self.length, self.tables, self.functions = length, tables, functions
        self.mixers = random.integers(1, 1 << 62, functions, dtype=np.int64) | 1
        self.sets = probe_sets(functions, probes)

    def _places(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length ** 2 - (vectors ** 2).sum(axis=1), 0))
        places = np.column_stack([vectors, rest]) @ self.directions + self.shifts
        return places.reshape(len(vectors), self.tables, self.functions)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Cell of each vector in each table."""
        return (np.floor(self._places(vectors)).astype(np.int64) * self.mixers).sum(axis=2)

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Cells that each vector visits in each table, most promising first."""
        places = self._places(vectors)
        own = np.floor(places)
        inside = places - own
        borders = np.concatenate([inside, 1 - inside], axis=2)
        order = np.argsort(borders, axis=2)
        steps = np.concatenate([-self.mixers, self.mixers])[order]
        base = (own.astype(np.int64) * self.mixers).sum(axis=2)
        return np.stack([base + steps[:, :, list(chosen)].sum(axis=2) for chosen in self.sets], axis=2)


def usable_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is finite, not zero, and as long as most others."""
    fine = table.filter(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(vector, lambda x: x != 0))
    sizes = fine.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return fine.filter(F.size(vector) == (sizes["n"] if sizes else 0))


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)


def _in_cells(grid: Grid, dimensions: int, probing: bool):
    """Each vector once for every cell that it lies in, or visits."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2048):
                rows = batch.slice(first, 2048)
                vectors = _matrix(rows.column(1), dimensions)
                cells = grid.probes(vectors) if probing else grid.cells(vectors)[:, :, None]
                each = cells.shape[1] * cells.shape[2]
                at = np.repeat(np.arange(len(vectors)), each)
                tables = np.tile(np.repeat(np.arange(grid.tables, dtype=np.int32), cells.shape[2]), len(vectors))
                packed = pa.array([v.tobytes() for v in vectors], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tables), pa.array(cells.ravel()), rows.column(0).take(pa.array(at)), packed.take(pa.array(at))],
                    names=["grid", "cell", "id", "vector"])
    return spread


def _nearest(count: int):
    """The nearest few of one block for each query that visits it."""
    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        # Of equal vectors only the first few can be among the nearest.
        rows = rows.drop_duplicates("id").sort_values("id")
        rows = rows[rows.groupby("vector").cumcount() <= count]
        queries = queries.drop_duplicates("id")
        ids, query_ids = rows["id"].to_numpy(), queries["id"].to_numpy()
        vectors = np.frombuffer(b"".join(rows["vector"])).reshape(len(ids), -1)
        wanted = np.frombuffer(b"".join(queries["vector"])).reshape(len(query_ids), -1)
        parts = []
        for first in range(0, len(wanted), 128):
            part, part_ids = wanted[first:first + 128], query_ids[first:first + 128]
            scores = part @ vectors.T
            scores[part_ids[:, None] == ids] = -np.inf
            keep = min(count, len(ids))
            least = np.partition(scores, len(ids) - keep, axis=1)[:, len(ids) - keep]
            # Products of equal vectors may differ in the last bit here; score what is close again, alike.
            query, row = np.nonzero((scores >= least[:, None] - 1e-9 * np.abs(least[:, None])) & (scores > -np.inf))
            exact = np.einsum("ij,ij->i", part[query], vectors[row])
            order = np.lexsort((ids[row], -exact, query))
            query, row, exact = query[order], row[order], exact[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            near = place < count
            parts.append(pd.DataFrame({"query_id": part_ids[query[near]], "vec_id": ids[row[near]], "score": exact[near]}))
        return pd.concat(parts)
    return compare


FOUND = "query_id long, vec_id long, score double"


def _compare(queries: DataFrame, vectors: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Best rows for each query among those with equal ``keys``, in blocks of bounded size."""
    def sizes(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*keys).agg(F.ceil(F.count("id") / BLOCK_ROWS).cast("int").alias(name))

    blocks = sizes(vectors, "row_blocks").join(sizes(queries, "query_blocks"), keys)
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = queries.join(blocks, keys).select(*keys, "id", "vector", own("query_blocks").alias("b"), every("row_blocks").alias("a"))
    right = vectors.join(blocks, keys).select(*keys, "id", "vector", own("row_blocks").alias("a"), every("query_blocks").alias("b"))
    return left.groupBy(*keys, "a", "b").cogroup(right.groupBy(*keys, "a", "b")).applyInPandas(_nearest(count), FOUND)


def _ranked(found: DataFrame, count: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= count))


SPREAD = "grid int, cell long, id long, vector binary"


def _exact(queries: DataFrame, rows: DataFrame, dimensions: int, length: float, count: int) -> DataFrame:
    """The nearest of all rows for each query, by comparing every pair in blocks."""
    whole = Grid(dimensions, length, tables=1, functions=1, width=1e9, probes=1)
    return _ranked(_compare(queries.mapInArrow(_in_cells(whole, dimensions, True), SPREAD).drop("cell"),
                            rows.mapInArrow(_in_cells(whole, dimensions, False), SPREAD).drop("cell"), ["grid"], count), count)


def fit_grid(queries: DataFrame, rows: DataFrame, dimensions: int, length: float, count: int = NEIGHBOURS) -> Grid:
    """The grid with the narrowest cells that finds enough of the true neighbours of TRIAL_QUERIES queries.

    Both tables have id and vector.  No more than ``count`` rows for each of these queries reach the driver.
    """
    trial = queries.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(TRIAL_QUERIES).checkpoint()
    found = _exact(trial, rows, dimensions, length, count).select("query_id", F.col("vec_id").alias("id"))
    pairs = (found.join(rows.dropDuplicates(["id"]), "id")
             .join(trial.select(F.col("id").alias("query_id"), F.col("vector").alias("query")), "query_id").select("query", "vector").collect())
    asked, near = (np.array([row[i] for row in pairs], float).reshape(-1, dimensions) for i in (0, 1))
    for setting in SETTINGS:
        grid = Grid(dimensions, length, *setting)
        met = (grid.probes(asked) == grid.cells(near)[:, :, None]).any(axis=(1, 2))
        if met.sum() >= TRIAL_RECALL * len(met):
            break
    return grid


def nearest_neighbours(table: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
                       count: int = NEIGHBOURS) -> DataFrame:
    """The rows of ``table`` with the largest inner product for each row of ``queries``.

    Both have an integer ``key`` and an array ``vector``; other columns are
    ignored.  Returns query_id, rank (from 1), vec_id, score: nearest first,
    ties to the smaller id, never the query's own id.  Null and zero vectors,
    and those with null or infinite parts, are left out; rows repeated under one
    id count once.  Candidates come from the cells a query visits, as wide as
    these vectors need (:func:`fit_grid`); a query that finds fewer than ``count``
    there is compared with every row.
    """
    shared_dir(table.sparkSession)
    rows = usable_vectors(table, vector).filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    facts = rows.agg(F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    dimensions, length = facts[0] or 1, float(facts[1] or 1.0) ** 0.5
    asked = usable_vectors(queries, vector).filter((F.size(vector) == dimensions) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    grid = fit_grid(asked, rows, dimensions, length, count)
    found = _ranked(_compare(asked.mapInArrow(_in_cells(grid, dimensions, True), SPREAD),
                             rows.mapInArrow(_in_cells(grid, dimensions, False), SPREAD), ["grid", "cell"], count), count).checkpoint()
    short = asked.select("id").distinct().join(
        found.filter(F.col("rank") == count).select(F.col("query_id").alias("id")), "id", "left_anti").checkpoint()
    if not short.isEmpty():
        more = _exact(asked.join(short, "id").select("id", "vector"), rows, dimensions, length, count)
        found = found.join(short.withColumnRenamed("id", "query_id"), "query_id", "left_anti").unionByName(more)
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose vec_id is divisible by 20."""
    table = read_table(spark, root, "embeddings")
    return nearest_neighbours(table, table.filter(F.col("vec_id") % 20 == 0))
