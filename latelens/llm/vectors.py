"""Nearest neighbours of many query vectors among all vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one list that a task holds together; larger lists are dealt over more tasks.
TILE_ROWS = 8_192
TILE_QUERIES = 2_048
# Rows compared with all centres at once.
SLICE_ROWS = 1_024


@dataclass
class Index:
    """A random rotation, and the centres that share the vectors out into lists."""

    rotation: np.ndarray
    centres: np.ndarray

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors ** 2).sum(axis=1)[:, None] - 2 * vectors @ self.centres.T + (self.centres ** 2).sum(axis=1)

    def own(self, vectors: np.ndarray) -> np.ndarray:
        """The list that each vector belongs to."""
        return np.concatenate([self.distances(vectors[at:at + SLICE_ROWS]).argmin(axis=1)
                               for at in range(0, len(vectors), SLICE_ROWS)])


def fit_index(sample: np.ndarray, lists: int, rounds: int = 12) -> Index:
    """Centres by k-means on a sample of vectors."""
    deal = np.random.default_rng(11)
    rotation = np.linalg.qr(deal.normal(size=(sample.shape[1], sample.shape[1])))[0]
    different = np.unique(sample, axis=0)
    index = Index(rotation, different[deal.permutation(len(different))[:lists]])
    for _ in range(rounds):
        nearest = index.distances(different).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(index.centres))
        sums = np.zeros_like(index.centres)
        np.add.at(sums, nearest, different)
        index.centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], index.centres)
    return index


def scan(queries: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, own: np.ndarray, k: int, block: int,
         doubt: float) -> list[np.ndarray]:
    """For each query, the places of rows that may be among its `k` nearest.

    Rows are rotated, so that any first d of D dimensions hold about d/D of a squared distance.  They
    are read in blocks of columns.  After each block a hypothesis test gives up the rows whose
    partial distance is too large for the whole one to be within the bound, with `doubt` standard
    deviations of room.  The bound is the k-th smallest distance among the rows that look nearest
    after the first block.
    """
    size = rows.shape[1]
    columns = [np.ascontiguousarray(rows[:, at:at + block]) for at in range(0, size, block)]
    found = []
    for query, query_id in zip(queries, own, strict=True):
        live = np.flatnonzero(row_ids != query_id)
        partial = ((columns[0][live] - query[:block]) ** 2).sum(axis=1)
        if len(live) > k:
            first = live[np.argpartition(partial, k - 1)[:k]]
            bound = ((rows[first] - query) ** 2).sum(axis=1).max()
            done = block
            for part in columns[1:]:
                near = partial <= bound * min(1.0, done / size * (1 + doubt / done ** 0.5) ** 2) + 1e-12
                live, partial = live[near], partial[near]
                partial = partial + ((part[live] - query[done:done + block]) ** 2).sum(axis=1)
                done += part.shape[1]
            live = live[partial <= bound * (1 + 1e-9) + 1e-12]
        found.append(live)
    return found


def _usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and not zero."""
    return (vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def lists_to_read(table: DataFrame, index: Broadcast, k: int, recall: float, trials: int) -> int:
    """How many lists a query must read to find the share `recall` of its `k` nearest rows.

    Measured on up to `trials` of the table's queries, whose true neighbours are found by comparing
    them with every row.
    """
    picked = table.where("asks").orderBy(F.xxhash64("id", F.lit(3)), "id").limit(trials).select("id", "v").toPandas()
    every = len(index.value.centres)
    if picked.empty:
        return every
    ids, asked = picked["id"].to_numpy(), np.stack(picked["v"].to_numpy())

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = index.value.distances(asked).argsort(axis=1, kind="stable").argsort(axis=1)   # of each list, from 0
        scores, turns = np.empty((len(asked), 0)), np.empty((len(asked), 0), int)
        for batch in batches:
            if batch.num_rows:
                v = np.stack(batch.column("v").to_numpy(zero_copy_only=False))
                far = (asked ** 2).sum(axis=1)[:, None] - 2 * asked @ v.T + (v ** 2).sum(axis=1)
                far[ids[:, None] == batch.column("id").to_numpy()] = np.inf
                scores = np.hstack([scores, far])
                turns = np.hstack([turns, turn[:, index.value.own(v)]])
                best = scores.argsort(axis=1)[:, :k]
                scores, turns = np.take_along_axis(scores, best, 1), np.take_along_axis(turns, best, 1)
        query, place = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(scores[query, place]), pa.array(turns[query, place])],
                                         names=["query", "score", "turn"])

    nearest = Window.partitionBy("query").orderBy("score")
    found = (table.select("id", "v").mapInArrow(compared, "query long, score double, turn long")
             .withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k).select("turn").toPandas()["turn"])
    return int(np.quantile(found, recall, method="higher")) + 1 if len(found) else every


def nearest_vectors(vectors: DataFrame, queries: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                    k: int = 10, probes: int = 24, rows_per_list: int = 1_000, sample_rows: int = 20_000,
                    block: int = 16, doubt: float = 3.0, recall: float = 0.97, trials: int = 256) -> DataFrame:
    """The `k` nearest rows by Euclidean distance for every row for which the condition `queries` holds.

    Returns `query_id`, `rank` from 1, the neighbour's id, and `score`: the distance of the original
    vectors in double precision.  Ties go to the smaller id.  A query has fewer rows only where fewer
    other vectors exist in the lists it reads.  Vectors that are null, zero, of another length than
    most, or that hold null or non-finite components take no part; neither do null ids.

    Rows that repeat an id and its vector count once.  A query id with several vectors asks with the
    least one, and a neighbour with several stands at its smallest distance.

    Every vector is put into the list of its nearest centre, and a query reads the lists whose centres
    are nearest: `probes` of them, or more where the table needs more for the share `recall` of the true
    neighbours, which is measured on `trials` queries.  The less the vectors cluster, the more lists
    that takes, up to nearly all.  Centres are fitted on at most `sample_rows` rows, picked by a hash.
    Lists are dealt over tasks in tiles of bounded size, so that one very common vector doesn't fill
    a task; each tile gives at most `k` rows for a query.  With `probes` no smaller than the number of lists
    and a very large `doubt`, every row is compared in full and the result is exact.
    """
    table = vectors.select(F.col(id_column).cast("long").alias("id"),
                           F.col(vector_column).cast("array<double>").alias("v"), queries.alias("asks"))
    table = table.where("id is not null").where(_usable(F.col("v")))
    schema = f"query_id long, rank int, {id_column} long, score double"
    spark = vectors.sparkSession
    usual = table.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    table = table.where(F.size("v") == usual["size"])
    picked = table.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").toPandas()["v"]
    lists = max(1, min(usual["n"] // rows_per_list, len(picked) // 4))
    index = spark.sparkContext.broadcast(fit_index(np.stack(picked.to_numpy()), lists))

    reads = probes if lists <= probes else max(probes, lists_to_read(table, index, k, recall, trials))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = np.stack(batch.column("v").to_numpy(zero_copy_only=False))
                order = list(index.value.own(v)[:, None].astype(np.int32))
                for i in np.flatnonzero(batch.column("asks").fill_null(False).to_numpy(zero_copy_only=False)):
                    far = index.value.distances(v[i:i + 1])[0]
                    order[i] = np.argsort(far, kind="stable")[:reads].astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(order)],
                                                 names=["id", "v", "asks", "lists"])

    near = table.mapInArrow(placed, "id long, v array<double>, asks boolean, lists array<int>")
    # One row for each centre: the rows in its list, and the queries that read it.
    counts = near.select("asks", F.posexplode("lists").alias("nth", "list")).groupBy("list").agg(
        F.count_if(F.col("nth") == 0).alias("n"), F.count_if("asks").alias("asking")).where("n > 0 and asking > 0").collect()
    if not counts:
        return spark.createDataFrame([], schema)
    per_list = lambda count, size: F.create_map(*(F.lit(x) for r in counts for x in (r["list"], -(-r[count] // size))))
    tiles, query_tiles = per_list("n", TILE_ROWS)[F.col("list")], per_list("asking", TILE_QUERIES)[F.col("list")]
    tile_of = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), n).cast("int")
    upto = lambda n: F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))
    row_side = near.select("id", "v", F.lit(False).alias("asks"), F.col("lists")[0].alias("list")).where(
        query_tiles.isNotNull()).select("*", tile_of(tiles, 1).alias("tile"), upto(query_tiles).alias("query_tile"))
    # Repeated rows of a query ask once.
    asking = near.where("asks").groupBy("id").agg(F.min(F.struct("v", "lists")).alias("q"))
    query_side = asking.select("id", "q.v", F.lit(True).alias("asks"), F.explode("q.lists").alias("list")).where(
        tiles.isNotNull()).select("*", upto(tiles).alias("tile"), tile_of(query_tiles, 2).alias("query_tile"))

    def searched(group: pa.Table) -> pa.Table:
        ids, asks = group.column("id").to_numpy(), group.column("asks").to_numpy(zero_copy_only=False).astype(bool)
        v = np.stack(group.column("v").to_numpy())
        asked, own = v[asks], ids[asks]
        # Repeated rows are one neighbour; they lie in the same list and tile.
        once = np.unique(np.column_stack([ids[~asks].view(np.float64), v[~asks]]).view(f"V{8 * v.shape[1] + 8}"),
                         return_index=True)[1]
        rows, row_ids = v[~asks][once], ids[~asks][once]
        out = [[], [], []]
        if len(rows) and len(asked):
            turned = scan(asked @ index.value.rotation, rows @ index.value.rotation, row_ids, own, k, block, doubt)
            for query, query_id, places in zip(asked, own, turned, strict=True):
                score = np.sqrt(((rows[places] - query) ** 2).sum(axis=1))
                best = np.lexsort([row_ids[places], score])[:k]
                out[0].append(np.full(len(best), query_id))
                out[1].append(row_ids[places][best])
                out[2].append(score[best])
        columns = [np.concatenate(x) if x else np.empty(0) for x in out]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    hits = row_side.union(query_side.select(row_side.columns)).groupBy("list", "tile", "query_tile").applyInArrow(
        searched, "query_id long, id long, score double")
    hits = hits.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
