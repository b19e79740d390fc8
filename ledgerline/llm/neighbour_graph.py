"""Approximate nearest neighbours by inner product, on graphs built by NN-descent.

A neighbour's neighbour is likely a neighbour.  Starting from rough lists, each round lets every
vector introduce those on its list, and those that list it, to each other, and keeps the best that
each has met.  A query then walks greedily through the graph: it looks at the neighbours of the
best vectors found so far until nothing better turns up.

Vectors are dealt by chance into shards of bounded size, each with a graph of its own that lives in
one task.  Every query searches every shard, and the best of all are kept.  So each vector is sent
once, however its neighbours are spread, and what a search finds doesn't fall as the table grows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import written

LIST_LENGTH = 40        # neighbours that a vector keeps; as many that list it take part in a round
SETTLED = 0.02          # rounds end when less than this share of the entries is new
SEARCH_WIDTH = 120      # best vectors found whose neighbours a query looks at
_SHARD_NODES = 50_000
_BLOCK_QUERIES = 100_000
_CELL_NODES = 1_000
_PROJECTIONS = 4
_ENTRIES = 1_000        # vectors of a shard that every query looks at first
_STEP = 8               # vectors whose neighbours a query looks at in one step
_AT_ONCE = 250          # lists or queries worked on together
_LARGE = 1e15           # single precision does for scores of vectors with smaller numbers

_FOUND = "node long, other long, score double"


def _vectors(table: pa.Table) -> np.ndarray:
    column = table["vector"].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _top(scores: np.ndarray, most: int) -> np.ndarray:
    """Columns of the ``most`` highest entries of each row."""
    most = min(most, scores.shape[1])
    return np.argpartition(-scores, most - 1, axis=1)[:, :most]


def _by_owner(owner: np.ndarray, other: np.ndarray, score: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different owners, and a row with the ``most`` best others of each; -1 where there are fewer."""
    order = np.lexsort((-score, owner))
    owner, other, score = owner[order], other[order], score[order]
    names, first, row = np.unique(owner, return_index=True, return_inverse=True)
    place = np.arange(len(owner)) - first[row]
    kept = place < most
    ids = np.full((len(names), most), -1, dtype=np.int32)
    scores = np.full((len(names), most), -np.inf, dtype=score.dtype)
    ids[row[kept], place[kept]], scores[row[kept], place[kept]] = other[kept], score[kept]
    return names, ids, scores


def _members(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Each vector's neighbours and the nearest of those that have it as a neighbour; -1 for none."""
    node, place = np.nonzero(ids >= 0)
    listed = ids[node, place]
    one_way = np.concatenate([~(ids[listed[i:i + 100_000]] == node[i:i + 100_000, None]).any(axis=1)
                              for i in range(0, len(node), 100_000)] or [np.zeros(0, dtype=bool)])
    names, callers, _ = _by_owner(listed[one_way], node[one_way], scores[node, place][one_way], LIST_LENGTH)
    out = np.full((len(ids), 2 * LIST_LENGTH), -1, dtype=np.int32)
    out[:, :LIST_LENGTH] = ids
    out[names, LIST_LENGTH:] = callers
    return out


def _take_over(ids: np.ndarray, scores: np.ndarray, a: np.ndarray, b: np.ndarray, s: np.ndarray) -> int:
    """Puts each new acquaintance ``b`` that is near enough on the list of ``a``; returns how many."""
    _, once = np.unique(a.astype(np.int64) * len(ids) + b, return_index=True)
    a, b, s = a[once], b[once], s[once]
    new = ~(ids[a] == b[:, None]).any(axis=1)
    names, others, near = _by_owner(a[new], b[new], s[new], LIST_LENGTH)
    both, all_scores = np.hstack([ids[names], others]), np.hstack([scores[names], near])
    at = _top(all_scores, LIST_LENGTH)
    ids[names], scores[names] = np.take_along_axis(both, at, axis=1), np.take_along_axis(all_scores, at, axis=1)
    return int(((at >= LIST_LENGTH) & (ids[names] >= 0)).sum())


def _rough_lists(v: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of each vector among those that lie about as far along one of some random directions."""
    ids = np.full((len(v), LIST_LENGTH), -1, dtype=np.int32)
    scores = np.full((len(v), LIST_LENGTH), -np.inf, dtype=v.dtype)
    for direction in rng.normal(size=(_PROJECTIONS, v.shape[1])).astype(v.dtype):
        for cell in np.array_split(np.argsort(v @ direction), math.ceil(len(v) / _CELL_NODES)):
            near = v[cell] @ v[cell].T
            np.fill_diagonal(near, -np.inf)
            at = _top(near, LIST_LENGTH)
            row, col = np.repeat(np.arange(len(cell)), at.shape[1]), at.ravel()
            other = row != col
            _take_over(ids, scores, cell[row[other]], cell[col[other]], near[row[other], col[other]])
    return ids, scores


def neighbour_lists(v: np.ndarray, seed: int = 7) -> np.ndarray:
    """NN-descent: for each of the different vectors its neighbours and those it is a neighbour of."""
    ids, scores = _rough_lists(v, np.random.default_rng(seed))
    worst = scores.min(axis=1)
    while True:
        members, new = _members(ids, scores), 0
        for i in range(0, len(v), _AT_ONCE):
            met = members[i:i + _AT_ONCE]
            x = v[met]
            near = x @ x.transpose(0, 2, 1)
            # Only those that better the worst neighbour of a list matter.
            better = near > worst[met][:, :, None]
            better &= (met >= 0)[:, :, None] & (met >= 0)[:, None, :] & ~np.eye(met.shape[1], dtype=bool)
            row, p, q = np.nonzero(better)
            new += _take_over(ids, scores, met[row, p], met[row, q], near[row, p, q])
            worst = scores.min(axis=1)
        if new < SETTLED * ids.size:
            return _members(ids, scores)


def _walk(v: np.ndarray, members: np.ndarray, asked: np.ndarray, own: np.ndarray) -> np.ndarray:
    """For each query (a vector, and its place in the graph or -1) the best vectors found; -1 for none."""
    count = np.arange(len(asked))[:, None]
    seen = np.zeros((len(asked), len(v) + 1), dtype=bool)     # the last column stands for -1
    seen[:, -1] = True
    seen[count[:, 0], own] = True
    entries = np.linspace(0, len(v) - 1, min(len(v), _ENTRIES)).astype(np.int32)
    look = np.hstack([np.broadcast_to(entries, (len(asked), len(entries))),
                      np.where(own[:, None] >= 0, members[own], -1)])
    best = np.full((len(asked), SEARCH_WIDTH), -1, dtype=np.int32)
    scores = np.full(best.shape, -np.inf, dtype=v.dtype)
    done = np.ones(best.shape, dtype=bool)
    while True:
        # Of a vector that is met twice in one step, one mention counts.
        look = np.sort(look, axis=1)
        fresh = ~seen[count, look]
        fresh[:, 1:] &= look[:, 1:] != look[:, :-1]
        row, col = np.nonzero(fresh)
        seen[row, look[row, col]] = True
        near = np.full(look.shape, -np.inf, dtype=v.dtype)
        near[row, col] = np.einsum("ij,ij->i", v[look[row, col]], asked[row])
        ids, scores = np.hstack([best, np.where(fresh, look, -1)]), np.hstack([scores, near])
        done = np.hstack([done, ~fresh])
        at = _top(scores, SEARCH_WIDTH)
        best, scores, done = (np.take_along_axis(x, at, axis=1) for x in (ids, scores, done))
        if done.all():
            return best
        at = _top(np.where(done, -np.inf, scores), _STEP)
        via = np.where(np.take_along_axis(done, at, axis=1), -1, np.take_along_axis(best, at, axis=1))
        np.put_along_axis(done, at, True, axis=1)
        look = np.where(via[:, :, None] >= 0, members[via], -1).reshape(len(asked), -1)


def _search_shard(held: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of a shard found for each query, scored in double precision."""
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if held.num_rows and queries.num_rows:
        order = np.argsort(held["id"].to_numpy())
        ids, v = held["id"].to_numpy()[order], _vectors(held)[order]
        nodes, asked = queries["id"].to_numpy(), _vectors(queries)
        if max(np.abs(v).max(), np.abs(asked).max()) > _LARGE:
            v, asked = v.astype(np.float64), asked.astype(np.float64)
        members = neighbour_lists(v)
        own = np.minimum(np.searchsorted(ids, nodes), len(ids) - 1)
        own = np.where(ids[own] == nodes, own, -1)
        for i in range(0, len(nodes), _AT_ONCE):
            x = asked[i:i + _AT_ONCE]
            best = _walk(v, members, x, own[i:i + _AT_ONCE])
            row, col = np.nonzero(best >= 0)
            other = best[row, col]
            score = np.einsum("ij,ij->i", v[other].astype(np.float64), x[row].astype(np.float64))
            order = np.lexsort((other, -score, row))
            row, other, score = row[order], other[order], score[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < k
            out.append((nodes[i + row[kept]], ids[other[kept]], score[kept]))
    return pa.table(dict(zip(("node", "other", "score"), map(np.concatenate, zip(*out)))))


def deal(vectors: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vectors and queries (id, vector) with the ``shard`` and ``block`` of the task that they go to.

    A vector has one shard, and a query goes to all of them.  Very many queries are dealt into blocks,
    and a shard's vectors go to each block.
    """
    shards = max(1, math.ceil(vectors.count() / _SHARD_NODES))
    blocks = max(1, math.ceil(queries.count() / _BLOCK_QUERIES))

    def one(count: int):
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def each(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    return (vectors.select("id", "vector", one(shards).alias("shard"), each(blocks).alias("block")),
            queries.select(F.col("id").alias("id"), F.col("vector").alias("vector"), each(shards).alias("shard"), one(blocks).alias("block")))


def search(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(node, other, score): the ``k`` best other vectors found for each query.

    Both tables are (id, vector); the ids of ``vectors`` must be distinct, as must its vectors.  A query
    with the id of a vector doesn't find that one.
    """
    held, asked = deal(vectors, queries)
    found = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        lambda a, b: _search_shard(a, b, k), _FOUND)
    nearest = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    return written(found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k).drop("place"), "found")


def nearest_neighbours(table: DataFrame, is_query, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the ``k`` nearest other rows found for each query.

    ``is_query`` makes a condition of the id column.  Nearness is the inner product in double
    precision, ties to the smaller id.  Rows without an id take no part, nor do vectors that are
    null, empty, all zero, or hold a null or a number that is not finite.  Equal vectors are one
    node of a graph and are told apart in the result.  All vectors must have one length.
    """
    usable = (F.exists(vector_col, lambda x: x != 0) & F.forall(vector_col, lambda x: x.isNotNull()
              & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = table.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector")).distinct()
    nodes = written(rows.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector"), "nodes")
    member = written(rows.join(nodes.withColumnRenamed("id", "node"), "vector")
                     .select("node", "id", F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * double(x))")
                             .alias("own")), "members")
    asked = member.where(is_query(F.col("id")))
    best = search(nodes, nodes.join(asked.select(F.col("node").alias("id")).distinct(), "id"), k)

    # Of equal vectors only the k + 1 smallest ids can be among the k nearest.
    by_id = Window.partitionBy("node").orderBy("id")
    least = member.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
    own = asked.select("node", F.col("node").alias("other"), F.col("own").alias("score")).distinct()
    near = (best.union(own).join(least.select(F.col("node").alias("other"), F.col("id").alias("vec_id")), "other"))
    order = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    short = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    ranked = (asked.select(F.col("id").alias("query_id"), "node").join(short, "node")
              .where("query_id <> vec_id")
              .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
