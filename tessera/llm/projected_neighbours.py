"""Approximate nearest neighbours by cosine, through a few stable random projections.

Unit vectors are projected on ``PROJECTIONS`` Gaussian directions. The squared distance of two
projected vectors, divided by their true squared distance, follows a chi-square distribution.
A kd-tree over the projected vectors of each block of the table gives a query its candidates
in order of projected distance; each is verified by its true cosine. The search stops once a
candidate as near as the best found so far would, with probability ``CERTAINTY``, have come up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.storage import materialize

PROJECTIONS = 8
#: The chi-square quantile at a CERTAINTY of 0.95 for PROJECTIONS degrees of freedom.
CERTAINTY_QUANTILE = 15.507
LEAF = 128
BLOCK_ROWS = 16_384
#: Cosines that agree in so many decimals are equal: scaled copies of a vector differ by rounding.
SAME_DIGITS = 13


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """The leaves of a kd-tree: row numbers, split at the median of the widest direction."""
    waiting, done = [np.arange(len(points))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        own = points[rows]
        widest = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        order = np.argpartition(own[:, widest], len(rows) // 2)
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return done


def _unit(raw: bytes, count: int) -> np.ndarray:
    vectors = np.frombuffer(raw, np.float64).reshape(count, -1)
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _directions(size: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, PROJECTIONS))


def search_block(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For unit vectors, the rows found nearest to each query and their cosines, best first.

    Of rows equally near, the first ones count. Missing places hold -1 where there are fewer than
    ``k`` rows.
    """
    axes = _directions(rows.shape[1])
    points, asked = rows @ axes, queries @ axes
    parts = leaves(points)
    low = np.array([points[x].min(axis=0) for x in parts])
    high = np.array([points[x].max(axis=0) for x in parts])
    gaps = np.zeros((len(queries), len(parts)))
    for axis in range(PROJECTIONS):
        place = asked[:, axis, None]
        gaps += np.maximum(np.maximum(low[:, axis] - place, place - high[:, axis]), 0) ** 2
    order = np.argsort(gaps, axis=1)
    best = np.full((len(queries), k), -1)
    cosines = np.full((len(queries), k), -np.inf)
    active = np.arange(len(queries))
    for step in range(len(parts)):
        leaf = order[active, step]
        farthest = 2 - 2 * cosines[active, -1]
        going = gaps[active, leaf] < CERTAINTY_QUANTILE * np.maximum(farthest, 1e-12)
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        by_leaf = np.argsort(leaf, kind="stable")
        cuts = np.flatnonzero(np.diff(leaf[by_leaf])) + 1
        for group in np.split(by_leaf, cuts):
            own, members = active[group], parts[leaf[group[0]]]
            found = np.concatenate((cosines[own], queries[own] @ rows[members].T), axis=1)
            names = np.concatenate((best[own], np.broadcast_to(members, (len(own), len(members)))), axis=1)
            top = np.lexsort((names, -np.round(found, SAME_DIGITS)), axis=1)[:, :k]
            cosines[own] = np.take_along_axis(found, top, axis=1)
            best[own] = np.take_along_axis(names, top, axis=1)
    return best, cosines


def _blocks(rows: DataFrame, ids: str, purpose: str) -> DataFrame:
    """Rows packed into blocks of about ``BLOCK_ROWS``: (ids, vectors as doubles), smallest ids first."""
    kind = rows.schema[ids].dataType.simpleString()
    parts = max(1, -(-rows.count() // BLOCK_ROWS))

    def pack(table: pa.Table) -> pa.Table:
        first = table.column(ids).combine_chunks()
        if pa.types.is_list(first.type):
            first = first.values.take(first.offsets[:-1])
        table = table.take(pa.array(np.argsort(first.to_numpy(), kind="stable")))
        vectors = table.column("vector").combine_chunks()
        raw = np.asarray(vectors.flatten(), np.float64).tobytes()
        held = pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table.column(ids).combine_chunks())
        return pa.table({ids: held, "vectors": pa.array([raw], pa.large_binary()).cast(pa.binary())})

    spread = rows.withColumn("block", F.pmod(F.xxhash64(ids, "vector"), F.lit(parts)))
    blocks = spread.groupBy("block").applyInArrow(pack, f"{ids} array<{kind}>, vectors binary")
    return materialize(blocks, purpose).repartition(parts)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, itself excluded.

    Columns: query_id, rank (from 1), vec_id and score, the cosine in double precision; ties
    go to the smaller vec_id. Vectors that are NULL or zero, that hold a NULL or non-finite
    component, or whose length is not the table's most common one take no part, nor do rows
    without an id. A query that meets fewer than ``k`` other rows has that many neighbours.

    Equal vectors are searched as one, which keeps the ``k + 1`` smallest ids: no others can
    be among its nearest.
    """

    def cleaned(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector")))

    rows = cleaned(vectors)
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (common["size"] if common else 0))
    asked = cleaned(queries).where(F.size("vector") == (common["size"] if common else 0))
    copy = F.row_number().over(Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id"))
    distinct = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy("vector")
    distinct = materialize(distinct.agg(F.sort_array(F.collect_set("id")).alias("ids")), "distinct-vectors")
    table = _blocks(distinct, "ids", "vector-blocks")
    asked = _blocks(asked.dropDuplicates(["id"]), "id", "query-blocks").select(
        F.col("id").alias("query_ids"), F.col("vectors").alias("asked")
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids, raw, query_ids, query_raw = (batch.column(x)[at] for x in range(4))
                query_ids = query_ids.values.to_numpy()
                best, cosines = search_block(_unit(query_raw.as_py(), len(query_ids)), _unit(raw.as_py(), len(ids)), k + 1)
                query, place = np.nonzero(best >= 0)
                columns = [pa.array(query_ids[query]), ids.values.take(pa.array(best[query, place]))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(cosines[query, place])], ["query_id", "ids", "score"])

    # Blocks of queries meet blocks of rows; neither side is ever held whole by a task.
    found = table.crossJoin(asked).mapInArrow(search, "query_id long, ids array<long>, score double")
    found = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(F.round("score", SAME_DIGITS)), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
