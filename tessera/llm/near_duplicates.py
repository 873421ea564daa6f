"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

1. One pass gives each text its set of word shingles, ``HASHES`` universal hash minima and
   their ``BANDS`` band keys. Texts with the same set form one class, so exact copies cost
   nothing from here on.
2. Classes that share a band are compared by their minima. Only a spanning set of the likely
   links leaves a task, never all pairs.
3. Large-star and small-star steps join likely links into loose groups.
4. Inside each loose group the full sets of all members are compared; confirmed links are
   joined into the final components.

At a similarity of 0.75, two sets share none of 32 bands of four minima with probability
5e-6, and fall below the comparison's bar with probability 1e-6.

A bucket or loose group too large for one task is dealt out in blocks. Every block also holds
the same few leading texts, so a large family of copies is joined through them in one pass over
its rows. Only texts that this leaves outside the family then meet all other blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrowtext import map_text, mix, windows, words
from tessera.llm.components import connected_components
from tessera.sources.storage import materialize

SHINGLE = 5
PERCENT = 75
BANDS = 32
ROWS = 4
HASHES = BANDS * ROWS
LEAST_EQUAL = 72
BLOCK = 1024
BLOCK_SHINGLES = 2_000_000
LEADS = 8
COLUMNS = 4096
SLOTS = 1 << 20
LINKS = "a long, b long, family long"

_random = np.random.default_rng(20240229)
_A = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_B = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; short texts are one shingle, empty ones none."""
    found = words(column, lower=True)
    hashes, count = found.hashes(), found.counts
    shingles, first = windows(hashes, found.first, SHINGLE)
    sets = [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    for at in np.flatnonzero((count > 0) & (count < SHINGLE)):
        own = hashes[found.first[at] : found.first[at + 1]]
        sets[at] = windows(own, np.array([0, len(own)]), len(own))[0]
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(keys), 512):
        least = np.minimum(least, (keys[start : start + 512] * _A + _B).min(axis=0))
    return least


def _signed(docs: DataFrame) -> DataFrame:
    """doc_id, row_key, n_shingles, set_key, bands and minima (lowest byte of each)."""

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"))
        least = np.array([minima(x) for x in sets], np.uint32).reshape(-1, BANDS, ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), least.shape[:2])
        for row in range(ROWS):
            keys = mix(keys + least[:, :, row])
        set_keys = np.array([mix(x).sum(dtype=np.uint64) for x in sets], np.uint64)
        low = np.ascontiguousarray(least.reshape(-1, HASHES).astype(np.uint8))
        bands = pa.ListArray.from_arrays(
            np.arange(len(sets) + 1, dtype=np.int32) * BANDS, np.ascontiguousarray(keys).view(np.int64).ravel()
        )
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("row_key"),
                pa.array([len(x) for x in sets], pa.int64()),
                pa.array(set_keys.view(np.int64)),
                bands,
                pa.array([x.tobytes() for x in low], pa.binary()),
            ],
            ["doc_id", "row_key", "n_shingles", "set_key", "bands", "minima"],
        )

    schema = "doc_id long, row_key long, n_shingles long, set_key long, bands array<long>, minima binary"
    return map_text(docs, "text", sign, schema)


def _by_task(rows: DataFrame) -> DataFrame:
    """Bring the rows of each ``task_key`` together, leading ones first."""
    return rows.repartition("task_key").sortWithinPartitions("task_key", F.desc("lead"), "node")


def _in_one_task(rows: DataFrame, compare: Callable) -> DataFrame:
    """Links (a, b) inside buckets that a task can hold."""
    rows = rows.withColumn("task_key", F.col("bucket")).withColumn("lead", F.lit(False))
    return _by_task(rows).mapInArrow(compare, LINKS).select("a", "b")


def _in_blocks(rows: DataFrame, compare: Callable) -> DataFrame:
    """Links (a, b) that connect all that is linked inside buckets too large for a task.

    ``rows`` is a stored table with columns bucket, node, parts (blocks to deal the bucket into),
    weight (the share of a block that a row fills) and what ``compare`` reads.
    """
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    leads = rows.groupBy("bucket", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(LEADS))).agg(F.min("node").alias("node"))
    leads = rows.join(leads.select("bucket", "node"), ["bucket", "node"]).withColumn("own", every("parts"))
    blocks = rows.withColumn("lead", F.lit(False)).unionByName(leads.withColumn("lead", F.lit(True)))
    blocks = _by_task(blocks.withColumn("task_key", F.xxhash64("bucket", "own")))
    found = materialize(blocks.mapInArrow(compare, LINKS), "block-links")

    family = found.where("family is not null").select(F.col("family").alias("bucket"), F.col("a").alias("node"))
    outside = rows.join(family, ["bucket", "node"], "left_anti")
    others = outside.groupBy("bucket").agg(F.ceil(F.sum("weight")).cast("int").alias("others"))
    outside = outside.join(others, "bucket").withColumn("other", F.pmod(F.xxhash64("node", F.lit(2)), "others").cast("int"))
    outside = outside.withColumn("own", every("parts"))
    meeting = rows.join(others, "bucket").withColumn("other", every("others")).unionByName(outside)
    meeting = meeting.withColumn("task_key", F.xxhash64("bucket", "own", "other")).withColumn("lead", F.lit(False))
    return found.unionByName(_by_task(meeting).mapInArrow(compare, LINKS)).select("a", "b")


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows with all of their ``task_key``, and where each key's rows begin and end."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest is not None else table
        keys = rest.column("task_key").to_numpy()
        if len(keys) and keys[0] != keys[-1]:
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            yield rest.slice(0, cuts[-1]).combine_chunks(), np.concatenate(([0], cuts))
            rest = rest.slice(cuts[-1])
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks(), np.array([0, rest.num_rows])


def spanning_links(
    count: int, near: Callable[[int, np.ndarray], np.ndarray], start: int = 0
) -> Iterator[tuple[int, int]]:
    """Links (member, root) that connect what ``near`` connects among ``count`` items.

    ``near(item, others)`` says which of the others are linked with an item. Items already
    reached are not compared again. The first root is ``start``.
    """
    left = np.arange(count)
    left = np.concatenate((left[start:], left[:start]))
    while len(left) > 1:
        root, left = int(left[0]), left[1:]
        waiting = [root]
        while waiting and len(left):
            hit = near(waiting.pop(), left)
            for member in left[hit].tolist():
                waiting.append(member)
                yield member, root
            left = left[~hit]


def _family_links(leads: int, count: int, near: Callable) -> Iterator[tuple[int, int, bool]]:
    """Spanning links, and whether each joins an item to the family that most leads belong to.

    The leads come first. They are the same in all blocks of a bucket, and so is their family.
    """
    roots = Counter(root for _, root in spanning_links(leads, near))
    family = max(roots, key=lambda x: (roots[x], -x), default=0)
    return ((member, root, leads > 0 and root == family) for member, root in spanning_links(count, near, family))


def _edges(table: pa.Table, links: list[tuple[int, int, bool]]) -> pa.RecordBatch:
    at = np.array(links, np.int64).reshape(-1, 3)
    nodes, buckets = table.column("node").to_numpy(), table.column("bucket").to_numpy()
    family = pa.array(buckets[at[:, 0]], mask=at[:, 2] == 0)
    return pa.RecordBatch.from_arrays([pa.array(nodes[at[:, 0]]), pa.array(nodes[at[:, 1]]), family], ["a", "b", "family"])


def _likely_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, cuts in _whole_groups(batches):
        leads = table.column("lead").to_numpy()
        low = np.frombuffer(b"".join(table.column("minima").to_pylist()), np.uint8).reshape(-1, HASHES)
        links: list[tuple[int, int, bool]] = []
        pairs = cuts[:-1][np.diff(cuts) == 2]
        equal = (low[pairs] == low[pairs + 1]).sum(axis=1) >= LEAST_EQUAL
        links += [(x + 1, x, False) for x in pairs[equal].tolist()]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a > 2:
                own = low[a:b]
                near = lambda item, others, own=own: (own[others] == own[item]).sum(axis=1) >= LEAST_EQUAL
                found = _family_links(int(leads[a:b].sum()), b - a, near)
                links += [(a + x, a + y, inside) for x, y, inside in found]
        yield _edges(table, links)


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of every two sets."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, at, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared)[at] - 1
    order = np.flatnonzero(shared[at])
    order = order[np.argsort(column[order], kind="stable")]
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        holds = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - start)), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        common += holds @ holds.T
    return common.astype(np.int64)


def _confirmed_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, cuts in _whole_groups(batches):
        leads, links = table.column("lead").to_numpy(), []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a > 1:
                sets = shingle_sets(table.column("text").slice(a, b - a))
                size = np.array([len(x) for x in sets])
                common = intersections(sets)
                near = lambda item, others, common=common, size=size: (
                    100 * common[item, others] >= PERCENT * (size[item] + size[others] - common[item, others])
                )
                found = _family_links(int(leads[a:b].sum()), b - a, near)
                links += [(a + x, a + y, inside) for x, y, inside in found]
        yield _edges(table, links)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose 5-word shingle sets have a similarity of at least 0.75.

    One row for each input row: doc_id, n_shingles, component_id (the smallest id reachable
    over links), kept (whether the row has that id), row_key (a hash of id and text) and group_key
    (one value for each component; NULL for a text without words). Words are runs of
    anything but ASCII white space with A-Z lower-cased. Empty and NULL texts are linked with
    nothing and kept. Rows with a NULL id take part; a component of NULL ids only has a NULL
    ``component_id`` and keeps no row. Other columns are not read.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    ).withColumn("row_key", F.xxhash64("doc_id", "text"))
    signed = materialize(_signed(texts), "signatures")
    classes = signed.where("n_shingles > 0").groupBy(F.col("set_key").alias("node"))
    classes = materialize(
        classes.agg(
            F.min("doc_id").alias("least_id"),
            F.min("row_key").alias("row_key"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
            F.first("minima").alias("minima"),
        ),
        "text-classes",
    )

    bands = classes.select("node", F.explode("bands").alias("bucket"))
    crowded = bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    crowded = materialize(crowded.select("bucket", parts.alias("parts")), "crowded-bands")

    def members(sizes: DataFrame) -> DataFrame:
        return bands.join(sizes, "bucket").join(classes.select("node", "minima"), "node")

    large = members(crowded.where("parts > 1").withColumn("weight", F.lit(1 / BLOCK)))
    likely = _in_one_task(members(crowded.where("parts = 1").select("bucket")), _likely_links)
    likely = likely.unionByName(_in_blocks(materialize(large, "large-bands"), _likely_links))

    loose = connected_components(likely).join(classes.select("node", "row_key", "n_shingles"), "node")
    loose = materialize(loose, "loose-groups")
    loose = loose.withColumnRenamed("component", "bucket")
    loose = loose.withColumn("weight", F.greatest(F.lit(1 / BLOCK), F.col("n_shingles") / BLOCK_SHINGLES))
    sizes = loose.groupBy("bucket").agg(F.ceil(F.sum("weight")).cast("int").alias("parts"))
    # At most SLOTS numbers are broadcast. They spare most texts the shuffle of the exact join.
    slot = F.pmod("row_key", F.lit(SLOTS))
    slots = F.broadcast(loose.select(slot.alias("slot")).distinct())
    full = texts.select("row_key", "text", slot.alias("slot")).join(slots, "slot", "left_semi")
    full = full.select("row_key", "text").join(loose.select("row_key"), "row_key", "left_semi")
    full = full.groupBy("row_key").agg(F.first("text").alias("text"))
    groups = full.join(loose, "row_key").join(sizes, "bucket").select("bucket", "node", "parts", "weight", "text")
    groups = materialize(groups, "loose-texts")
    confirmed = _in_one_task(groups.where("parts = 1").select("bucket", "node", "text"), _confirmed_links)
    confirmed = confirmed.unionByName(_in_blocks(groups.where("parts > 1"), _confirmed_links))

    joined = connected_components(confirmed).join(classes.select("node", "least_id"), "node")
    joined = materialize(joined, "components")
    names = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    linked = joined.join(names, "component").select("node", "component", "component_id")
    named = classes.join(linked, "node", "left").select(
        F.col("node").alias("set_key"),
        F.coalesce("component", "node").alias("group_key"),
        F.coalesce("component_id", "least_id").alias("component_id"),
    )
    rows = signed.select("doc_id", "row_key", "n_shingles", "set_key")
    words_in = F.col("n_shingles") > 0
    empty = rows.where(~words_in).withColumn("group_key", F.lit(None).cast("long"))
    empty = empty.withColumn("component_id", F.col("doc_id"))
    found = rows.where(words_in).join(named, "set_key").unionByName(empty)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), ~words_in)
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"), "row_key", "group_key")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns unchanged.

    The row with the smallest id stays; rows without an id come last, and equal rows count as
    copies. Texts without words are in no group and all stay, repeated rows of them once.
    """
    found = near_duplicates(docs, id_column, text_column)
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("best")
    first = found.where(F.col("group_key").isNotNull()).groupBy("group_key").agg(best).select("best.row_key")
    stay = first.unionByName(found.where(F.col("group_key").isNull()).select("row_key"))
    key = F.xxhash64(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    rows = docs.select(key.alias("row_key"), F.struct(*[F.col(f"`{x}`") for x in docs.columns]).alias("row"))
    rows = rows.join(stay, "row_key", "left_semi").dropDuplicates(["row_key"])
    return rows.select("row.*")
