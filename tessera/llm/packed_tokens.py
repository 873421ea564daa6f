"""Token-id shards: every id packed in the fewest bits that the vocabulary needs.

A shard is one binary file, little-endian throughout:

* blocks of ``BLOCK_IDS`` ids (the last may be shorter), each id in ``bits`` bits, lowest bit
  first, each block padded to whole groups of eight ids;
* the byte offset of each block and of the end of the last one (u64);
* for each document the shard position after its last id (u64), its id (i64) and whether it
  has one (u8);
* a trailer: ``TOKPACK1``, bits (u32), ids in a block (u32), ids (u64), documents (u64).

Fixed widths and block offsets let a reader fetch any range of ids, or any document, with one
small read and unpack it with numpy. Shards follow each other in ascending document order; a
Parquet manifest beside them names those that belong to the table, so files left by a task
that was lost or ran twice are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokenizing import piece_encoder

BLOCK_IDS = 1 << 16
READ_IDS = 1 << 20
TRAILER = struct.Struct("<8sIIQQ")
MAGIC = b"TOKPACK1"


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids of at most ``bits`` bits each, eight ids to ``bits`` bytes."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    packed = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for step in range(-(-(shift + bits) // 8)):
            packed[:, byte + step] |= (value >> np.uint64(8 * step)).astype(np.uint8)
    return packed.tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    lanes = np.empty((len(packed), 8), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        value = np.zeros(len(packed), np.uint64)
        for step in range(-(-(shift + bits) // 8)):
            value |= packed[:, byte + step].astype(np.uint64) << np.uint64(8 * step)
        lanes[:, lane] = (value >> np.uint64(shift)) & mask
    return lanes.reshape(-1)[:count]


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri)


class ShardWriter:
    """Writes one shard as a stream; memory holds one block and the document index."""

    def __init__(self, sink, vocabulary: int):
        self.sink, self.bits = sink, max(1, int(vocabulary - 1).bit_length())
        self.waiting: list[bytes] = []
        self.held = self.total = self.position = 0
        self.blocks, self.ends, self.keys = [0], [], []

    def add(self, key: int | None, ids: bytes) -> None:
        self.waiting.append(ids)
        self.held += len(ids) // 4
        self.total += len(ids) // 4
        self.ends.append(self.total)
        self.keys.append(key)
        if self.held >= BLOCK_IDS:
            self._flush(BLOCK_IDS)

    def _flush(self, least: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        done = 0
        while len(ids) - done >= least and done < len(ids):
            packed = pack_bits(ids[done : done + BLOCK_IDS], self.bits)
            self.sink.write(packed)
            self.position += len(packed)
            self.blocks.append(self.position)
            done = min(done + BLOCK_IDS, len(ids))
        self.waiting, self.held = [ids[done:].tobytes()], len(ids) - done

    def close(self) -> None:
        self._flush(0)
        known = np.array([x is not None for x in self.keys], "u1")
        keys = np.array([x or 0 for x in self.keys], "<i8")
        for part in (np.array(self.blocks, "<u8"), np.array(self.ends, "<u8"), keys, known):
            self.sink.write(part.tobytes())
        self.sink.write(TRAILER.pack(MAGIC, self.bits, BLOCK_IDS, self.total, len(self.ends)))
        self.sink.close()


class ShardReader:
    """Random access to the ids and documents of one shard."""

    def __init__(self, uri: str):
        system, path = _located(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        magic, self.bits, self.block, self.total, self.documents = TRAILER.unpack(
            self.file.read_at(TRAILER.size, size - TRAILER.size)
        )
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        blocks = -(-self.total // self.block) + 1
        length = 8 * blocks + 17 * self.documents
        index = self.file.read_at(length, size - TRAILER.size - length)
        self.offsets = np.frombuffer(index, "<u8", blocks).astype(np.int64)
        ends = np.frombuffer(index, "<u8", self.documents, 8 * blocks).astype(np.int64)
        self.first = np.concatenate(([0], ends))
        self.keys = np.frombuffer(index, "<i8", self.documents, 8 * (blocks + self.documents))
        self.known = np.frombuffer(index, "u1", self.documents, length - self.documents) > 0

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start:stop`` of the shard, reading only the blocks that hold them."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        low, high = start // self.block, (stop - 1) // self.block
        data = self.file.read_at(int(self.offsets[high + 1] - self.offsets[low]), int(self.offsets[low]))
        ids = unpack_bits(data, self.bits, min(self.total, (high + 1) * self.block) - low * self.block)
        return ids[start - low * self.block : stop - low * self.block]

    def document(self, index: int) -> np.ndarray:
        return self.ids(int(self.first[index]), int(self.first[index + 1]))

    def runs(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Consecutive documents ``low:high`` with their ids, about ``READ_IDS`` at a time."""
        low = 0
        while low < self.documents:
            high = int(np.searchsorted(self.first, self.first[low] + READ_IDS, side="right")) - 1
            high = min(max(high, low + 1), self.documents)
            yield low, high, self.ids(int(self.first[low]), int(self.first[high]))
            low = high


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    spaced: bool = True,
) -> None:
    """Encode whole texts and write them as shards in ascending ``id_column`` order.

    ``folder`` is a new folder on storage that every executor reaches, as a path or URI that
    Arrow opens. Each document ends with ``end_id``. NULL texts count as empty; NULL ids come
    first; rows with equal ids stay together unless their texts differ and they are many.
    Other columns are not read. An empty table gives an empty manifest.
    """
    ordered = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, uri = piece_encoder(tokenizer_path, spaced), None, ""
        for batch in batches:
            if batch.num_rows and writer is None:
                uri = f"{folder}/shard-{uuid.uuid4().hex}.tok"
                system, path = _located(uri)
                if isinstance(system, fs.LocalFileSystem):
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                writer = ShardWriter(
                    system.open_output_stream(path), max(encoder.vocabulary, end_id + 1)
                )
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                writer.add(key, encoder.encode(text.as_py()) + end)
        if writer is not None:
            writer.close()
            row = [TaskContext.get().partitionId()], [uri], [len(writer.ends)], [writer.total]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in row], ["shard", "uri", "n_docs", "n_tokens"]
            )

    shards = ordered.mapInArrow(write, "shard long, uri string, n_docs long, n_tokens long")
    shards.write.parquet(f"{folder}/manifest")


def read_token_documents(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents of a shard folder: doc_id, start, n_tokens, ids_crc32 and, if asked, ids.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the unsigned CRC-32 of
    the document's ids as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    # One row for each shard, so the running sum over all of them is small.
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = manifest.select("shard", "uri", F.coalesce(before, F.lit(0)).alias("before"))
    shards = shards.repartitionByRange(max(1, manifest.count()), "shard")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            shard = ShardReader(row["uri"])
            for low, high, ids in shard.runs():
                first = shard.first[low : high + 1]
                own = first - first[0]
                raw = ids.astype("<u4").tobytes()
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(own[:-1], own[1:], strict=True)]
                columns = [
                    pa.array(shard.keys[low:high], pa.int64(), mask=~shard.known[low:high]),
                    pa.array(first[:-1] + row["before"]),
                    pa.array(np.diff(first)),
                    pa.array(sums, pa.int64()),
                ]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(own.astype(np.int32), ids.astype(np.int32)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return shards.mapInArrow(read, schema)
