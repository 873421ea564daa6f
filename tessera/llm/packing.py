"""Packing documents into training sequences of fixed length with bounded memory.

Every task reads its documents once and keeps a fixed number of open windows. A document (or
what is left of a long one after whole windows are cut off) goes to the open window that it
fills best. When it fits none, the fullest window is topped up with the document's head and
emitted; a gap of a few tokens is left as padding instead. Windows still open at the end of a
task are leftovers: those of up to ``MERGED_TASKS`` tasks are merged into full windows, so at
most one short sequence remains for each such group.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokenizing import piece_encoder
from tessera.sources.storage import materialize

OPEN_WINDOWS = 64
LEAST_CUT = 8
MERGED_TASKS = 16
FLUSH_ROWS = 1024
KEPT_BYTES = 32 << 20

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids array<int>"
)
_NAMES = [x.split()[0] for x in PIECES.split(", ")]

# A piece of a document: doc_id, start, doc_tokens, ids.
Piece = tuple[int | None, int, int, np.ndarray]


def _cut(piece: Piece, length: int) -> tuple[Piece, Piece]:
    key, start, total, ids = piece
    return (key, start, total, ids[:length]), (key, start + length, total, ids[length:])


class OpenWindows:
    """Best-fit placement into at most ``limit`` open windows of ``size`` tokens."""

    def __init__(self, size: int, limit: int = OPEN_WINDOWS):
        self.size, self.limit = size, limit
        self.gaps: list[tuple[int, int]] = []  # (free tokens, window), ascending
        self.held: dict[int, list[Piece]] = {}
        self.opened = 0

    def _open(self, piece: Piece) -> None:
        self.held[self.opened] = [piece]
        insort(self.gaps, (self.size - len(piece[3]), self.opened))
        self.opened += 1

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields each window that this completes."""
        while len(piece[3]) >= self.size:
            head, piece = _cut(piece, self.size)
            yield [head]
        while length := len(piece[3]):
            at = bisect_left(self.gaps, (length, -1))
            if at < len(self.gaps):
                gap, window = self.gaps.pop(at)
                self.held[window].append(piece)
                if gap == length:
                    yield self.held.pop(window)
                else:
                    insort(self.gaps, (gap - length, window))
                return
            if len(self.gaps) < self.limit:
                self._open(piece)
                return
            gap, window = self.gaps.pop(0)
            if gap >= LEAST_CUT:
                head, piece = _cut(piece, gap)
                self.held[window].append(head)
            yield self.held.pop(window)


def merged(windows: list[list[Piece]], size: int) -> Iterator[list[Piece]]:
    """Fill the fullest windows from the emptiest; all but the last result are full."""
    fill = lambda window: sum(len(x[3]) for x in window)
    waiting = sorted(windows, key=fill)
    while waiting:
        window = waiting.pop()
        gap = size - fill(window)
        while gap and waiting:
            piece = waiting[0].pop()
            head, rest = _cut(piece, gap)
            window.append(head)
            gap -= len(head[3])
            if len(rest[3]):
                waiting[0].append(rest)
            if not waiting[0]:
                waiting.pop(0)
        yield window


class _Rows:
    """Completed windows as Arrow batches, numbered from ``base``."""

    def __init__(self, base: int):
        self.next, self.rows = base, []

    def add(self, window: list[Piece], keep_ids: bool) -> None:
        offset = 0
        for key, start, total, ids in window:
            crc = zlib.crc32(ids.astype("<u4").tobytes())
            self.rows.append((key, start, len(ids), crc, total, self.next, offset, ids if keep_ids else None))
            offset += len(ids)
        self.next += 1

    def batch(self, extra: int | None = None) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[]] * len(_NAMES)
        types = [pa.int64()] * 7 + [pa.list_(pa.int32())]
        arrays = [pa.array(x, kind) for x, kind in zip(columns, types, strict=True)]
        arrays.append(pa.array([extra] * len(self.rows), pa.int64()))
        self.rows = []
        return pa.RecordBatch.from_arrays(arrays, [*_NAMES, "leftover"])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    size: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    spaced: bool = False,
    keep_ids: bool = True,
) -> DataFrame:
    """Pack whole documents into sequences; one row for each piece of a document.

    Columns: doc_id, start (the document's ids before the piece), length, ids_crc32 (unsigned,
    of the ids as little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset (in
    the sequence, without gaps) and ids (NULL unless ``keep_ids``, which spares their storage).
    Every id lies in exactly one piece. A NULL or empty text is its end id alone; a NULL id
    stays NULL; repeated rows are packed as often as they occur; other columns are not read.
    The pieces are written once under the shared checkpoint folder.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        encoder = piece_encoder(tokenizer_path, spaced, KEPT_BYTES)
        windows, rows = OpenWindows(size), _Rows(task << 32)
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.frombuffer(encoder.encode(text.as_py()) + end, "<u4").astype(np.int32)
                for window in windows.add((key, 0, len(ids), ids)):
                    rows.add(window, keep_ids)
                if len(rows.rows) >= FLUSH_ROWS:
                    yield rows.batch()
        yield rows.batch()
        for window in windows.held.values():
            rows.add(window, True)
        yield rows.batch(task // MERGED_TASKS)

    def merge(table: pa.Table) -> pa.Table:
        open_windows: dict[int, list[Piece]] = {}
        for x in table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_batches():
            keys, starts, totals, ids, into = (
                x.column(n) for n in ("doc_id", "start", "doc_tokens", "ids", "sequence_id")
            )
            for at in range(x.num_rows):
                piece = keys[at].as_py(), starts[at].as_py(), totals[at].as_py(), ids[at].values.to_numpy()
                open_windows.setdefault(into[at].as_py(), []).append(piece)
        rows = _Rows((1 << 62) + (table.column("leftover")[0].as_py() << 32))
        for window in merged(list(open_windows.values()), size):
            rows.add(window, keep_ids)
        return pa.Table.from_batches([rows.batch()]).drop_columns("leftover")

    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    placed = materialize(texts.mapInArrow(pack, f"{PIECES}, leftover long"), "packing")
    left = placed.where(F.col("leftover").isNotNull()).groupBy("leftover").applyInArrow(merge, PIECES)
    return placed.where(F.col("leftover").isNull()).drop("leftover").unionByName(left)
