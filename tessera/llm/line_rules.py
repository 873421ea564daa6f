"""Line-first cleaning: judge every line, drop those that fail, then judge what is left.

A line fails when most of it is not running text:

* punctuation: it carries stray marks (``#*$%&<>`` or doubled ``!``) on a large share of its words;
* navigation: it is cut up by menu separators (``|``, ``»``, ``•``), or is a few words without
  an end mark;
* boilerplate: stock phrases of web pages make up a large share of its words, it repeats an
  earlier line, or it repeats its own words over and over.

A document is rejected when it keeps too small a share of its words, or when whole-text counts
fail (too few words, too many words in repeated passages).
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrowtext import Words, map_text, owned_keys, span_hashes, sums, utf8, windows, words

SYMBOLS = b"#*$%&|<>"
STRAY = b"#*$%&<>"
END_MARKS = b".!?:;\"')]}"
BOILERPLATE = re.compile(
    rb"cookies?|javascript|all rights reserved|terms of (?:use|service)|privacy policy|sign (?:in|up)|"
    rb"log ?in|subscribe|click here|read more|lorem ipsum",
    re.IGNORECASE,
)

LEAST_WORDS = 10
REPEATED_PERCENT = 20
WINDOW = 5
MARKED_SHARE = 0.3
SEPARATED_SHARE = 0.2
STOCK_SHARE = 0.2
ECHO_SHARE = 0.5
SHORT_LINE = 4
KEPT_SHARE = 0.6

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept_words long, kept boolean"
)
_NAMES = [x.split()[0] for x in MEASURES.split(", ")]


_IN_WORD = np.array([x >= 128 or chr(x).isalnum() or x == ord("_") for x in range(256)])


def _stock_words(data: np.ndarray, found: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words belong to a stock phrase that lies within one line and cuts no word."""
    edges = np.zeros(len(found.starts) + 1, np.int64)
    spans = [m.span() for m in BOILERPLATE.finditer(data.tobytes())] if len(starts) else []
    if spans:
        begin, stop = np.array(spans).T
        line = np.searchsorted(starts, begin, side="right") - 1
        whole = (line >= 0) & (stop <= ends[line])
        whole &= (begin == starts[line]) | ~_IN_WORD[data[begin - 1]]
        whole &= (stop == ends[line]) | ~_IN_WORD[data[np.minimum(stop, len(data) - 1)]]
        np.add.at(edges, np.searchsorted(found.starts, begin[whole], side="right") - 1, 1)
        np.add.at(edges, np.searchsorted(found.starts, stop[whole]), -1)
    return np.cumsum(edges[:-1]) > 0


def _seen_before(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each item equals an earlier one, or any other one, of the same owner."""
    keys = owned_keys(owner, hashes)
    _, first, at, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return later, count[at] > 1


def _measured(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The counts of each text, its lines' byte spans, the lines' owners and which lines fail."""
    found = words(column)
    data, count = found.data, found.counts
    documents = len(count)
    is_any = lambda marks: np.isin(data, np.frombuffer(marks, np.uint8))
    total = lambda flags, first: sums(flags.astype(np.int64), first)
    bounds = utf8(column)[1]

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate((bounds[:-1], breaks + 1)))
    starts = starts[starts < len(data)]
    owner = np.searchsorted(bounds, starts, side="right") - 1
    ends = np.minimum(np.concatenate((starts[1:], [len(data)])), bounds[owner + 1])
    ends = np.where((ends > starts) & (data[np.maximum(ends - 1, 0)] == 10), ends - 1, ends)
    in_line = np.searchsorted(found.starts, np.concatenate((starts, [len(data)])))
    n_words = np.diff(in_line)
    has_words = n_words > 0
    starts, ends, owner = starts[has_words], ends[has_words], owner[has_words]
    n_words = n_words[has_words]
    line_first = np.concatenate((in_line[:-1][has_words], in_line[-1:]))

    hashes = found.hashes()
    repeated, _ = _seen_before(owner, span_hashes(data, starts, ends))
    echo = np.zeros(len(hashes), np.int64)
    echo[1:] = hashes[1:] == hashes[:-1]
    last = data[found.ends - 1] if len(hashes) else np.zeros(0, np.uint8)
    before_last = data[np.maximum(found.ends - 2, 0)] if len(hashes) else last
    stray = np.isin(last, np.frombuffer(STRAY, np.uint8)) | ((last == ord("!")) & (before_last == ord("!")))
    separators = np.concatenate(([0], np.cumsum(is_any(b"|") | _multibyte(data, "»") | _multibyte(data, "•"))))
    separators = separators[ends] - separators[starts]
    stock = sums(_stock_words(data, found, starts, ends).astype(np.int64), line_first)
    stock = stock >= np.maximum(1, STOCK_SHARE * n_words)
    open_ended = ~np.isin(last[line_first[1:] - 1], np.frombuffer(END_MARKS, np.uint8)) if len(starts) else stock
    failed = (
        (sums(stray.astype(np.int64), line_first) >= MARKED_SHARE * n_words)
        | (separators >= np.maximum(1, SEPARATED_SHARE * n_words))
        | ((n_words < SHORT_LINE) & open_ended)
        | stock
        | repeated
        | (sums(echo, line_first) >= np.maximum(3, ECHO_SHARE * n_words))
    )

    shingles, shingle_first = windows(hashes, found.first, WINDOW)
    at = np.repeat(np.arange(documents), np.diff(shingle_first))
    again = np.zeros(len(hashes) + 1, np.int64)
    if len(shingles):
        _, twice = _seen_before(at, shingles)
        begin = (np.arange(len(shingles)) - shingle_first[at] + found.first[at])[twice]
        np.add.at(again, begin, 1)
        np.add.at(again, begin + WINDOW, -1)
    covered = np.cumsum(again[:-1]) > 0

    letters = ((data & 0xC0) != 0x80) & ~np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
    n_repeat = total(covered, found.first)
    base_failed = (count < LEAST_WORDS) | (100 * n_repeat > REPEATED_PERCENT * count)
    kept_words = np.bincount(owner, np.where(failed, 0, n_words), documents).astype(np.int64)
    measures = {
        "n_words": count,
        "word_chars": total(letters, bounds),
        "n_symbols": total(is_any(SYMBOLS), bounds),
        "n_dup_lines": np.bincount(owner, repeated, documents).astype(np.int64),
        "n_repeat_words": n_repeat,
        "base_failed": base_failed,
        "kept_words": kept_words,
        "kept": ~base_failed & (kept_words >= KEPT_SHARE * count),
    }
    return measures, starts, ends, owner, failed


def _multibyte(data: np.ndarray, mark: str) -> np.ndarray:
    """Where a character of several bytes begins."""
    raw = mark.encode()
    found = np.zeros(len(data), bool)
    if len(data) >= len(raw):
        found[: len(data) - len(raw) + 1] = np.all(
            [data[k : len(data) - len(raw) + 1 + k] == byte for k, byte in enumerate(raw)], axis=0
        )
    return found


def measure_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its id, counts over the whole text, and whether it is kept.

    NULL and empty texts have no words and fail; ids may be NULL or repeated and are passed
    through; other columns are not read.
    """

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _measured(batch.column(1))[0]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(found[x]) for x in _NAMES)], [id_column, *_NAMES]
        )

    texts = docs.select(id_column, F.col(text_column).cast("string").alias("text"))
    kind = texts.schema[0].dataType.simpleString()
    return map_text(texts, "text", measure, f"`{id_column}` {kind}, {MEASURES}")


def clean_lines(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The kept documents, all columns, with failing lines removed from the text."""

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column(text_column)
        measures, starts, ends, owner, failed = _measured(column)
        raw = words(column).data.tobytes()
        lines: list[list[str]] = [[] for _ in range(batch.num_rows)]
        for at in np.flatnonzero(~failed):
            lines[owner[at]].append(raw[starts[at] : ends[at]].decode())
        place = batch.schema.get_field_index(text_column)
        texts = pa.array(["\n".join(x) for x in lines], batch.schema.field(place).type)
        return batch.set_column(place, text_column, texts).filter(pa.array(measures["kept"]))

    return map_text(docs, text_column, clean, docs.schema)
