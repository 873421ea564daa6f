"""Tokenizer ids for whole texts, with repeated words encoded once.

Neither kind of vocabulary merges across white space, or between a letter and a comma or full
stop after it. So a text's ids are those of its pieces in order. Short pieces are kept with their ids
for the life of the Python worker in two generations of at most ``KEPT_BYTES`` each; when the
younger is full, the older is dropped and pieces still in use move up. A new word of letters, with
or without common marks around it, goes straight to the tokenizer's model, any other piece through
the whole tokenizer.
"""

from __future__ import annotations

import re
from codecs import charmap_decode
from functools import cache, lru_cache
from struct import pack
from unicodedata import is_normalized

KEPT_BYTES = 160 << 20
#: What a kept piece takes beside its text and ids.
PIECE_BYTES = 200
#: Longer pieces, such as whole texts without spaces, are encoded anew each time.
LONGEST_KEPT = 100

# A space starts a new piece if a visible ASCII character or one of U+00C0-U+07FF follows;
# no white space lies in either range, so the tokenizer splits there too.
_CUT = re.compile(r" (?=[!-~À-߿])")
# Patterns that begin with a literal are many times faster than one with alternatives.
_KEPT_SPACE = re.compile(r" (?![!-~À-߿])")
_LOOSE_MARKS = re.compile(r",(?<![^\W_],)"), re.compile(r"\.(?<![^\W_]\.)")
# Latin letters and digits that stay one when normalised and lower-cased (U+0130 does not).
_LATIN = "[0-9A-Za-zÀ-ÖØ-öø-įı-ɏ]"
_LOOSE_LATIN_MARKS = re.compile(rf",(?<!{_LATIN},)"), re.compile(rf"\.(?<!{_LATIN}\.)")
_MARKS = {"\x01": ",", "\x02": "."}
# Marks around a word that both tokenizers keep apart from its letters.
_EDGES = ".,!#$%&*\n"


def _byte_letters() -> str:
    """The character that byte-level vocabularies write for each byte."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [x for x in range(256) if x not in visible]
    return "".join(chr(x if x in visible else 256 + hidden.index(x)) for x in range(256))


class PieceEncoder:
    """Token ids of texts by a ``tokenizers`` file, as little-endian unsigned 32-bit bytes.

    ``spaced``: the vocabulary marks a word by the space before it (byte-level BPE); without
    it, white space is dropped and A-Z lower-cased (BPE with word ends). Texts that hold a special
    token of the vocabulary, written out, are encoded whole by the tokenizer.
    """

    def __init__(self, path: str, spaced: bool, kept_bytes: int = KEPT_BYTES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.letters = _byte_letters()
        self.raw = [pack("<I", x) for x in range(self.vocabulary)]
        self.spaced, self.kept_bytes, self.held = spaced, kept_bytes, 0
        self.kept: dict = {}
        self.older: dict = {}
        self.edge = lru_cache(maxsize=10_000)(self._whole)

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _piece(self, text: str) -> bytes:
        """The ids of one piece, white space before it included."""
        core = text.strip(_EDGES)
        word = core[1:] if self.spaced and core[:1] == " " else core
        before, _, after = text.partition(core) if core != text and word else ("", "", "")
        # Line breaks together are split by what follows them.
        if (
            not word.isalpha()
            or "\n\n" in before
            or not (self.spaced or word.isascii() or (word == word.lower() and is_normalized("NFC", word)))
        ):
            return self._whole(text)
        tokens = self.model.tokenize(charmap_decode(core.encode(), "strict", self.letters)[0])
        ids = b"".join([self.raw[x.id] for x in tokens])
        return self.edge(before) + ids + self.edge(after) if before or after else ids

    def _learn(self, piece: str | bytes) -> bytes:
        """The ids of a piece that is not kept yet, or only in the older generation."""
        ids = self.kept.get(piece) or self.older.get(piece)
        if not ids:
            if not self.spaced:
                text = piece.decode()
            elif piece[:1] in _MARKS:
                text = _MARKS[piece[0]] + piece[1:]
            else:
                text = " " + piece
            ids = self._piece(text)
        if len(piece) <= LONGEST_KEPT:
            if piece not in self.kept:
                self.held += PIECE_BYTES + len(piece) + len(ids)
            self.kept[piece] = ids
            if self.held > self.kept_bytes:
                self.older, self.kept, self.held = self.kept, {}, 0
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of one whole text; NULL and empty texts have none."""
        if not text:
            return b""
        if any(x in text for x in self.special):
            return self._whole(text)
        head = b""
        if not self.spaced:
            if not any(x.search(text) for x in _LOOSE_LATIN_MARKS):
                text = text.replace(",", " ,").replace(".", " .")
            pieces = text.encode().lower().split()
        else:
            marked = "\x01" in text or "\x02" in text or any(x.search(text) for x in _LOOSE_MARKS)
            if marked or _KEPT_SPACE.search(text):
                first, *pieces = _CUT.split(text)
            else:
                first, *pieces = text.replace(",", " \x01").replace(".", " \x02").split(" ")
            head = self._piece(first) if first else b""
        ids, at = list(map(self.kept.get, pieces)), -1
        for _ in range(ids.count(None)):
            at = ids.index(None, at + 1)
            ids[at] = self._learn(pieces[at])
        return head + b"".join(ids)


@cache
def piece_encoder(path: str, spaced: bool, kept_bytes: int = KEPT_BYTES) -> PieceEncoder:
    """One encoder for each tokenizer file and Python worker."""
    return PieceEncoder(path, spaced, kept_bytes)
