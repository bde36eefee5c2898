"""Encode whole texts with a vocabulary file, quickly and in small, fixed memory.

A vocabulary merges characters only inside the pieces that its splitting pattern
yields, and no such piece holds a visible character followed by white space. A
text may therefore be cut there without changing its ids. Texts are cut with array
operations, equal pieces are encoded once, and known ones are kept for the next
texts, as arrays instead of Python objects.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 1 << 22
KEPT_PIECES = 1_000_000  # about 40 MB
KEPT_BYTES = 64
JOINED_WORDS = 1000
WORD_SPACES = b"\t\n "  # without the carriage return, which some vocabularies join to the sign before it

# What a byte can be, for finding safe cuts in UTF-8.
_SPACE, _VISIBLE, _LETTER, _SIGN, _HIGH, _UNSURE, _LATIN, _NO_LATIN = (1 << k for k in range(8))
_KINDS = np.array([
    _SPACE * (9 <= b <= 13 or b == 32) | _VISIBLE * (33 <= b <= 126) | _LETTER * (65 <= b <= 90 or 97 <= b <= 122)
    | _SIGN * (33 <= b <= 126 and not chr(b).isalpha() and chr(b) != "|")  # special tokens hold a bar after a letter
    | _HIGH * (b >= 128)
    | _UNSURE * (b in (0x80, 0x81, 0x9A, 0xC2))  # the byte before the last one of every white space beyond ASCII
    | _LATIN * (b == 0xC3) | _NO_LATIN * (b in (0x97, 0xB7))  # accented letters begin with C3, but so do two signs
    for b in range(256)], np.uint8)
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

Ragged = tuple[np.ndarray, np.ndarray]  # values, and where each row's begin, with the end of the last


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the folder in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def safe_cuts(data: np.ndarray, inner: bool = True) -> np.ndarray:
    """Marks the bytes before which UTF-8 text may be cut: white space that follows a visible character.

    With ``inner``, also a sign or digit after a Latin letter, and an ASCII letter
    after a single line break. Only vocabularies that split there allow it. Without
    it, the white space must be one of WORD_SPACES.
    """
    def has(kinds, kind):
        return (kinds & kind).astype(bool)

    cuts = np.zeros(len(data), bool)
    if len(data) < 3:
        return cuts
    kinds = _KINDS[data]
    here, before, second = kinds[2:], kinds[1:-1], kinds[:-2]
    space = has(here, _SPACE) if inner else np.isin(data[2:], list(WORD_SPACES))
    cuts[2:] = space & (has(before, _VISIBLE) | has(before, _HIGH) & ~has(second, _UNSURE))
    if inner:
        latin = has(before, _LETTER) | has(second, _LATIN) & ~has(before, _NO_LATIN)
        cuts[2:] |= has(here, _SIGN) & latin
        cuts[2:] |= cuts[1:-1] & (data[1:-1] == 10) & has(here, _LETTER)
    return cuts


def take_ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[start:start + length] of every row, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 of all texts in one array, and where each begins, with the end of the last; NULL is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def text_slices(batch: pa.RecordBatch, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices with about ``size`` bytes of ``text``, or of one row where it is longer."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, to - at)
        at = to


class PieceEncoder:
    """Texts to ids, where ``encode_pieces`` turns distinct pieces (UTF-8) into ids that it gives each of them."""

    def __init__(self, encode_pieces: Callable[[pa.Array], Ragged], inner: bool = True):
        self.encode_pieces, self.inner = encode_pieces, inner
        self.keys = pa.array([], pa.binary())
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> Ragged:
        """The ids of all texts, and where each text's begin, with the end of the last."""
        return self.encode(*text_bytes(texts))

    def encode(self, data: np.ndarray, starts: np.ndarray) -> Ragged:
        found, places, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        total = 0
        for first, cuts in self._parts(data, starts):
            ids, ends = self._encode_part(data[first:first + int(cuts[-1])], cuts)
            found.append(ids)
            # Token numbers matter only where texts begin.
            at, to = np.searchsorted(starts, [first, first + int(cuts[-1])], "right")
            places.append(starts[at:to])
            counts.append(ends[np.searchsorted(cuts, starts[at:to] - first)] + total)
            total += len(ids)
        places, counts = np.concatenate(places), np.concatenate(counts)
        return np.concatenate(found), counts[np.searchsorted(places, starts, "right") - 1]

    def _parts(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(first byte, cuts in it from 0 to its end) of parts that hold about PART_BYTES."""
        first, size = 0, PART_BYTES
        while first < len(data):
            end = min(first + size, len(data))
            marks = safe_cuts(data[first:end], self.inner)
            marks[starts[np.searchsorted(starts, first):np.searchsorted(starts, end)] - first] = True
            marks[0] = True
            cuts = np.flatnonzero(marks)
            if end == len(data):
                cuts = np.append(cuts, end - first)
            if len(cuts) == 1:  # one piece is longer than the part
                size *= 2
                continue
            yield first, cuts
            first, size = first + int(cuts[-1]), PART_BYTES

    def _encode_part(self, data: np.ndarray, cuts: np.ndarray) -> Ragged:
        pieces = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        codes, distinct = coded.indices.to_numpy(), coded.dictionary
        known = pc.index_in(distinct, value_set=self.keys)
        new = np.flatnonzero(known.is_null().to_numpy(zero_copy_only=False))
        new_pieces = distinct.take(pa.array(new))
        new_ids, new_starts = self.encode_pieces(new_pieces)
        old = known.fill_null(0).to_numpy()
        starts, ends = (np.append(self.starts[k:], 0)[old] for k in (0, 1))
        starts[new], ends[new] = new_starts[:-1] + len(self.ids), new_starts[1:] + len(self.ids)
        lengths = (ends - starts)[codes]
        ids = take_ragged(np.concatenate([self.ids, new_ids]), starts[codes], lengths)
        short = np.flatnonzero(pc.binary_length(new_pieces).to_numpy() <= KEPT_BYTES)[:KEPT_PIECES - len(self.keys)]
        if len(short):
            sizes = np.diff(new_starts)[short]
            self.keys = pa.concat_arrays([self.keys, new_pieces.take(pa.array(short))])
            self.ids = np.concatenate([self.ids, take_ragged(new_ids, new_starts[short], sizes)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        return ids, np.concatenate([[0], np.cumsum(lengths)])


def ragged(rows: Sequence[Sequence[int]]) -> Ragged:
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.fromiter((x for row in rows for x in row), np.int32, int(lengths.sum())), np.concatenate([[0], np.cumsum(lengths)])


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: itself if visible, else one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(others)}


class LibraryPieces:
    """Encodes pieces with the ``tokenizers`` library.

    A plain word, in Latin letters with at most a space before it, is one unit of
    the vocabulary's splitting pattern. Many of them go to the library as one text
    whose only splits are the marks between the words, which takes half the time.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.whole, self.words = Tokenizer.from_file(path), Tokenizer.from_file(path)
        for tokenizer in (self.whole, self.words):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self.whole.encode_special_tokens = plain_specials
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        normalizer, splitter = json.dumps(settings["normalizer"]), json.dumps(settings["pre_tokenizer"])
        self.lower = "Lowercase" in normalizer and "Removed" in splitter
        self.plain = '"ByteLevel"' in splitter and (self.lower or settings["normalizer"] is None)
        self.letters = _byte_letters()
        mark = self.letters[0]
        self.words.normalizer = None
        self.words.pre_tokenizer = pre_tokenizers.Split(mark, "isolated")
        self.mark = self.words.encode(mark, add_special_tokens=False).ids

    def __call__(self, pieces: pa.Array) -> Ragged:
        texts = pieces.cast(pa.string())
        plain = pc.match_substring_regex(texts, _PLAIN_WORD).to_numpy(zero_copy_only=False) & (self.plain and len(self.mark) == 1)
        others, words = np.flatnonzero(~plain), np.flatnonzero(plain)
        ids, starts = ragged([x.ids for x in self.whole.encode_batch_fast(texts.take(pa.array(others)).to_pylist(), add_special_tokens=False)])
        if not len(words):
            return ids, starts
        word_ids, word_starts = self._encode_words(texts.take(pa.array(words)).to_pylist())
        firsts, lengths = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        firsts[others], lengths[others] = starts[:-1], np.diff(starts)
        firsts[words], lengths[words] = word_starts[:-1] + len(ids), np.diff(word_starts) - 1  # without the mark after it
        return take_ragged(np.concatenate([ids, word_ids]), firsts, lengths), np.concatenate([[0], np.cumsum(lengths)])

    def _encode_words(self, words: list[str]) -> Ragged:
        """Ids of plain words, each with the id of a mark after it."""
        joined = []
        for at in range(0, len(words), JOINED_WORDS):
            text = "\0".join([*words[at:at + JOINED_WORDS], ""])
            if self.lower:
                text = text.lower().replace(" ", "")
            joined.append(text.encode().decode("latin-1").translate(self.letters))
        ids = np.concatenate([np.array(x.ids, np.int32) for x in self.words.encode_batch_fast(joined, add_special_tokens=False)])
        return ids, np.concatenate([[0], np.flatnonzero(ids == self.mark[0]) + 1])


@lru_cache(maxsize=1)  # a worker runs many tasks of a stage, and then others that need its memory
def text_encoder(path: str, plain_specials: bool = False) -> PieceEncoder:
    """Encodes texts as the ``tokenizers`` library does, without begin, end or padding tokens.

    Special tokens inside texts are recognised unless ``plain_specials`` is set.
    """
    return PieceEncoder(LibraryPieces(path, plain_specials))


def id_dtype(path: str) -> str:
    """The narrowest little-endian unsigned type that holds every id of a vocabulary."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4"


def encode_with_end(path: str, texts: pa.Array, end_id: int, dtype: str) -> Ragged:
    """The ids of all texts, each text's followed by ``end_id``, and where each text's begin."""
    ids, starts = text_encoder(path)(texts)
    return np.insert(ids.astype(dtype), starts[1:], end_id), starts + np.arange(len(starts))
