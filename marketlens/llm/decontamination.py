"""Find and remove passages of benchmark items in training documents.

The items become one suffix automaton over their words. A document streams
through it once: after every word the automaton knows the longest run of words,
ending there, that also occurs in some item. A run as long as a window marks its
words, whatever the number of items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.workers import lean

WINDOW_WORDS = 10
MAX_COVERAGE = 0.5
# Characters of benchmark items that one automaton holds (about 100 MB); larger benchmarks are searched in blocks.
AUTOMATON_CHARS = 1_500_000

# Words are runs of ASCII digits and letters (in lower case) and of all characters beyond ASCII.
_SEPARATORS = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(_SEPARATORS).split()


class PassageAutomaton:
    """Generalised suffix automaton of items, each a list of words with an id."""

    def __init__(self, items: Sequence[tuple[object, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        ends: list[tuple[int, object, int]] = []
        for item, words in items:
            last = 0
            for k, word in enumerate(words, 1):
                last = self._extend(last, word)
                if k >= min(window, len(words)):
                    ends.append((last, item, min(window, len(words))))
        self.vocabulary = frozenset(self.next[0])
        self.shortest = min((size for _, _, size in ends), default=window)
        # The items whose windows end in a state, by window length; a window's state is the ancestor that holds its length.
        self.windows: dict[int, dict[int, set]] = {}
        for state, item, size in ends:
            self.windows.setdefault(self._ancestor(state, size), {}).setdefault(size, set()).add(item)
        self.marks: dict[int, tuple[tuple[int, frozenset], ...]] = {}

    def _extend(self, last: int, word: bytes) -> int:
        to = self.next[last].get(word)
        if to is not None:
            return to if self.size[to] == self.size[last] + 1 else self._split(last, word, to)
        new = len(self.next)
        self.next.append({})
        self.size.append(self.size[last] + 1)
        self.link.append(0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            to = self.next[at][word]
            self.link[new] = to if self.size[to] == self.size[at] + 1 else self._split(at, word, to)
        return new

    def _split(self, at: int, word: bytes, to: int) -> int:
        """Give the shorter runs that lead to ``to`` a state of their own."""
        copy = len(self.next)
        self.next.append(dict(self.next[to]))
        self.size.append(self.size[at] + 1)
        self.link.append(self.link[to])
        self.link[to] = copy
        while at >= 0 and self.next[at].get(word) == to:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _ancestor(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of the runs of ``state``."""
        while self.size[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _marks(self, state: int, size: int) -> tuple[tuple[int, frozenset], ...]:
        """Windows that end where a match of ``size`` words in ``state`` ends, longest first."""
        found = []
        while state > 0:
            found += [(n, frozenset(items)) for n, items in self.windows.get(state, {}).items() if n <= size]
            state = self.link[state]
        return tuple(sorted(found, key=lambda x: -x[0]))

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Maximal spans [first, end) of words inside windows, and the items these windows are from."""
        known = bytes(map(self.vocabulary.__contains__, words))
        enough = b"\x01" * self.shortest
        spans: list[tuple[int, int]] = []
        items: set = set()
        at = known.find(enough)
        while at >= 0:
            end = known.find(b"\x00", at)
            end = len(words) if end < 0 else end
            self._stream(words, at, end, spans, items)
            at = known.find(enough, end)
        return spans, items

    def _stream(self, words: list[bytes], first: int, end: int, spans: list, items: set) -> None:
        following, link, sizes, shortest = self.next, self.link, self.size, self.shortest
        state = size = 0
        for k in range(first, end):
            word = words[k]
            to = following[state].get(word)
            while to is None:
                state = link[state]
                size = sizes[state]
                to = following[state].get(word)
            state = to
            size += 1
            if size < shortest:
                continue
            # Beyond the window length, longer matches end the same windows.
            key = (state, min(size, self.window))
            marks = self.marks.get(key)
            if marks is None:
                marks = self.marks[key] = self._marks(*key)
            if marks:
                start = k + 1 - marks[0][0]
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, k + 1))
                for _, found in marks:
                    items |= found


def cut_spans(text: str, spans: Sequence[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and the characters between them."""
    places = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at:places[first][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


_FOUND = "struct<n_words:long,spans:array<struct<first:long,end:long>>,item_ids:array<string>>"


def _search(docs: DataFrame, automaton, cut: bool) -> DataFrame:
    """Search the ``text`` of rows (row, text, found so far); with ``cut``, remove all spans found from the texts."""
    types = docs.schema

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = automaton.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = []
            for text, before in zip(texts, batch.column("found").to_pylist()):
                words = words_of(text)
                spans, items = passages.search(words)
                if before:
                    spans = merged([*spans, *((x["first"], x["end"]) for x in before["spans"])])
                    items |= set(before["item_ids"])
                found.append((len(words), spans, sorted(items - {None})))
            if cut:
                texts = [cut_spans(text, spans) if spans else text for text, (_, spans, _) in zip(texts, found)]
            yield pa.record_batch([
                batch.column("row"), pa.array(texts, pa.string()),
                pa.array([{"n_words": n, "spans": [{"first": a, "end": b} for a, b in spans], "item_ids": items}
                          for n, spans, items in found],
                         pa.struct([("n_words", pa.int64()),
                                    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                                    ("item_ids", pa.list_(pa.string()))])),
            ], names=["row", "text", "found"])

    return docs.mapInArrow(lean(search), types)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _match(docs: DataFrame, columns: list[str], benchmark: DataFrame, window: int, cut: bool) -> DataFrame:
    """Rows as (row, text, found): ``row`` holds ``columns``, so none can clash with the search's own."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // AUTOMATON_CHARS + 1
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"),
                        F.col("text").cast("string").alias("text"), F.lit(None).cast(_FOUND).alias("found"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        automaton = PassageAutomaton([(row["item_id"], words_of(row["text"])) for row in rows], window)
        found = _search(found, spark.sparkContext.broadcast(automaton), cut and block == blocks - 1)
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, spans and item_ids of each row of ``docs``.

    A window is ``window`` consecutive words of an item, or all words of a shorter
    one. ``spans`` are the word ranges [first, end) covered by windows, merged and
    in order; ``item_ids`` the items they are from, as text. NULL and empty texts
    have no words and match nothing, items without words or id are searched for
    but not listed, repeated rows are matched each, and other columns are ignored.
    """
    found = _match(docs, ["doc_id"], benchmark, window, cut=False)
    return found.select("row.doc_id", "found.n_words", "found.spans", "found.item_ids")


def hit_words(spans) -> F.Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["first"])


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                    max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without the benchmark's passages, with the same columns.

    Every span covered by windows (see :func:`find_passages`) is cut out of its
    text, and n_chars follows the new text. A document of which more than
    ``max_coverage`` of the words were such spans is dropped. All others stay, and
    those without a match, NULL texts included, stay as they are.
    """
    found = _match(docs, docs.columns, benchmark, window, cut=True)
    hits = hit_words(F.col("found.spans"))
    kept = found.where((hits == 0) | (hits <= F.lit(max_coverage) * F.col("found.n_words")))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(hits > 0, F.length("text")).otherwise(F.col("row.n_chars"))
    return kept.select(*(new.get(c, F.col("row").getField(c)).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def run_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items."""
    found = find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = hit_words(F.col("spans"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("item_ids")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
