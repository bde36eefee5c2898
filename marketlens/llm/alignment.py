"""Align the tokens that two vocabularies make of the same texts.

Where tokens of both end at the same byte, the text is cut into groups: the
smallest parts that both spell with whole tokens. Long documents are cut into byte
ranges that become tasks of their own. The tokens that begin in a range form a
fragment: an open start, closed groups, and an open end. Neighbours join by
grouping what is open between them, in any bracketing, so a document's fragments
are joined as a tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.encoding import WORD_SPACES, PieceEncoder, ragged, safe_cuts, take_ragged, text_encoder, text_slices, tokenizer_path
from marketlens.llm.storage import materialize
from marketlens.operators.joins import broadcast_if_small

RANGE_BYTES = 1 << 20
JOINED_FRAGMENTS = 8
SUMMARY_TOKENS = 200_000
NO_PIECE = -1  # stands for text that the second vocabulary does not give back

SUMMARY = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, counts array<long>"
_NAMES = [column.split()[0] for column in SUMMARY.split(", ")]
_TYPES = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]


class SentencePieces:
    """Encodes pieces of texts that begin with a space with a ``sentencepiece`` model, which puts that space there itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        texts = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(text[3:5], 16)]) if self.model.is_byte(k) else b"" if self.model.is_control(k) or self.model.is_unknown(k)
                      else text.replace("▁", " ").encode() for k, text in enumerate(texts)]
        if any(space in spelled.lstrip(b" ")[spelled[:1] != b" ":] for spelled in self.bytes for space in WORD_SPACES):
            raise ValueError(f"{path} has tokens that reach over several words, so texts cannot be cut between words")
        self.space = self.model.piece_to_id("▁")

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pieces.to_pylist()
        found = self.model.encode([text[text[:1] == b" ":].decode() for text in texts], num_threads=1)
        for k, text in enumerate(texts):
            if text == b" ":
                found[k] = [self.space]
            elif text[:1] != b" ":
                found[k] = found[k][1:] if found[k][:1] == [self.space] else [NO_PIECE]
            if b"".join(map(self.bytes.__getitem__, found[k])) != text:
                found[k] = [NO_PIECE]
        return ragged(found)


@dataclass
class Run:
    """Neighbouring tokens and the byte at which the first of them begins."""

    start: int
    ids: np.ndarray

    def __add__(self, other: Run) -> Run:
        return Run(self.start if len(self.ids) else other.start, np.concatenate([self.ids, other.ids])) if len(other.ids) else self


@dataclass
class Fragment:
    """Tokens of both vocabularies up to their first common end, a summary of the groups from there to the last one, and the rest.

    Without a common end there is no summary (``done``) and all tokens are in the first part.
    """

    a: Run
    b: Run
    done: list | None = None
    end_a: Run | None = None
    end_b: Run | None = None


def added(left: list, right: list) -> list:
    """The summary of two neighbouring parts."""
    pairs, places = np.unique(np.array([*left[5], *right[5]], np.int64), return_inverse=True)
    counts = np.bincount(places, [*left[6], *right[6]], len(pairs)).astype(np.int64)
    return [*(x + y for x, y in zip(left[:5], right[:5])), pairs.tolist(), counts.tolist()]


def pair_key(a, b):
    """One number for a token of each vocabulary."""
    return a << 32 | b


@dataclass
class Vocabulary:
    encoder: PieceEncoder
    lengths: np.ndarray  # bytes of each token

    def numbers(self, between: str, last: str) -> tuple[np.ndarray, np.ndarray]:
        """Each id as text, followed by ``between``, and then each followed by ``last``: all bytes, and where each text begins."""
        texts = [f"{k}{mark}".encode() for mark in (between, last) for k in range(len(self.lengths))]
        return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum(list(map(len, texts)))])


@lru_cache(maxsize=1)
def vocabularies(path_a: str, path_b: str) -> tuple[Vocabulary, Vocabulary, tuple[np.ndarray, np.ndarray]]:
    """Both vocabularies, and how their tokens are written in groups."""
    encoder = text_encoder(path_a, plain_specials=True)
    library = encoder.encode_pieces.whole
    texts = [library.id_to_token(k) or "" for k in range(library.get_vocab_size(with_added_tokens=True))]
    a = Vocabulary(encoder, np.array([len(text) for text in texts]))  # a letter for each byte
    pieces = SentencePieces(path_b)
    b = Vocabulary(PieceEncoder(pieces, inner=False), np.array([len(spelled) for spelled in pieces.bytes]))
    (data_a, starts_a), (data_b, starts_b) = a.numbers(",", "|"), b.numbers(",", ";")
    return a, b, (np.concatenate([data_a, data_b]), np.concatenate([starts_a[:-1], starts_b + len(data_a)]))


class Aligner:
    """Groups the tokens of two vocabularies; ids are int arrays, places are bytes."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b, self.texts = vocabularies(path_a, path_b)

    def summaries(self, a: np.ndarray, a_starts: np.ndarray, b: np.ndarray, b_starts: np.ndarray) -> list[pa.Array]:
        """The columns of SUMMARY for texts whose tokens lie one after another, each spelled in full by both."""
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        size = int(a_ends[-1]) if len(a_ends) else 0
        ends_a, ends_b = np.zeros(size + 1, bool), np.zeros(size + 1, bool)
        ends_a[a_ends], ends_b[b_ends] = True, True
        a_last, b_last = ends_b[a_ends], ends_a[b_ends]
        # The token of b that holds a byte is the number of its tokens that end before.
        b_at = np.cumsum(ends_b, dtype=np.int32)
        first = b_at[a_ends - self.a.lengths[a]]
        links = b_at[a_ends - 1] - first + 1
        link_ends = np.concatenate([[0], np.cumsum(links)])
        others = np.repeat(first - link_ends[:-1], links) + np.arange(link_ends[-1])
        # Groups are written one after another, the tokens of a in each before those of b.
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_before = np.concatenate([[0], np.flatnonzero(a_last) + 1])
        b_before = np.concatenate([[0], np.flatnonzero(b_last) + 1])
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + b_before[a_group]] = a + a_last * len(self.a.lengths)
        order[np.arange(len(b)) + a_before[b_group + 1]] = b + b_last * len(self.b.lengths) + 2 * len(self.a.lengths)
        data, starts = self.texts
        sizes = np.diff(starts)[order]
        text = take_ragged(data, starts[order], sizes)
        text_ends = np.concatenate([[0], np.cumsum(sizes)])[a_starts + b_starts]
        groups = np.concatenate([[0], np.cumsum(a_last)])[a_starts]
        # Equal pairs of a text become one with a count.
        owners = np.repeat(np.arange(len(a_starts) - 1), np.diff(link_ends[a_starts]))
        every = len(self.a.lengths) * len(self.b.lengths)
        linked = np.sort(owners * every + np.repeat(a, links).astype(np.int64) * len(self.b.lengths) + b[others])
        new = np.flatnonzero(np.diff(linked, prepend=-1))
        owners, pairs = np.divmod(linked[new], every)
        pairs = pair_key(*np.divmod(pairs, len(self.b.lengths)))
        list_ends = pa.array(np.searchsorted(owners, np.arange(len(a_starts))).astype(np.int32))
        return [pa.array(np.diff(x)) for x in (a_starts, b_starts, groups, link_ends[a_starts])] + [
            pa.Array.from_buffers(pa.string(), len(a_starts) - 1, [None, pa.py_buffer(text_ends.astype(np.int32)), pa.py_buffer(text)]),
            pa.ListArray.from_arrays(list_ends, pa.array(pairs)),
            pa.ListArray.from_arrays(list_ends, pa.array(np.diff(np.append(new, len(linked)))))]

    def fragment(self, a: Run, b: Run) -> Fragment:
        """Group the tokens that begin in some range of a text."""
        a_ends, b_ends = a.start + np.cumsum(self.a.lengths[a.ids]), b.start + np.cumsum(self.b.lengths[b.ids])
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        if not len(common):
            return Fragment(a, b)
        (a1, a2), (b1, b2) = (np.searchsorted(ends, common[[0, -1]], "right") for ends in (a_ends, b_ends))
        middle = self.summaries(a.ids[a1:a2], np.array([0, a2 - a1]), b.ids[b1:b2], np.array([0, b2 - b1]))
        end = int(common[-1])
        return Fragment(Run(a.start, a.ids[:a1]), Run(b.start, b.ids[:b1]), [x[0].as_py() for x in middle],
                        Run(end, a.ids[a2:]), Run(end, b.ids[b2:]))

    def closed(self, a: Run, b: Run) -> list:
        """The summary of tokens that begin and end together."""
        return [x[0].as_py() for x in self.summaries(a.ids, np.array([0, len(a.ids)]), b.ids, np.array([0, len(b.ids)]))]

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges."""
        if left.done is None:
            middle = self.fragment(left.a + right.a, left.b + right.b)
        else:
            middle = self.fragment(left.end_a + right.a, left.end_b + right.b)
            if middle.done is not None:  # what was open at its start begins where groups of the left end
                done = added(added(left.done, self.closed(middle.a, middle.b)), middle.done)
                middle = Fragment(left.a, left.b, done, middle.end_a, middle.end_b)
            else:
                middle = Fragment(left.a, left.b, left.done, middle.a, middle.b)
        if right.done is None:
            return middle
        return Fragment(middle.a, middle.b, added(middle.done, right.done), right.end_a, right.end_b)


def _summaries_of(aligner: Aligner, texts: pa.Array) -> Iterator[list[pa.Array]]:
    """The columns of SUMMARY for all texts, some at a time: they take far more memory than the texts."""
    a, a_starts = aligner.a.encoder(texts)
    b, b_starts = aligner.b.encoder(texts)
    kept = np.ones(len(texts), bool)
    kept[np.searchsorted(b_starts, np.flatnonzero(b == NO_PIECE), "right") - 1] = False
    if not kept.all():
        (a, a_starts), (b, b_starts) = (
            (ids[np.repeat(kept, np.diff(starts))], np.concatenate([[0], np.cumsum(np.diff(starts) * kept)])) for ids, starts in ((a, a_starts), (b, b_starts)))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(a_starts, a_starts[at] + SUMMARY_TOKENS, "right")) - 1)
        first, last = a_starts[at], b_starts[at]
        yield aligner.summaries(a[first:a_starts[to]], a_starts[at:to + 1] - first, b[last:b_starts[to]], b_starts[at:to + 1] - last)
        at = to


def _nearest_cut(data: np.ndarray, at: int, step: int) -> int:
    """The safe cut at or before ``at`` (step -1), or at or after it (step 1)."""
    size = 1 << 12
    while 0 < at < len(data):
        first, end = (max(0, at - size), min(len(data), at + 1)) if step < 0 else (max(0, at - 2), min(len(data), at + size))
        cuts = first + np.flatnonzero(safe_cuts(data[first:end], inner=False))
        cuts = cuts[cuts <= at] if step < 0 else cuts[cuts >= at]
        if len(cuts):
            return int(cuts[-1 if step < 0 else 0])
        if (first == 0) if step < 0 else (end == len(data)):
            return 0 if step < 0 else len(data)
        size *= 4
    return at


def _cut_ranges(size: int):
    """Cut long texts into ranges of ``size`` bytes, each with the words at its edges in full."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for at, low in enumerate(range(0, len(data), size)):
                    first, end = _nearest_cut(data, low, -1), _nearest_cut(data, min(low + size, len(data)), 1)
                    yield pa.record_batch([[row], [at], [first], [low], [min(low + size, len(data))], [data[first:end].tobytes().decode()]],
                                          names=["row", "at", "first", "low", "high", "text"])
    return cut


_FRAGMENT = f"row long, at long, known boolean, runs array<array<long>>, {SUMMARY}"


def _write_fragment(row: int, at: int, part: Fragment | None) -> pa.RecordBatch:
    runs = [[run.start, *run.ids.tolist()] for run in (part.a, part.b, part.end_a, part.end_b) if run is not None] if part else None
    values = [[row], [at], [part is not None], [runs], *([x] for x in (part.done if part and part.done is not None else [None] * len(_TYPES)))]
    return pa.record_batch(list(map(pa.array, values, [pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.list_(pa.int64())), *_TYPES])),
                           names=["row", "at", "known", "runs", *_NAMES])


def _read_fragment(row: dict) -> Fragment:
    runs = [Run(run[0], np.array(run[1:], np.int32)) for run in row["runs"]]
    return Fragment(*runs[:2], [row[name] for name in _NAMES], *runs[2:]) if len(runs) > 2 else Fragment(*runs)


def _align_long(rows: DataFrame, path_a: str, path_b: str, size: int) -> DataFrame:
    """row and SUMMARY of texts of more than ``size`` bytes, whose ranges are spread over tasks."""
    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)
        for row in (row for batch in batches for row in batch.to_pylist()):
            runs = []
            for side in (aligner.a, aligner.b):
                ids, _ = side.encoder(pa.array([row["text"]]))
                if (ids == NO_PIECE).any():
                    break
                starts = row["first"] + np.cumsum(side.lengths[ids]) - side.lengths[ids]
                own = slice(*np.searchsorted(starts, [row["low"], row["high"]]))
                runs.append(Run(int(starts[own][0]) if len(starts[own]) else row["high"], ids[own]))
            yield _write_fragment(row["row"], row["at"], aligner.fragment(*runs) if len(runs) == 2 else None)

    def join(table: pa.Table) -> pa.Table:
        aligner = Aligner(path_a, path_b)
        parts = sorted(table.to_pylist(), key=lambda row: row["at"])
        whole = None
        if all(part["known"] for part in parts):
            whole = _read_fragment(parts[0])
            for part in parts[1:]:
                whole = aligner.join(whole, _read_fragment(part))
        return pa.Table.from_batches([_write_fragment(parts[0]["row"], parts[0]["at"] // JOINED_FRAGMENTS, whole)])

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)
        nothing = Run(0, np.zeros(0, np.int32))
        for row in (row for batch in batches for row in batch.to_pylist()):
            start = Fragment(nothing, nothing, aligner.closed(nothing, nothing), nothing, nothing)
            done = aligner.join(start, _read_fragment(row)).done if row["known"] else start.done
            yield pa.record_batch([pa.array([row["row"]]), *(pa.array([x], kind) for x, kind in zip(done, _TYPES))], names=["row", *_NAMES])

    ranges = rows.mapInArrow(_cut_ranges(size), "row long, at long, first long, low long, high long, text string")
    parts = materialize(ranges.repartition("row", "at").mapInArrow(fragments, _FRAGMENT), "fragments")
    last = parts.agg(F.max("at")).first()[0] or 0
    while last:
        parts = materialize(parts.groupBy("row", F.expr(f"at div {JOINED_FRAGMENTS}")).applyInArrow(join, _FRAGMENT), "fragments")
        last //= JOINED_FRAGMENTS
    return parts.mapInArrow(close, f"row long, {SUMMARY}")


def align_tokens(docs: DataFrame, path_a: str, path_b: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """How the tokens of two vocabularies match in each row of ``docs`` (doc_id, text).

    ``path_a`` is a byte-level ``tokenizers`` file that encodes a space and the
    text, ``path_b`` a ``sentencepiece`` model that puts the space there itself.
    Strings of special tokens are plain text. Returns doc_id, the numbers of tokens
    (n_a, n_b), ``groups`` and ``n_groups``, and the links: pairs of tokens that share a
    byte. ``groups`` lists the ids of each group, as in ``12,7|3;5|8,9``. ``pairs`` has
    the distinct pairs of ids that are linked (see :func:`pair_key`) and ``counts``
    how often each is; ``n_links`` is their sum.

    Texts that are NULL or empty, or that the second vocabulary does not give back
    byte by byte, have no tokens, zeros and an empty ``groups``. Repeated rows are
    aligned each, other columns ignored. Texts of more than ``range_bytes`` are
    spread over several tasks.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.when(text == "", "").otherwise(F.concat(F.lit(" "), text)).alias("text"))
    is_long = F.octet_length("text") > range_bytes

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)
        for batch in (some for whole in batches for some in text_slices(whole)):
            at = 0
            for columns in _summaries_of(aligner, batch.column("text")):
                yield pa.record_batch([batch.column("doc_id").slice(at, len(columns[0])), *columns], names=["doc_id", *_NAMES])
                at += len(columns[0])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    short = rows.where(~is_long).select("doc_id", "text").mapInArrow(align, f"doc_id {id_type}, {SUMMARY}")
    # Row numbers must not change between the steps for long texts.
    long = materialize(rows.where(is_long), "long-texts")
    if not long.isEmpty():
        short = short.unionByName(_align_long(long.select("row", "text"), path_a, path_b, range_bytes).join(long.select("row", "doc_id"), "row").drop("row"))
    return short.withColumn("groups", F.rtrim("groups", F.lit(";")))


def score_links(aligned: DataFrame) -> DataFrame:
    """row, n_best and count_sum of each row of ``aligned`` (row, pairs, counts).

    A pair of ids counts as often as it is linked in all rows. ``count_sum`` adds up
    these counts over a row's links, and ``n_best`` says how many of them have the
    highest count among all pairs with their second id. Rows without links are
    left out.
    """
    linked = aligned.select("row", F.explode(F.arrays_zip("pairs", "counts")).alias("x")).select("row", F.col("x.pairs").alias("pair"), F.col("x.counts").alias("n"))
    counts = materialize(linked.groupBy("pair").agg(F.sum("n").alias("count")), "pair-counts")
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    best = counts.groupBy(second.alias("second")).agg(F.max("count").alias("highest"))
    rated = materialize(counts.join(best, second == F.col("second")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pair-ratings")
    return linked.join(broadcast_if_small(rated), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two vocabularies match in each document, and how common the matches are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = align_tokens(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = materialize(aligned.select("*", digest.alias("groups_sha256"), F.monotonically_increasing_id().alias("row")).drop("groups"), "alignments")
    return aligned.join(score_links(aligned), "row", "left").select(
        aligned["doc_id"].cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
