"""Rank documents for many queries with an index of packed blocks.

Documents are dealt into segments. A segment has a list for each of its terms, cut
into blocks of documents. A block says how often its term occurs in a document at
most and how short its shortest document is, which bounds the score of them all.

A query reads its lists in order of their bounds, until what is left cannot lift a
new document among the best. The other lists only add to documents found so far,
and a block of theirs is unpacked only where its own bound says that it can still
matter. The best documents of all segments are merged at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from marketlens.llm.encoding import text_bytes
from marketlens.llm.storage import materialize
from marketlens.operators.joins import broadcast_if_small
from marketlens.operators.topk import top_k_per_group

TOP = 10
BLOCK_DOCS = 128
SEGMENT_BYTES = 16 << 20
GROUPED_QUERIES = 500
LENGTH_PERCENT = 90  # how much of a document's length counts against it

# Terms are runs of ASCII digits and letters, the latter in lower case, and of characters beyond ASCII.
_TERM_BYTES = np.array([c + 32 if 65 <= c < 91 else c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else 32 for c in range(256)], np.uint8)
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A row is a block of one term. The row without a term has the segment's documents: n with terms, `most` terms in all,
# and packed in it their ids and lengths.
INDEX = "segment long, term string, first long, n long, most long, shortest long, packed binary"


def text_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in order, and how many each text has."""
    data, starts = text_bytes(texts)
    data = np.insert(_TERM_BYTES[data], starts[1:], 32)  # so that no term reaches into the next text
    solid = data != 32
    edges = np.flatnonzero(np.diff(solid, prepend=False))
    firsts, ends = edges[::2], edges[1::2]
    terms = pa.Array.from_buffers(pa.large_binary(), len(firsts), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(ends - firsts)])), pa.py_buffer(data[solid])])
    return terms, np.diff(np.searchsorted(firsts, starts + np.arange(len(starts))))


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in as few bytes as each needs, seven bits in each and the last one below 128; also how many each takes."""
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, 63, 7):
        sizes += values >> bits > 0
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    for k in range(int(sizes.max(initial=0))):
        own = np.flatnonzero(sizes > k)
        out[starts[own] + k] = values[own] >> 7 * k & 127 | 128 * (sizes[own] > k + 1)
    return out, sizes


def unpack_numbers(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data < 128) + 1
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    if len(ends) == len(data):
        return data.astype(np.int64)
    places = np.arange(len(data)) - np.repeat(starts, ends - starts)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * places, starts)


def _index_segment(segment: int, ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
    terms, lengths = text_terms(texts)
    coded = terms.dictionary_encode()
    owners = np.repeat(np.arange(len(lengths)), lengths)
    found, counts = np.unique(coded.indices.to_numpy().astype(np.int64) * len(lengths) + owners, return_counts=True)
    codes, docs = np.divmod(found, max(1, len(lengths)))
    lists = np.flatnonzero(np.diff(codes, prepend=-1))
    places = np.arange(len(codes)) - np.repeat(lists, np.diff(np.append(lists, len(codes))))
    blocks = np.flatnonzero(places % BLOCK_DOCS == 0)
    gaps = np.diff(docs, prepend=0)
    gaps[blocks] = docs[blocks]
    packed, sizes = pack_numbers(np.stack([gaps, counts], 1).ravel())
    cuts = np.concatenate([[0], np.cumsum(sizes)])[np.append(blocks, len(codes)) * 2]
    own = np.concatenate([ids, lengths]).astype("<i8").tobytes()
    payload = pa.Array.from_buffers(pa.binary(), len(blocks) + 1, [
        None, pa.py_buffer(np.append(cuts, cuts[-1] + len(own)).astype(np.int32)), pa.py_buffer(packed.tobytes() + own)])
    reduced = [f.reduceat(x, blocks) if len(blocks) else blocks for f, x in ((np.maximum, counts), (np.minimum, lengths[docs]))]
    return pa.record_batch([
        pa.array(np.full(len(blocks) + 1, segment)), pa.concat_arrays([coded.dictionary.take(pa.array(codes[blocks])).cast(pa.string()), pa.array([None], pa.string())]),
        pa.array(np.append(docs[blocks], 0)), pa.array(np.append(np.diff(np.append(blocks, len(codes))), np.count_nonzero(lengths))),
        pa.array(np.append(reduced[0], lengths.sum())), pa.array(np.append(reduced[1], 0)), payload,
    ], names=["segment", "term", "first", "n", "most", "shortest", "packed"])


def build_index(docs: DataFrame) -> DataFrame:
    """An index of the whole texts of ``docs`` (doc_id, text), written as a table in the shared area.

    Every row is a document of its own, also where ids or texts repeat. Texts that
    are NULL, empty or without terms are in it, but no query finds them. Rows
    without a doc_id are left out, other columns ignored.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            ids = table.column("doc_id").chunk(0).to_numpy()
            return _index_segment(int(table.column("segment")[0].as_py()), ids, table.column("text").chunk(0))

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                size += batch.nbytes
                if size >= SEGMENT_BYTES:
                    yield flush()
                    waiting, size = [], 0
        if waiting:
            yield flush()

    rows = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("segment"))
    return materialize(rows.mapInArrow(index, INDEX), "search-index")


class Segment:
    """The lists of one segment that some queries need, unpacked as they do."""

    def __init__(self, table: pa.Table, worth: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        table = table.sort_by([("term", "ascending"), ("first", "ascending")]).combine_chunks()
        terms = table.column("term").chunk(0).dictionary_encode()
        codes = terms.indices.to_numpy(zero_copy_only=False)[:-1]  # the row without a term comes last
        numbers = np.frombuffer(table.column("packed")[-1].as_py(), "<i8")
        self.ids, self.lengths = numbers.reshape(2, -1)
        self.first, most, shortest = (table.column(c).to_numpy()[:-1] for c in ("first", "most", "shortest"))
        self.bounds = worth(most, shortest)
        self.worth = worth
        cuts = np.searchsorted(codes, np.arange(len(terms.dictionary) + 1))
        self.lists = {term: (a, b) for term, a, b in zip(terms.dictionary.to_pylist(), cuts.tolist(), cuts[1:].tolist())}
        packed = table.column("packed").chunk(0)
        self.data = np.frombuffer(packed.buffers()[2], np.uint8)
        self.cuts = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset:]
        self.known: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks, in order, and what one unit of weight gives each of them."""
        parts = [self.data[self.cuts[k]:self.cuts[k + 1]] for k in blocks.tolist()]
        gaps, counts = unpack_numbers(np.concatenate(parts)).reshape(-1, 2).T
        sizes = np.array([np.count_nonzero(part < 128) // 2 for part in parts])
        sums = np.cumsum(gaps)
        starts = np.cumsum(sizes) - sizes
        docs = sums - np.repeat(sums[starts] - gaps[starts], sizes)
        return docs, self.worth(counts, self.lengths[docs])

    def whole_list(self, term: str) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.known:
            self.known[term] = self.unpack(np.arange(*self.lists[term]))
        return self.known[term]

    def best(self, query: list[tuple[str, int]], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` documents for (term, weight) pairs: highest first, then smallest id."""
        lists = [(weight * int(self.bounds[slice(*self.lists[term])].max()), weight, term) for term, weight in query if term in self.lists and weight > 0]
        lists.sort(reverse=True)
        left = sum(bound for bound, _, _ in lists)
        scores = np.zeros(len(self.ids), np.int64)
        least = 1  # what a document must reach to be among the best
        at = 0
        while at < len(lists) and left >= least:
            bound, weight, term = lists[at]
            docs, worth = self.whole_list(term)
            scores[docs] += weight * worth
            left -= bound
            at += 1
            if len(scores) >= top:
                least = max(1, int(np.partition(scores, -top)[-top]))
        found = np.flatnonzero((scores > 0) & (scores + left >= least))
        for bound, weight, term in lists[at:]:
            left -= bound
            first, end = self.lists[term]
            blocks = first + np.searchsorted(self.first[first:end], found, "right") - 1
            bounds = np.where(blocks >= first, weight * self.bounds[blocks], 0)
            possible = scores[found] + bounds + left >= least
            found, blocks = found[possible], blocks[possible]
            needed = np.unique(blocks[blocks >= first])
            if len(needed):
                docs, worth = self.known[term] if term in self.known else self.unpack(needed)
                place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                scores[found] += np.where(docs[place] == found, weight * worth[place], 0)
            if len(found) >= top:
                least = max(least, int(np.partition(scores[found], -top)[-top]))
        order = np.lexsort((self.ids[found], -scores[found]))[:top]
        return self.ids[found][order], scores[found][order]


def search_index(index: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` best documents of ``index`` for each of ``queries`` (item_id, text).

    A term of the query that ``df`` of the N documents with terms hold weighs
    floor(1000 ln((2N + 2) / (2 df + 1))). A document gets for it the weight times a
    share that grows with the occurrences and falls with the document's length
    against the mean. Equal scores are ordered by doc_id, and documents with
    score 0 are left out. Rows of ``queries`` with the same item_id are one query
    with all their terms; NULL, empty and unmatched texts find nothing.
    """
    spark = index.sparkSession
    totals = index.where("term is null").agg(F.sum("n").alias("docs"), F.sum("most").alias("terms")).first()
    n_docs, n_terms = totals["docs"] or 0, max(1, totals["terms"] or 0)
    terms = F.regexp_extract_all(F.translate(F.col("text").cast("string"), _CAPITALS, _SMALL), F.lit(f"({_TERM})"))
    asked = materialize(queries.select("item_id", F.explode(terms).alias("term")).distinct(), "query-terms")
    groups = asked.select("item_id").distinct().count() // GROUPED_QUERIES + 1
    asked = asked.withColumn("group", F.pmod(F.xxhash64("item_id"), F.lit(groups)))
    lists = materialize(index.join(broadcast_if_small(asked.select("term", "group").distinct()), "term"), "query-lists")
    counts = lists.groupBy("term", "group").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1))).cast("long")
    asked = (asked.join(counts, ["term", "group"]).groupBy("group", "item_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))
             .groupBy("group").agg(F.collect_list(F.struct("item_id", "terms")).alias("queries")))
    # Each segment gets its documents with the queries of a group, and the lists that these need.
    heads = index.where("term is null").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    tasks = heads.join(asked, "group").unionByName(lists, allowMissingColumns=True)

    def worth(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * n_docs // n_terms
        return 1_000_000_000 * counts // (1000 * counts + 8 * length)

    id_type = queries.schema["item_id"].dataType

    def search(table: pa.Table) -> pa.Table:
        segment = Segment(table, worth)
        wanted = next(x for x in table.column("queries").to_pylist() if x is not None)
        found = [(query["item_id"], *segment.best([(x["term"], x["weight"]) for x in query["terms"]], top)) for query in wanted]
        return pa.table({
            "item_id": pa.array([item for item, ids, _ in found for _ in ids], to_arrow_type(id_type)),
            "doc_id": np.concatenate([ids for _, ids, _ in found]), "score": np.concatenate([scores for *_, scores in found])})

    best = tasks.groupBy("group", "segment").applyInArrow(search, f"item_id {id_type.simpleString()}, doc_id long, score long")
    return top_k_per_group(best, ["item_id"], [F.col("score").desc(), F.col("doc_id").asc()], top).select("item_id", "rank", "doc_id", "score")


def run_benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = build_index(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return search_index(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
