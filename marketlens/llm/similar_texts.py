"""Find documents that share most of their word 5-grams, and one to keep of each group.

MinHash values are grouped into bands; documents that agree on a band are
compared. A comparison reads the values a few at a time and stops as soon as the
probability that the pair reaches the threshold, given the matches so far, is
negligible. What survives is verified on the full sets of 5-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.comparing import deal_groups, run_comparisons
from marketlens.llm.components import connected_components, local_roots
from marketlens.llm.shingles import mix, text_shingles
from marketlens.llm.storage import materialize
from marketlens.llm.workers import lean
from marketlens.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# At a similarity of 0.8 two documents miss each other in all bands five times in a million.
BANDS = 40
BAND_VALUES = 6
SIGNATURE = BANDS * BAND_VALUES
STEP_VALUES = 40
TOLERANCE = 1e-7
BLOCK_SHINGLES = 2_000_000
_SEED = 20240302


@cache
def _functions() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(_SEED)
    return (random.integers(0, 1 << 32, SIGNATURE, np.uint32) | np.uint32(1)), random.integers(0, 1 << 32, SIGNATURE, np.uint32)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    factors, shifts = _functions()
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(SIGNATURE, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 256):
        values = low[at:at + 256, None] * factors
        values += shifts
        np.minimum(best, values.min(0), out=best)
    return best


@cache
def least_matches(similarity: float, tolerance: float = TOLERANCE) -> tuple[int, ...]:
    """After each STEP_VALUES values, the fewest matches at which a pair may still reach ``similarity``.

    With every similarity equally likely beforehand, m matches of n give a
    posterior proportional to p**m (1-p)**(n-m) for the chance p that a value
    matches. Values are kept as one byte, so unequal ones match once in 256.
    """
    grid = np.linspace(1 / 256, 1, 20_001)[1:-1]
    reached = grid >= similarity + (1 - similarity) / 256
    least = []
    for n in range(STEP_VALUES, SIGNATURE + 1, STEP_VALUES):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[reached].sum() >= tolerance * density.sum():
                least.append(m)
                break
    return tuple(least)


def possible_pairs(signatures: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows of ``left`` and ``right`` that incremental comparison does not rule out."""
    least = least_matches(similarity)
    first = signatures[left, :STEP_VALUES], signatures[right, :STEP_VALUES]
    matches = np.zeros((len(left), len(right)), np.int16)
    for k in range(STEP_VALUES):
        matches += first[0][:, k, None] == first[1][None, :, k]
    a, b = np.nonzero(matches >= least[0])
    count = matches[a, b]
    a, b = left[a], right[b]
    once = a < b if left is right else a != b
    a, b, count = a[once], b[once], count[once]
    for step, needed in enumerate(least[1:], 1):
        part = slice(step * STEP_VALUES, (step + 1) * STEP_VALUES)
        for at in range(0, len(a), 1 << 16):
            some = slice(at, at + (1 << 16))
            count[some] += (signatures[a[some], part] == signatures[b[some], part]).sum(1, dtype=np.int16)
        possible = count >= needed
        a, b, count = a[possible], b[possible], count[possible]
    return a, b


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's node (a hash of its set of shingles), number of shingles, band keys and signature."""
    schema = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("shingles", pa.int64()), ("keys", pa.list_(pa.int64())),
                        ("signature", pa.binary())])
    rank = np.arange(1, BAND_VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            some, rows = batch.slice(at, 1000), []
            for key, text in zip(some.column("doc_id").to_pylist(), some.column("text").to_pylist()):
                shingles = text_shingles(text, SHINGLE_WORDS)
                if not len(shingles):
                    rows.append((key, None, 0, None, None))
                    continue
                values = minhash(shingles)
                bands = mix((mix(values.reshape(BANDS, BAND_VALUES).astype(np.uint64) + np.uint64(1)) * rank).sum(1, dtype=np.uint64))
                rows.append((key, set_hash(shingles), len(shingles), bands.view(np.int64), (values >> np.uint32(24)).astype(np.uint8).tobytes()))
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)


def set_hash(shingles: np.ndarray) -> int:
    both = np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(shingles))], np.uint64)
    return int(mix(mix(both[:1]) + both[1:] + np.uint64(len(shingles))).view(np.int64)[0])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            some = batch.slice(at, 500)
            sets = [text_shingles(text, SHINGLE_WORDS) for text in some.column("text").to_pylist()]
            # Another row may share the doc_id of the one looked for.
            right = pa.array([len(x) > 0 and set_hash(x) == node for x, node in zip(sets, some.column("node").to_pylist())], pa.bool_())
            yield pa.record_batch([some.column("node"), pa.array([x.tobytes() for x in sets], pa.binary())], names=["node", "set"]).filter(right)


def _signatures(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (table.column("node").to_numpy(),
            np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, SIGNATURE))


def common_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The number of shingles that each set of ``left`` shares with each of ``right`` (positions in ``sets``)."""
    _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shared = counts[places] > 1  # the others are in no intersection
    numbers = np.cumsum(counts > 1) - 1
    columns, owners = numbers[places[shared]], owners[shared]
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    total = np.zeros((len(left), len(right)), np.float32)
    width = max(256, (1 << 22) // len(sets))
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, [start, start + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owners[a:b], columns[a:b] - start] = 1
        total += present[left] @ present[right].T
    return total


def link_similar_texts(docs: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """doc_id, class_id, n_links and kept of each row of ``docs`` (doc_id, text).

    Two documents are linked when the Jaccard similarity of their sets of word
    5-grams (see :func:`~marketlens.llm.shingles.text_shingles`) is at least
    ``similarity``. ``n_links`` counts the other documents linked directly, exact
    copies included; ``class_id`` is the smallest doc_id reachable by links, and
    ``kept`` marks that document.

    Texts that are NULL, empty or without words link with nothing. Repeated rows
    are copies of each other: each counts as a link and all rows with the class's
    doc_id are marked as kept. A NULL doc_id is its own class only when nothing
    else links to its text. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(rows.mapInArrow(
        lean(_sign), "doc_id long, node long, shingles long, keys array<long>, signature binary"), "signatures")
    # Documents with equal sets of shingles are one node from here on, so copies cost nothing more.
    nodes = materialize(signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("shingles").alias("shingles"),
        F.first("keys").alias("keys"), F.first("signature").alias("signature")), "text-nodes")

    def propose(arrays, left, right):
        names, signatures = arrays
        a, b = possible_pairs(signatures, left, right, similarity)
        return _stars(names, a, b)

    buckets = (nodes.select("node", F.posexplode("keys").alias("band", "key"))
               .select("node", F.xxhash64("band", "key").alias("bucket")))
    proposed = run_comparisons(deal_groups(buckets).join(nodes.select("node", "signature"), "node"), _signatures, propose, "a long, b long")
    groups = materialize(connected_components(proposed), "text-groups")

    def sets_of(table):
        return (*_signatures(table), [np.frombuffer(x, np.uint64) for x in table.column("set").to_pylist()], table.column("copies").to_numpy())

    def verify(arrays, left, right):
        names, signatures, sets, copies = arrays
        a, b = possible_pairs(signatures, left, right, similarity)
        if not len(a):
            return None
        rows, places = np.unique(np.concatenate([a, b]), return_inverse=True)
        a, b = places[:len(a)], places[len(a):]
        own = [sets[k] for k in rows]
        sizes = np.array([len(x) for x in own])
        lefts, rights = np.unique(a), np.unique(b)
        common = common_counts(own, lefts, rights)[np.searchsorted(lefts, a), np.searchsorted(rights, b)]
        similar = common >= similarity * (sizes[a] + sizes[b] - common) - 1e-6
        a, b = a[similar], b[similar]
        if not len(a):
            return None
        links = np.bincount(a, copies[rows[b]], len(rows)) + np.bincount(b, copies[rows[a]], len(rows))
        linked = links > 0
        return names[rows[linked]], names[rows[local_roots(len(rows), a, b)[linked]]], links[linked].astype(np.int64)

    members = groups.join(nodes, groups["node"] == nodes["node"]).select(
        nodes["node"], "first", "shingles", "copies", "signature", F.xxhash64("component").alias("bucket"))
    wanted = materialize(members, "text-members")
    sets = materialize(rows.join(broadcast_if_small(wanted.select("node", F.col("first").alias("doc_id"))), "doc_id")
                       .select("node", "text").mapInArrow(lean(_shingle_sets), "node long, set binary").dropDuplicates(["node"]), "shingle-sets")
    verified = materialize(run_comparisons(
        deal_groups(wanted.select("node", "bucket", "shingles"), "shingles", BLOCK_SHINGLES)
        .join(wanted.select("node", "copies", "signature"), "node").join(sets, "node"),
        sets_of, verify, "a long, b long, n long"), "text-links")

    links = verified.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    components = connected_components(verified)
    known = materialize(nodes.select("node", "first", "copies").join(links, "node", "left").join(components, "node", "left").select(
        "node", "first", F.coalesce("component", "node").alias("component"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "text-classes")
    classes = known.groupBy("component").agg(F.min("first").alias("class_id"))
    classed = known.join(classes, "component").select("node", "class_id", "n_links")
    class_id = F.coalesce("class_id", "doc_id")
    return signed.select("doc_id", "node").join(classed, "node", "left").select(
        "doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.col("doc_id").eqNullSafe(class_id).alias("kept"))


def _stars(names: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """The pairs' components as a link from each row to its component's first row."""
    if not len(a):
        return None
    rows, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = local_roots(len(rows), places[:len(a)], places[len(a):])
    moved = roots != np.arange(len(rows))
    return names[rows[moved]], names[rows[roots[moved]]]


def run_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return link_similar_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))


def drop_similar_texts(docs: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of :func:`link_similar_texts`, the one with the smallest doc_id.

    Columns stay as they are. Of rows that repeat a doc_id one stays; rows without a doc_id all stay.
    """
    classes = materialize(link_similar_texts(docs, similarity), "text-classes")
    # Small enough lists of ids are sent to the texts; beyond the bound the join shuffles both.
    dropped = broadcast_if_small(materialize(classes.where("not kept").select("doc_id").distinct(), "dropped"))
    repeated = broadcast_if_small(materialize(
        classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated"))
    rest = docs.join(dropped, "doc_id", "left_anti")
    return rest.join(repeated, "doc_id", "left_anti").unionByName(
        rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)
