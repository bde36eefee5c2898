"""Find embedding vectors that are nearly the same, and one to keep of each group.

Random hyperplanes give each vector a few bits in several hash tables; near
vectors agree on all bits of some table. Those that meet there are compared exactly,
equal ones as one vector; links are joined to components, and a vector's links are
counted within its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.comparing import deal_groups, run_comparisons
from marketlens.llm.components import connected_components, local_roots
from marketlens.llm.storage import materialize

MIN_COSINE = 0.98
# At a cosine of 0.98 two vectors miss each other in all tables once in a million.
TABLES = 32
BITS = 16
SEED = 20240301


def _vectors(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    nodes = table.column("node").to_numpy()
    column = table.column("vector").combine_chunks()
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return nodes, [values[a:b] for a, b in zip(offsets, offsets[1:])]


def _cosines(vectors: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    a = np.array([vectors[k] for k in left])
    b = a if left is right else np.array([vectors[k] for k in right])
    lengths = np.outer(np.sqrt(np.einsum("ij,ij->i", a, a)), np.sqrt(np.einsum("ij,ij->i", b, b)))
    return a @ b.T / lengths


def _table_keys(tables: int, bits: int):
    """Hash keys of vectors: for each table, the signs of ``bits`` random projections."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            nodes, vectors = _vectors(pa.Table.from_batches([batch]))
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                if size not in planes:
                    planes[size] = np.random.default_rng([SEED, int(size)]).standard_normal((int(size), tables * bits))
                own = np.flatnonzero(sizes == size)
                signs = np.array([vectors[k] for k in own]) @ planes[size] > 0
                values = signs.reshape(len(own), tables, bits) @ weights
                yield pa.record_batch([nodes[own], pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), tables).cast(pa.list_(pa.int64()))],
                                      names=["node", "keys"])
    return keys


def link_near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES, bits: int = BITS) -> DataFrame:
    """vec_id, n_links, component_id and kept of each vector in ``vectors`` (vec_id, embedding, label).

    Two vectors are linked when their labels and dimensions are equal and their
    cosine in double precision is at least ``min_cosine``. ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest vec_id
    reachable by links and ``kept`` marks that vector. A NULL label, and a vector
    that is NULL, empty, zero or has NULL or non-finite parts, links with nothing.
    Rows that repeat a vec_id count as one vector (the least by label, then
    values); a NULL vec_id stands alone. Other columns are ignored.

    Add ``bits`` for corpora of billions of vectors, and ``tables`` with them.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("node"), F.struct(
        F.col("label").alias("label"), F.col("embedding").cast("array<double>").alias("vector")).alias("own"))
    unique = rows.where("node is not null").groupBy("node").agg(F.min("own").alias("own"))
    finite = F.forall("own.vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = materialize(
        unique.where(F.col("own.label").isNotNull() & finite & F.exists("own.vector", lambda x: x != 0)).select("node", "own.label", "own.vector")
        .withColumns({"hash": F.xxhash64("label", "vector"), "other_hash": F.xxhash64(F.lit(SEED), "label", "vector")}), "vectors")
    # Equal vectors with equal labels are one node from here on, named by the least of their ids, so copies cost nothing more.
    same = ["hash", "other_hash"]
    classes = materialize(usable.groupBy(*same).agg(F.min("node").alias("node"), F.count("*").alias("copies")), "vector-classes")
    distinct = materialize(usable.drop(*same).join(classes.select("node", "copies"), "node"), "distinct-vectors")

    keys = distinct.select("node", "vector").mapInArrow(_table_keys(tables, bits), "node long, keys array<long>")
    buckets = (keys.join(distinct.select("node", "label", F.size("vector").alias("size")), "node")
               .select("node", "label", "size", F.posexplode("keys").alias("table", "key"))
               .select("node", F.xxhash64("label", "size", "table", "key").alias("bucket")))

    def connect(arrays, left, right):
        nodes, values = arrays
        a, b = np.nonzero(_cosines(values, left, right) >= min_cosine)
        a, b = left[a], right[b]
        a, b = a[a != b], b[a != b]
        if not len(a):
            return None
        near, places = np.unique(np.concatenate([a, b]), return_inverse=True)
        roots = local_roots(len(near), places[:len(a)], places[len(a):])
        moved = roots != np.arange(len(near))
        return nodes[near[moved]], nodes[near[roots[moved]]]

    def vectors_and_copies(table):
        return *_vectors(table), table.column("copies").to_numpy()

    def count(arrays, left, right):
        nodes, values, copies = arrays
        near = _cosines(values, left, right) >= min_cosine
        if left is right:
            np.fill_diagonal(near, False)
            return nodes[left], near @ copies[left]
        return np.concatenate([nodes[left], nodes[right]]), np.concatenate([near @ copies[right], near.T @ copies[left]])

    values = distinct.select("node", "vector")
    links = run_comparisons(deal_groups(materialize(buckets, "buckets")).join(values, "node"), _vectors, connect, "a long, b long")
    components = materialize(connected_components(links), "vector-components")
    dealt = deal_groups(components.select("node", F.xxhash64("component").alias("bucket")))
    counts = (run_comparisons(dealt.join(distinct.select("node", "vector", "copies"), "node"), vectors_and_copies, count, "node long, n long")
              .groupBy("node").agg(F.sum("n").alias("n")))
    linked = classes.join(components, "node", "left").join(counts, "node", "left").select(
        *same, F.coalesce("component", "node").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    known = unique.select("node").join(usable.select("node", *same).join(linked, same).drop(*same), "node", "left")
    alone = rows.where("node is null").select("node", F.lit(None).cast("long").alias("component"), F.lit(None).cast("long").alias("n"))
    component = F.coalesce("component", "node")
    return known.unionByName(alone).select(
        F.col("node").alias("vec_id"), F.coalesce("n", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.col("node").eqNullSafe(component).alias("kept"))


def run_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
