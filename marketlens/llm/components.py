"""Connected components of graphs too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import materialize


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the first row that it reaches over the links left[i] - right[i]."""
    roots = np.arange(size)
    while True:
        least = np.minimum(roots[left], roots[right])
        new = roots.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if np.array_equal(new, roots):
            return roots
        roots = new


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long) that has a link to another node.

    The component is its smallest node. Each round points every node's larger
    neighbours at its smallest one, then its smaller neighbours likewise, until
    all links lead straight to the smallest node; the number of rounds grows with
    the logarithm of the graph. Only one summary row per round reaches the driver.
    Links with a NULL end are ignored.
    """
    def distinct(rows: DataFrame) -> DataFrame:
        return rows.where("a <> b").distinct()

    edges = materialize(distinct(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null")), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = distinct(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(distinct(
            larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b")))), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
