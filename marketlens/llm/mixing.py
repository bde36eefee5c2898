"""Mix documents from several sources so that each source gives its share of the words.

A document may belong to several sources. Documents with the same memberships are
one node of a flow network: words flow from there to the sources, each of which
takes its target. Taking a document's words once costs nothing, every further time
costs more than the one before, so the cheapest flow repeats as little as it can.
The network is as small as the number of distinct memberships; which documents it
takes is then decided by a seeded order, with sums over hash ranges.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import materialize
from marketlens.operators.joins import broadcast_if_small

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 20240304
WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 12

Node = tuple[str, object]


def share_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float,
                  max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Split ``total`` over the sources by weight, none above ``max_repeats`` times its size.

    What a source cannot take is shared again by weight among the others.
    """
    targets: dict[str | None, float] = {}
    open_sources = list(sizes)
    while open_sources:
        left, weight = total - sum(targets.values()), sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if left * weights[s] / weight >= max_repeats * sizes[s]]
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_sources}
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def cheapest_flow(supply: Mapping[tuple, int], demand: Mapping[str | None, int], max_repeats: int = MAX_REPEATS) -> dict[tuple[tuple, str | None], int]:
    """Words that each membership pattern gives to each source, repeating as few as the demands allow.

    Only the arcs out of the start cost anything, and no shortest path comes back
    to it. A path therefore costs what its first arc costs, and the cheapest flow
    is found by filling up with first uses, then with second ones, and so on.
    """
    room: dict[tuple[Node, Node], int] = defaultdict(int)
    near: dict[Node, list[Node]] = defaultdict(list)
    start, end = ("start", None), ("end", None)

    def connect(a: Node, b: Node, size: int) -> None:
        room[a, b] += size
        near[a].append(b)
        near[b].append(a)

    for source, words in demand.items():
        connect(("source", source), end, words)
    for pattern in supply:
        connect(start, ("pattern", pattern), 0)
        for source in pattern:
            connect(("pattern", pattern), ("source", source), max_repeats * supply[pattern])
    for _ in range(max_repeats):
        for pattern, words in supply.items():
            room[start, ("pattern", pattern)] += words
        while True:
            came: dict[Node, Node] = {start: start}
            queue = deque([start])
            while queue and end not in came:
                at = queue.popleft()
                for to in near[at]:
                    if to not in came and room[at, to] > 0:
                        came[to] = at
                        queue.append(to)
            if end not in came:
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = [(a, b) for b, a in zip(path, path[1:])]
            size = min(room[step] for step in steps)
            for a, b in steps:
                room[a, b] -= size
                room[b, a] += size
    return {(pattern, source): given for pattern in supply for source in pattern
            if (given := room[("source", source), ("pattern", pattern)]) > 0}


def _seeded_words(docs: DataFrame, wanted: DataFrame, rows: int) -> DataFrame:
    """``docs`` (pattern, size, place) with ``extra``: what a pass over each pattern in order of ``place`` takes of them.

    ``wanted`` says how many words (rest) a pass takes of which pattern. Sums over
    ranges of ``place`` find the range where it ends, sums over finer ranges in that
    one, and only the few documents of the last range are put in order one by one.
    """
    ended = wanted.select("pattern", "rest", F.lit(0).cast("long").alias("range"), F.lit(0).cast("long").alias("before"))
    for level in (1, 2):
        own = F.shiftrightunsigned("place", 64 - RANGE_BITS * level)
        ranges = (docs.select("pattern", "size", own.alias("own")).join(broadcast_if_small(ended, rows=rows), "pattern")
                  .where(F.shiftright("own", RANGE_BITS) == F.col("range"))
                  .groupBy("pattern", "rest", "before", "own").agg(F.sum("size").alias("words")))
        after = F.col("before") + F.sum("words").over(Window.partitionBy("pattern").orderBy("own"))
        ended = materialize(
            ranges.select("pattern", "rest", "own", "words", after.alias("after")).where("after >= rest")
            .groupBy("pattern", "rest").agg(F.min_by(F.struct("own", (F.col("after") - F.col("words")).alias("before")), "own").alias("at"))
            .select("pattern", "rest", F.col("at.own").alias("range"), "at.before"), "mix-ranges")
    own = F.shiftrightunsigned("place", 64 - 2 * RANGE_BITS)
    edge = docs.join(broadcast_if_small(ended, rows=rows), "pattern").where(own == F.col("range"))
    # Repeated rows share a place, and evenly what is taken there.
    places = edge.groupBy("pattern", "rest", "before", "place").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    left = F.col("rest") - F.col("before") - F.sum("words").over(Window.partitionBy("pattern").orderBy("place")) + F.col("words")
    last = materialize(places.select("pattern", "place", "words", "rows", left.alias("left")).where("left > 0")
                       .selectExpr("pattern", "place", "least(left, words) div rows AS part"), "mix-ends")
    bounds = ended.select("pattern", F.col("range").alias("last"))
    return (docs.join(broadcast_if_small(bounds, rows=rows), "pattern", "left")
            .join(broadcast_if_small(last), ["pattern", "place"], "left")
            .withColumn("extra", F.when(own < F.col("last"), F.col("size")).otherwise(F.coalesce("part", F.lit(0)))).drop("last", "part"))


def mix_documents(docs: DataFrame, sources: Column, weights: Sequence[float] = WEIGHTS, total_share: float = 1.0,
                  max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """doc_id, size, sources and taken of each row of ``docs`` (doc_id, text).

    ``sources`` gives each document's memberships as an array of text; NULL is a
    source too, and a document without any is never taken. ``size`` is its number
    of words. The sources in code point order, NULL last, weigh ``weights``, over and
    over, and share ``total_share`` of all words (see :func:`share_targets`). The
    column ``sources`` has for each membership its name, its size (all words that
    belong to it) and its target (words that it is to give).

    ``taken`` is how many of its words the mix uses: whole copies, and for the one
    document where a pass over its pattern ends only a part. No document is used more than
    ``max_repeats`` times. The choice depends on ids, texts and ``seed`` alone.
    Texts that are NULL or without words have size 0. Repeated rows share what is
    taken of them evenly. Other columns are ignored.

    The driver gets one row for each distinct set of memberships; their number is
    that of sources where these do not overlap.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    sized = materialize(docs.select(
        "doc_id", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.array_sort(F.array_distinct(sources.cast("array<string>"))).alias("names"),
        F.xxhash64(F.lit(seed), "doc_id", text).alias("place")), "mix-sizes")
    supply = {tuple(row["names"]): row["size"] for row in sized.where(F.size("names") > 0).groupBy("names").agg(F.sum("size").alias("size")).collect()}
    names = sorted({name for pattern in supply for name in pattern}, key=lambda name: (name is None, name or ""))
    sizes = {name: sum(size for pattern, size in supply.items() if name in pattern) for name in names}
    targets = share_targets(sizes, {name: weights[k % len(weights)] for k, name in enumerate(names)},
                            total_share * sum(supply.values()), max_repeats)
    given: dict[tuple, int] = defaultdict(int)
    for (pattern, _), words in cheapest_flow(supply, {name: round(words) for name, words in targets.items()}, max_repeats).items():
        given[pattern] += words
    plan = spark.createDataFrame(
        [(k, list(pattern), [(name, sizes[name], targets[name]) for name in pattern], *divmod(given[pattern], max(1, size)))
         for k, (pattern, size) in enumerate(supply.items())],
        "pattern long, own array<string>, sources array<struct<name: string, size: long, target: double>>, copies long, rest long")
    known = sized.join(broadcast_if_small(plan.drop("rest"), rows=len(supply)), F.col("names").eqNullSafe(F.col("own")), "left")
    chosen = _seeded_words(known, plan.where("rest > 0").select("pattern", "rest"), len(supply))
    return chosen.select("doc_id", "size", "sources",
                         (F.coalesce("copies", F.lit(0)) * F.col("size") + F.col("extra")).cast("long").alias("taken"))


def repeat_texts(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The texts of a mix: ``docs`` joined to ``mixed`` on doc_id, a row for each copy (doc_id, copy, text).

    The last copy ends where the mix takes only a part of the document, after a whole word.
    """
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size"))))
    rows = (docs.where("doc_id is not null").select("doc_id", "text").dropDuplicates(["doc_id"])
            .join(mixed.where("taken > 0").select("doc_id", "size", "taken").dropDuplicates(["doc_id"]), "doc_id")
            .select("*", copies.alias("copy")))
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"([\x20\x09-\x0D]*{WORD})"), 1), 1, words.cast("int")), "")
    return rows.select("doc_id", "copy", F.when(words == F.col("size"), F.col("text")).otherwise(part).alias("text"))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix takes in which every source has its weighted share of all words."""
    mixed = mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), F.array("source"))
    own = F.col("sources")[0]
    return mixed.select("doc_id", "size", own["size"].alias("source_size"), own["target"].alias("target"), "taken")
