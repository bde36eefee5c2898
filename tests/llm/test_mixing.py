"""Source mixes against their targets and a brute-force flow. All texts here are made up for the tests."""

import itertools
import random
import re

from pyspark.sql import functions as F

from marketlens.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, taken int"


def test_targets_are_shared_again():
    sizes = {"a": 10, "b": 1000, "c": 90, None: 0}
    targets = mixing.share_targets(sizes, {"a": 5, "b": 2, "c": 1, None: 5}, 1100)
    # "c" would get a third of the 1070 left by "a", which is too much for it as well.
    assert targets == {"a": 30, None: 0, "c": 270, "b": 800}


def test_flow_repeats_as_little_as_possible():
    r = random.Random(6)
    for _ in range(60):
        patterns = [("a",), ("b",), ("a", "b")]
        supply = {p: r.randint(0, 3) for p in patterns}
        demand = {s: r.randint(0, 8) for s in "ab"}
        flow = mixing.cheapest_flow(supply, demand)
        arcs = [(p, s) for p in patterns for s in p]

        def cost(given):
            """Words that miss their source first, then the price of repetitions; None where a limit is broken."""
            used = {p: sum(given.get((p, s), 0) for s in p) for p in patterns}
            got = {s: sum(given.get((p, s), 0) for p in patterns if s in p) for s in demand}
            if any(used[p] > 3 * supply[p] for p in patterns) or any(got[s] > demand[s] for s in demand):
                return None
            price = sum(max(0, used[p] - k * supply[p]) for p in patterns for k in (1, 2))
            return sum(demand.values()) - sum(got.values()), price

        every = (cost(dict(zip(arcs, x))) for x in itertools.product(*(range(min(3 * supply[p], demand[s]) + 1) for p, s in arcs)))
        assert cost(flow) == min(c for c in every if c)


def test_mix_meets_its_targets(spark):
    r = random.Random(7)
    rows = [(k, " ".join(["wörd"] * r.choice([0, 1, 5, 40, 700])), r.choice(["a", "a", "a", "b", "c", None]), "x", 1) for k in range(300)]
    rows += [(k, None, "b", "x", 1) for k in range(300, 303)] + [(900, "one\x0btwo\xa0three four", "only", "x", 1)] + rows[:5]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_documents(docs, F.array("source"))
    found = mixed.collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_documents(docs.repartition(7), F.array("source")).collect()))
    assert len(found) == len(rows)
    taken, sizes = {}, {}
    for x in found:
        source = x["sources"][0]
        assert 0 <= x["taken"] <= 3 * x["size"]
        taken[source["name"]] = taken.get(source["name"], 0) + x["taken"]
        sizes[source["name"]] = (source["size"], source["target"])
    for k, text, source, *_ in rows:
        assert next(x["size"] for x in found if x["doc_id"] == k) == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert abs(sum(t for _, t in sizes.values()) - sum(s for s, _ in sizes.values())) < 1e-6
    for source, (size, target) in sizes.items():
        assert target <= 3 * size and abs(taken[source] - target) <= 2
    texts = mixing.repeat_texts(docs, mixed).groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD))).alias("n"))
    want = {x["doc_id"]: x["taken"] for x in found if x["taken"]}
    assert {x["doc_id"]: x["n"] for x in texts.collect()} == want


def test_overlapping_sources_and_empty_tables(spark):
    rows = [(1, "a b c d", ["x"]), (2, "e f g h", ["x", "y"]), (3, "i j", []), (4, "k l", None), (5, "m n o p", ["y", "y"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups array<string>")
    found = {x["doc_id"]: x["taken"] for x in mixing.mix_documents(docs, F.col("groups"), weights=(1,)).collect()}
    assert found == {1: 4, 2: 4, 3: 0, 4: 0, 5: 4}
    assert mixing.mix_documents(docs.limit(0), F.col("groups")).count() == 0
