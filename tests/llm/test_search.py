"""Ranked search against scoring every document. All texts here are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np

from marketlens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(CAPITALS))


def brute_force(docs, queries, top=10):
    counts = [(key, Counter(terms_of(text))) for key, text in docs]
    n = sum(1 for _, c in counts if c)
    every = sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    out = []
    for item, wanted in queries.items():
        weights = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) for w in wanted}
        found = []
        for key, c in counts:
            length = 10 + 90 * sum(c.values()) * n // max(1, every)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t, w in weights.items() if c[t])
            found += [(-score, key)] if score > 0 else []
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:top], 1)]
    return sorted(out, key=str)


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 300, 1 << 40, 5, (1 << 62) - 1])
    packed, sizes = search.pack_numbers(values)
    assert search.unpack_numbers(packed).tolist() == values.tolist() and sizes.sum() == len(packed)


def test_search_matches_brute_force(spark, monkeypatch):
    r = random.Random(4)
    words = [f"w{k}" for k in range(300)] + ["Été", "naïve", "MiXed", "中文", "7"]
    rare = [1 / (k + 1) for k in range(len(words))]
    texts = [" ".join(r.choices(words, rare, k=r.choice([0, 1, 3, 30, 30, 200]))) for _ in range(700)]
    texts += [None, "", "!?", "w1-w2", "w3" * 5000, texts[5], texts[5], "tie one", "tie two", "Tie,one"]
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)] + [(3, texts[3], "x", 1), (None, "w1", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, term string, n int")
    items = [(k, " ".join(r.choices(words, rare, k=r.randint(1, 25)))) for k in range(40)]
    items += [(100, None), (101, "nowhere"), (102, "TIE"), (103, "w1 w1 w2"), (103, "w250"), (None, "w7 w8")]
    queries = spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, score int")
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms_of(text))
    expected = brute_force([(k, t) for k, t, *_ in rows if k is not None], wanted)
    for size, block, group in ((1 << 24, 128, 500), (3000, 4, 7)):  # long lists, then many segments, blocks and groups
        monkeypatch.setattr(search, "SEGMENT_BYTES", size)
        monkeypatch.setattr(search, "BLOCK_DOCS", block)
        monkeypatch.setattr(search, "GROUPED_QUERIES", group)
        found = search.search_index(search.build_index(docs.repartition(3)), queries).collect()
        assert sorted(map(tuple, found), key=str) == expected


def test_blocks_that_cannot_matter_stay_packed():
    import pyarrow as pa

    texts = ["rare common"] * 12 + ["common"] * 3000
    batch = search._index_segment(0, np.arange(len(texts)), pa.array(texts))
    segment = search.Segment(pa.Table.from_batches([batch]), lambda counts, lengths: 1000 * counts // (counts + lengths))
    unpacked = []
    segment.unpack, plain = (lambda blocks: unpacked.append(len(blocks)) or plain(blocks)), segment.unpack
    ids, _ = segment.best([("rare", 900), ("common", 1)], 10)
    assert ids.tolist() == list(range(10)) and sum(unpacked) == 2  # one block of each list


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for some, asked in ((docs.limit(0), items), (docs, items.limit(0))):
        assert search.search_index(search.build_index(some), asked).count() == 0
