"""Token alignments against a brute-force version. All texts here are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlens.llm import alignment
from marketlens.llm.encoding import tokenizer_path

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
BITS = ["the", "ing", "x", "Z", " ", "  ", "\n", "\t", ".", "1", "é", "　", "\xa0", "中", "🙂", "\0", "<|endoftext|>", "<s>", "<0x41>", "́"]


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(tokenizer_path(A), tokenizer_path(B))


def random_texts(count, bits=BITS, most=40):
    r = random.Random(9)
    return ["".join(r.choice(bits) for _ in range(r.randint(1, most))) for _ in range(count)]


def brute_force(texts):
    """Groups and linked pairs of each text, from the libraries' ids and each token's bytes."""
    a_model, b_model = Tokenizer.from_file(tokenizer_path(A)), SentencePieceProcessor(model_file=tokenizer_path(B))
    a_model.encode_special_tokens = True
    found = []
    for text in texts:
        data = b" " + (text or "").encode()
        a = [(x, a_model.id_to_token(x)) for x in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(x, bytes([int(p[3:5], 16)]) if b_model.is_byte(x) else p.replace("▁", " ").encode())
             for x in b_model.encode(text or "") for p in [b_model.id_to_piece(x)]]
        if not text or b"".join(x for _, x in b) != data:
            found.append(([], [], "", Counter()))
            continue

        def ranges(tokens):
            at, out = 0, []
            for _, x in tokens:
                out.append((at, at := at + len(x)))
            return out

        ra, rb = ranges(a), ranges(b)
        ends = sorted({e for _, e in ra} & {e for _, e in rb})
        groups = ";".join(",".join(str(x) for (x, _), (_, e) in zip(a, ra) if low < e <= high) + "|" + ",".join(
            str(x) for (x, _), (_, e) in zip(b, rb) if low < e <= high) for low, high in zip([0, *ends], ends))
        links = Counter((x, y) for (x, _), (s, e) in zip(a, ra) for (y, _), (t, f) in zip(b, rb) if s < f and t < e)
        found.append((a, b, groups, links))
    return found


def test_alignments_match_brute_force(spark):
    texts = [None, "", " ", "a▁b", "plain words only", "one.\r\ntwo {\r\n\tx;\r\n}\r\n", *random_texts(250), "x" * 500, *random_texts(2, most=1500)]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)] + [(4, texts[4], "x", 1)], "doc_id long, text string, groups string, row int")
    texts = [*texts, texts[4]]
    expected = brute_force(texts)
    total = sum((links for *_, links in expected), Counter())
    highest = Counter()
    for (_, y), n in total.items():
        highest[y] = max(highest[y], n)
    for size in (1 << 20, 64):  # whole texts, then ranges of a few words
        aligned = alignment.align_tokens(docs, tokenizer_path(A), tokenizer_path(B), size)
        aligned = aligned.withColumn("row", F.xxhash64("doc_id", "groups")).checkpoint()
        rows = aligned.dropDuplicates(["doc_id"]).collect()
        assert len(rows) == len(texts) - 1 and aligned.count() == len(texts)
        for row in rows:
            a, b, groups, links = expected[row["doc_id"]]
            assert (row["n_a"], row["n_b"], row["n_links"], row["groups"]) == (len(a), len(b), sum(links.values()), groups), texts[row["doc_id"]]
            assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
            assert {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(row["pairs"], row["counts"])} == links
        numbered = aligned.drop("row").withColumn("row", F.monotonically_increasing_id()).checkpoint()
        scored = {x["doc_id"]: x for x in numbered.join(alignment.score_links(numbered), "row").collect()}
        for k, (*_, links) in enumerate(expected[:-1]):
            if links:
                assert scored[k]["count_sum"] == sum(n * total[p] for p, n in links.items())
                assert scored[k]["n_best"] == sum(n for p, n in links.items() if total[p] == highest[p[1]])
    assert alignment.align_tokens(docs.limit(0), tokenizer_path(A), tokenizer_path(B)).count() == 0


def test_fragments_join_in_any_bracketing(aligner):
    r = random.Random(3)
    for text in random_texts(60, BITS[:14]):
        runs = [side.encoder(pa.array([" " + text]))[0] for side in (aligner.a, aligner.b)]
        cuts = sorted(r.sample(range(1, 2 + len(text)), min(4, len(text))))
        parts = []
        for low, high in zip([0, *cuts], [*cuts, 10**6]):
            own = []
            for side, ids in zip((aligner.a, aligner.b), runs):
                starts = np.cumsum(side.lengths[ids]) - side.lengths[ids]
                some = slice(*np.searchsorted(starts, [low, high]))
                own.append(alignment.Run(int(starts[some][0]) if len(starts[some]) else low, ids[some]))
            parts.append(aligner.fragment(*own))

        def joined(some):
            if len(some) == 1:
                return some[0]
            at = r.randint(1, len(some) - 1)
            return aligner.join(joined(some[:at]), joined(some[at:]))

        found = {repr(joined(parts)) for _ in range(6)}
        assert len(found) == 1 and found == {repr(aligner.fragment(*(alignment.Run(0, ids) for ids in runs)))}
