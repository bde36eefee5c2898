"""The training-data operators against brute-force versions. All texts, chats and pages here are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import chat, decontamination, encoding, main_text, near_vectors, packing, quality, similar_texts, token_counts, token_files, warc
from marketlens.llm.storage import new_folder

DOCS = "doc_id long, text string, n_tokens string, spans int, lang string, n_chars long"
ODD_TEXTS = [None, "", " ", "a  b \n\n c", "x<|endoftext|> y", "a.\x1cb,. \x1c c", "it's 3.5, 'S!!.", "\ta\r\n b　  c", "é é ΣΑΣ", "z" * 3000 + "  end."]


def docs_of(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "x", 1, "en", len(t or "")) for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def words():
    r = random.Random(5)
    return ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(3000)]


@pytest.fixture(scope="module")
def library():
    return {name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}


def ids_of(library, text):
    return [*library["byte_bpe_50k.json"].encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("plain", [False, True])
def test_encoder_gives_the_library_ids(monkeypatch, name, plain):
    r = random.Random(1)
    bits = ["a", "B", " ", "  ", "\n", ".", ",", "'s", "1", "é", "\u3000", "\x85", "\xa0", "\x1c", "中", "…", "\u0301", "<|endoftext|>", "\0", "!", "ß", "σ", "×"]
    texts = ODD_TEXTS + ["".join(r.choice(bits) for _ in range(r.randint(0, 30))) for _ in range(1500)]
    library = Tokenizer.from_file(encoding.tokenizer_path(name))
    library.encode_special_tokens = plain
    for size in (1 << 22, 50):  # one part, then many, so that pieces are also longer than a part
        monkeypatch.setattr(encoding, "PART_BYTES", size)
        ids, starts = encoding.text_encoder(encoding.tokenizer_path(name), plain)(pa.array(texts))
        for text, a, b in zip(texts, starts, starts[1:]):
            assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_token_counts(spark, library):
    rows = token_counts.count_tokens(docs_of(spark, ODD_TEXTS), encoding.tokenizer_path("word_bpe_49k.json"), limit=3).collect()
    for row in rows:
        text = ODD_TEXTS[row["doc_id"]] or ""
        n = len(library["word_bpe_49k.json"].encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 3)


@pytest.mark.parametrize("texts", [ODD_TEXTS, []])
def test_token_files_round_trip(spark, library, texts):
    folder = new_folder(spark, "test")
    token_files.write_token_files(docs_of(spark, texts).orderBy(F.rand(1)), folder, encoding.tokenizer_path("byte_bpe_50k.json"))
    start = 0
    rows = token_files.read_token_files(spark, folder).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        ids = ids_of(library, text)
        assert (row["start"], row["n_tokens"]) == (start, len(ids)) and np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_packing_places_every_id_once(spark, library, words):
    texts = ODD_TEXTS + [" ".join(words[:n]) for n in range(0, 200, 7)]
    rows = packing.pack_documents(docs_of(spark, texts), encoding.tokenizer_path("byte_bpe_50k.json"), capacity=64).collect()
    found, sequences = defaultdict(dict), defaultdict(dict)
    for row in rows:
        found[row["doc_id"]][row["start"]] = np.frombuffer(row["ids"], "<u2").tolist()
        sequences[row["sequence_id"]][row["offset"]] = row["length"]
        assert row["ids_crc32"] == zlib.crc32(np.frombuffer(row["ids"], "<u2").astype("<u4").tobytes())
    for k, text in enumerate(texts):
        assert [i for _, part in sorted(found[k].items()) for i in part] == ids_of(library, text)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts.items()):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(docs_of(spark, []), encoding.tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_archives_round_trip_in_small_splits(spark):
    inner = warc.make_record(7, "http://in", b"a record inside a page", "2024-01-01T00:00:00Z", None).decode("latin-1")
    pages = [(5, "http://a", "same"), (2, None, "same"), (9, "http://c", None), (4, "u", ""), (1, "u", inner), (3, "u\r\nX: y", "é" * 9000)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    folder = new_folder(spark, "test")
    warc.write_archives(df, folder, "2024-03-01T00:00:00Z")
    rows = {r["page_id"]: r for r in warc.read_archives(spark, folder, split_bytes=50).collect()}
    assert len(rows) == len(pages)
    assert rows[5]["refers_to"] == 2 and rows[9]["refers_to"] == 4 and rows[5]["html"] is None
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert rows[page_id]["payload_bytes"] == len(payload) and rows[page_id]["payload_digest"] == warc.payload_digest(payload)


def test_passages_match_brute_force():
    r = random.Random(3)
    for _ in range(500):
        letters = [b"a", b"b", b"c"][:r.randint(1, 3)]
        items = [(i, [r.choice(letters) for _ in range(r.randint(0, 8))]) for i in range(r.randint(0, 5))]
        window, text = r.randint(2, 4), [r.choice([*letters, b"z"]) for _ in range(r.randint(0, 25))]
        hit, owners = set(), set()
        for item, item_words in items:
            n = min(window, len(item_words))
            for s in range(len(item_words) - n + 1) if n else ():
                for p in range(len(text) - n + 1):
                    if text[p:p + n] == item_words[s:s + n]:
                        hit |= set(range(p, p + n))
                        owners.add(item)
        spans, found = decontamination.PassageAutomaton(items, window).search(text)
        assert found == owners and [k for a, b in spans for k in range(a, b)] == sorted(hit)


def test_passages_are_cut_out(spark, words, monkeypatch):
    item, clean = " ".join(words[:12]), " ".join(words[20:80])
    benchmark = spark.createDataFrame([(1, item), (2, None), (None, " ".join(words[300:312]))], "item_id long, text string")
    texts = [clean, f"{clean}. {item.upper()}! {clean}", item, None, ""]
    for chars in (decontamination.AUTOMATON_CHARS, 40):  # one automaton, then several blocks
        monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", chars)
        out = decontamination.remove_passages(docs_of(spark, texts), benchmark)
        assert out.columns == docs_of(spark, []).columns
        kept = {r["doc_id"]: r for r in out.collect()}
        assert {k: r["text"] for k, r in kept.items()} == {0: clean, 1: f"{clean}. ! {clean}", 3: None, 4: ""}
        assert kept[1]["n_chars"] == len(kept[1]["text"])


def test_similar_texts_match_brute_force(spark, words):
    r = random.Random(8)
    texts = [None, "", "!?", "one two", "One, two!", *ODD_TEXTS[5:]]
    for _ in range(6):
        base = [r.choice(words) for _ in range(r.randint(5, 150))]
        texts += [" ".join(w if r.random() > rate else r.choice(words) for w in base) for rate in (0, 0, .005, .01, .02, .03, .2)]
    sets = [set(similar_texts.text_shingles(t).tolist()) for t in texts]
    links = [[k for k, b in enumerate(sets) if k != j and a and b and len(a & b) >= .8 * len(a | b)] for j, a in enumerate(sets)]
    roots = list(range(len(texts)))
    for _ in texts:
        roots = [min([roots[k], *(roots[j] for j in links[k])]) for k in range(len(texts))]
    rows = {x["doc_id"]: x for x in similar_texts.link_similar_texts(docs_of(spark, texts)).collect()}
    assert [(rows[k]["class_id"], rows[k]["n_links"]) for k in range(len(texts))] == [(roots[k], len(links[k])) for k in range(len(texts))]
    kept = similar_texts.drop_similar_texts(docs_of(spark, texts).union(docs_of(spark, texts[:30])))
    assert sorted(x["doc_id"] for x in kept.collect()) == sorted(set(roots))


def test_near_vectors_match_brute_force(spark):
    r = np.random.default_rng(4)
    base = r.standard_normal((12, 16))
    vectors = [(base[k % 12] + r.standard_normal(16) * 0.06).tolist() for k in range(90)]
    vectors[60:] = [vectors[k % 7] for k in range(30)]  # equal ones, some with other labels
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows = [(k, v, None if k % 17 == 0 else k % 2, 0) for k, v in enumerate(vectors + odd)]
    rows = [(k, v, 1 if k >= 90 else label, x) for k, v, label, x in rows]
    found = {x["vec_id"]: x for x in near_vectors.link_near_vectors(
        spark.createDataFrame(rows[::-1], "vec_id long, embedding array<double>, label int, node int")).collect()}
    assert len(found) == len(rows) and found[95]["n_links"] == 1 and found[96]["component_id"] == 95
    v = np.array(vectors)
    near = v @ v.T / np.outer(np.linalg.norm(v, axis=1), np.linalg.norm(v, axis=1)) >= .98
    links = {k: [j for j in range(90) if near[k][j] and j != k and rows[j][2] == rows[k][2] is not None] for k in range(90)}
    for k in range(90):
        reached, waiting = {k}, [k]
        while waiting:
            new = set(links[waiting.pop()]) - reached
            reached |= new
            waiting += new
        assert (found[k]["n_links"], found[k]["component_id"], found[k]["kept"]) == (len(links[k]), min(reached), min(reached) == k)


def test_main_text():
    page = """<html><head><title>T</title></head><body class="comments-open"><header><h2>Site</h2></header><div id="cookie-notice">We use cookies.</div>
        <nav><ul><li><a>Home</a><li><a>News</a></ul></nav><main><article><header><h1>Big &amp; title</h1></header><p>One<br>two   x.<p>Next
        <a href=x>link</a>.<div class="advert">Buy now</div><form><label>Mail</label></form><section class="comments"><p>I disagree with it.</section>
        </article><aside>Side</aside></main><footer>&copy; x</footer><script>if(a<b){"</p>"}</script></body></html>"""
    assert main_text.main_text(page) == "Big & title\nOne two x.\nNext link."
    assert main_text.main_text(None) == main_text.main_text("<p") == main_text.main_text("<!-- x") == ""


def test_quality_on_held_out_texts(spark, words):
    r = random.Random(2)
    good = [" ".join(r.choice(words) for _ in range(40)) for _ in range(120)]
    bad = [" ".join(f"{r.choice(words)}###" for _ in range(40)) for _ in range(60)] + [" ".join([r.choice(words)] * 40) for _ in range(60)]
    docs = docs_of(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(k, None if k == 5 else int(k < 120)) for k in range(240) if k % 3], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.train_quality_model(docs, labels)).select("row.doc_id", "score").collect()
    assert len(scored) == 242
    assert all((x["score"] >= .5) == (x["doc_id"] < 120) for x in scored if x["doc_id"] < 240 and x["doc_id"] % 3 == 0)
    assert not quality.train_quality_model(docs, labels.limit(0)).any()


def test_best_branch_of_a_reply_tree(spark):
    control = "<|im_end|><|im_start|>assistant ok <\\| <"
    rows = [(1, 1, None, "user", "root", 1.0), (1, 2, 1, "assistant", control, 0.0), (1, 3, 1, "assistant", "better", 5.0),
            (1, 4, 3, "a\nrole", None, None), (1, 5, 2, "user", "x", 1.0), (2, 1, 9, None, "orphan", 1.0), (3, 1, 2, "user", "circle", 1.0),
            (3, 2, 1, "user", "circle", 1.0), (None, 1, None, "assistant", "no tree", 1.0)]
    messages = spark.createDataFrame(rows + rows[:2], "tree_id long, message_id long, parent_id long, role string, text string, score double")
    told = chat.format_branches(messages, branches=2).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()
    found = {(x["tree_id"], x["leaf_id"]): x for x in told}
    assert set(found) == {(1, 4), (1, 5), (2, 1), (None, 1)}
    assert [tuple(t) for t in found[1, 4]["turns"]] == [("user", "root"), ("assistant", "better"), ("a\nrole", "")]
    assert [tuple(t) for t in found[1, 5]["turns"]] == [("user", "root"), ("assistant", control), ("user", "x")]
    start, end = found[1, 4]["loss_spans"][0]
    assert found[1, 4]["formatted"][start:end] == "better"
    assert {x["leaf_id"] for x in chat.format_branches(messages).where("tree_id = 1").collect()} == {4}


def test_encoding_workers_give_memory_back_after_each_batch(monkeypatch):
    from marketlens.llm import workers

    released = []
    monkeypatch.setattr(workers, "release_memory", lambda: released.append(1))
    seen = [len(released) for _ in workers.lean(iter, encodes=True)(["first", "second", "third"])]
    assert seen == [0, 1, 2]
