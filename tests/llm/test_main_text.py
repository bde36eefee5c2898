"""Main-text extraction: its cut against brute force, and pages made up for the tests."""

import itertools
import random
import time

import pytest

from marketlens.llm import main_text as m

PROSE = "Prose goes on for a while, and then a little longer, until it fills more than a line. "


def disagreement(gains, edges, kept):
    return (sum(g for g, k in zip(gains, kept) if g > 0 and not k) - sum(g for g, k in zip(gains, kept) if g < 0 and k)
            + sum(capacity for a, b, capacity in edges if kept[a] != kept[b]))


def test_cut_has_the_least_disagreement():
    r = random.Random(3)
    for _ in range(300):
        n = r.randint(1, 8)
        gains = [r.randint(-30, 30) for _ in range(n)]
        edges = [(k - 1, k, r.randint(0, 20)) for k in range(1, n)] + [(0, r.randrange(1, n), r.randint(0, 20)) for _ in range(r.randint(0, 3)) if n > 1]
        least = min(disagreement(gains, edges, kept) for kept in itertools.product([False, True], repeat=n))
        assert disagreement(gains, edges, m.source_side(gains, edges)) == least
    assert m.source_side([], []) == []


@pytest.mark.parametrize("page, text", [
    ('<article><p>One.</p><div class="related-work"><p>Smith did this.</p></div></article>', "One.\nSmith did this."),
    ('<article><p>One.</p><div class="search-results"><p>Nine were found.</p></div></article>', "One.\nNine were found."),
    ('<article><p>One.</p><div class="notice">Log in.</div><ol class="comment-list"><li>' + PROSE + "</ol></article>", "One."),
    ("<form><nav>Menu</nav><article><p>Inside a form.</p></article></form>", "Inside a form."),
    ("<form><p>All of it.</p><p>In a form.</p></form>", "All of it.\nIn a form."),
    ("<p>Short one.</p><p>Short two.</p>", "Short one.\nShort two."),
    ('<p title="5" tall">No markup.</p><b class="x>y</b>', "No markup.\ny"),
    ("<article><h2>Sources</h2><ul><li><a>Smith</a><li><a>Jones</a></ul></article>", "Sources\nSmith\nJones"),
    ('<nav>Menu</nav><div class="ad">Buy.</div>', ""),
])
def test_pages(page, text):
    assert m.main_text(page) == text


def test_neighbours_decide_about_unclear_blocks(monkeypatch):
    page = f"<div><p>{PROSE}</p><p>Opening hours</p><p>{PROSE}</p></div><ul><li><a>Home</a><li>Opening hours<li><a>Mail</a></ul>"
    assert m.main_text(page) == f"{PROSE.strip()}\nOpening hours\n{PROSE.strip()}"
    monkeypatch.setattr(m, "block_edges", lambda blocks: [])
    assert m.main_text(page) == f"{PROSE.strip()}\n{PROSE.strip()}"


def test_looks_are_learned_from_marked_articles(spark):
    marked = "<nav><a>Home</a></nav><div>A notice that ends.</div><div>Another one that ends.</div><article><p>Some verse without end</p></article>"
    rows = [(k, "u", marked, "x") for k in range(200)] + [(None, None, None, None), (1, "u", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    looks = m.learn_looks(pages)
    verse, notice = (m.look(m.page_blocks(f"<p>{text}</p>")[0]) for text in ("Some verse without end", "A notice that ends."))
    assert looks[verse] > 0 > looks[notice]
    assert m.main_text("<p>Other verse without it</p>", looks) == "Other verse without it"
    found = m.extract_main_text(pages, looks).collect()
    assert len(found) == 202
    assert {(row["text"], row["n_chars"]) for row in found} == {("Some verse without end", 22), ("", 0)}
    assert m.learn_looks(pages.limit(0)) == {}
    assert m.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("bit", ['<a "', "<a x='", "<!x ", "<div>", "<div></p>", "<p>Short line</p>"])
def test_time_grows_with_the_page(bit):
    start = time.process_time()
    m.main_text(bit * 40_000)
    assert time.process_time() - start < 10
