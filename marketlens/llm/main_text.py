"""Extract the main text of web pages.

A page is cut into blocks of text. A classifier, learned from the pages that mark
their article, says how much a block's look speaks for content; tags and names add
what they say. Neighbours on the page and in the document tree pull each other to
the same side. The labelling with the least total disagreement is a minimum cut,
found by maximum flow.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.workers import lean

# A quote opens a value only after an equals sign; a tag cut off by the end of the page is no text.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]++)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""")
_WORD = re.compile(r"[a-z]+")

# Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section select summary table tbody
    td tfoot th thead tr ul""".split())
# Elements whose content is no text of the page.
HIDDEN = frozenset("script style title template noscript textarea svg math iframe object canvas audio video".split())
EMPTY = frozenset({"hr"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A new one of these ends an open one of the same kind.
SELF_CLOSING = frozenset("li dd dt tr td th option".split())

CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_NAMES = frozenset("article content entry post story".split())
BOILERPLATE_TAGS = frozenset("nav footer aside button select menu dialog".split())
FORM_TAGS = frozenset({"form", "fieldset"})
# Names that mean boilerplate wherever they stand, as in comment-list or post-comments.
BOILERPLATE_NAMES = frozenset("""ad ads advert advertisement advertising adverts breadcrumb breadcrumbs captcha comment comments consent
    cookie cookies disqus footer masthead nav navbar navigation newsletter pager pagination popup promo sidebar sponsor sponsored""".split())
# Names that do so alone; as a part of another name, as in related-work, they are a weak sign.
UNSURE_NAMES = frozenset("""alert banner byline copyright dialog login menu modal notice notification promoted promotion recommended
    related replies reply respond search share sharing signup social subscribe subscription tags toolbar widget widgets""".split())
# Names such as has-sidebar describe a layout, not the element's content.
LAYOUT_WORDS = frozenset("has with no without is".split())

# Capacities, in tenths of a log-odds unit: how strongly a sign speaks for its side.
BOILERPLATE = 100
UNSURE = 25
IN_CONTENT = 40
NAMED_CONTENT = 15
OUTSIDE_CONTENT = 60
NEXT_BLOCK = 10
SAME_PARENT = 10

# The look of a block may weigh less than an article element does, so that no text is lost for its look alone.
MOST_LOOK = 30
# Blocks of one look that must be seen before what they say outweighs the first guess.
GUESS_BLOCKS = 100


class Block(NamedTuple):
    text: str
    parent: int
    against: int  # what tags and names say for boilerplate
    form: bool
    content: int  # 2 inside an article or main element, 1 inside one named like it
    linked: int  # characters inside links
    heading: bool = False


class _Element(NamedTuple):
    tag: str
    number: int
    tags: int
    names: int
    form: bool
    content: int


def _name_evidence(words: list[str]) -> int:
    """What one class, id or role says for boilerplate."""
    if not BOILERPLATE_NAMES.isdisjoint(words) or UNSURE_NAMES.issuperset(words):
        return BOILERPLATE
    return 0 if UNSURE_NAMES.isdisjoint(words) else UNSURE


def _element(tag: str, attributes: str, number: int, outer: _Element) -> _Element:
    """An open element with what it and its ancestors say about the text inside.

    An article inside a widget or a form is still an article, so the outermost
    article or main element starts anew with names and forms.
    """
    _, _, tags, names, form, content = outer
    if tag in CONTENT_TAGS and content < 2:
        names, form, content = 0, False, 2
    if tag in BOILERPLATE_TAGS or tag == "header" and not content:
        tags = BOILERPLATE
    form = form or tag in FORM_TAGS
    if attributes and tag not in ("html", "body"):
        found = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)}
        for name in " ".join(found.get(key, "") for key in ("class", "id", "role")).lower().split():
            words = _WORD.findall(name)
            if words and words[0] not in LAYOUT_WORDS:
                names = max(names, _name_evidence(words), BOILERPLATE if "header" in words and not content else 0)
                content = max(content, int(not CONTENT_NAMES.isdisjoint(words)))
        if found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", ""):
            tags = BOILERPLATE
    return _Element(tag, number, tags, names, form, content)


def page_blocks(html: str) -> list[Block]:
    """The blocks of visible text of a page, in order, with white space collapsed."""
    blocks: list[Block] = []
    stack = [_Element("", 0, 0, 0, False, 0)]
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link, number, at = 0, False, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            top = stack[-1]
            parent = stack[-2].number if top.tag in ("p", "li") else top.number
            blocks.append(Block(text, parent, max(top.tags, top.names), top.form, top.content, linked, top.tag in HEADINGS))
        parts.clear()
        linked = 0

    while tag := _TAG.search(html, at):
        if tag.start() > at:
            parts.append(html[at:tag.start()])
            linked += in_link and tag.start() - at
        at = tag.end()
        if not tag[2]:
            continue
        closing, name = tag[1], tag[2].lower()
        if name in HIDDEN and not closing:
            if not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            end_block()
            in_link = False
            if closing:
                while open_tags[name]:
                    ended = stack.pop().tag
                    open_tags[ended] -= 1
                    if ended == name:
                        break
            else:
                if stack[-1].tag == "p" or name in SELF_CLOSING and stack[-1].tag == name:
                    open_tags[stack.pop().tag] -= 1
                if name not in EMPTY:
                    number += 1
                    open_tags[name] += 1
                    stack.append(_element(name, tag[3], number, stack[-1]))
    parts.append(html[at:])
    end_block()
    return blocks


def look(block: Block) -> int:
    """The look of a block as a number: its length by powers of two, links, last character and whether it is a heading."""
    links = 2 if 2 * block.linked > len(block.text) else 1 if block.linked else 0
    return ((min(len(block.text).bit_length(), 12) * 3 + links) * 2 + (block.text[-1] in ".!?:;…。")) * 2 + block.heading


def guessed_evidence(kind: int) -> int:
    """What a look says for content before any page was seen: prose does, lists of links and scraps of text do not."""
    length, links, sentence, heading = kind // 12, kind // 4 % 3, kind // 2 % 2, kind % 2
    return -MOST_LOOK if links == 2 else 20 if length >= 7 else 5 if sentence or heading else -10


def has_article(blocks: list[Block]) -> bool:
    return any(block.content == 2 and block.against < BOILERPLATE for block in blocks)


def learn_looks(pages: DataFrame) -> dict[int, int]:
    """What each look of a block says for content, learned from all pages that mark their article.

    A look says the logarithm of its share among blocks inside articles over its
    share among all others. Only one pair of counts per look, 156 at most, leaves
    the tasks.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for html in batch.column(0):
                blocks = page_blocks(html.as_py() or "")
                if has_article(blocks):
                    for block in blocks:
                        (inside if block.content == 2 and not block.against and not block.form else outside)[look(block)] += 1
        kinds = sorted(inside | outside)
        yield pa.record_batch([pa.array(kinds, pa.int32()), pa.array([inside[k] for k in kinds], pa.int64()),
                               pa.array([outside[k] for k in kinds], pa.int64())], names=["look", "inside", "outside"])

    counts = (pages.select(F.col("html").cast("string")).mapInArrow(lean(count), "look int, inside long, outside long")
              .groupBy("look").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect())
    inside, outside = (sum(row[side] for row in counts) for side in ("inside", "outside"))
    learned = {}
    for row in counts:
        odds = 10 * math.log(((row["inside"] + 1) / (inside + 1)) / ((row["outside"] + 1) / (outside + 1)))
        seen = row["inside"] + row["outside"]
        guess = guessed_evidence(row["look"])
        learned[row["look"]] = round(max(-MOST_LOOK, min(MOST_LOOK, (seen * odds + GUESS_BLOCKS * guess) / (seen + GUESS_BLOCKS))))
    return learned


def block_gain(block: Block, article: bool, forms: bool, looks: Mapping[int, int]) -> int:
    """How much more speaks for a block being content than for it being boilerplate."""
    kind = look(block)
    gain = looks[kind] if kind in looks else guessed_evidence(kind)
    gain += (0, NAMED_CONTENT, IN_CONTENT)[block.content] - block.against
    if article and block.content < 2:
        gain -= OUTSIDE_CONTENT
    return gain - BOILERPLATE if forms and block.form else gain


def block_edges(blocks: list[Block]) -> list[tuple[int, int, int]]:
    """Each block is tied to the one before it on the page and to the one before it under the same parent."""
    edges, last = [], {}
    for k, block in enumerate(blocks):
        if k:
            edges.append((k - 1, k, NEXT_BLOCK))
        if block.parent in last:
            edges.append((last[block.parent], k, SAME_PARENT))
        last[block.parent] = k
    return edges


def source_side(gains: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A node with a positive gain hangs on the source by it, one with a negative
    gain on the sink; ``edges`` (a, b, capacity) hold in both directions.
    """
    size = len(gains)
    source, sink = size, size + 1
    heads: list[int] = []
    room: list[int] = []
    out: list[list[int]] = [[] for _ in range(size + 2)]

    def add(a: int, b: int, there: int, back: int) -> None:
        out[a].append(len(heads))
        out[b].append(len(heads) + 1)
        heads.extend((b, a))
        room.extend((there, back))

    for node, gain in enumerate(gains):
        if gain > 0:
            add(source, node, gain, 0)
        elif gain < 0:
            add(node, sink, -gain, 0)
    for a, b, capacity in edges:
        add(a, b, capacity, capacity)
    while True:
        level = [-1] * (size + 2)
        level[source] = 0
        queue = [source]
        for node in queue:
            for edge in out[node]:
                if room[edge] and level[heads[edge]] < 0:
                    level[heads[edge]] = level[node] + 1
                    queue.append(heads[edge])
        if level[sink] < 0:
            return [x >= 0 for x in level[:size]]
        tried = [0] * (size + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[edge] for edge in path)
                for k, edge in enumerate(path):
                    room[edge] -= flow
                    room[edge ^ 1] += flow
                full = next(k for k, edge in enumerate(path) if not room[edge])
                node = heads[path[full] ^ 1]
                del path[full:]
            elif tried[node] < len(out[node]):
                edge = out[node][tried[node]]
                if room[edge] and level[heads[edge]] == level[node] + 1:
                    path.append(edge)
                    node = heads[edge]
                else:
                    tried[node] += 1
            elif path:
                node = heads[path.pop() ^ 1]
                tried[node] += 1
            else:
                break


def main_text(html: str | None, looks: Mapping[int, int] = {}) -> str:
    """The content blocks of a page, joined by line ends; empty when there are none.

    ``looks`` is what `learn_looks` returns; looks missing there count as guessed.
    A page whose whole text lies in a form is judged as if it had none, and one
    without an article whose text looks like boilerplate all over keeps what no tag
    or name speaks against.
    """
    blocks = page_blocks(html or "")
    article = has_article(blocks)
    forms = any(not block.form and block.against < BOILERPLATE for block in blocks)
    kept = source_side([block_gain(block, article, forms, looks) for block in blocks], block_edges(blocks))
    if not article and not any(kept):
        kept = [not block.against and not (forms and block.form) and 2 * block.linked <= len(block.text) for block in blocks]
    return "\n".join(block.text for block, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame, looks: Mapping[int, int] = {}) -> DataFrame:
    """page_id, url, text and n_chars of each row of ``pages`` (page_id, url, html).

    Pages without content, NULL and empty ones have an empty text. Cut-off pages
    give what they hold, repeated rows are extracted each, NULL ids and urls are
    kept, and other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(html.as_py(), looks) for html in batch.column("html")), pa.string())
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    types = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in ("page_id", "url"))
    return rows.mapInArrow(lean(extract), f"{types}, text string").withColumn("n_chars", F.length("text").cast("long"))


def run_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, by a classifier learned from the same pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages, learn_looks(pages))
