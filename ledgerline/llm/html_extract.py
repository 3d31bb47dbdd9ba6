"""Main text of web pages by a linear-chain conditional random field over their text blocks.

A page is a sequence of leaf blocks: the text between two block-level tags, with the tags
and class names above it. The field scores each block as article or not from these and from
the text, and scores how labels follow each other; Viterbi decoding picks the best sequence.
It learns from labelled pages that are put together here from common page layouts.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import ship_package
from ledgerline.sources.tables import read_table

# Tags that end a block of text.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section select
    summary table tbody td tfoot th thead tr ul
""".split())
# Tags whose content is never text of the page.
HIDDEN_TAGS = frozenset("button head iframe noscript script style svg template textarea title".split())
# Those that hold no other tags, so without an end they reach to the end of the page. The others only lose their own tag.
RAW_TAGS = frozenset("iframe script style textarea title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An open tag of the key ends when one of these begins.
ENDS = {"p": BLOCK_TAGS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
        "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}

# A quoted value begins only after an equals sign; other quotes are ordinary characters of a tag.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PARTS = re.compile(r"[a-z]+")
_ENDING = re.compile(r"[.!?:;…。！？]['\"»”’)]*$")


@dataclass
class Block:
    text: str
    path: tuple[str, ...]  # features of the tags above, outermost first
    linked: int  # characters inside links


def blocks(page: str) -> list[Block]:
    """Leaf blocks of a page in order, with white space turned into single blanks."""
    found: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    unclosed: set[str] = set()  # hidden tags that no later end closes

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, tuple(f for _, fs in open_tags for f in fs), linked))
        parts.clear()
        linked = 0

    while True:
        tag = _TAG.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            if in_link:
                linked += len(text)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in HIDDEN_TAGS:
            if not tag[1] and not tag[3].endswith("/") and name not in unclosed:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                if end:
                    at = end.end()
                elif name in RAW_TAGS:
                    at = len(page)
                else:
                    unclosed.add(name)
        elif name == "a":
            in_link = not tag[1]
        elif name == "br":
            parts.append(" ")
        elif name in BLOCK_TAGS:
            close()
            if tag[1]:
                for i in range(len(open_tags) - 1, -1, -1):
                    if open_tags[i][0] == name:
                        del open_tags[i:]
                        break
            elif name not in VOID_TAGS:
                while open_tags and name in ENDS.get(open_tags[-1][0], ()):
                    open_tags.pop()
                names = " ".join("".join(m) for m in _NAMES.findall(tag[3])).lower() if tag[3] else ""
                open_tags.append((name, (f"<{name}>", *(f".{w}" for w in _NAME_PARTS.findall(names)))))
    close()
    return found


def text_features(block: Block) -> tuple[str, ...]:
    words = block.text.count(" ") + 1
    size = "one" if words == 1 else "few" if words < 6 else "some" if words < 20 else "many"
    links = "links" if 2 * block.linked > len(block.text) else "link" if block.linked else "plain"
    return f"size {size}", links, "ends" if _ENDING.search(block.text) else "open"


@dataclass
class Field:
    """Weights for label 1 (article) by feature, and of label pairs."""

    weights: dict[str, float] = field(default_factory=dict)
    follow: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])
    paths: dict[tuple[str, ...], float] = field(default_factory=dict)

    def score(self, block: Block) -> float:
        get = self.weights.get
        if block.path not in self.paths:
            if len(self.paths) > 100_000:
                self.paths.clear()
            self.paths[block.path] = sum(get(f, 0.0) for f in set(block.path))
        return self.paths[block.path] + sum(get(f, 0.0) for f in text_features(block))

    def decode(self, page: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks."""
        (aa, ab), (ba, bb) = self.follow
        no, yes, back = 0.0, 0.0, []
        for i, block in enumerate(page):
            if i:
                back.append((int(yes + ba > no + aa), int(yes + bb > no + ab)))
                no, yes = max(no + aa, yes + ba), max(no + ab, yes + bb)
            yes += self.score(block)
        if not page:
            return []
        labels = [int(yes > no)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    top = max(a, b)
    return top + log(exp(a - top) + exp(b - top))


def train(pages: list[tuple[list[Block], list[int]]], passes: int = 12, rate: float = 0.15,
          decay: float = 1e-4) -> Field:
    """Maximise the likelihood of the labelled sequences, one page at a time."""
    model = Field()
    w, follow = model.weights, model.follow
    for turn in range(passes):
        step = rate / (1 + turn / 4)
        for page, labels in pages:
            features = [{*b.path, *text_features(b)} for b in page]
            own = [(0.0, sum(w.get(f, 0.0) for f in fs)) for fs in features]
            n = len(page)
            ahead, behind = [own[0]], [(0.0, 0.0)]
            for i in range(1, n):
                ahead.append(tuple(own[i][y] + _add(ahead[-1][0] + follow[0][y], ahead[-1][1] + follow[1][y])
                                   for y in (0, 1)))
                j = n - i
                behind.append(tuple(_add(follow[y][0] + own[j][0] + behind[-1][0], follow[y][1] + own[j][1] + behind[-1][1])
                                    for y in (0, 1)))
            behind.reverse()
            total = _add(*ahead[-1])
            change = [[0.0, 0.0], [0.0, 0.0]]
            for i in range(1, n):
                change[labels[i - 1]][labels[i]] += 1
                for a in (0, 1):
                    for b in (0, 1):
                        change[a][b] -= exp(ahead[i - 1][a] + follow[a][b] + own[i][b] + behind[i][b] - total)
            for i, fs in enumerate(features):
                wrong = labels[i] - exp(ahead[i][1] + behind[i][1] - total)
                for f in fs:
                    old = w.get(f, 0.0)
                    w[f] = old + step * (wrong - decay * old)
            for a in (0, 1):
                for b in (0, 1):
                    follow[a][b] += step * change[a][b]
    return model


# Layouts of the labelled pages: how sites mark the article and what stands around it.
ARTICLE_FRAMES = [
    "<article>", "<main>", "<main><article>", '<div class="content">', '<div id="main-content">', '<div class="post">',
    '<div class="article-body">', '<div class="entry-content">', '<section class="story">', '<td class="text">', "<div>",
]
OTHER_FRAMES = [
    "<nav><ul><li>", "<header>", "<footer>", "<aside>", '<div class="ad">', '<div class="ads banner">', '<div id="sidebar">',
    '<div class="cookie notice">', '<div class="cookie-consent">', '<div class="advert sponsored">', '<div class="menu">',
    '<ul class="nav breadcrumb"><li>', '<div class="footer">', '<div class="header">', '<form class="search">', "<form>",
    '<form class="newsletter subscribe">', '<div class="related">', '<div class="share social">', '<div class="promo">',
    '<div class="popup modal">', '<div role="alert">', '<div class="widget">', '<div class="copyright legal">',
]
COMMENT_FRAMES = ['<div class="comments">', '<section id="comments">', '<ol class="comment-list"><li>', '<div class="replies">',
                  '<div id="disqus">', '<div class="reader comment">']


MARK = "\u2713"  # stands before the article's own blocks until they are labelled


def labelled_pages(count: int = 400, seed: int = 0) -> list[tuple[list[Block], list[int]]]:
    """Training pages made up from the layouts, with random words as their text."""
    rng = random.Random(seed)

    def words(low: int, high: int, end: str) -> str:
        return " ".join("x" * rng.randrange(1, 10) for _ in range(rng.randrange(low, high))) + end

    def wrap(frame: str, inner: str) -> str:
        return frame + inner + "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", frame)))

    def other(frame: str) -> str:
        text = words(1, rng.choice([4, 12, 60]), rng.choice(["", ".", " |"]))
        text = f'<a href="#">{text}</a>' if rng.random() < 0.5 else text
        return wrap(frame, rng.choice(["{}", "<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>"]).format(text))

    pages = []
    for _ in range(count):
        before = [other(rng.choice(OTHER_FRAMES)) for _ in range(rng.randrange(5))]
        after = [other(rng.choice(OTHER_FRAMES + COMMENT_FRAMES)) for _ in range(rng.randrange(5))]
        inner = [f"<h1>{MARK}{words(1, 14, '')}</h1>"] if rng.random() < 0.9 else []
        for _ in range(rng.randrange(1, 9)):
            kind = rng.choice(["p"] * 6 + ["h2", "li", "blockquote", "pre", "td", "div"])
            text = words(1, rng.choice([3, 20, 90]), rng.choice([".", ".", ""]))
            text += f' <a href="#">{words(1, 4, "")}</a>' if rng.random() < 0.2 else ""
            inner.append(f"<{kind}>{MARK}{text}</{kind}>")
            if rng.random() < 0.08:
                inner.append(other(rng.choice(OTHER_FRAMES[3:] + COMMENT_FRAMES)))
        article = wrap(rng.choice(ARTICLE_FRAMES), "\n".join(inner))
        page = blocks("<html><body>" + "".join(before) + article + "".join(after) + "</body></html>")
        labels = [int(b.text.startswith(MARK)) for b in page]
        for b in page:
            b.text = b.text.removeprefix(MARK)
        pages.append((page, labels))
    return pages


def main_text(page: str, model: Field) -> str:
    found = blocks(page)
    return "\n".join(b.text for b, label in zip(found, model.decode(found)) if label)


def extract_main_text(pages: DataFrame, model: Field) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars, its number of code points.

    ``pages``: page_id, url, html; other columns are ignored. The text holds the article's blocks
    in page order, one a line. A null or empty page has an empty text; so has one without an
    article. Broken markup is read as far as it goes. Nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, model) if h else "" for h in batch.column(2).to_pylist()]
            yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    ship_package(pages.sparkSession)
    pages = pages.select("page_id", "url", "html")
    return pages.mapInArrow(run, pages.drop("html").schema.add("text", "string").add("n_chars", "long"))


# --------------------------------------------------------------------------- jobs

def page_texts_job(spark: SparkSession, base: str) -> DataFrame:
    return extract_main_text(read_table(spark, base, "pages"), train(labelled_pages()))
