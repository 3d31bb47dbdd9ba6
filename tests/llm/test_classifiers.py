"""Text classifiers, page extraction and licence scan, by held-out accuracy and small cases."""

import os
import zlib
from html.parser import HTMLParser

import numpy as np
import pytest

from ledgerline.llm import html_extract, license_scan, quality, toxicity
from ledgerline.sources.tables import read_table

ODD_TEXTS = [None, "", " \n ", "word", "!!!", "w " * 30_000, "\0", "東京 🎉"]


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize("job,target,parts,fold,accuracy", [
    (quality.quality_scores_job, "quality", 4, 2, 0.98), (toxicity.toxicity_scores_job, "toxic", 5, 0, 0.95)])
def test_held_out_accuracy(spark, sf01, job, target, parts, fold, accuracy):
    got = {r["doc_id"]: r for r in job(spark, sf01).collect()}
    assert len(got) == read_table(spark, sf01, "documents").count()
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % parts == fold) for i, r in got.items())
    truth = {r["doc_id"]: r[target] for r in read_table(spark, sf01, "labels").collect()}
    held = [i for i in truth if i in got and got[i]["held_out"]]
    right = np.mean([got[i]["predicted"] == truth[i] for i in held])
    assert right >= accuracy, right
    # Both labels are told apart, not only the common one.
    for label in (0, 1):
        own = [i for i in held if truth[i] == label]
        assert np.mean([got[i]["predicted"] == label for i in own]) > 0.8


def test_odd_texts_get_scores(spark):
    rows = [(i, t, "s", 2) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, label int")
    # Made-up training texts.
    samples = [("good plain words here", 0), ("bad ugly words here", 1)] * 10
    net = toxicity.train(samples, updates=10)
    weights = quality.train(samples)
    for scored in (toxicity.score_toxicity(docs, net), quality.score_quality(docs, weights)):
        got = scored.collect()
        assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
        assert got[0]["score"] == got[1]["score"]
        assert scored.where("false").collect() == []
    assert quality.score("bad ugly", weights) > 0.5 > quality.score("good plain", weights)
    assert toxicity.train([]).p["shift"].shape == (1,) and quality.train([]).any() == 0


def test_network_gradients():
    rng = np.random.default_rng(0)
    sizes = {"in": (2, 5, 24), "state": (2, 8, 24), "bias": (2, 24), "attend": (16,), "out": (16,), "shift": (1,)}
    p = {k: rng.normal(0, 0.5, s) for k, s in sizes.items()}
    inputs, labels = rng.normal(size=(6, 3, 5)), np.array([0.0, 1.0, 1.0])

    def loss():
        x = toxicity.read_windows(inputs, p).astype(float)
        return np.mean(np.log1p(np.exp(x)) - labels * x)

    g, d_inputs = toxicity.gradients(inputs, labels, p)
    for values, found in [*((p[k], g[k]) for k in sizes), (inputs, d_inputs)]:
        at = tuple(rng.integers(n) for n in values.shape)
        old = values[at]
        values[at] = old + 0.01
        up = loss()
        values[at] = old - 0.01
        down = loss()
        values[at] = old
        assert abs((up - down) / 0.02 - found[at]) < 2e-3


def test_windows_cover_every_word():
    for n in (0, 1, 63, 64, 65, 111, 112, 113, 1000):
        cut = toxicity.windows(np.arange(1, n + 1))
        assert cut.shape[1] == toxicity.WINDOW and set(cut.ravel()) - {0} == set(range(1, n + 1))


PAGE = """<!doctype html><html><head><title>Not this</title><style>p{}</style></head><body><header><a href="/">Home</a></header>
<nav><ul><li><a href="#">One</a><li><a href="#">Two</a></ul></nav><div class="cookie notice">We use cookies.</div>
<article><h1>A  title &amp; more</h1><p>First <b>bold</b>face&nbsp;text<br>goes on.<p>Second &lt;b&gt; paragraph, with <a href="#">a link</a>.
<script>var p = "</p><p>no</p>";</script><!-- <p>no</p> --><ul><li>An item.</li></ul></article>
<div class="comments"><p>I disagree!</p></div><aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<article><p>open"), (5, "u", "<nav><a>x</a></nav>"),
             (5, "u", "<article><p>a < b" + " long" * 50_000)]
    model = html_extract.train(html_extract.labelled_pages())
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string")
    got = [tuple(r) for r in html_extract.extract_main_text(table, model).collect()]
    text = "A title & more\nFirst boldface text goes on.\nSecond <b> paragraph, with a link.\nAn item."
    assert got[:5] == [(1, "u", text, len(text)), (2, None, "", 0), (3, "u", "", 0), (4, "u", "open", 4), (5, "u", "", 0)]
    assert got[5][3] == len("a < b") + 250_000
    assert html_extract.extract_main_text(table.where("false"), model).collect() == []


@pytest.mark.parametrize("page,texts", [
    ("<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.<p>Next", ["So a=2 holds.", "Next"]),
    ("<p>See <object data='x.pdf'>the <b>paper</b></object>.<p>Next", ["See the paper.", "Next"]),
    *((f"<p>One<{tag}><p>Two", ["One", "Two"]) for tag in ("math", "object", "svg", "button", "noscript", "template")),
    *((f"<p>One<{tag}><p>Two", ["One"]) for tag in ("script", "style", "title", "textarea")),
    ("<p>One<svg><text>no</text></svg><button>no</button><p>Two", ["One", "Two"])])
def test_only_hidden_text_is_left_out(page, texts):
    assert [b.text for b in html_extract.blocks(page)] == texts


@pytest.mark.parametrize("page, texts", [
    ('<p>One</p><p class="a"">He said "yes" today.</p><p>Two "x" three</p>', ["One", 'He said "yes" today.', 'Two "x" three']),
    ("<p><img alt=Bob's photo>Text isn't lost</p><p>Two don't</p>", ["Text isn't lost", "Two don't"]),
    ("""<p title = 'a>b'>x</p><p a=>y</p><p a="" b=c d>z</p>""", ["x", "y", "z"]),
    ('<p a="never closed>w</p><p>v</p>', ["w", "v"])])
def test_stray_quotes_in_a_tag_hide_nothing(page, texts):
    assert [b.text for b in html_extract.blocks(page)] == texts


class ArticleText(HTMLParser):
    """The words inside <article>, leaving out the parts that say by tag or class that they aren't its text."""

    ASIDE = {"aside", "nav", "header", "footer", "form", "script", "style", "button", "noscript"}
    NAMES = {"ad", "ads", "promo", "share", "comments", "comment", "notice", "cookie", "related", "newsletter", "sidebar", "menu"}

    def __init__(self, page):
        super().__init__()
        self.words, self.inside, self.skipped = [], False, []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        names = set((dict(attrs).get("class") or "").split()) | {dict(attrs).get("id")}
        if tag == "article":
            self.inside = True
        elif self.skipped or tag in self.ASIDE or names & self.NAMES:
            if tag not in html_extract.VOID_TAGS and tag != "p":
                self.skipped.append(tag)

    def handle_endtag(self, tag):
        if tag == "article":
            self.inside = False
        elif self.skipped and self.skipped[-1] == tag:
            self.skipped.pop()

    def handle_data(self, data):
        if self.inside and not self.skipped:
            self.words += data.split()


def test_stored_pages_give_the_text_of_their_article(spark, sf01):
    got = {r["page_id"]: r["text"] for r in html_extract.page_texts_job(spark, sf01).collect()}
    pages = spark.read.parquet(f"{sf01}/pages.parquet").collect()
    wrong = [p["page_id"] for p in pages if "".join(ArticleText(p["html"] or "").words) != "".join(got[p["page_id"]].split())]
    assert len(got) == len(pages) and len(wrong) <= len(pages) // 100, wrong


def test_field_on_pages_it_has_not_seen():
    pages = html_extract.labelled_pages(500, seed=4)
    model = html_extract.train(pages[:300])
    wrong = sum(a != b for page, labels in pages[300:] for a, b in zip(model.decode(page), labels))
    assert wrong < 0.04 * sum(len(page) for page, _ in pages[300:])


def test_license_statements(spark):
    texts = ["Some words.\nReleased under the MIT License.\nMore words.", None, "", "The license fee is due in March.",
             "word " * 300 + "Licensed under the Apache License, Version 2.0. " + "word " * 300,
             "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, families string")
    scanner = license_scan.train(["Some plain words about nothing much.", "Other words that say little."] * 50)
    got = license_scan.scan_licenses(docs, scanner).collect()
    assert [r["families"] for r in got] == [["MIT"], [], [], [], ["Apache"], ["CC BY", "CC BY-NC"]]
    assert [s["paragraph"] for s in got[0]["statements"]] == [1]
    assert license_scan.scan_licenses(docs.where("false"), scanner).collect() == []


def test_several_licences_in_one_paragraph():
    scanner = license_scan.train(["Some plain words about nothing much.", "Other words that say little."] * 50)
    text = "The code is Released under the MIT License. The guide is Licensed under CC BY-SA 4.0 since last year."
    assert {family for _, family, _ in scanner.scan(text)} == {"MIT", "CC BY-SA"}


@pytest.mark.parametrize("text,family", [
    ("Licensed under the Apache License, Version 1.1", "Apache"), ("SPDX-License-Identifier: Apache-1.1", "Apache"),
    ("SPDX-License-Identifier: MIT-0", "MIT"), ("SPDX-License-Identifier: BSD-2-Clause", "BSD"),
    ("SPDX-License-Identifier: GPL-2.0-only", "GPL"), ("SPDX-License-Identifier: LGPL-3.0-or-later", "LGPL"),
    ("SPDX-License-Identifier: MPL-1.1", "MPL"), ("Licensed under CC BY 3.0", "CC BY"), ("Licensed under CC BY-SA 3.0", "CC BY-SA"),
    ("This work is licensed under a Creative Commons Attribution 3.0 Unported License", "CC BY"),
    ("Licensed under CC BY-NC 2.5", "CC BY-NC"), ("Dedicated to the public domain under CC0", "CC0"),
    ("Dedicated to the public domain under the Unlicense", None), ("SPDX-License-Identifier: EPL-2.0", None)])
def test_licences_of_any_version(text, family):
    scanner = license_scan.train(["Some plain words about nothing much.", "Other words that say little."] * 50)
    assert [f for _, f, _ in scanner.scan(text)] == ([family] if family else [])


@pytest.mark.parametrize("text,families", [
    ("GNU General Public License, GNU General Public License, Free Software Foundation. Released under the MIT License.", {"MIT"}),
    ("Licensed under CC BY 4.0. The code is Licensed under CC BY-SA 3.0, the data Licensed under CC BY-NC 4.0.",
     {"CC BY", "CC BY-SA", "CC BY-NC"}),
    ("Licensed under CC BY-ND 4.0", set())])
def test_licence_beside_stronger_words(text, families):
    scanner = license_scan.train(["Some plain words about nothing much.", "Other words that say little."] * 50)
    assert {f for _, f, _ in scanner.scan(text)} == families


def test_licence_wrapped_over_lines():
    scanner = license_scan.train(["Some plain words about nothing much.", "Other words that say little."] * 50)
    text = ("A library.\n\n\n * You can redistribute it under the terms of the GNU Lesser General Public\n"
            " * License as published by the Free Software Foundation; either\n * version 2.1 of the License, or any later version.\n")
    assert [s[:2] for s in scanner.scan(text)] == [(3, "LGPL")]
    text = "x Licensed under CC BY 4.0\n\nLicensed under CC BY 4.0\nLicensed under CC BY 4.0\n \n\nx\nLicensed under CC BY 4.0"
    assert [s[:2] for s in scanner.scan(text)] == [(i, "CC BY") for i in (0, 2, 3, 7)]
    # Wherever the lines break, and whatever stands before, it is found once, where it starts.
    words = "Licensed under CC BY-SA 3.0".split(" ")
    for before in range(0, 90, 7):
        for cut in range(1, len(words)):
            text = "word " * before + "\n" + " ".join(words[:cut]) + "\r\n" + " ".join(words[cut:]) + " word" * 50
            assert [s[:2] for s in scanner.scan(text)] == [(1, "CC BY-SA")]


@pytest.mark.parametrize("text,families", [
    ("You may use it under the terms of the GNU Affero General Public License as published by the Free Software Foundation", {"AGPL"}),
    ("This work is licensed under the GNU Affero General Public License, version 3", {"AGPL"}),
    ("Licensed under CC BY-NC-SA 4.0", {"CC BY-NC-SA"}), ("Licensed under CC BY-NC-ND 3.0", {"CC BY-NC-ND"}),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", {"CC BY-NC-SA"}),
    ("Not Released under the MIT License", set()), ("It was never released under the MIT License", set()),
    ("SPDX-License-Identifier: CC-BY-4.0", {"CC BY"}), ("This project is MIT licensed.", {"MIT"}),
    ("Licensed under the Eclipse Public License", set())])
def test_the_classifier_names_the_family(text, families):
    scanner = license_scan.train(["Some plain words about nothing much.", "Other words that say little."] * 50)
    assert {f for _, f, _ in scanner.scan(text)} == families
    # The name comes from the classifier: without what it learned, templates alone report nothing.
    scanner.weights[:] = 0
    assert scanner.scan(text) == []
