"""Licence statements in texts, by a trained paragraph classifier and templates that confirm it.

A logistic regression over hashed word n-grams tells the licence families, unknown licences and ordinary text
apart. Its likeliest class names the family of a stretch of words, and the stretch must then hold the wording of
one of that family's templates. Templates also tell where statements may stand, so that the classifier judges each
by its own words: neither long surroundings nor another licence nearby can hide one. Its probabilities are
calibrated on examples it didn't learn from. Versions don't count: a family is found whichever version is named.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tokenizing import texts_by_id
from ledgerline.sources.tables import read_table

# Usual statements of each licence family.
TEMPLATES = {
    "Apache": ["Licensed under the Apache License, Version 2.0",
               "This project is Apache licensed",
               "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "This project is MIT licensed",
            "SPDX-License-Identifier: MIT"],
    "BSD": ["Use of this source code is governed by a BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "This project is BSD licensed",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3",
            "under the terms of the GNU General Public License as published by the Free Software Foundation",
            "This project is GPL licensed",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "AGPL": ["This work is licensed under the GNU Affero General Public License, version 3",
             "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
             "SPDX-License-Identifier: AGPL-3.0-only"],
    "LGPL": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
             "under the terms of the GNU Library General Public License as published by the Free Software Foundation",
             "This work is licensed under the GNU Lesser General Public License, version 3",
             "SPDX-License-Identifier: LGPL-2.1-only"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "SPDX-License-Identifier: MPL-2.0"],
    "CC BY": ["Licensed under CC BY 4.0", "SPDX-License-Identifier: CC-BY-4.0",
              "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0", "SPDX-License-Identifier: CC-BY-SA-4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0", "SPDX-License-Identifier: CC-BY-NC-4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC BY-NC-SA": ["Licensed under CC BY-NC-SA 4.0", "SPDX-License-Identifier: CC-BY-NC-SA-4.0",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC BY-NC-ND": ["Licensed under CC BY-NC-ND 4.0", "SPDX-License-Identifier: CC-BY-NC-ND-4.0",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC0": ["Dedicated to the public domain under CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"],
}
# The classes: ordinary text, licences of no family, and the families.
FAMILIES = ["", "unknown", *TEMPLATES]
UNKNOWN = 1
# Statements of no family, as examples of the unknown class.
OTHER_LICENSES = ["Licensed under CC BY-ND 4.0", "SPDX-License-Identifier: CC-BY-ND-4.0", "SPDX-License-Identifier: EPL-2.0",
                  "Licensed under the Eclipse Public License", "Licensed under the Artistic License",
                  "Licensed under the European Union Public License", "Dedicated to the public domain under the Unlicense",
                  "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"]
# Words that tell licences apart. A text must say those that a template has.
NAMES = frozenset("""
    apache mit bsd gpl lgpl agpl affero lesser library mozilla mpl cc sa nc nd sharealike noncommercial noderivatives cc0
    epl eclipse artistic european unlicense
""".split())
# Just before a statement, these turn it around.
NEGATIONS = ("not", "never", "isn", "aren", "wasn")
# Sentences about licences that grant none.
OTHER_TEXT = ["The driver needs a valid license to rent a car", "All rights reserved", "The license fee is due in March",
              "Permission to enter the site was granted by the public authority", "version 2.0 of the report is under review",
              "The work of the foundation is published in general terms", "He is licensed to work as a general practitioner"]

SIZE = 1 << 16
LIKELY = 0.5
# Share of a template's word pairs that a paragraph must hold.
CONFIRMED = 0.7
# Documents whose paragraphs serve as examples of ordinary text.
BACKGROUND = 400

_WORD = re.compile(r"\w+")
_BLANK_LINES = re.compile(r"\n\s*\n")
# Words that only say which version of a licence is meant; they are left out everywhere.
_VERSION = re.compile(r"v?\d+|v|version|only|or|later|clause|international|unported|universal")


class _Words(dict):
    def __missing__(self, word: str) -> int:
        value = 0 if _VERSION.fullmatch(word) else zlib.crc32(word.encode())
        if len(self) < 500_000:
            self[word] = value
        return value


_HASHES = _Words()


def word_hashes(text: str) -> np.ndarray:
    """Numbers of the words of a text, without those that name a version."""
    found = _WORD.findall(text.lower())
    words = np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))
    return words[words > 0]


def ngrams(words: np.ndarray) -> np.ndarray:
    """Numbers of the words and word pairs of a paragraph, below SIZE."""
    pairs = words[:-1] * np.uint64(0x9E3779B1) + words[1:]
    return (np.concatenate([words, pairs ^ pairs >> np.uint64(23)]) % np.uint64(SIZE)).astype(np.int64)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _pair_numbers(words: np.ndarray) -> np.ndarray:
    return words[:-1] * np.uint64(0x9E3779B1) + words[1:]


def _pairs(words: np.ndarray) -> list[int]:
    return _pair_numbers(words).tolist()


class Template:
    """Word pairs of a usual statement, and those of them that hold each of its NAMES."""

    def __init__(self, text: str):
        words = word_hashes(text)
        pairs = _pairs(words)
        self.pairs = set(pairs)
        names = {_HASHES[n] for n in NAMES} & set(words.tolist())
        self.names = [{p for p, w in zip(pairs, zip(words.tolist(), words[1:].tolist())) if n in w} for n in names]

    def confirmed(self, said: set[int]) -> bool:
        held = self.pairs & said
        return len(held) >= CONFIRMED * len(self.pairs) and all(n & held for n in self.names)

    def place(self, pairs: list[int]) -> tuple[int, list[int]]:
        """How many of the template's pairs the stretch of ``pairs`` that fits it best has, and
        where. Two other pairs in between weigh as much as one of the template's."""
        at = [i for i, p in enumerate(pairs) if p in self.pairs]
        best, found = -len(pairs), (0, at)
        for i, start in enumerate(at):
            said = set()
            for j, end in enumerate(at[i:], i):
                said.add(pairs[end])
                fit = len(said) - (end - start - (j - i)) / 2
                if fit > best and self.confirmed(said):
                    best, found = fit, (len(said), at[i:j + 1])
        return found


@dataclass
class Scanner:
    weights: np.ndarray  # (SIZE, families)
    bias: np.ndarray
    sharpness: float  # calibrates the probabilities
    templates: list[list[Template]]  # of each family

    def confirmed(self, words: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """(family, which words state it) of the templates whose wording ``words`` hold for the
        most part. Where several fit the same words, the one that explains most of them counts."""
        pairs = _pairs(words)
        held, found = set(pairs), []
        for family, templates in enumerate(self.templates):
            for t in templates:
                if t.confirmed(held):
                    count, at = t.place(pairs)
                    said = np.zeros(len(words), bool)
                    said[at] = said[np.array(at) + 1] = True
                    found.append((count, count / len(t.pairs), family, said))
        taken, best = np.zeros(len(words), bool), []
        for _, _, family, said in sorted(found, key=lambda m: m[:2], reverse=True):
            if not (taken & said).any():
                best.append((family, said))
                taken |= said
        return best

    def name(self, words: np.ndarray) -> tuple[int, float]:
        """The likeliest class of ``words`` and its probability; unknown if no template of it confirms it."""
        grams = ngrams(words)
        logits = self.weights[grams].sum(axis=0) / np.sqrt(len(grams)) + self.bias
        chances = _softmax(self.sharpness * logits)
        family = int(chances.argmax())
        said = set(_pairs(words))
        if family > UNKNOWN and not any(t.confirmed(said) for t in self.templates[family]):
            family = UNKNOWN
        return family, float(chances[family])

    def stretches(self, words: np.ndarray) -> list[int]:
        """Starts of the stretches with enough word pairs of templates. Each stretch has STRETCH
        words and shares half of them with the next."""
        everything = [t for templates in self.templates for t in templates]
        known = np.isin(_pair_numbers(words), np.array([p for t in everything for p in t.pairs], np.uint64))
        count = np.append(0, np.cumsum(known))
        starts = np.arange(0, max(1, len(words) - STRETCH // 2), STRETCH // 2)
        held = count[np.minimum(starts + STRETCH, len(words)) - 1] - count[starts]
        return starts[held >= CONFIRMED * min(len(t.pairs) for t in everything)].tolist()

    def statements(self, words: np.ndarray) -> list[tuple[int, int, float]]:
        """(first word, family, probability) of the licence statements among ``words``."""
        found, left = [], np.ones(len(words), bool)
        # A statement may stand in a long paragraph, so every stretch of it is looked at.
        for at in self.stretches(words):
            rest = at + np.flatnonzero(left[at:at + STRETCH])
            while len(rest) > 1 and (confirmed := self.confirmed(words[rest])):
                for _, said in confirmed:
                    own = rest[said]
                    family, chance = self.name(words[own])
                    if np.isin(words[max(0, own[0] - 2):own[0]], [_HASHES[n] for n in NEGATIONS]).any():
                        continue
                    # What starts in the second half may be cut off here, but is whole in the next stretch.
                    if family > UNKNOWN and chance >= LIKELY and (own[0] < at + STRETCH // 2 or at + STRETCH >= len(words)):
                        found.append((int(own[0]), family, chance))
                        left[own] = False
                # Another licence may stand beside these, so the other words are read again.
                rest = rest[~np.any([said for _, said in confirmed], axis=0)]
        return found

    def scan(self, text: str) -> list[tuple[int, str, float]]:
        """(paragraph, family, probability) of each licence family that a paragraph states, the
        likeliest first. Paragraphs are lines; a statement wrapped over several counts where it starts."""
        stated: dict[tuple[int, int], float] = {}
        line = at = 0
        for end, start in [*(b.span() for b in _BLANK_LINES.finditer(text)), (len(text), len(text))]:
            part = text[at:end].lower()
            words = word_hashes(part)
            statements = self.statements(words) if len(words) > 1 else []
            starts = [w.start() for w in _WORD.finditer(part) if _HASHES[w[0]]] if statements else []
            for first, family, chance in statements:
                key = line + part.count("\n", 0, starts[first]), family
                stated[key] = max(stated.get(key, 0.0), chance)
            line += text.count("\n", at, start)
            at = start
        return [(i, FAMILIES[f], p) for (i, f), p in sorted(stated.items(), key=lambda s: (s[0][0], -s[1], s[0][1]))]


STRETCH = 40  # words


def train(background: list[str], copies: int = 24, passes: int = 12, seed: int = 0) -> Scanner:
    """Learn from the templates in varied surroundings, and from ordinary paragraphs."""
    rng = np.random.default_rng(seed)
    statements = [[], OTHER_LICENSES, *TEMPLATES.values()]
    templates = [[Template(t) for t in texts] for texts in statements]
    scanner = Scanner(np.zeros((SIZE, len(FAMILIES)), np.float32), np.zeros(len(FAMILIES)), 1.0, templates)
    plain = [w[:STRETCH] for w in map(word_hashes, [*OTHER_TEXT * copies, *background]) if len(w) > 1]
    # Statements in the background are no examples of ordinary text.
    plain = [w for w in plain if not scanner.confirmed(w)]
    examples = [(w, 0) for w in plain]
    for family, texts in enumerate(statements):
        for words in map(word_hashes, texts * copies):
            words = words[rng.random(len(words)) > 0.05]
            near = plain[rng.integers(len(plain))]
            cut = rng.integers(0, min(len(near), STRETCH - len(words)) // 2 + 1, 2)
            examples.append((np.concatenate([near[:cut[0]], words, near[len(near) - cut[1]:]]), family))
    order = rng.permutation(len(examples))
    learned, kept = order[len(order) // 5:], order[:len(order) // 5]
    features = [ngrams(w) for w, _ in examples]
    for turn in range(passes):
        for i in rng.permutation(learned).tolist():
            at, scale = features[i], 1 / np.sqrt(len(features[i]))
            error = _softmax(scanner.weights[at].sum(axis=0) * scale + scanner.bias)
            error[examples[i][1]] -= 1
            step = 0.5 / (1 + turn)
            scanner.weights[np.unique(at)] -= (step * scale * error).astype(np.float32)
            scanner.bias -= 0.1 * step * error
    logits = np.array([scanner.weights[features[i]].sum(axis=0) / np.sqrt(len(features[i])) + scanner.bias for i in kept])
    true = np.array([examples[i][1] for i in kept])
    loss = {s: -np.log(_softmax(s * logits)[np.arange(len(kept)), true] + 1e-12).mean() for s in (0.5, 0.7, 1, 1.4, 2, 3)}
    scanner.sharpness = min(loss, key=loss.get)
    return scanner


def scan_licenses(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """Licence statements of every whole text.

    ``docs``: doc_id, text; other columns are ignored. Returns one row per input row: doc_id,
    families (distinct, in alphabetical order, empty if none) and statements, a list of
    (paragraph, family, probability) in text order, where paragraphs are lines counted from 0.
    A null text counts as empty. Nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64())]))
        for batch in batches:
            found = [scanner.scan(t) for t in batch.column(1).to_pylist()]
            rows = [[dict(zip(("paragraph", "family", "probability"), s)) for s in f] for f in found]
            yield pa.record_batch([batch.column(0), pa.array([sorted({s[1] for s in f}) for f in found], pa.list_(pa.string())),
                                   pa.array(rows, kind)], ["doc_id", "families", "statements"])

    docs = texts_by_id(docs.withColumn("doc_id", F.col("doc_id").cast("long")))
    return docs.mapInArrow(run, "doc_id long, families array<string>, "
                                "statements array<struct<paragraph: int, family: string, probability: double>>")


def background_paragraphs(docs: DataFrame, count: int = BACKGROUND) -> list[str]:
    """One paragraph of up to 2,000 characters from each of ``count`` documents, picked by a hash.

    About four times as many documents are looked at, whatever the size of the table.
    """
    among = max(1, docs.count() // (4 * count))
    line = F.substring(F.element_at(F.split(F.trim("text"), "\n"), -1), 1, 2000)
    rows = (docs.where((F.pmod(F.xxhash64("doc_id"), F.lit(among)) == 0) & (F.length(F.trim("text")) > 0))
            .select("doc_id", line.alias("line")).orderBy(F.xxhash64("doc_id"), "doc_id", "line").limit(count).collect())
    return [r["line"] for r in rows]


# --------------------------------------------------------------------------- jobs

def license_statements_job(spark: SparkSession, base: str) -> DataFrame:
    docs = read_table(spark, base, "documents")
    return scan_licenses(docs, train(background_paragraphs(docs)))
