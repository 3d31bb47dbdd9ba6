"""Token ids of whole texts, encoding each distinct piece of text once.

A tokenizer never joins a word with the word after the next blank, so a text can be
cut there, each distinct piece encoded once and the ids put together again. The ids
are the same as those of the whole text, at a fraction of the time.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ship_package

# Pieces kept between batches in one Python worker, about 250 bytes each. Beyond that many a
# new store begins, which takes over from the last one what still occurs.
KNOWN_PIECES = 450_000
# Words of pieces kept in the same way, so that a new piece of known words costs little.
KNOWN_WORDS = 200_000
# Pieces whose unseen words the library encodes in one call.
PIECES_A_CALL = 1_000
# Stands for the end of a piece; no vocabulary is that large.
NO_ID = 2**32 - 1
# Characters cut into pieces at a time, so that a very long text needs little memory.
SLICE_CHARS = 1 << 20
# Characters whose new pieces are encoded together.
BATCH_CHARS = 4 << 20

_RUN = re.compile(r"\s\s")
_WORD_START = re.compile(r"(?<!\s) ")
_CUT = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` as text; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut before a single blank."""
    at = 0
    while len(text) - at > size:
        cut = _CUT.search(text, at + size)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def blank_led_pieces(text: str) -> list[str]:
    """Pieces for tokenizers that keep the blank before a word: cut before each blank
    that follows a visible character, and around single line breaks."""
    if "\0" in text:
        return [text]
    if _RUN.search(text):
        return _WORD_START.sub("\0 ", text).split("\0")
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


def bare_pieces(text: str) -> list[str]:
    """Pieces for tokenizers that drop white space: the text between blanks."""
    return text.replace("\n", " ").split(" ")


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids by way of their pieces.

    ``encode_new`` turns a list of unseen pieces into their ids as bytes.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]],
                 pieces: Callable[[str], list[str]]):
        self._encode_new = encode_new
        self._pieces = pieces
        self._known: dict[str, bytes] = {"": b""}
        self._before: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        waiting: list[tuple[list[bytes | None], list[str]]] = []
        chars = 0
        for text in texts:
            if len(text) > SLICE_CHARS:
                yield from self._flush(waiting)
                waiting, chars = [], 0
                yield b"".join(b for part in slices(text) for b in self._flush([self._look_up(part)]))
                continue
            waiting.append(self._look_up(text))
            chars += len(text)
            if chars > BATCH_CHARS:
                yield from self._flush(waiting)
                waiting, chars = [], 0
        yield from self._flush(waiting)

    def _look_up(self, text: str) -> tuple[list[bytes | None], list[str]]:
        """Ids of the text's pieces, None for each unseen one, and the unseen ones in order."""
        pieces = self._pieces(text)
        found = list(map(self._known.get, pieces))
        return found, [piece for piece, ids in zip(pieces, found) if ids is None] if None in found else []

    def _flush(self, waiting: list[tuple[list[bytes | None], list[str]]]) -> Iterator[bytes]:
        unseen = set().union(*(missing for _, missing in waiting))
        again = unseen & self._before.keys()
        self._known.update((piece, self._before[piece]) for piece in again)
        new = list(unseen - again)
        if new:
            self._known.update(zip(new, self._encode_new(new)))
        known = self._known
        if len(known) > KNOWN_PIECES:
            self._before, self._known = known, {"": b""}
        for found, missing in waiting:
            if missing:
                rest = map(known.__getitem__, missing)
                found = [next(rest) if ids is None else ids for ids in found]
            yield b"".join(found)


# Letters and visible signs whose kind is the same for every tokenizer, and which normalizing leaves as they are.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_SIGNS = [chr(c) for c in [*range(0x21, 0x7F), *range(0xC0, 0x100)] if c not in (0xD7, 0xF7)]
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
# How tokenizers that drop white space cut a piece into words.
_BARE_SPLIT = _ENDINGS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BARE_WORDS = re.compile(f"{_ENDINGS}|[{_LETTERS}]+|[0-9]|[^\\s0-9{_LETTERS}]+|\\n")
_BLANK_LED_WORDS = re.compile(f"{_ENDINGS}| ?[{_LETTERS}]+| ?[0-9]+| ?[^\\s0-9{_LETTERS}]+|\\n")


def plain_words(spec: str) -> tuple[Callable, Callable[[str], list[str]]] | None:
    """How the tokenizer ``spec`` cuts plain pieces into words, which it encodes one by one.

    Returns a test for plain pieces, of common letters and signs and without added tokens, and a function
    that cuts lines of them, with a line end as a word of its own; None if the tokenizer's way of cutting is not known here.
    """
    rules = json.loads(spec)
    normalizer, cut = rules.get("normalizer") or {}, rules.get("pre_tokenizer") or {}
    first = cut.get("pretokenizers", [cut])[0]
    if first.get("type") == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"] and not normalizer:
        words = _BLANK_LED_WORDS.findall
    elif (first.get("type") == "Split" and first["pattern"] == {"Regex": _BARE_SPLIT} and first["invert"]
          and first["behavior"] == "Removed" and {"type": "Lowercase"} in normalizer.get("normalizers", [])):
        def words(lines: str) -> list[str]:
            return _BARE_WORDS.findall(lines.lower())
    else:
        return None
    added = {token["content"][0] for token in rules["added_tokens"]}
    signs = re.escape("".join(c for c in _SIGNS if c not in added))
    return re.compile(f" ?[{signs}]+").fullmatch, words


def _parted(raw: bytes, sign: int) -> list[bytes]:
    """Ids between those equal to ``sign``."""
    ends = [*(4 * np.flatnonzero(np.frombuffer(raw, "<u4") == sign)).tolist(), len(raw)]
    return [raw[start:end] for start, end in zip([0, *(end + 4 for end in ends)], ends)]


def word_encoder(encode_each: Callable[[list[str]], list[bytes]], spec: str, parting: str) -> Callable[[list[str]], list[bytes]]:
    """``encode_each``, but with each distinct word of the pieces encoded once and many words in one call.

    ``parting`` stands between the words of a call; it has an id of its own that no plain word holds.
    """
    found, sign = plain_words(spec), np.frombuffer(encode_each([parting])[0], "<u4")
    if not found or len(sign) != 1:
        return encode_each
    is_plain, words = found
    line_end = {"\n": np.array([NO_ID], "<u4").tobytes()}
    known = dict(line_end)

    def run(pieces: list[str]) -> list[bytes]:
        plain = [p for p in pieces if is_plain(p)]
        other = [p for p in pieces if not is_plain(p)]
        ids = dict(zip(other, encode_each(other)))
        for at in range(0, len(plain), PIECES_A_CALL):
            part = plain[at:at + PIECES_A_CALL]
            if len(known) > KNOWN_WORDS:
                known.clear()
                known.update(line_end)
            found = words("\n".join(part))
            new = list(set(found).difference(known))
            if new:
                known.update(zip(new, _parted(encode_each([parting.join(new)])[0], sign[0]), strict=True))
            ids.update(zip(part, _parted(b"".join(map(known.__getitem__, found)), NO_ID), strict=True))
        return [ids[p] for p in pieces]
    return run


_ENCODERS: dict[tuple[int, bool], PieceEncoder] = {}


def library_encoder(spec: str, keeps_blanks: bool) -> PieceEncoder:
    """The encoder of a ``tokenizers`` file, kept for the life of the Python worker."""
    key = (hash(spec), keeps_blanks)
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        tok = Tokenizer.from_str(spec)
        tok.no_truncation()
        tok.no_padding()

        def encode_each(pieces: list[str]) -> list[bytes]:
            found = tok.encode_batch_fast(pieces, add_special_tokens=False)
            return [struct.pack(f"<{len(e)}I", *e.ids) for e in found]

        encode_new = word_encoder(encode_each, spec, "\n" if keeps_blanks else "\n\x1f\n")
        _ENCODERS[key] = PieceEncoder(encode_new, blank_led_pieces if keeps_blanks else bare_pieces)
    return _ENCODERS[key]


def forget_encoders() -> None:
    """Free the encoders that earlier steps left in this Python worker, some hundred MB with the
    pieces they know. Steps that need much memory and no tokens call this first."""
    _ENCODERS.clear()


def texts_by_id(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with a null text read as empty; prepares the session for Python steps."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
