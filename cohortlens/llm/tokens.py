"""Token ids of texts under a word-level BPE tokenizer.

The tokenizer lower-cases a text and cuts it into runs of letters, single digits, runs of
marks and endings such as 's, which are then encoded on their own.  Here the cuts of many
texts are found at once in arrays, and a rank encoder, which is several times as fast as the
tokenizer itself, merges the bytes of each part.  A space after a part stands for the end of
a word.  Texts on which the two could differ go to the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

from cohortlens.llm.text import code_points, slices

WORD_TOKENIZER = "word_bpe_49k.json"

# Chunks that one worker remembers before it starts afresh.
MAX_CACHED = 200_000

# Separators that Python splits at but the tokenizer takes for symbols; texts that hold
# one are a single chunk.
_WHOLE = re.compile(r"[\x1c-\x1f]").search

# The steps before the merges that the arrays below follow.
_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_END = "</w>"

# Kinds of characters.  Those that Python does not know may be letters to the tokenizer.
_SPACE, _LETTER, _NUMBER, _MARK, _UNKNOWN = range(5)

_SLICE_CHARS = 1_000_000


def tokenizer_path(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """The tokenizer file ``name`` in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def chunks_of(text: str) -> list[str]:
    """The parts of ``text`` that are encoded on their own."""
    return [text] if _WHOLE(text) else text.split()


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    of = {"Cn": _UNKNOWN} | dict.fromkeys(("Lu", "Ll", "Lt", "Lm", "Lo"), _LETTER) | dict.fromkeys(("Nd", "Nl", "No"), _NUMBER)
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    kinds = np.fromiter((of.get(c, _MARK) for c in categories), np.uint8, sys.maxunicode + 1)
    kinds[[i for i in range(sys.maxunicode + 1) if chr(i).isspace() and not _WHOLE(chr(i))]] = _SPACE
    return kinds


def _ranks(spec: dict) -> dict[bytes, int] | None:
    """The bytes of every token of a tokenizer file, or None if its steps are others."""
    model = spec["model"]
    normalizers = (spec.get("normalizer") or {}).get("normalizers", [])
    steps = [*normalizers, *(spec.get("pre_tokenizer") or {}).get("pretokenizers", [])]
    if [s["type"] for s in steps] != _STEPS or steps[3]["pattern"] != {"Regex": _SPLIT}:
        return None
    if model["type"] != "BPE" or model.get("end_of_word_suffix") != _END:
        return None
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)).difference(shown))
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {}
    for token, rank in model["vocab"].items():
        word = token.removesuffix(_END)
        ranks[bytes(map(byte.__getitem__, word)) + b" " * (word != token)] = rank
    return ranks


def _apart(texts: Sequence[str]) -> tuple[list[str], set[int]]:
    """Lower-cased ``texts`` with a space after every part, and the numbers of those that
    hold characters of unknown kind."""
    codes, starts = code_points([unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() + " " for t in texts])
    kinds = _kinds()[codes]
    before, after = kinds[:-1], kinds[1:]
    cut = np.zeros(len(codes) + 3, bool)
    cut[1 : len(codes)] = ((before != after) | (after == _NUMBER)) & (before != _SPACE) & (after != _SPACE)

    # An apostrophe that follows no other mark keeps the ending behind it.  Every text ends
    # with a space, so that two characters follow or the first of them is that space.
    quotes = np.flatnonzero(codes == ord("'"))
    quotes = quotes[(quotes == 0) | (kinds[quotes - 1] != _MARK)]
    first, second = codes[quotes + 1], codes[np.minimum(quotes + 2, len(codes) - 1)]
    short = np.isin(first, [ord(c) for c in "stmd"])
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (first == ord(a)) & (second == ord(b))
    cut[quotes[short | long] + 1] = False
    cut[quotes[short] + 2] = True
    cut[quotes[long] + 3] = True

    places = np.flatnonzero(cut[: len(codes)])
    spaced = np.insert(np.where(kinds == _SPACE, np.uint32(32), codes), places, 32)
    line = spaced.tobytes().decode("utf-32-le")
    bounds = (starts + np.searchsorted(places, starts)).tolist()
    unknown = np.searchsorted(starts, np.flatnonzero(kinds == _UNKNOWN), side="right") - 1
    return [line[a:b] for a, b in zip(bounds, bounds[1:])], set(unknown.tolist())


class WordTokenizer:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str, remembered: int = MAX_CACHED):
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._remembered = remembered
        self._chunks: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._added = [token["content"] for token in spec["added_tokens"]]
        ranks = _ranks(spec)
        self._merge = ranks and tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def _direct(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_all(self, texts: Sequence[str]) -> Iterator[bytes]:
        """The ids of each of ``texts`` without special tokens."""
        if not self._merge:
            yield from map(self._direct, texts)
            return
        for part in slices(texts, _SLICE_CHARS):
            lines, unknown = _apart(texts[part])
            for i, (text, line) in enumerate(zip(texts[part], lines)):
                if i in unknown or any(token in text for token in self._added):
                    yield self._direct(text)
                else:
                    yield array("I", self._merge.encode_ordinary(line)).tobytes()

    def chunk_ids(self, chunks: list[str]) -> list[bytes]:
        """The ids of each white-space delimited chunk."""
        new = set(chunks).difference(self._chunks)
        if new:
            if len(self._chunks) > self._remembered:
                self._chunks.clear()
                new = set(chunks)
            listed = list(new)
            self._chunks.update(zip(listed, self.encode_all(listed)))
        return list(map(self._chunks.__getitem__, chunks))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` without special tokens."""
        return next(self.encode_all([text]))


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process and file."""
    return WordTokenizer(path)
