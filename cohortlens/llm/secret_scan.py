"""Secrets in texts: known formats, and values that are hard to guess.

Three patterns find assignments, access keys and long hexadecimal strings.
Every value in a credential context is rated by how many guesses it would take:
dynamic programming finds the cheapest way to split it into words, dates,
repeats, keyboard walks and spans that only brute force finds.  Values that no
pattern covers are secrets if they are hard to guess.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.text import texts_of
from cohortlens.operators.sizing import broadcast_if_small
from cohortlens.session import ship_to_workers

ASSIGN = re.compile(
    r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS = 6, 20

# Words that announce a credential, followed by a value that stands apart.
CONTEXT = re.compile(
    r"(?ai:\b(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|api[ _-]?key|private[ _-]?key|access[ _-]?key|"
    r"credentials?|bearer|login))[\"']?\s*(?:[:=]|->|(?ai:\bis\b))\s*[\"']?([^\s\"']+)"
)

# Decimal digits of the guesses from which a value counts as a secret.
HARD_TO_GUESS = 8.0

# Most frequent words of the corpus that a guesser tries, by rank.
DICTIONARY_WORDS = 20_000

# Words that a task counts before it passes their counts on.
COUNTED_AT_ONCE = 100_000

# Distinct texts that must hold a word before a guesser knows it.
WORD_TEXTS = 5

KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
LEET = str.maketrans("013457@$!", "oieastasi")
_DATE = re.compile(r"(?:\d{1,2}[-/.]?\d{1,2}[-/.]?(?:19|20)?\d\d|(?:19|20)\d\d[-/.]?\d{1,2}[-/.]?\d{1,2}|(?:19|20)\d\d)")
_LONGEST_WORD = 24
_WORD = re.compile(r"[^\W\d_]+")

# Letters in the order of a natural word: vowels between short groups of consonants.
_WORD_SHAPE = re.compile(r"(?!.*(?:q(?!u)|[jv][b-df-hj-np-tv-xz]))(?:[^aeiouyà-ÿ]{0,4}[aeiouyà-ÿ]{1,3})+[^aeiouyà-ÿ]{0,4}")

# Decimal digits per letter of such a word, and those of the largest word lists.
_LETTER_DIGITS, _LISTED_DIGITS = 0.7, 6.0
_LISTED_LETTERS = 16


@lru_cache(maxsize=1)
def _neighbours() -> dict[str, str]:
    """For each key the keys beside it, in its row and in the rows above and below."""
    near: dict[str, str] = {}
    for r, row in enumerate(KEY_ROWS):
        for i, key in enumerate(row):
            around = [KEY_ROWS[q][max(0, i - 1) : i + 2] for q in (r - 1, r, r + 1) if 0 <= q < len(KEY_ROWS)]
            near[key] = "".join(around)
    return near


def unknown_words(value: str) -> dict[int, tuple[int, float]]:
    """By their end, the start and digits of runs of letters that look like natural words.

    They keep ordinary words cheap that a small corpus doesn't show often enough.
    """
    found = {}
    for m in _WORD.finditer(value):
        low, length = m[0].lower(), len(m[0])
        if m[0] in (low, low.capitalize(), low.upper()) and _WORD_SHAPE.fullmatch(low):
            digits = min(_LETTER_DIGITS * length, _LISTED_DIGITS) + _LETTER_DIGITS * max(0, length - _LISTED_LETTERS)
            found[m.end()] = (m.start(), digits)
    return found


def guess_digits(value: str, ranks: dict[str, int]) -> float:
    """Decimal digits of the number of guesses that ``value`` takes.

    The cheapest segmentation counts: a word costs its rank (more with capitals or
    look-alike digits), an unknown word by its letters, a date the days of a century, a
    repeat its unit times its length, a keyboard walk its start and turns, and any other
    character a factor of ten.
    """
    low = value.lower()
    plain = low.translate(LEET)
    near = _neighbours()
    shaped = unknown_words(value)
    best = [0.0] + [math.inf] * len(value)
    walk = run = 0
    for end in range(1, len(value) + 1):
        cost = best[end - 1] + 1.0
        for start in range(max(0, end - _LONGEST_WORD), end):
            rank = ranks.get(low[start:end]) or 10 * ranks.get(plain[start:end], 0)
            if rank:
                capitals = 0.0 if value[start:end] == low[start:end] else 0.5
                cost = min(cost, best[start] + math.log10(rank + 1) + capitals + 0.3)
            if 4 <= end - start <= 10 and value[end - 1].isdigit() and _DATE.fullmatch(value, start, end):
                cost = min(cost, best[start] + 4.6)
        if end in shaped:
            cost = min(cost, best[shaped[end][0]] + shaped[end][1])
        last = low[end - 1]
        run = run + 1 if end > 1 and low[end - 2] == last else 1
        walk = walk + 1 if end > 1 and last in near.get(low[end - 2], "") else 1
        if run >= 3:
            cost = min(cost, best[end - run] + 1.0 + math.log10(run))
        if walk >= 3:
            cost = min(cost, best[end - walk] + 1.6 + 0.4 * math.log10(walk) + 0.1 * walk)
        for unit in range(2, min(_LONGEST_WORD, end // 2) + 1):
            if low[end - unit : end] == low[end - 2 * unit : end - unit]:
                cost = min(cost, best[end - unit] + 0.3)
        best[end] = cost
    return best[-1]


Span = tuple[str, int, int, float]


def find_secrets(text: str, ranks: dict[str, int]) -> list[Span]:
    """Spans (kind, start, end, guess digits of the value) in order of start; code points,
    end exclusive."""
    spans: list[Span] = [("hex", *m.span(), guess_digits(m[0], ranks)) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *m.span(), guess_digits(m[0], ranks)) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    if ":" in text or "=" in text:
        spans += [("assign", *m.span(), guess_digits(m[2], ranks)) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    known = sorted((start, end) for _, start, end, _ in spans)
    for m in CONTEXT.finditer(text) if ":" in text or "=" in text or "->" in text or " is " in text else ():
        value = m[1].rstrip(".,;:!?)")
        start, end = m.start(1), m.start(1) + len(value)
        covered = any(a < end and start < b for a, b in known)
        if not covered and len(value) >= MIN_ASSIGNED and (digits := guess_digits(value, ranks)) >= HARD_TO_GUESS:
            spans.append(("guess", start, end, digits))
    order = {"assign": 0, "access": 1, "hex": 2, "guess": 3}
    return sorted(spans, key=lambda s: (s[1], order[s[0]]))


def _without_values(text: str) -> str:
    """The text without the values that follow in credential contexts."""
    if ":" in text or "=" in text:
        text = ASSIGN.sub(lambda m: m[0][: m.start(2) - m.start()] + " ", text)
    if ":" in text or "=" in text or "->" in text or " is " in text:
        text = CONTEXT.sub(lambda m: m[0][: m.start(1) - m.start()] + " ", text)
    return text


def frequent_words(docs: DataFrame, words: int = DICTIONARY_WORDS, text_column: str = "text") -> list[str]:
    """The ``words`` words that most distinct texts hold, most frequent first.

    Values in credential contexts do not count, and copies of a text count as one, so that
    a secret does not become a word by being copied.
    """
    ship_to_workers(docs.sparkSession)

    def table(counts: dict[str, float]) -> pd.DataFrame:
        return pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype=float)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once: Counter[str] = Counter()
        shared: defaultdict[str, float] = defaultdict(float)
        for batch in batches:
            for text, copies in zip(texts_of(batch["text"]), batch["copies"]):
                found = set(_WORD.findall(_without_values(text).lower()))
                if copies == 1:
                    once.update(found)
                else:
                    for word in found:
                        shared[word] += 1.0 / copies
            if len(once) + len(shared) > COUNTED_AT_ONCE:
                yield table(once)
                yield table(shared)
                once.clear()
                shared.clear()
        yield table(once)
        yield table(shared)

    named = docs.select(F.col(text_column).alias("text"), F.xxhash64(text_column).alias("key"))
    copied = named.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
    texts = named.join(broadcast_if_small(copied), "key", "left").select("text", F.coalesce("copies", F.lit(1)).alias("copies"))
    counted = texts.mapInPandas(count, "word string, n double").where("length(word) between 2 and 24")
    totals = counted.groupBy("word").agg(F.round(F.sum("n")).alias("n")).where(F.col("n") >= WORD_TEXTS)
    return [r["word"] for r in totals.orderBy(F.desc("n"), "word").limit(words).collect()]


SPANS = T.ArrayType(
    T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("digits", T.DoubleType()),
    ])
)


def secret_spans(docs: DataFrame, dictionary: list[str], text_column: str = "text") -> Column:
    """A column with the secrets of each text; a null text has none."""
    ship_to_workers(docs.sparkSession)
    ranks = {word: i for i, word in enumerate(dictionary, 1)}
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = (find_secrets(t, shared.value) for t in texts_of(texts))
            yield pd.Series([[dict(zip(("kind", "start", "end", "digits"), s)) for s in spans] for spans in found], dtype=object)

    return scan(F.col(text_column))


def mask_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``[secret]``.

    Overlapping spans become one.  Null texts stay null, and no row is dropped.
    """
    ship_to_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(frequent_words(docs, text_column=text_column), 1)})

    def masked(text: str) -> str:
        parts, at = [], 0
        for _, start, end, _ in find_secrets(text, shared.value):
            if start >= at:
                parts += [text[at:start], "[secret]"]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    @F.pandas_udf(T.StringType())
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([masked(t) if isinstance(t, str) else None for t in texts], dtype=object)

    return docs.withColumn(text_column, mask(F.col(text_column)))
