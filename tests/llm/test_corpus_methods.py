"""What decides about documents: guess costs, tokens and topics, phrases, names in pages.

All texts, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import itertools
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import mixing as mx
from cohortlens.llm import page_text as pt
from cohortlens.llm import secret_scan as ss
from cohortlens.llm import topics as tp
from cohortlens.llm import toxicity as tx
from cohortlens.llm.tokens import WordTokenizer, tokenizer_path


def test_ordinary_words_of_a_small_corpus_are_no_secrets(spark):
    texts = ["the password is mandatory", "the password is well-known", "the passphrase is xK9vL2pQ8w", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r["text"] for r in ss.mask_secrets(docs).orderBy("doc_id").collect()]
    assert masked == [*texts[:2], "the passphrase is [secret]", None, ""]


def test_every_credential_value_is_rated():
    easy, hard = ss.find_secrets("password: qwertyuiop token=Zq8vXk2jWp5t", {})
    assert (easy[0], hard[0]) == ("assign", "assign") and easy[3] < 4 < ss.HARD_TO_GUESS < hard[3]


def test_word_costs_equal_all_segmentations():
    """Values of consonants and one digit have no segments but dictionary words and single characters."""
    rng, ranks = random.Random(9), {"bc": 5, "bcd": 400, "cdf": 2, "fg": 90, "gbc": 30}
    for _ in range(200):
        value = "".join(rng.choices("bcdfg", k=rng.randint(1, 8)))
        if any(a == b for a, b in zip(value, value[1:])) or any(value[i : i + n] == value[i + n : i + 2 * n] for n in (2, 3, 4) for i in range(len(value) - 2 * n + 1)):
            continue
        near = ss._neighbours()
        if any(b in near[a] and c in near[b] for a, b, c in zip(value, value[1:], value[2:])):
            continue
        costs = []
        for cuts in itertools.product((0, 1), repeat=len(value) - 1):
            at = [0, *[i for i, cut in enumerate(cuts, 1) if cut], len(value)]
            parts = [value[a:b] for a, b in zip(at, at[1:])]
            costs.append(sum(min(1.0 if len(p) == 1 else math.inf, math.log10(ranks[p] + 1) + 0.3 if p in ranks else math.inf) for p in parts))
        assert ss.guess_digits(value, ranks) == pytest.approx(min(costs))


def test_mixture_counts_tokens_and_learns_topics_from_words(spark):
    from tokenizers import Tokenizer

    rng = random.Random(10)
    themes = ["harbour vessel anchor sailor lighthouse", "oven flour pastry baker cinnamon", "violin concert orchestra melody soprano"]
    texts = [" ".join(rng.choices(themes[i % 3].split(), k=40)) + ", and of the rest!" for i in range(90)]
    docs = spark.createDataFrame([(i, t, "s", "en") for i, t in enumerate([*texts, None])], "doc_id long, text string, source string, lang string")
    rows = {r["doc_id"]: r for r in mx.mixing_probabilities(docs).collect()}
    encode = Tokenizer.from_file(tokenizer_path()).encode
    assert all(rows[i]["tokens"] == len(encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts))
    of = [{rows[i]["topic"] for i in range(k, 90, 3)} for k in range(3)]
    assert not (of[0] & of[1] or of[0] & of[2] or of[1] & of[2])
    assert rows[90]["tokens"] == 1 and rows[90]["sampled"] in (True, False)


def test_default_targets_are_met_where_topics_keep_to_a_language():
    cells = [("a", "x"), ("a", "y"), ("b", "z"), ("b", "y")]
    tokens = np.array([900.0, 50, 40, 1])
    targets = mx.tempered_targets(cells, tokens)
    shares = mx.rake(cells, tokens, targets) * tokens / tokens.sum()
    for axis, wanted in enumerate(targets):
        for name, share in wanted.items():
            assert sum(s for c, s in zip(cells, shares) if c[axis] == name) == pytest.approx(share, abs=1e-6)


def test_topics_of_no_texts(spark):
    assert tp.topic_centres(spark.createDataFrame([], "words binary")).shape[0] == 1


def test_phrases_spare_clean_texts():
    rng = random.Random(11)
    filler = lambda: " ".join("".join(rng.choices("bcdefo", k=6)) for _ in range(20))
    toxic = tx.fold([f"{filler()} you grimbag {filler()}" for _ in range(60)])
    clean = tx.fold([f"{filler()} {'grimbag race' if i % 10 == 0 else 'sunny day'} {filler()}" for i in range(60)])
    model = tx.ToxicityModel({"grimb": 3.0} | dict.fromkeys(tx.exception_phrases(toxic, clean, {"grimb"}), 0.0), [])
    assert model.weight(tx.fold(["the grimbag race today"])[0]) == 0
    assert model.weight(tx.fold(["the grimbag race, you grimbag"])[0]) == 3.0


def test_mathematical_letters_fold():
    assert tx.fold(["𝐠𝐫𝐢𝐦𝐛𝐚𝐠"]) == tx.fold(["grimbag"])


def test_sections_of_an_article_keep_their_text():
    page = (
        "<nav><a href=x>Home</a></nav><article><h1 id='share'>T</h1><section class='tags-explained'><p>Tags are words.</p></section>"
        "<p id='search'>Type a word here.</p><div class='ad-3'>Buy this now.</div><div class='comment-list'><p>So nice!</p></div></article>"
    )
    assert pt.train_page_model([]).main_text(page) == "T\nTags are words.\nType a word here."


def test_tokenizer_remembers_no_more_words_than_asked():
    texts = [" ".join(f"{word}{i}" for word in ("ash", "birch", "cedar")) for i in range(200)]
    few, many = WordTokenizer(tokenizer_path(), remembered=50), WordTokenizer(tokenizer_path())
    for text in texts:
        assert few.encode(text) == many.encode(text)
        assert few.chunk_ids(text.split()) == many.chunk_ids(text.split())
        assert len(few._chunks) <= 50 + 3


# Made-up texts: endings after apostrophes, marks, digits, separators, letters that Python does
# not know, accents of their own and the names of special tokens.
ODD_WORDS = [
    "", " ", "'", "Don't we'll it'sx 'tis \"'s ''s", "a_b, (c)...d 12½ x²", "a\x1cb\x1f c\u00a0d\u2003e", "a\u1c8ab \ua7dac",
    "ΑΣ ΣΑΣ İ e\u0301 한", "x<|endoftext|>y <|startoftext|>", "zero\u200dwidth 😀🏽 一二三", "a" * 5000,
]


def test_encoded_texts_equal_the_tokenizer():
    from tokenizers import Tokenizer

    expected = [e.ids for e in Tokenizer.from_file(tokenizer_path()).encode_batch(ODD_WORDS, add_special_tokens=False)]
    encoded = WordTokenizer(tokenizer_path()).encode_all(ODD_WORDS)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_new_words_do_not_need_the_slow_tokenizer(monkeypatch):
    rng, tokenizer = random.Random(4), WordTokenizer(tokenizer_path())
    text = " ".join("".join(rng.choices("abcdeéñ", k=9)) + rng.choice(["", ",", "'s", "7"]) for _ in range(2000))
    expected = tokenizer._direct(text)
    monkeypatch.setattr(tokenizer, "_direct", None)
    assert tokenizer.encode(text) == expected


def test_a_tokenizer_with_other_steps_is_followed(tmp_path):
    with open(tokenizer_path(), encoding="utf-8") as file:
        spec = json.load(file)
    spec["normalizer"] = None
    path = tmp_path / "cased.json"
    path.write_text(json.dumps(spec), encoding="utf-8")
    cased = WordTokenizer(str(path))
    assert cased.encode("The Word") == cased._direct("The Word") != WordTokenizer(tokenizer_path()).encode("The Word")
