"""Line removal, token alignment and vector codes against plain loops.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import language_id as li
from cohortlens.llm import line_dedup as ld
from cohortlens.llm import mixing as mx
from cohortlens.llm import near_duplicates as nd
from cohortlens.llm import packing as pk
from cohortlens.llm import queries
from cohortlens.llm import tokenizer_alignment as ta
from cohortlens.llm import vector_codes as vc
from cohortlens.llm.tokens import tokenizer_path

MENU = "Home | Products | About us | Contact | Legal notice"
SCHEMA = "doc_id long, text string, n_lines string, groups string"


def table(spark, texts, ids=None):
    """Documents with columns whose names clash with those of the results."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


def kept_lines(rows, min_documents, min_chars):
    """Each row's text without repeated lines, and how many lines went, by a plain loop."""
    lower = {c: c + 32 for c in range(65, 91)}
    key = lambda line: re.sub(r"^[ \t-\r]+|[ \t-\r]+$", "", line).translate(lower)
    holders = {}
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(k, []).append(-1 if i is None else i)
    gone = lambda i, k: len(k) >= min_chars and len(holders[k]) >= min_documents and max(holders[k]) != (-1 if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if not gone(i, key(line))]
        out.append((i, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{}, {"shard_lines": 3, "lines_at_once": 6}])
def test_repeated_lines_go_except_in_the_last_document(spark, sizes):
    rng = random.Random(3)
    shared = [f"{MENU} {i}" for i in range(20)] + ["short line", "É" * 40, "é" * 40, " " + MENU]
    texts = [None, "", "\n\n", MENU, f"\t{MENU.upper()} \r\n{MENU}", MENU + " "]
    texts += ["\n".join(rng.choices(shared, k=rng.randint(1, 9)) + [f"a line of its own in document number {i}"]) for i in range(80)]
    ids = [*range(len(texts) - 3), None, None, 7]
    got = ld.drop_repeated_lines(table(spark, texts, ids), **sizes)
    assert sorted(got.columns) == ["doc_id", "groups", "n_dropped", "n_lines", "text", "widest_line"]
    rows = [(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()]
    assert sorted(rows, key=str) == kept_lines(list(zip(ids, texts)), 5, 40)
    assert ld.drop_repeated_lines(table(spark, texts).limit(0), **sizes).collect() == []


def test_every_key_has_a_slot_of_its_own():
    keys = np.random.default_rng(1).integers(0, 2**63, (2, 50_000), np.uint64)
    slots = ld.PerfectHash(*keys).slots(*keys)
    assert sorted(slots) == list(range(50_000))
    shard = ld.LineShard(*keys, np.arange(50_000) + 1, np.arange(50_000))
    assert (shard.find(*keys)[0] == np.arange(50_000) + 1).all()
    assert not shard.find(keys[0], keys[1] + np.uint64(1))[0].any()


def byte_letters():
    """How the byte-level vocabulary file writes each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def linked(texts):
    """Per text: both numbers of tokens, its groups as text and its links, token by token."""
    import sentencepiece

    a = Tokenizer.from_file(tokenizer_path(name="byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(name=ta.PIECE_TOKENIZER))
    letters = byte_letters()
    out = []
    for text in texts:
        ids = a.encode(f" {text or ''}", add_special_tokens=False).ids, b.encode(text or "")
        pieces = [b.id_to_piece(i) for i in ids[1]]
        spelled = (
            [bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
            [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces],
        )
        if not text or {b"".join(s) for s in spelled} != {f" {text}".encode()}:
            out.append((0, 0, [], []))
            continue
        ends = [np.cumsum(list(map(len, s))).tolist() for s in spelled]
        starts = [[0, *e[:-1]] for e in ends]
        links = [
            (x, y)
            for i, x in enumerate(ids[0])
            for j, y in enumerate(ids[1])
            if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]
        ]
        groups, last = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            inside = [[str(t) for t, e in zip(ids[k], ends[k]) if last < e <= end] for k in (0, 1)]
            groups.append("|".join(map(",".join, inside)))
            last = end
        out.append((len(ids[0]), len(ids[1]), groups, links))
    return out


def test_alignment_equals_token_by_token_comparison(spark, monkeypatch):
    rng = random.Random(4)
    stems = ["token", "isation", "Über", "straße", "naïve", "données", "2024", "...", "'s", "  ", "\n", "日本", "🙂", "<|endoftext|>", "un", "likely"]
    texts = [None, "", " ", "a", "a▁b", "é  x", "\U0002a6d6", "same", "same", "x" * 3000]
    texts += ["".join(rng.choice(stems) + rng.choice(["", " "]) for _ in range(40)) for _ in range(30)]
    monkeypatch.setattr(ta, "RUNS_AT_ONCE", 2)
    docs = table(spark, texts).repartition(6)
    expected = linked(texts)
    counts = Counter(link for *_, links in expected for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    want = [
        (i, n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for i, (n_a, n_b, groups, links) in enumerate(expected)
    ]
    assert sorted(map(tuple, ta.align_tokenizers(docs).collect())) == want
    digests = {r["doc_id"]: r["groups"] for r in ta.align_tokenizers(docs, digests=True).collect()}
    assert digests == {i: hashlib.sha256(g.encode()).hexdigest() if g else "" for i, *_, g in want}
    assert ta.align_tokenizers(docs.limit(0)).collect() == []


def coded(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks by comparing every part with every entry."""
    numbers = np.array([[math.floor(1024 * x) for x in vector] for _, vector in rows])
    codes, errors, books = [], 0, []
    for points in np.split(numbers, parts, axis=1):
        book = points[:entries].copy()
        for turn in range(rounds + 1):
            away = ((points[:, None] - book) ** 2).sum(axis=2)
            code = away.argmin(axis=1)
            for entry in set(code.tolist()) if turn < rounds else ():
                mine = points[code == entry]
                book[entry] = mine.sum(axis=0) // len(mine)
        codes.append(code)
        errors = errors + away.min(axis=1)
        books.append(book)
    return [(i, bytes(map(int, code)).hex(), int(error)) for (i, _), code, error in zip(rows, zip(*codes), errors)], books


@pytest.mark.parametrize("count", [1, 40, 1500])
def test_codes_equal_those_of_full_comparison(spark, count):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.1).round(2).tolist()) for i in range(count)]
    rows[count // 2 :: 7] = [(i, rows[0][1]) for i, _ in rows[count // 2 :: 7]]
    odd = [(-1, None), (-2, [math.nan] * 8), (-3, [math.inf] + [0.0] * 7), (-4, [None] + [0.0] * 7)]
    vectors = spark.createDataFrame([(i, v, "x", i % 3) for i, v in odd + rows], "vec_id long, embedding array<double>, code string, label int")
    got, books = vc.compress_vectors(vectors.repartition(3))
    want, expected = coded(rows)
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in got.collect()) == want
    assert all((a == b).all() for a, b in zip(books, expected))
    assert got.columns == ["vec_id", "embedding", "label", "code", "error"]


def test_tables_of_vectors_without_usable_rows(spark):
    vectors = spark.createDataFrame([(1, None), (2, [math.nan])], "vec_id long, embedding array<float>")
    assert vc.compress_vectors(vectors)[0].collect() == []
    short = spark.createDataFrame([(1, []), (2, [1.0]), (2, [1.0]), (None, [0.5, 2.0, 0.0, 1e30, 7.0])], "vec_id long, embedding array<double>")
    assert {r["error"] for r in vc.compress_vectors(short)[0].collect()} == {0}


def test_errors_add_up_per_label(spark, tmp_path):
    rows = [(i, [i / 7, 1.0, i % 5 / 3, 0.0], None if i % 4 == 0 else i % 3) for i in range(600)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r["vec_id"]: r for r in queries.compressed_embeddings(spark, str(tmp_path)).collect()}
    totals = Counter()
    for i, _, label in rows:
        totals[label] += got[i]["error"]
    assert len(got) == 600 and all(got[i]["label_error"] == totals[label] for i, _, label in rows)


def test_a_repeated_id_does_not_take_other_texts_along(spark):
    first, second = "one two three four five six seven", "eight nine ten eleven twelve thirteen"
    rows = [(3, first), (5, first), (5, second), (6, second), (6, second), (7, None), (7, None), (None, first), (8, "!"), (9, second + " x" * 9), (9, second + " x" * 9)]
    docs = spark.createDataFrame([(i, t, "c") for i, t in rows], "doc_id long, text string, content string")
    got = sorted(((r["doc_id"], r["text"]) for r in nd.drop_near_duplicates(docs).collect()), key=str)
    want = [(3, first), (5, second), (7, None), (None, first), (8, "!"), (9, second + " x" * 9)]
    assert got == sorted(want, key=str)


def test_groups_that_fit_into_one_sequence_are_joined(spark):
    pieces = spark.range(400).selectExpr("id as doc_id", "0 as piece", "0L as start", "2L as length")
    rows = pk.pack_pieces(pieces, capacity=512, group_pieces=100).collect()
    assert len(rows) == 400 and len({r["sequence_id"] for r in rows}) == 2


def test_targets_must_name_a_present_category():
    with pytest.raises(ValueError):
        mx.rake([("web",)], np.ones(1), [{"books": 1.0}])


def test_rare_letters_count_as_letters():
    model = li.LanguageModel((("en", "the cat sat on the mat and the dog"), ("de", "der hund und die katze auf dem dach")))
    languages, _ = model.predict(["\U00010428\U00010429\U0001042a", "\U0001f642 123", ""])
    assert languages[0] != li.UNDETERMINED and languages[1:] == [li.UNDETERMINED] * 2
