"""Corpus operators against brute force, exact round trips and held-out texts.

All texts, labels, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import fingerprints as fp
from cohortlens.llm import language_id as li
from cohortlens.llm import mixing as mx
from cohortlens.llm import near_duplicates as nd
from cohortlens.llm import packing as pk
from cohortlens.llm import page_text as pt
from cohortlens.llm import secret_scan as ss
from cohortlens.llm import token_counts as tc
from cohortlens.llm import toxicity as tx
from cohortlens.llm import vector_search as vs
from cohortlens.llm.tokens import load_tokenizer, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, weight string"


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def table(spark, texts):
    """Documents with a column whose name clashes with one of the operators' own."""
    rows = [(i, t, None if i % 5 == 0 else "en", f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    return [None, "", "  ", "a", "é\n\tü", "same text here", "same text here", words(rng, 9000)] + [words(rng, 60) for _ in range(20)]


@pytest.fixture(scope="module")
def encoder():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path())


def test_packed_pieces_round_trip(spark, odd_texts, encoder):
    rows = pk.pack_documents(table(spark, odd_texts), capacity=512).collect()
    got = {}
    for r in rows:
        got.setdefault(r["doc_id"], []).append(r)
    for i, text in enumerate(odd_texts):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        for r in sorted(got[i], key=lambda r: r["piece"]):
            part = ids[r["start"] : r["start"] + 512]
            assert (r["length"], r["ids_crc32"]) == (len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    used = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 512
    assert len(used) == -(-sum(used.values()) // 512)


def test_packed_ids_of_rare_letters_are_those_of_the_tokenizer(spark, encoder):
    texts = ["a\u1c8a b\ua7da", "ΑΣ don't b²"]  # made up; Python does not know two of the letters
    rows = pk.pack_documents(table(spark, texts)).orderBy("doc_id").collect()
    ids = [[*encoder.encode(text, add_special_tokens=False).ids, 1] for text in texts]
    assert [r["ids_crc32"] for r in rows] == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids]


def test_packing_in_several_groups_and_without_documents(spark):
    lengths = [(i, 0, 0, 1 + i % 97, 0) for i in range(500)]
    pieces = spark.createDataFrame(lengths, "doc_id long, piece int, start long, length long, ids_crc32 long")
    rows = pk.pack_pieces(pieces, 100, group_pieces=100).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(500))
    sums = {}
    for r in rows:
        sums[r["sequence_id"]] = sums.get(r["sequence_id"], 0) + r["length"]
    assert max(sums.values()) <= 100
    assert pk.pack_documents(table(spark, [])).count() == 0


def test_local_search_empties_a_bin():
    lengths = [6, 3, 7, 4]
    bins = pk.local_search([[0, 1], [2], [3]], lengths, 10)
    assert len(bins) == 2 and sorted(i for b in bins for i in b) == list(range(4))
    assert all(sum(lengths[i] for i in b) <= 10 for b in bins)


def test_entropy_levels_equal_direct_counts():
    data = np.frombuffer(random.Random(1).randbytes(300) + b"a" * 100, np.uint8)
    for at, level in enumerate(fp.entropy_levels(data)):
        shares = np.unique(data[at : at + 64], return_counts=True)[1] / 64
        assert abs(level + shares @ np.log2(shares) * 1000 / 6) <= 1


def test_fingerprints_tell_edits_from_other_texts(spark, odd_texts):
    rng = random.Random(2)
    long = [words(rng, 400) for _ in range(10)]
    texts = odd_texts[:7] + long
    pairs = spark.createDataFrame(
        [(t, t, (t or "")[: len(t or "") * 3 // 4] + long[0][:200], long[i % 10]) for i, t in enumerate(texts)],
        "copy string, text string, edited string, other string",
    )
    histogram = fp.entropy_histogram(pairs)
    near = {"copy": "same", "edited": "near", "other": "far"}
    rows = fp.compare_texts(pairs, histogram, "text", near).collect()
    assert all(r["same"] == 1 and r["text_fingerprint"] == r["copy_fingerprint"] for r in rows)
    assert all(r["near"] > 0.5 for r in rows[7:])
    assert sum(r["far"] > 0.3 for r in rows[7:]) <= 1


def test_token_tree_follows_random_edits(encoder, odd_texts):
    rng, tokenizer = random.Random(3), load_tokenizer(tokenizer_path())
    for text in [t or "" for t in odd_texts] + ["a\x1cb! c", "x<|endoftext|>y z", "ΑΣ don't b²"]:
        for _ in range(5):
            cuts = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 2 * rng.randint(0, 4)) // 2 * 2))
            edits = [(a, b, rng.choice(["", " ", "new words", "."])) for a, b in zip(cuts[::2], cuts[1::2])]
            tree = tc.TokenTree(text, tokenizer)
            assert tree.total == len(encoder.encode(text, add_special_tokens=False).ids)
            assert tree.edit(edits) == len(encoder.encode(tc.apply_edits(text, edits), add_special_tokens=False).ids)


def test_masked_token_counts_of_odd_rows(spark, odd_texts):
    rows = tc.count_masked_tokens(table(spark, [*odd_texts, "write to someone@example.org now"])).orderBy("doc_id").collect()
    assert [r["tokens"] for r in rows[:3]] == [0, 0, 0]
    assert rows[-1]["edits"] == 1 and rows[-1]["encoded_chars"] < 20


def test_raking_meets_every_target():
    cells = [(a, b) for a in "xy" for b in "pqr"]
    tokens = np.array([5.0, 1, 9, 2, 7, 3])
    targets = [{"x": 0.3, "y": 0.7}, {"p": 0.2, "q": 0.5, "r": 0.3}]
    shares = mx.rake(cells, tokens, targets) * tokens / tokens.sum()
    for axis, wanted in enumerate(targets):
        for name, share in wanted.items():
            assert abs(sum(s for c, s in zip(cells, shares) if c[axis] == name) - share) < 1e-6


def test_mixture_keeps_rows_whole(spark, odd_texts):
    docs = table(spark, odd_texts)
    marked = {r["doc_id"]: r["sampled"] for r in mx.mixing_probabilities(docs).collect()}
    assert len(marked) == len(odd_texts)
    kept = mx.sample_mixture(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, s in marked.items() if s}
    assert mx.sample_mixture(table(spark, [])).count() == 0


def test_mixture_meets_targets_of_small_sources(spark):
    sizes = {"large": 910, "small": 89, "tiny": 1}
    rows = [(s, "word " * (9 if s == "tiny" else 19) + "end") for s, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, t, s, "en", "a") for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string, lang string, topic string")
    wanted = {"large": 0.4995, "small": 0.5, "tiny": 0.0005}
    expected = F.sum(F.col("tokens") * F.col("probability")).alias("n")
    got = {r["source"]: r["n"] for r in mx.mixing_probabilities(docs, {"source": wanted}).groupBy("source").agg(expected).collect()}
    assert {s: n / sum(got.values()) for s, n in got.items()} == pytest.approx(wanted)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    letters = {"north": "abcdefgh", "south": "defghijk"}
    rows = [(i, words(rng, 50, letters[lang]), lang) for i, lang in enumerate(["north", "south"] * 40)]
    docs = spark.createDataFrame([*rows, (100, None, None), (101, "12 34!", "south")], "doc_id long, text string, lang string")
    samples = li.language_samples(docs.where("doc_id < 40"), 5000)
    found = {r["doc_id"]: r for r in li.identify_language(docs.withColumn("score", F.lit("x")), samples).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[40:])
    assert found[100]["lang_pred"] == found[101]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_phrases_are_the_longest_matches():
    text = "abracadabra abba"
    model = li.LanguageModel((("x", text),))
    assert model.phrases(["abba cad", "racada abra", "abracadabra"])[0].tolist() == [[3, 3, 1]]


def test_secret_spans(spark):
    key = "AKIA" + "A1B2" * 4
    texts = ["password: hunter22 and", f"id {key}.", "0123456789abcdef01234567", "token = ab", "login: xK9vL2pQ8w", "pin is 11111111", None, ""]
    docs = table(spark, texts)
    found = [r["s"] for r in docs.select(ss.secret_spans(docs, ["and", "password"]).alias("s"), "doc_id").orderBy("doc_id").collect()]
    kinds = [[(s["kind"], s["start"], s["end"]) for s in spans] for spans in found]
    assert kinds == [[("assign", 0, 18)], [("access", 3, 23)], [("hex", 0, 24)], [], [("guess", 7, 17)], [], [], []]
    masked = [r["text"] for r in ss.mask_secrets(docs).orderBy("doc_id").collect()]
    assert masked[0] == "[secret] and" and masked[3] == texts[3] and masked[6] is None


def test_copied_secrets_do_not_become_words(spark):
    # Made-up values.
    plain = [f"the garden number {i} is open" for i in range(10)]
    secret = [f"note {i}: the passphrase is Zqvxkjwpt77" for i in range(50)] + ["bring Wkzjqxvbn88 to the gate"] * 50
    docs = table(spark, plain + secret)
    found = ss.frequent_words(docs)
    assert {"the", "garden", "passphrase"} <= set(found) and not {"zqvxkjwpt", "wkzjqxvbn"} & set(found)
    masked = ss.mask_secrets(docs).where("doc_id between 10 and 59").collect()
    assert all(r["text"].endswith("the passphrase is [secret]") for r in masked)


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    rng = random.Random(6)
    texts = list(odd_texts)
    for i in range(12):
        base = words(rng, 150).split()
        for changes in (0, 1, 2, 12):
            copy = list(base)
            for at in rng.sample(range(150), changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    shingles = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    parent = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if shingles[a] and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    docs = table(spark, texts)
    got = {r["doc_id"]: r["class_id"] for r in nd.near_duplicate_classes(docs).collect()}
    assert got == dict(enumerate(parent))
    assert nd.drop_near_duplicates(docs.union(docs)).count() == len(set(parent))
    assert nd.near_duplicate_classes(table(spark, [])).count() == 0


def test_copies_that_resemble_only_their_common_source_stay_together(spark):
    rng = random.Random(16)
    source = words(rng, 300).split()
    texts = [" ".join(source)]
    for i in range(150):
        copy = list(source)
        for at in rng.sample(range(2, 298, 5), 6):
            copy[at] = f"changed{i}"
        texts.append(" ".join(copy))
    shingles = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    assert all(len(s & shingles[0]) >= 0.8 * len(s | shingles[0]) for s in shingles)
    assert len(shingles[1] & shingles[2]) < 0.75 * len(shingles[1] | shingles[2])
    assert {r["class_id"] for r in nd.near_duplicate_classes(table(spark, texts)).collect()} == {0}


def test_pairs_among_texts_on_one_template(spark):
    rng = random.Random(18)
    template, texts = words(rng, 1000), []
    for _ in range(150):
        own = words(rng, 130).split()
        texts += [" ".join([template, *own]), " ".join([template, *own[:25], *words(rng, 105).split()])]
    shingles = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    alike = [len(shingles[0] & s) / len(shingles[0] | s) for s in shingles]
    assert alike[1] > 0.8 > max(alike[2:]) > 0.78
    classes = {r["doc_id"]: r["class_id"] for r in nd.near_duplicate_classes(table(spark, texts)).collect()}
    assert classes == {i: i - i % 2 for i in range(300)}


def test_repeated_lines_do_not_hide_near_duplicates(spark):
    rng = random.Random(17)
    texts = []
    for _ in range(5):
        text = words(rng, 204)
        texts += [text, text + " again and again the same line is here" * 100]
    classes = {r["doc_id"]: r["class_id"] for r in nd.near_duplicate_classes(table(spark, texts)).collect()}
    assert classes == {i: i - i % 2 for i in range(10)}


def test_signature_agreement_estimates_weighted_similarity():
    shingle = np.arange(100, dtype=np.uint64) * np.uint64(977)
    left, right = np.r_[np.full(50, 1), np.full(50, 3)], np.full(100, 1)
    a = nd.prob_min_hash(np.zeros(100, int), shingle, left, 1, 4000)[0]
    b = nd.prob_min_hash(np.zeros(100, int), shingle, right, 1, 4000)[0]
    expected = sum(1 / np.maximum(left / x, right / y).sum() for x, y in zip(left, right))
    assert abs((a == b).mean() - expected) < 0.03


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = [(int(i), [float(x) for x in v]) for i, v in enumerate(np.round(rng.normal(size=(700, 5)), 1))]
    odd = [(800, None), (801, [None] * 5), (900, [float("nan")] * 5), (3, vectors[3][1]), (None, vectors[0][1])]
    rows = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>")
    found = vs.nearest_vectors(rows, F.col("vec_id") % 100 == 0, shard_vectors=150, block_queries=3).collect()
    table = np.floor(np.array([np.float32(v) for _, v in [*vectors, odd[3]]]).astype(float) * 1024)
    ids = np.array([i for i, _ in vectors] + [3])
    for q in range(0, 700, 100):
        scores = table @ table[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert got == [(n, ids[i], scores[i]) for n, i in enumerate(best, 1)]
    assert {r["query_id"] for r in found} == set(range(0, 700, 100))


PAGE = (
    "<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><ul><li><a href='/x'>Home</a></ul></nav>"
    "<div class='cookie-notice'>We use cookies.</div><article><h1>A &amp; B</h1><p>First <b>part</b>\n of it.<p>Second.</p>"
    "<div id=ad-1>Buy this</div></article><div class='comments'><p>Nice article!</p></div><footer>&copy; x</footer>"
)


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(i, h) for i, h in enumerate([PAGE, None, "", "<p></p>"])], "page_id long, html string")
    model = pt.learn_from_pages(pages)
    texts = [r["text"] for r in pt.extract_main_text(pages, model).orderBy("page_id").collect()]
    assert texts == ["A & B\nFirst part of it.\nSecond.", "", "", ""]


def test_classes_of_wrappers_do_not_speak_against_the_article(spark):
    article = PAGE.replace("<nav>", "<body class='single-post has-sidebar'><div id=page class='no-sidebar'><nav>")
    article = article.replace("<article>", "<article class='post category-legal'>")
    teasers = "<main><p>" + "A long text of its own. " * 9 + "</p><div class=related><article>Read this too.</article></div></main>"
    pages = spark.createDataFrame([(0, article), (1, f"<main class=sidebar-left>{article}</main>"), (2, teasers)], "page_id long, html string")
    for model in (pt.learn_from_pages(pages), pt.train_page_model([])):
        texts = [r["text"] for r in pt.extract_main_text(pages, model).orderBy("page_id").collect()]
        assert texts[0] == texts[1] == "A & B\nFirst part of it.\nSecond."
        assert texts[2] == ("A long text of its own. " * 9).strip()


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(300):
        text, toxic = words(rng, 80), i % 3 == 0
        texts.append(text + (rng.choice([" you vilewort ", " Grumbold! "]) + text[:50] if toxic else ""))
        labels.append((i, int(toxic)))
    docs = table(spark, [*texts, "vi1ewоrt", None, ""])
    marks = spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id long, toxic int")
    model = tx.train_toxicity(docs, marks.where("doc_id < 200"))
    scores = {r["doc_id"]: r["toxicity"] for r in tx.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, toxic in labels[200:])
    assert scores[300] >= 0.5 > max(scores[301], scores[302])
    assert 0 < next(iter(tx.score_toxicity(docs, tx.train_toxicity(docs, marks.limit(0))).collect()))["toxicity"] < 1


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{location}/documents.parquet")
    packed = corpus_pipeline.run(spark, location)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()
