"""Trained operators: held-out accuracy, normalisation and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm import html_text, language_model, quality_model, quality_rules, toxicity
from starling.llm.html_blocks import read_blocks
from starling.llm.labelled import hash_fold, labelled_texts

DOCS = "doc_id long, text string, lang string, source string, score string, label string, features string"
LONG = "many words of one long text " * 20_000


def documents(spark, rows):
    """Documents (id, text) with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "en", None, "x", "y", "z") for i, t in rows], DOCS)


def invented(draw, n):
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "ter", "an", "st"], k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: every fifth has rare words of one stem, every seventh shouts."""
    draw = random.Random(1)
    rows, labels = [], []
    for k in range(900):
        words = invented(draw, draw.randint(15, 120)).split()
        toxic, poor = k % 5 == 0, k % 7 == 0
        for _ in range(2 * toxic):
            words.insert(draw.randrange(len(words)), "grubo" + invented(draw, 1))
        rows.append((k, " ".join(words).upper() + "!!" if poor else " ".join(words)))
        labels.append((k, int(not poor), int(toxic), "x"))
    odd = [(None, None), (901, ""), (902, " \n"), (903, "?!"), (904, LONG), (5, rows[5][1])]
    more = [(None, 1, 1, "x"), (3, None, None, "x"), (999, 1, 1, "x"), (4, *labels[4][1:])]
    return documents(spark, rows + odd), spark.createDataFrame(labels + more, "doc_id long, quality int, toxic int, text string")


@pytest.mark.parametrize("label", ["toxic", "quality"])
def test_classifiers_on_texts_they_have_not_seen(labelled, label):
    docs, labels = labelled
    held_out = hash_fold(F.col("doc_id"), 3) == 1
    if label == "toxic":
        scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels, ~held_out))
    else:
        scores = quality_model.score_quality(docs, quality_model.learn_quality(docs, labels, ~held_out))
    rows = scores.toPandas()
    assert len(rows) == docs.count() and rows["score"].between(0, 1).all()
    checked = scores.filter(held_out).join(labels.filter(f"{label} is not null"), "doc_id").toPandas()
    assert len(checked) > 200 and ((checked["score"] > 0.5) == checked[label]).mean() > 0.97


def test_toxic_documents_go_and_others_stay_as_they_are(labelled):
    docs, labels = labelled
    model = toxicity.learn_toxicity(docs, labels)
    kept = toxicity.drop_toxic(docs, model)
    assert kept.schema == docs.schema
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {None, 901, 902, 903, 904} <= ids and len(ids & set(range(0, 900, 5))) < 6
    assert len(ids & {k for k in range(900) if k % 5}) > 710
    assert toxicity.drop_toxic(docs.limit(0), model).count() == 0


def test_sample_of_labels_takes_the_smallest_hashes(spark):
    ids = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), (F.col("id") % 2).alias("toxic"))
    found = labelled_texts(ids, ids, "toxic", {0: 500, 1: 20_000}).toPandas()
    assert (found["label"] == 1).sum() == 10_000
    first = ids.filter("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(500).toPandas()
    assert set(found.loc[found["label"] == 0, "doc_id"]) == set(first["doc_id"])


@pytest.mark.parametrize("label", ["toxic", "quality"])
def test_bounds_of_the_sample_do_not_move_the_scores(spark, label):
    """Invented texts that differ in one telling trait, which leaves the label open."""
    draw = random.Random(3)
    rows, labels = [], []
    for k in range(3000):
        rare = k % 10 == 0
        telling = draw.random() < (0.8 if rare else 0.2)
        if label == "toxic":
            rows.append((k, "kalo miter anst" + " grubogrubo" * telling))
        else:
            rows.append((k, "KALO MITER ANST" if telling else "kalo miter anst"))
        labels.append((k, int(rare) if label == "toxic" else int(not rare)))
    docs, known = documents(spark, rows), spark.createDataFrame(labels, f"doc_id long, {label} int")
    rare = int(label == "toxic")
    means = []
    for most in (3000, 300):
        sample = {rare: 3000, 1 - rare: most}
        if label == "toxic":
            scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, known, sample=sample))
        else:
            scores = quality_model.score_quality(docs, quality_model.learn_quality(docs, known, sample=sample))
        means.append(scores.agg(F.avg("score")).first()[0])
    share = 0.1 if label == "toxic" else 0.9
    assert means == pytest.approx([share, share], abs=0.04)


def test_classifiers_without_labels(spark, labelled):
    docs, labels = labelled
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels.limit(0))).filter("score > 0.5").count() == 0
    assert quality_model.score_quality(docs, quality_model.learn_quality(docs, labels.limit(0))).filter("score <> 0.5").count() == 0


def test_class_models_sum_to_one():
    counts = {g: (n, 3 - n) for n, word in enumerate(["idea", "ideal", "deal", "dear"]) for g in toxicity.grams(word)}
    lower = toxicity.shared_backoff(counts)
    for context in {g[:-1] for g in lower}:
        assert sum(p for g, p in lower.items() if g[:-1] == context) <= 1 + 1e-9


def test_additive_model_uses_pairs_of_features():
    draw = np.random.default_rng(0)
    x = draw.uniform(-1, 1, (4000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = quality_model.AdditiveModel.fit(x[:3000], y[:3000])
    assert (0, 1) in model.pairs
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


# --- rules on text statistics -----------------------------------------------

def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated))


def test_text_counts_follow_their_rules(spark):
    draw = random.Random(2)
    texts = [None, "", " \n\x0b", "a b c d e", "a b c d e f", "a a a a a a", "é x 😀 #|", "x\n x\nx\n\n\nx", "a b c d e " * 2, LONG]
    texts += [" ".join(draw.choice("ab") for _ in range(draw.randrange(40))) + draw.choice(["", "\n"]) for _ in range(200)]
    rows = quality_rules.judge_texts(documents(spark, list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = plain_counts(texts[r.doc_id])
        assert tuple(r)[1:6] == expected, texts[r.doc_id]
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.kept and r.base_failed)
    assert quality_rules.judge_texts(documents(spark, [])).count() == 0


def test_outliers_are_found_beside_many_others_of_their_kind(spark):
    draw = random.Random(3)
    clean = [(k, invented(draw, draw.randint(12, 300)).capitalize() + ".") for k in range(400)]
    junk = [(k, re.sub(r"(?= |\Z)", "###", invented(draw, 100))) for k in range(1000, 1100)]
    kept = {r.doc_id for r in quality_rules.judge_texts(documents(spark, clean + junk)).filter("kept").collect()}
    assert len(kept & set(range(400))) >= 396 and not kept & set(range(1000, 1100))


# --- language model -----------------------------------------------------------

def test_language_model_scores(spark):
    draw = random.Random(4)
    tongues = [[invented(draw, 1) + end for _ in range(60)] for end in ("os", "en")]
    text = lambda k: " ".join(draw.choice(tongues[k % 2]) for _ in range(40))
    train = documents(spark, [(k, text(k)) for k in range(400)] + [(None, None)])
    test = documents(spark, [(k, text(k)) for k in range(40)] + [(50, None), (51, "New WORDS only"), (51, "New WORDS only"), (52, LONG)])
    model, counts = language_model.learn_language(train)
    assert model.tokens == 400 * 41 + 1
    assert np.allclose((10 ** model.table).sum(1), 1)
    known = {r["word"]: r["n"] for r in counts.collect()}
    rows = language_model.score_texts(test, model, counts).collect()
    assert len(rows) == 44
    texts = {r.doc_id: r.text for r in test.collect()}
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (texts[r.doc_id] or "").lower()) + [""]
        base = sum(np.log10((known.get(w, 0) + 1) / (model.tokens + len(known) + 1)) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in known for w in words))
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert sum(r.score - r.base_score for r in rows if r.doc_id < 40) / (40 * 41) > 0.2


def test_scores_do_not_depend_on_which_counts_are_joined(spark, monkeypatch):
    draw = random.Random(5)
    docs = documents(spark, [(k, invented(draw, 60)) for k in range(60)])
    results = []
    for sent in (200_000, 750):
        monkeypatch.setattr(language_model, "SENT_WORDS", sent)
        model, counts = language_model.learn_language(docs)
        results.append(sorted(tuple(r) for r in language_model.score_texts(docs, model, counts).collect()))
    assert len(model.ranks) == 750
    np.testing.assert_allclose(*results, rtol=1e-9)


# --- main text of pages --------------------------------------------------------

def test_block_labels_on_pages_not_trained_on():
    pages, labels = html_text.labelled_pages(300, seed=77)
    found = html_text.trained_labeller().label([html_text.block_vectors(p) for p in pages])
    assert np.mean(np.concatenate([(f >= 0.5) == y for f, y in zip(found, labels)])) > 0.98


def test_slopes_match_differences():
    labeller = html_text.BlockLabeller()
    draw = np.random.default_rng(1)
    x = draw.normal(size=(5, 2, html_text.INPUTS))
    weights, wanted = labeller.weights[0].astype(float), draw.normal(size=(5, 2, html_text.HIDDEN))
    slopes = html_text._slopes(x, weights, html_text._read(x, weights)[1], wanted)
    for at in [(0, 0), (100, 20), (html_text.INPUTS + 3, 40), (html_text.INPUTS + 1, 60)]:
        near = []
        for step in (1e-5, -1e-5):
            moved = weights.copy()
            moved[at] += step
            near.append((html_text._read(x, moved)[0] * wanted).sum())
        assert slopes[at] == pytest.approx((near[0] - near[1]) / 2e-5, rel=1e-3, abs=1e-6)


def test_page_texts(spark):
    body = "<p>One&nbsp;two &lt;three&gt; <b>fo</b>ur\n five.<p>Six seven eight nine ten eleven twelve.</p>"
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
            f"<script>var t='</p>';</script><article><h1>Title here</h1>{body}</article><footer>© 2020 imprint</footer></body></html>")
    text = "Title here One two <three> four five. Six seven eight nine ten eleven twelve."
    cases = [page, None, "", "<", page[:page.index("</article")] + "<foot", page.replace("five.", "five. " * 30_000)]
    rows = spark.createDataFrame([(k, None, p, "x") for k, p in enumerate(cases)], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(rows).collect()}
    assert got[0] == got[4] == (text, len(text))
    assert got[1] == got[2] == ("", 0) and got[5][0].count("five.") == 30_000
    assert html_text.extract_text(rows.limit(0)).count() == 0


def test_blocks_of_broken_markup():
    assert [b.text for b in read_blocks("a<br>b</p></div><p>c<p>d &amp e<!-- x --><li>f<script>g")] == ["a", "b", "c", "d & e", "f"]
