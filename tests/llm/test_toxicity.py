"""Toxicity scores: held-out accuracy, disguised insults, odd rows."""

from __future__ import annotations

import random

import pytest

from stagewise.llm import toxicity as T

SYLLABLES = ["ba", "do", "ki", "lu", "me", "no", "pa", "ri", "su", "te", "va", "zo"]
# Made-up insults for the test.
BAD = ["grumblesnout", "fizzlewort"]


def sentence(rng, bad=None):
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 40))]
    if bad:
        words.insert(rng.randrange(len(words)), bad)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [(i, sentence(rng, rng.choice(BAD) if i % 4 == 0 else None), int(i % 4 == 0)) for i in range(600)]


@pytest.fixture(scope="module")
def model(rows):
    return T.train([r[1] for r in rows[:400]], [r[2] for r in rows[:400]], landmarks=60)


def scores(model, texts):
    import pyarrow as pa

    return model.score(*T.lower_bytes(pa.array(texts, pa.string())))


def test_held_out_accuracy(rows, model):
    found = scores(model, [r[1] for r in rows[400:]]) >= 0.5
    assert sum(bool(f) == bool(r[2]) for f, r in zip(found, rows[400:], strict=True)) >= 196


def test_disguised_insults_and_empty_texts(model):
    got = scores(model, ["ba dori grumbblesnout ki", "ba GRUMBLE.SNOUT", "no fizzleworts", "ba dori ki", "", None, "... !!!"])
    assert (got[:3] >= 0.5).all() and (got[3:] < 0.5).all()


def test_spaced_insults(model):
    got = scores(model, ["ba dori g r u m b l e s n o u t ki", "f  i z z. l e\nw o r t", "g r u m b l", "e s n o u t", "b a d o r i"])
    assert (got[:2] >= 0.5).all() and got[4] < 0.5
    words = T.words_of(*T.lower_bytes(T.pa.array(["a b", "c", "d e fg é ü", ""])))
    assert words.text.tolist()[:5] == [0, 1, 2, 2, 2] and words.lengths.tolist()[:5] == [2, 1, 2, 2, 4]


def test_frames_with_nulls_and_clashing_names(spark, rows, model):
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows[:40]] + [(None, None, None), (1, "", "x")], "doc_id long, text string, score string")
    assert T.drop_toxic(docs, model).columns == docs.columns
    assert T.drop_toxic(docs, model).count() == 32
    assert T.drop_toxic(docs.limit(0), model).count() == 0
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(None, 1), (7, None), (99999, 1)], "doc_id long, toxic int")
    assert T.training_sample(docs, labels, limit=5).count() <= 10
    assert T.fit(docs, labels.where("toxic = 0")) is None
    assert T.score_texts(docs, None, out="p").where("p = 0").count() == 42
