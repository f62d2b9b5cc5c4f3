import random

import numpy as np

from tidewatch.llm import toxicity

PLAIN = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa quebec".split()
RUDE = ["grubworm", "dunderhead"]  # stand-ins for insults, made up for the test


def corpus(size):
    draw = random.Random(1)
    rows = []
    for i in range(size):
        rude = i % 4 == 0
        words = draw.choices(PLAIN, k=draw.randint(5, 60)) + (draw.choices(RUDE, k=2) if rude else [])
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(rude)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = corpus(600)
    docs = spark.createDataFrame([(i, text, -1.0) for i, text, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows[:300]] + [(4, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id < 450"), labels, prior=0.25)
    scores = {row.doc_id: row.score for row in toxicity.score_texts(docs, model).collect()}
    assert len(scores) == 600
    wrong = [i for i, _, toxic in rows[450:] if (scores[i] >= 0.5) != bool(toxic)]
    assert len(wrong) <= 3


def test_odd_texts_get_scores(spark):
    model = toxicity.ToxicityModel({"grubworm": 4.0, "dund*": 4.0}, -2.0)
    texts = [None, "", "Grubworm!", "DUNDERHEAD***", "1 2 3", "grubworm " + "plain " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [row.score for row in toxicity.score_texts(docs, model).orderBy("doc_id").collect()]
    assert np.allclose(scores, [1 / (1 + np.exp(2 - 4 * rude)) for rude in (0, 0, 1, 1, 0, 1)])


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert toxicity.score_texts(docs, model).first().score < 0.5
    assert toxicity.score_texts(docs.limit(0), model).collect() == []
