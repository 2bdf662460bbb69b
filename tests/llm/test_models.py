"""Held-out accuracy on made-up labelled texts, and odd rows."""

import random

import pytest

from latelens.llm.quality import score_quality
from latelens.llm.toxicity import score_toxicity

# Invented words stand for insults.
INSULTS = ["zumpel", "krattig", "vexolan", "vexodor", "vexomir"]
DOCS = "doc_id long, text string, quality string, score int"
ODD = [(9001, None), (9002, ""), (9003, " .\n!"), (9001, None), (None, "no id"), (9004, "Wort " * 20_000)]


def made_up(seed, count, toxic=False):
    deal = random.Random(seed)
    pool = ["".join(deal.choices(["ba", "no", "ri", "tel", "sum", "é"], k=deal.randint(1, 4))) for _ in range(400)]
    rows, labels = [], []
    for i in range(count):
        found, bad = deal.choices(pool, k=deal.randint(20, 80)), deal.random() < 0.4
        if toxic and bad:
            for _ in range(3):
                found.insert(deal.randrange(len(found)), deal.choice(INSULTS))
        if not toxic and bad:
            found = [w.upper() + "!!" for w in found] if i % 2 else [w for w in found[:8] for _ in range(7)]
        rows.append((i, " ".join(found)))
        labels.append((i, int(bad == toxic)))
    return rows, labels


def accuracy(spark, operator, label, toxic):
    rows, labels = made_up(1, 600, toxic)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows + ODD], DOCS)
    known = spark.createDataFrame([*[x for x in labels if x[0] % 3], (5, None), (None, 1), (77777, 1)],
                                  f"doc_id long, {label} int")
    got = operator(docs, known).collect()
    assert len(got) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id in (9001, 9002, 9003)}) == 1
    truth = dict(labels)
    held = [(r.score >= 0.7) == truth[r.doc_id] for r in got if r.doc_id in truth and r.doc_id % 3 == 0]
    return sum(held) / len(held), {r.doc_id: r for r in got}, dict(rows)


def test_quality_of_held_out_texts(spark):
    assert accuracy(spark, score_quality, "quality", False)[0] > 0.95


def test_toxicity_of_held_out_texts_and_spans(spark):
    share, got, texts = accuracy(spark, score_toxicity, "toxic", True)
    assert share > 0.95
    marked = [texts[i][s.start:s.end] for i in texts for s in got[i].spans]
    assert len(marked) > 400 and sum(w in INSULTS for w in marked) > 0.97 * len(marked)


@pytest.mark.parametrize("operator,label", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_without_labels_or_documents(spark, operator, label):
    docs = spark.createDataFrame([(1, "some text", "x", 1), (2, None, "x", 1)], DOCS)
    none = spark.createDataFrame([], f"doc_id long, {label} int")
    assert all(r.score <= 0.5 for r in operator(docs, none).collect())
    assert operator(docs.limit(0), none).collect() == []
