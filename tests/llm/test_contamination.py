import random
import re

import pytest

from latelens.llm import contamination
from latelens.llm.contamination import find_contamination


def runs(text):
    found = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)}


def expected(docs, items, share=0.8):
    """All pairs, compared one by one."""
    out = []
    for i, text in docs:
        for item, wanted in {x for x in items if runs(x[1])}:
            both = len(runs(text) & runs(wanted))
            if both >= share * len(runs(wanted)) - 1e-9:
                out.append((i, item, len(runs(wanted)), both))
    return sorted(out, key=repr)


def found(spark, docs, items):
    docs = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    return sorted((tuple(r)[:4] for r in find_contamination(docs, items).collect()), key=repr)


@pytest.fixture
def made_up():
    deal = random.Random(3)
    some = lambda n: " ".join(deal.choices([f"w{k}" for k in range(300)] + ["Été", "ß"], k=n))
    items = [(k, some(deal.randint(5, 60))) for k in range(25)]
    docs = [(k, some(deal.randint(1, 400))) for k in range(40)]
    for k, (_, text) in enumerate(items):
        part = text.split()
        if k % 3 == 0:
            part[deal.randrange(len(part))] = "changed"
        docs.append((100 + k, some(3000 if k % 2 else 20) + " (" + ", ".join(part).upper() + ") " + some(50)))
    return docs, items


def test_against_all_pairs(spark, made_up):
    docs, items = made_up
    assert len(expected(docs, items)) > 15
    assert found(spark, docs, items) == expected(docs, items)


def test_blocks_of_the_benchmark_give_the_same_pairs(spark, made_up, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 700)
    assert found(spark, *made_up) == expected(*made_up)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "one two three four five"), (3, "one two three four five"),
            (None, "zero one two three four five six"), (4, "five four three two one")]
    items = [(1, "One, two: three - four five!"), (1, "One, two: three - four five!"), (2, None), (3, ""),
             (None, "three four five six"), (5, "one two")]
    assert found(spark, docs, items) == [(3, 1, 1, 1), (3, 1, 1, 1), (None, 1, 1, 1)]
    assert found(spark, docs, []) == found(spark, [], items) == []
