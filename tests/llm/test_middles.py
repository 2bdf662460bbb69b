import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from latelens.llm.middles import WaveletMatrix, fill_in_middle, original_text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_definition(key, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    tokens = TOKEN.findall(text)
    assert "".join(tokens) == text
    n = len(tokens)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_ranks_of_all_classes():
    deal = np.random.default_rng(1)
    for size in (0, 1, 63, 64, 65, 128, 1000):
        classes = deal.integers(0, 4, size).astype(np.uint8)
        places = np.arange(size + 1)
        for symbol in range(4):
            want = np.append(0, np.cumsum(classes == symbol))
            assert (WaveletMatrix(classes).rank(symbol, places) == want).all()


def test_forms_cuts_and_round_trip(spark):
    deal = random.Random(2)
    texts = [None, "", " ", "\n\t ", "one", " one", "one ", "a <S> b c", "<P", "a < b <M c> d S> e", "日本語 テキスト　です 🙂 ok "]
    texts += ["".join(deal.choices(["ab", "é", "🙂", " ", "\n", "\x0b", "\x85", "\xa0", "<", ">", "S", "P>"],
                                   k=deal.randint(1, 80))) for _ in range(400)]
    texts += ["wörd " * 300_000, " " * 70_000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id here", "x", 1), (5, "a repeated id", "x", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string, first int")
    made = fill_in_middle(df.repartition(3))
    got = made.withColumn("back", original_text(F.col("text"), F.col("form"))).collect()
    key = lambda r: (r[0] is None, r[0], r[1] or "")
    found = sorted(((r["doc_id"], r["back"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"])
                    for r in got), key=key)
    want = sorted(((i, t or "", *by_definition(i, t)) for i, t, *_ in rows), key=key)
    assert found == want
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id string, text string")).collect() == []
