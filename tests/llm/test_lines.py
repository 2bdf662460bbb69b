import random

import pytest
from pyspark.sql import functions as F

from latelens.llm.lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, n_lines string, high int"


def expected(rows, min_documents=2, min_chars=10):
    """The same rule, worked out with plain dictionaries."""
    holders = {}
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders.get(key(x), ())) < min_documents
                or min(holders[key(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def found(spark, rows, **options):
    df = spark.createDataFrame([(i, t, "clash", 7) for i, t in rows], SCHEMA)
    return sorted(map(tuple, drop_repeated_lines(df, **options).collect()), key=repr)


ODD = [
    (5, "A shared headline\nown line number five\nA shared headline"),
    (3, "  a SHARED headline\t\nshort\nÉcole supérieure"),
    (9, "école supérieure\nshort\n\nA shared headline\r"),
    (9, "école supérieure\nshort\n\nA shared headline\r"),
    (10, None), (11, ""), (12, "\n\n"), (None, "A shared headline\nshort"),
    (13, "ÄÖÜäöüß12\nÄÖÜäöüß12"), (14, "ÄÖÜäöüß12"), (15, "ÄÖÜäöüß123"), (16, "ÄÖÜäöüß123"),
    (17, "word " * 30_000 + "\nA shared headline"),
]


def test_odd_rows(spark):
    assert found(spark, ODD) == expected(ODD)


@pytest.mark.parametrize("options", [{}, {"min_documents": 3}, {"min_chars": 2}])
def test_against_brute_force(spark, options):
    deal = random.Random(4)
    pool = [" ".join(deal.choices("alpha Beta gamma délta x".split(), k=deal.randint(1, 4))) for _ in range(40)]
    rows = [(i, "\n".join(deal.choices(pool, k=deal.randint(0, 9)))) for i in range(150)]
    assert found(spark, rows, **options) == expected(rows, **options)


def test_empty_table(spark):
    assert found(spark, []) == []


def test_a_line_in_every_document_stays_once(spark):
    df = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("the very same line").alias("text"))
    assert drop_repeated_lines(df).where("text != ''").count() == 1
