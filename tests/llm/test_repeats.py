import random

from latelens.llm import repeats
from latelens.llm.repeats import drop_repeated_passages, pieces


def by_definition(texts, size):
    """Which words of each text lie in a run of `size` words that starts at two places."""
    found = [(t or "").encode().split() for t in texts]
    starts = {}
    for i, w in enumerate(found):
        for at in range(len(w) - size + 1):
            starts.setdefault(tuple(w[at:at + size]), []).append((i, at))
    gone = [set() for _ in texts]
    for places in starts.values():
        if len(places) > 1:
            for i, at in places:
                gone[i].update(range(at, at + size))
    return [(b" ".join(x for k, x in enumerate(w) if k not in g).decode(), len(w), len(g))
            for w, g in zip(found, gone, strict=True)]


def compare(spark, texts, size):
    df = spark.createDataFrame([(i, t, 5, [1]) for i, t in enumerate(texts)],
                               "doc_id long, text string, n_words int, marks array<int>")
    got = {r["doc_id"]: r for r in drop_repeated_passages(df.repartition(3), min_words=size).collect()}
    assert len(got) == len(texts)
    want = by_definition(texts, size)
    for i, expected in enumerate(want):
        assert (got[i]["text"], got[i]["n_words"], got[i]["n_removed"]) == expected, i
        assert sum(r["end"] - r["first"] for r in got[i]["repeats"]) == expected[2]
    return want


def made_up_texts(seed, size):
    """Invented words with planted passages of lengths around `size`."""
    deal = random.Random(seed)
    passages = [[f"p{k}w{i}" for i in range(size + deal.randint(-2, 30))] for k in range(6)]
    texts = [None, "", " \n\t ", "alone", " ".join(passages[0]), "x y " * 60, "same " * 90]
    for _ in range(40):
        parts = []
        for _ in range(deal.randint(1, 6)):
            some = deal.choice(passages)
            cut = deal.randint(0, 6)
            parts += deal.choice([some, some[cut:], some[:len(some) - cut],
                                  [deal.choice("abcdefgh") for _ in range(deal.randint(1, 50))]])
        texts.append(deal.choice([" ", "\n", " \x0b "]).join(parts))
    return texts + texts[10:14] + ["Äpfel sind rot " * 20, "Äpfel sind rot " * 20]


def test_removes_exactly_the_words_of_repeated_runs(spark):
    for seed, size in ((1, 35), (2, 12), (3, 5)):
        want = compare(spark, made_up_texts(seed, size), size)
        assert any(n for _, _, n in want) and any(w and not n for _, w, n in want)


def test_long_texts_are_read_in_pieces(spark, monkeypatch):
    deal = random.Random(4)
    text = " ".join(str(deal.randrange(10 ** 6)) for _ in range(3000)) + " " + "z" * 5000 + " end  "
    for overlap in (0, 34):
        found = list(pieces(text.encode(), overlap, 700))
        assert len(found) > 10
        for first, part in found:
            words = part.decode().split()
            assert text.split()[first:first + len(words)] == words
        assert found[-1][0] + len(found[-1][1].split()) == 3002
    long = [" ".join(str(deal.randrange(10 ** 6)) for _ in range(150_000)) for _ in range(2)]
    shared = " ".join(f"s{i}" for i in range(400_000))
    assert len(shared) > 2 * repeats.SLICE_BYTES
    compare(spark, [f"{long[0]} {shared} tail", f"head {shared} {long[1]}", "short"], 35)


def test_empty_table_and_ids(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    text = " ".join(f"w{i}" for i in range(40))
    df = spark.createDataFrame([(None, text), (None, "other"), (1, text), (1, "third")], "doc_id long, text string")
    got = sorted((r["text"], r["n_removed"]) for r in drop_repeated_passages(df).collect())
    assert got == [("", 40), ("", 40), ("other", 0), ("third", 0)]
