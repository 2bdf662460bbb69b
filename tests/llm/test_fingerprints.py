import random

import xxhash

from latelens.llm.components import connected_components
from latelens.llm.fingerprints import _variants_between, fingerprint_links, near_duplicates, simhash


def slow_simhash(text, size=3):
    """The definition, bit by bit."""
    found = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    runs = [b" ".join(found[i:i + size]) for i in range(max(1, len(found) - size + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, max_bits):
    """Smallest member reachable from each value over links of max_bits or fewer differing bits."""
    root = {}
    for start in sorted(prints):
        if start in root:
            continue
        todo = [start]
        while todo:
            x = todo.pop()
            if x not in root:
                root[x] = start
                todo += [y for y in prints if y not in root and (x ^ y).bit_count() <= max_bits]
    return root


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def clustered(seed, count=60):
    deal = random.Random(seed)
    out = {0, (1 << 64) - 1, 1, 7}
    for _ in range(count // 6):
        x = deal.getrandbits(64)
        for _ in range(6):
            out.add(x)
            for _ in range(deal.randint(1, 4)):
                x ^= 1 << deal.randrange(64)
    return sorted(out)


def test_fingerprint_matches_its_definition():
    deal = random.Random(1)
    texts = ["", " \n\t", "one", "One two", "one two three", "é É ß\x0btail\x0cend", "a b a b a b a b"]
    texts += [" ".join(deal.choices("aa bb cc dd Ee ff".split(), k=n)) for n in (4, 5, 50, 40_000)]
    for text in texts:
        assert simhash(text.encode()) == slow_simhash(text)


def test_links_join_exactly_what_is_near(spark):
    for max_bits in (1, 2, 3):
        prints = clustered(max_bits)
        links = fingerprint_links(spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long"), max_bits)
        found = {r["node"]: r["root"] for r in connected_components(links).collect()}
        together = {}
        for p, root in groups(prints, max_bits).items():
            together.setdefault(root, set()).add(signed(p))
        assert {frozenset(g) for g in together.values() if len(g) > 1} == {
            frozenset(n for n in found if found[n] == r) for r in set(found.values())}


def test_a_large_dense_group_gives_few_links(spark):
    deal = random.Random(9)
    center = deal.getrandbits(64)
    prints = {center ^ 1 << i ^ 1 << j for i in range(64) for j in range(i)}
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    assert fingerprint_links(df).count() < 600 * len(prints)
    assert {r["root"] for r in connected_components(fingerprint_links(df)).collect()} == {min(map(signed, prints))}


def test_a_large_loose_group_makes_few_variants(spark):
    deal = random.Random(4)
    center = deal.getrandbits(64)
    prints = {center ^ sum(1 << b for b in deal.sample(range(64), deal.choice((3, 4, 5)))) for _ in range(400)}
    df = spark.createDataFrame([(signed(p), signed(p)) for p in prints], "fingerprint long, cluster long")
    assert _variants_between(df, 3).count() < 100 * len(prints)
    links = fingerprint_links(df.select("fingerprint"))
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    want = groups(sorted(prints), 3)
    assert len({found.get(signed(p), signed(p)) for p in prints}) == len(set(want.values()))


def test_groups_of_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(30, base), (4, base), (17, base + " tail"), (5, None), (6, ""), (6, ""), (7, "apart from all others"),
            (None, "apart from all others"), (None, "only a null id here"), (8, "apart from ALL others")]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows],
                               "doc_id long, text string, fingerprint int, component_id string")
    got = sorted(near_duplicates(df).collect(), key=repr)
    assert len(got) == len(rows)
    prints = {t: simhash((t or "").encode()) for _, t in rows}
    root = groups(sorted(set(prints.values())), 3)
    smallest = {}
    for i, t in rows:
        if i is not None:
            r = root[prints[t]]
            smallest[r] = min(smallest.get(r, i), i)
    want = [(i, signed(prints[t]), smallest.get(root[prints[t]])) for i, t in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(101)} | {500: 500, 501: 500}
