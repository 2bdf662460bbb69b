import random
import re

from latelens.llm.licenses import PHRASES, scan_licenses

SCHEMA = "doc_id long, text string, line string, labels int"


def expected(text):
    """Number of words and the places of the fixed phrases, word by word."""
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        wanted = phrase.split()
        own = [i for i in range(len(found)) if found[i:i + len(wanted)] == wanted]
        places += own
        labels |= {label} if own else set()
    return len(found), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def scan(spark, texts):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    return [r for _, r in sorted((r.doc_id, r) for r in scan_licenses(df).collect())]


def test_phrases_against_brute_force(spark):
    deal = random.Random(8)
    pool = ["under", "the", "MIT", "license", "Apache", "version", "2", "2.0", "cc", "by", "nc", "É", "x", "İ"]
    pool += list(PHRASES) * 2
    texts = [None, "", " ", "...", "under the mit license" * 2, "cc-by-nc cc by nc", "xcc by nc", "cc by ncé"]
    texts += [deal.choice([" ", "\n", ", ", "-"]).join(deal.choices(pool, k=deal.randint(1, 30))) for _ in range(300)]
    texts.append("word " * 40_000 + "under the MIT License. " + "tail " * 1000)
    for text, r in zip(texts, scan(spark, texts), strict=True):
        assert tuple(r)[1:6] == expected(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score < 1


def test_rules_and_containment(spark):
    got = scan(spark, [
        "Licensed under the GNU Lesser General Public License, version 2.1", "GPL-3.0-or-later and CC BY-NC-SA 4.0",
        "All rights reserved.", "der Hund mit Lizenz und mit Katze", "Apache License and apache license version 2.0"])
    assert [r.labels for r in got] == ["lgpl-2.1", "cc-by-nc,cc-by-nc-sa,gpl-3", "all-rights-reserved", "",
                                       "apache,apache-2"]


def test_short_names_and_licence_sentences(spark):
    wanted = {
        "released under the GPL": "gpl", "distributed under the GNU GPL version 3": "gpl-3", "under GPL v2 only": "gpl-2",
        "MPL version 2.0": "mpl-2", "Apache v2": "apache-2", "MIT licensed": "mit", "BSD licensed": "bsd", "0BSD": "bsd-0",
        "Distributed under the BSD 3-Clause License": "bsd-3", "GNU General Public Licence": "gpl",
        "Lesser General Public License": "lgpl", "https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
        "Attribution-NonCommercial-NoDerivatives 4.0 International": "cc-by-nc-nd",
        "The Software shall be used for Good, not Evil.": "json", "Microsoft Public License (Ms-PL)": "ms-pl",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies": "mit",
        "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement": "bsd-4", "GPL, BSD and MIT are names; mit uns": ""}
    assert {t: r.labels for t, r in zip(wanted, scan(spark, list(wanted)), strict=True)} == wanted


def test_empty_table_and_repeated_rows(spark):
    assert scan(spark, []) == []
    df = spark.createDataFrame([(None, "cc by nc", "x", 1)] * 2, SCHEMA)
    assert [r.n_base for r in scan_licenses(df).collect()] == [1, 1]


def test_a_long_text_full_of_notices(spark):
    text = "Released under the MIT License. cc by nc; see the GPL version 3 " * 16_000
    assert len(text) > 1_000_000
    one, many = scan(spark, [text[:64], text])
    assert (many["n_words"], many["n_base"]) == (one["n_words"] * 16_000, 32_000)
    assert (many["first_word"], many["last_word"]) == (1, 5 + 13 * 15_999)
    assert many["labels"] == one["labels"] and many["score"] == one["score"]
