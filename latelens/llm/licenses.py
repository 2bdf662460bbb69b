"""Finding licence notices in texts with ordered signature rules, in Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens.llm.license_rules import RULES

# Phrases that are always reported, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Detections of one rule whose lengths are added up together.
BLOCK = 256

# All that isn't a letter, a digit or a non-ASCII character separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _spaces(text: str) -> str:
    return f"(length({text}) - length(replace({text}, ' ', '')))"


def _phrase_places(phrase: str) -> Column:
    """How often a phrase occurs, and the numbers of the words with which its first and last occurrence begin."""
    width = len(phrase.split())
    return F.expr(f"""
        CASE WHEN contains(line, ' {phrase} ') THEN
            transform(array(split(line, '(?<= ){phrase}(?= )')), parts -> named_struct(
                'n', size(parts) - 1, 'first', CAST({_spaces('parts[0]')} - 1 AS BIGINT),
                'last', CAST({_spaces('line')} - {_spaces('element_at(parts, -1)')} - {width} AS BIGINT)))[0]
        END""")


def _any_keyword(keywords: set[str]) -> str:
    """A pattern that finds any of the keywords at the beginning of a word, sorted by first letter for speed."""
    rest: dict[str, list[str]] = {}
    for keyword in sorted(keywords):
        rest.setdefault(keyword[0], []).append(keyword[1:])
    return " (?:" + "|".join(f"{first}(?:{'|'.join(own)})" for first, own in rest.items()) + ")"


def _detections() -> str:
    """All places where a rule's pattern fits whole words, for the rules whose keyword occurs.

    A detection starts after all text up to the one before it.  These lengths are added up in blocks,
    so that the work stays in proportion to a text full of notices.
    """
    add = "0, (n, x) -> n + x"
    return f"""
        flatten(transform(filter(rules, r -> contains(line, ' ' || r.keyword)), r ->
            flatten(transform(array(regexp_extract_all(line, r.pattern, 0)), hits ->
            flatten(transform(array(transform(slice(split(line, r.pattern), 1, size(hits)),
                                              (part, i) -> length(part) + length(hits[i]))), steps ->
            flatten(transform(sequence(0, size(hits) div {BLOCK}), b ->
            flatten(transform(array(aggregate(slice(steps, 1, b * {BLOCK}), {add})), before ->
            transform(slice(hits, b * {BLOCK} + 1, {BLOCK}), (hit, i) -> named_struct(
                'start', before + aggregate(slice(steps, b * {BLOCK} + 1, i + 1), {add}) - length(hit),
                'size', length(hit), 'priority', r.priority, 'label', r.label))))))))))))"""


def _outermost() -> str:
    """Labels and greatest length of the detections that don't lie within another; of equal ones the earlier rule's."""
    return """
        aggregate(
            array_sort(found, (a, b) -> CASE
                WHEN a.start != b.start THEN a.start - b.start
                WHEN a.size != b.size THEN b.size - a.size
                ELSE a.priority - b.priority END),
            named_struct('until', 0, 'longest', 0, 'labels', array_repeat('', 0)),
            (s, d) -> IF(d.start + d.size <= s.until, s,
                         named_struct('until', d.start + d.size, 'longest', greatest(s.longest, d.size),
                                      'labels', array_union(s.labels, array(d.label)))))"""


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  rules: str = RULES) -> DataFrame:
    """Licence notices in every whole text.

    Returns the id, `n_words`, the places of the fixed phrases (`n_base`, `first_word`, `last_word`,
    counted in words from 0, and `base_labels`), `labels` of all notices, and `score` from 0 to 1:
    near 1 if the longest notice is many words long, 0 without any.  Label lists are sorted, distinct
    and joined by commas.

    A rule's pattern is only tried on texts that hold its keyword, and no rule on texts without any
    of the keywords.  A detection within a longer one is dropped, as "mit license" within a sentence
    that names it.  Null and empty texts have no words and no notices.  Every row gives one row.
    """
    parsed = [[part.strip() for part in line.split(" | ")] for line in rules.splitlines()]
    table = F.array(*(F.struct(F.lit(i).alias("priority"), F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                               F.lit(f"(?<= )(?:{pattern})(?= )").alias("pattern"))
                      for i, (label, keyword, pattern) in enumerate(parsed)))
    any_keyword = F.col("line").rlike(_any_keyword({keyword for _, keyword, _ in parsed}))
    lines = docs.select(F.col(id_column).alias("id"), F.concat(F.lit(" "), F.trim(F.regexp_replace(
        F.lower(F.coalesce(F.col(text_column).cast("string"), F.lit(""))), SEPARATORS, " ")), F.lit(" ")).alias("line"))
    counted = lines.select(
        "id", F.when(F.col("line") == "  ", F.lit(0)).otherwise(F.expr(_spaces("line")) - 1).cast("long").alias("n_words"),
        F.when(any_keyword, F.col("line")).otherwise(F.lit("")).alias("line"))
    names = {phrase: f"places_{i}" for i, phrase in enumerate(PHRASES)}
    placed = counted.select("id", "n_words", *(_phrase_places(p).alias(n) for p, n in names.items()),
                            F.when(F.col("line") != "", table).alias("rules"), "line")
    found = placed.select("id", "n_words", *names.values(), F.when(
        F.col("line") != "", F.expr(_detections())).alias("found"))
    kept = found.select("id", "n_words", F.array_compact(F.array(*names.values())).alias("places"), F.array_compact(
        F.array(*(F.when(F.col(n).isNotNull(), F.lit(PHRASES[p])) for p, n in names.items()))).alias("base"),
        F.when(F.size("found") > 0, F.expr(_outermost())).alias("found"))
    label_list = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    longest = F.coalesce("found.longest", F.lit(0))
    others = F.coalesce("found.labels", F.expr("array_repeat('', 0)"))
    return kept.select(
        F.col("id").alias(id_column), "n_words",
        F.expr("aggregate(places, 0L, (n, p) -> n + p.n)").alias("n_base"),
        F.array_min("places.first").alias("first_word"), F.array_max("places.last").alias("last_word"),
        label_list(F.col("base")).alias("base_labels"), label_list(F.concat("base", others)).alias("labels"),
        (longest / (longest + 6.0)).alias("score"))
