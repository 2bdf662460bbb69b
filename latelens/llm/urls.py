"""Allowing and blocking web addresses by rules and, where none fits, by a learned model."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens.llm.url_examples import ALLOW, BLOCK, SUBDOMAINS

# Verdict, host and path.  A rule fits the host, all its subdomains, and paths that begin with its path.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/")]


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next / ? or #, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _grams(sizes: tuple[int, ...]) -> Column:
    """Character runs of the host and of the path, told apart by a mark."""
    runs = [f"""
        flatten(transform(array(split(concat('^', {part}, '$'), '')), letters -> concat({", ".join(
            f"transform(sequence(1, greatest(size(letters) + 1 - {n}, 1)), "
            f"i -> concat('{part}', array_join(slice(letters, i, {n}), '')))" for n in sizes)})))"""
            for part in ("host", "path")]
    return F.expr("concat(" + ", ".join(runs) + ")")


def judge_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
               rules: list[tuple[str, str, str]] = RULES, labelled: DataFrame | None = None,
               max_labelled: int = 5_000, features: int = 1 << 15) -> DataFrame:
    """Allow or block every address.

    Returns the id, `host`, `path`, the `rule` that fits (the longest one; null if none does), the
    `verdict` (`allow` or `block`) and `p_block`, the model's probability for `block`.  Where no rule
    fits, the model decides: logistic regression on hashed character runs of host and path.

    `labelled` is a small table of addresses (the column `url_column`, and `verdict`) to learn from;
    without one, the examples that come with the library are used.  At most `max_labelled` different
    ones are taken, picked by a hash.  If they don't hold both verdicts, everything undecided is
    allowed.

    A null address, or one without ://, has an empty host and path and is judged like any other.
    Every row gives one row.
    """
    def split(df: DataFrame, *more: str | Column) -> DataFrame:
        return df.select(*more, host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))

    longest = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [(v, h + p, ((F.col("host") == h) | F.col("host").endswith("." + h)) & F.col("path").startswith(p))
            for v, h, p in longest]
    rule = F.coalesce(*(F.when(fit, F.lit(name)) for _, name, fit in fits))
    ruled = F.coalesce(*(F.when(fit, F.lit(verdict)) for verdict, _, fit in fits))

    parts = split(pages, F.col(id_column).alias("id")).select(
        "id", "host", "path", rule.alias("rule"), ruled.alias("ruled"))
    if labelled is None:
        labelled = pages.sparkSession.createDataFrame(
            [(f"https://{sub}{url}", verdict) for verdict, urls in (("block", BLOCK), ("allow", ALLOW))
             for url in urls.split() for sub in SUBDOMAINS],
            [url_column, "verdict"])
    examples = (split(labelled, "verdict").where("verdict is not null").distinct()
                .orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(max_labelled)
                .withColumn("label", (F.col("verdict") == "block").cast("double")))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True)
    train = hashing.transform(examples.withColumn("grams", _grams((2, 3, 4)))).select("features", "label").cache()
    both = train.agg(F.count_distinct("label")).first()[0] == 2
    if both:
        model = LogisticRegression(regParam=0.01, maxIter=30, probabilityCol="probability").fit(train)
        judged = model.transform(hashing.transform(parts.withColumn("grams", _grams((2, 3, 4)))))
        judged = judged.withColumn("p_block", vector_to_array("probability")[1])
    else:
        judged = parts.withColumn("p_block", F.lit(0.0))
    train.unpersist()
    learned = F.when(F.col("p_block") >= 0.5, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_column), "host", "path", "rule",
                         F.coalesce("ruled", learned).alias("verdict"), "p_block")
