"""The text operators applied to whole tables: each function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latelens.llm.bpe import tokenizer_file
from latelens.llm.contamination import find_contamination
from latelens.llm.encoding import decode_texts, encode_texts
from latelens.llm.fingerprints import near_duplicates
from latelens.llm.licenses import scan_licenses
from latelens.llm.lines import drop_repeated_lines
from latelens.llm.middles import fill_in_middle, original_text
from latelens.llm.quality import score_quality
from latelens.llm.repeats import drop_repeated_passages
from latelens.llm.token_counts import count_tokens
from latelens.llm.toxicity import score_toxicity
from latelens.llm.urls import judge_urls
from latelens.llm.vectors import nearest_vectors


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds at least 80 % of a benchmark item's five-word runs, with the item."""
    return find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of each document before and after line deduplication, with a digest of what is left."""
    left = drop_repeated_lines(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it is longer than 1,024 tokens."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    path = tokenizer_file("word_bpe_49k.json")
    back = decode_texts(encode_texts(table(spark, data_dir, "documents"), path), path)
    return back.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def _with_held_out(scores: DataFrame, parts: int, held: int) -> DataFrame:
    return scores.select("doc_id", (_part(parts) == held).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def _part(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of one third of them, which test the model."""
    labels = table(spark, data_dir, "labels").where(_part(3) != 1)
    return _with_held_out(score_toxicity(table(spark, data_dir, "documents"), labels), 3, 1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned without the labels of one quarter of them, which test the model."""
    labels = table(spark, data_dir, "labels").where(_part(4) != 2)
    return _with_held_out(score_quality(table(spark, data_dir, "documents"), labels), 4, 2)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of each web page is allowed or blocked, and by which rule."""
    return judge_urls(table(spark, data_dir, "pages"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document before and after passages that stand elsewhere too are removed."""
    left = drop_repeated_passages(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def fill_in_middle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was rearranged for filling in its middle, and the text rebuilt from that."""
    made = fill_in_middle(table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
