"""SimHash fingerprints of documents, and groups of documents whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latelens.llm.components import connected_components
from latelens.llm.texts import as_bytes, slices
from latelens.session import materialize

BITS = 64
SEED = 42
# Shingle hashes whose bits are unpacked at once.
VOTES = 1 << 15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint: a bit is set if over half of the shingles' hashes have it set.

    Words are separated by ASCII white space and compare without the case of A-Z.  A text with
    fewer words than a shingle is one shingle; a text without words has the fingerprint zero.
    """
    found = text.lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    if len(found) <= shingle_words:
        return digest(line, SEED)
    stops = ends[shingle_words - 1:]
    hashes = np.fromiter((digest(line[a:b - 1], SEED) for a, b in zip(starts, stops, strict=False)),
                         np.uint64, len(stops))
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), VOTES):
        part = hashes[at:at + VOTES].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """Columns `id` and `fingerprint` (the 64 bits as a signed long) of every document."""
    table = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = np.array([simhash(t, shingle_words) for t in as_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values.view(np.int64))],
                                             names=["id", "fingerprint"])

    return table.mapInArrow(hashed, T.StructType([T.StructField("id", table.schema["id"].dataType),
                                                  T.StructField("fingerprint", T.LongType())]))


def _masks(bit_sets: list[tuple[int, ...]]) -> Column:
    """A constant array with one 64-bit mask for each set of bit numbers."""
    values = np.array([sum(1 << b for b in bits) for bits in bit_sets], np.uint64).view(np.int64)
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _spread(prints: DataFrame) -> DataFrame:
    """Deal fingerprints out evenly over all tasks, before each one becomes many rows."""
    return prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _company(prints: DataFrame, max_bits: int, agreeing: int = 4) -> DataFrame:
    """The fingerprints that agree with one of another `cluster` on `agreeing` of `max_bits` + `agreeing` bit blocks.

    Every fingerprint within `max_bits` of one of another cluster is among them, since each differing bit spoils
    one block at most.  More blocks let fewer others pass, but are more to compare.  `differing` has the bits that
    differ within each group of fingerprints that agree on the same blocks.
    """
    blocks = np.array_split(np.arange(BITS), max_bits + agreeing)
    kept = _masks([tuple(b for block in some for b in block.tolist()) for some in combinations(blocks, agreeing)])
    keys = _spread(prints).select("fingerprint", "cluster", F.posexplode(kept).alias("which", "mask")).select(
        "fingerprint", "cluster", "which", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    shared = keys.groupBy("which", "key").agg(
        F.min("cluster").alias("a"), F.max("cluster").alias("b"), F.count("*").alias("members"),
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("differ"))
    # Two fingerprints alone differ in exactly these bits.
    shared = shared.where("a != b").where((F.col("members") > 2) | (F.bit_count("differ") <= max_bits))
    return keys.join(shared.select("which", "key", "differ"), ["which", "key"]).groupBy("fingerprint").agg(
        F.collect_set("differ").alias("differing"))


def _meet(variants: DataFrame) -> DataFrame:
    """Links between fingerprints that have a `variant` in common.

    What meets at a variant is linked to one fingerprint that got there by a `near` way, so a group of
    g fingerprints gives g - 1 links.
    """
    meeting = Window.partitionBy("variant")
    return (variants.withColumn("b", F.min(F.when(F.col("near"), F.col("fingerprint"))).over(meeting))
            .where("b != fingerprint").select(F.col("fingerprint").alias("a"), "b").distinct())


def _flipped(prints: DataFrame, masks: Column, near: bool) -> DataFrame:
    """All variants of fingerprints that come from flipping one of the sets of bits in `masks`."""
    return _spread(prints).select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), F.lit(near).alias("near"))


def _where_differing(bit_sets: list[tuple[int, ...]]) -> Column:
    """Masks of those sets of bits that lie within the bits of one of `differing`."""
    return F.filter(_masks(bit_sets), lambda m: F.exists("differing", lambda d: m.bitwiseAND(d) == m))


def _variants_between(clusters: DataFrame, max_bits: int) -> DataFrame:
    """Variants at which fingerprints of different clusters meet if they differ in exactly `max_bits` bits (odd).

    Their bit counts have different parity, so those with an odd bit count go one bit further than the
    others; and as more than half of the differing bits lie in one half of the word, they only change
    bits within one half.  Both only change bits that differ among the fingerprints near them, which are few.
    """
    half = max_bits // 2
    near = list(combinations(range(BITS), half))
    far = [bits for side in (range(BITS // 2), range(BITS // 2, BITS)) for bits in combinations(side, half + 1)]
    apart = materialize(_company(clusters, max_bits, agreeing=5))
    odd = F.bit_count("fingerprint") % 2 == 1
    return _flipped(apart.where(~odd), _where_differing(near), near=True).union(
        _flipped(apart.where(odd), _where_differing(far), near=False))


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (`a`, `b`) that join all fingerprints within `max_bits` of each other, directly or by a chain.

    `prints` has distinct values in `fingerprint`.  Two fingerprints within an even number of bits
    meet half-way: each emits all variants within half the radius, and some variant is common to
    both.  Such pairs are within the radius by construction, and a variant can't be reached by more
    fingerprints than the ball around it holds, so no group grows with the data.

    For an odd radius, fingerprints are first joined within the even radius below.  Clusters that are
    still apart can then only be linked by pairs that differ in exactly `max_bits` bits, and only
    fingerprints that may belong to such a pair look further.

    Fingerprints that have no other one near them, by a cheaper test that can't miss any, emit
    nothing.
    """
    near = [bits for r in range(max_bits // 2 + 1) for bits in combinations(range(BITS), r)]
    prints = materialize(_company(prints.select("fingerprint", F.col("fingerprint").alias("cluster")), max_bits)
                         .select("fingerprint"))
    links = _meet(_flipped(prints, _masks(near), near=True))
    if max_bits % 2 == 0:
        return links
    joined = connected_components(links)
    clusters = prints.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("cluster"))
    return joined.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")).union(
        _meet(_variants_between(clusters, max_bits)))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in `max_bits` bits or fewer, chains included.

    Returns the id, the `fingerprint` as a signed long, and `component_id`: the smallest id in the
    document's group.  Every input row gives one row.  Null and empty texts have the fingerprint
    zero and group like any other; a null id never names a group unless all its ids are null.

    Exact copies collapse into one fingerprint before anything is compared, so the comparison
    depends on the number of different fingerprints alone.
    """
    marked = materialize(fingerprints(docs, id_column, text_column, shingle_words))
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    grouped = connected_components(fingerprint_links(prints.select("fingerprint"), max_bits))
    linked = grouped.join(prints, F.col("node") == F.col("fingerprint")).select("node", "root", "first")
    smallest = linked.groupBy("root").agg(F.min("first").alias("smallest"))
    named = linked.join(smallest, "root").select(F.col("node").alias("fingerprint"), "smallest")
    owner = prints.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return marked.join(owner, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
