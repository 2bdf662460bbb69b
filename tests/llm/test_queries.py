"""Values that the ready-made queries derive from their operators, worked out again one by one."""

import hashlib
import itertools
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from latelens.llm import queries as Q
from latelens.llm.fingerprints import simhash
from latelens.llm.toxicity import LANE, WEIGHTS, Tagger

digest = lambda text: hashlib.sha256(text.encode()).hexdigest()


def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_scores_say_which_labels_they_were_tested_on(spark, small_dir):
    known = texts(spark, small_dir)
    for query, parts, held in ((Q.toxicity_scores, 3, 1), (Q.quality_scores, 4, 2)):
        rows = query(spark, small_dir).collect()
        assert sorted(r.doc_id for r in rows) == sorted(known)
        for r in rows:
            assert r.held_out is (zlib.crc32(str(r.doc_id).encode()) % parts == held)
            assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)


def test_fingerprints_and_digests(spark, small_dir):
    known = texts(spark, small_dir)
    for r in Q.near_duplicate_groups(spark, small_dir).collect():
        assert r.fingerprint == f"{simhash(known[r.doc_id].encode()):016x}" and r.component_id <= r.doc_id
    for r in Q.repeated_line_report(spark, small_dir).collect():
        assert r.n_lines == known[r.doc_id].count("\n") + 1
        assert r.n_dropped or r.kept_sha256 == digest(known[r.doc_id])
    for r in Q.repeated_passage_report(spark, small_dir).collect():
        assert r.n_words == len(known[r.doc_id].encode().split())
        assert r.n_removed or r.kept_sha256 == digest(" ".join(w.decode() for w in known[r.doc_id].encode().split()))
    for r in Q.fill_in_middle_report(spark, small_dir).collect():
        assert r.restored_sha256 == digest(known[r.doc_id])
        assert (r.form == "plain") is (r.output_sha256 == r.restored_sha256) is (r.prefix_chars is None)


def test_token_digests(spark, small_dir):
    known = texts(spark, small_dir)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    for r in Q.encoding_round_trip(spark, small_dir).collect():
        ids = library.encode(known[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))


def test_marginals_add_up_all_labellings():
    deal = np.random.default_rng(3)
    tagger = Tagger(deal.normal(size=WEIGHTS), deal.normal(size=2), deal.normal(size=(2, 2)))
    sizes = [1, 2, 7, 5, 1, 3] * (2 * LANE // 19 + 1)
    units = deal.integers(0, 1 << 62, (sum(sizes), 3)).astype(np.uint64)
    first = np.zeros(len(units), bool)
    first[np.cumsum([0, *sizes[:-1]])] = True
    got, evidence = tagger.marginals(units, first), tagger.evidence(units)
    at = 0
    for size in sizes:
        total, toxic = 0.0, np.zeros(size)
        for states in itertools.product((0, 1), repeat=size):
            log = tagger.start[states[0]] + sum(tagger.change[a, b] for a, b in itertools.pairwise(states))
            weight = np.exp(log + np.dot(states, evidence[at:at + size]))
            total += weight
            toxic += weight * np.array(states)
        assert np.allclose(got[at:at + size], toxic / total)
        at += size
