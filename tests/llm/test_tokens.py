import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from latelens.llm.bpe import MergeTable, tokenizer_file
from latelens.llm.encoding import decode_texts, encode_texts
from latelens.llm.token_counts import count_tokens

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def texts():
    deal = random.Random(2)
    out = ["", " ", "it's 's ''s 're're 'll 'lx 'rx'ex", "a  b \n c\t\td  ", "ΑΣ ΣΑΣ İ ǅ", "1234 ½²Ⅷ", "x" * 6000,
           "<|endoftext|>a<|endoftext|><|startoftext|> b<|EndOfText|>", "é  \x85 \x1c 😀👍🏽", "ab" * 3000 + " é" * 40,
           "a\u1c89b \ua7cc1 x\U00010d50\U00010d70 \U00013460\U00013461 \U00010d41\U00010d42"]
    out += ["".join(deal.choices(" '\n\tstrevlmdaBé1½!<|😀", k=deal.randint(1, 40))) for _ in range(400)]
    out += ["".join(deal.choices("abcdefghijklmnopqrstuvwxyzeeeaaotin", k=3000)) for _ in range(8)]
    return [*out, " ".join(out)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate(texts())] + [(-1, None, 1, "x"), (None, "a null id", 1, "x"), (0, "", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int, decoded string")


def rows_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_counts_equal_the_tokenizers_library(docs):
    known = Tokenizer.from_file(tokenizer_file(FILES[0]))
    got = count_tokens(docs, tokenizer_file(FILES[0]), limit=20).collect()
    want = [(i, len(t.encode()), n := len(known.encode(t).ids), n > 20) for i, t in rows_of(docs)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_ids_and_decoded_text_equal_the_tokenizers_library(docs):
    path = tokenizer_file(FILES[1])
    known = Tokenizer.from_file(path)
    got = decode_texts(encode_texts(docs, path), path).collect()
    assert len(got) == docs.count()
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in got:
        ids = known.encode(text[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == known.decode(ids, skip_special_tokens=False)


def test_byte_level_decoding_gives_the_text_back(spark):
    path = tokenizer_file(FILES[0])
    known = Tokenizer.from_file(path)
    rows = [(i, np.array(known.encode(t).ids, "<u4").tobytes()) for i, t in enumerate(texts())]
    got = decode_texts(spark.createDataFrame([*rows, (-1, None)], "doc_id long, ids binary"), path)
    assert {r.doc_id: r.decoded for r in got.collect()} == dict(enumerate(texts())) | {-1: ""}


@pytest.mark.parametrize("name", FILES)
def test_a_streamed_word_equals_one_merged_whole(name):
    table, deal = MergeTable(tokenizer_file(name)), random.Random(6)
    for letters in ("ab", "thein", "=-", "0123456789", "aehilnorst"):
        word = "".join(deal.choices(letters, k=4000)).encode()
        parts = list(table._letters(word))
        assert list(table._stream(word)) == table._merged(parts)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(none, tokenizer_file(FILES[0])).collect() == []
    assert decode_texts(encode_texts(none, tokenizer_file(FILES[1])), tokenizer_file(FILES[1])).collect() == []
