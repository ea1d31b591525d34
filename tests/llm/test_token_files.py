"""Token files give back every document's ids."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.odd_rows import no_documents, odd_documents
from voltsift.llm import token_files as t
from voltsift.llm.token_encoding import WordEncoder

WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
BYTES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("table", ["odd", "small"])
def test_round_trip(spark, sf_small, scratch_dir, table):
    docs = odd_documents(spark) if table == "odd" else spark.read.parquet(f"{sf_small}/documents.parquet")
    parts = t.write_token_files(docs, f"{scratch_dir}/ids", WORDS, 1)
    tokenizer = Tokenizer.from_file(WORDS)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    want = [np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4") for r in rows]
    found = t.read_documents(spark, f"{scratch_dir}/ids").orderBy("start").collect()
    starts = np.cumsum([0] + [len(w) for w in want])
    by_id = {(r.doc_id, len(w), zlib.crc32(w.tobytes())) for r, w in zip(rows, want)}
    assert [r.start for r in found][0] == 0 and sum(r.n_tokens for r in found) == starts[-1]
    assert {(r.doc_id, r.n_tokens, r.ids_crc32) for r in found} == by_id
    assert [r.doc_id for r in found] == [r.doc_id for r in rows]
    flat = np.concatenate([t.read_array(f"{scratch_dir}/ids", f"{p['name']}.ids", p["dtype"])
                           for p in parts.orderBy("part").collect()])
    if table == "small":
        assert (flat == np.concatenate(want)).all()


def test_no_documents(spark, scratch_dir):
    assert t.write_token_files(no_documents(spark), f"{scratch_dir}/none", WORDS, 1).count() == 0
    assert t.read_documents(spark, f"{scratch_dir}/none").count() == 0


def test_words_are_encoded_as_in_their_text():
    import pyarrow as pa

    texts = ["It's  A test, isn't\tit?\r\n<|endoftext|>", "", None, "été  x y İ ΑΣ", "a" * 5000]
    encoder = WordEncoder(WORDS, words_kept=5)
    for _ in range(3):  # words are forgotten and encoded anew
        ids, counts = encoder.encode(pa.array(texts))
        want = [encoder.tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]
        assert counts.tolist() == [len(w) for w in want] and ids.tolist() == sum(want, [])


@pytest.mark.parametrize("text", [
    "The THE the, ÅNGSTROM AΣ Aσ İI Don'T IT'S", "THE <|EndOfText|> <|endoftext|> The",
    *(f"The {letter}ani THE" for letter in ["H\u0331", "J\u030c", "T\u0308", "W\u030a", "Y\u030a", "T\u0344", "J\u0327\u030c"])])
def test_capitals_do_not_change_ids(text):
    import pyarrow as pa

    encoder = WordEncoder(WORDS)
    assert encoder.folds_case
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_white_space_is_kept_if_the_tokenizer_keeps_it(spark, scratch_dir):
    texts = ["one two\n three", "  a\t\tb \r\n", "", "é  漢 x", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parts = t.write_token_files(docs, f"{scratch_dir}/ids", BYTES, 50256).orderBy("part").collect()
    flat = np.concatenate([t.read_array(f"{scratch_dir}/ids", f"{p.name}.ids", p.dtype) for p in parts])
    found = Tokenizer.from_file(BYTES).decode(flat.tolist(), skip_special_tokens=False)
    assert found == "".join((x or "") + "<|endoftext|>" for x in texts)


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_texts_are_whole_whatever_the_file_asks_for(scratch_dir, path):
    import pyarrow as pa

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens(["[PAD]"])
    text = "One [PAD] two [pad] three, four five"
    want = tokenizer.encode(text, add_special_tokens=False).ids
    tokenizer.enable_truncation(3)
    tokenizer.enable_padding(length=8)
    tokenizer.save(f"{scratch_dir}/tokenizer.json")
    encoder = WordEncoder(f"{scratch_dir}/tokenizer.json")
    assert encoder.by_word == (path == WORDS)
    assert encoder.encode(pa.array([text]))[0].tolist() == want
