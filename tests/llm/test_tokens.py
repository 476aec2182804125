"""Packed ids and spliced counts against the tokenizer libraries on whole texts."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tsreduce.llm import byte_level
from tsreduce.llm.bit_packing import BLOCK, IdFile, IdWriter, pack, read_documents, unpack, write_token_ids
from tsreduce.llm.byte_level import tokenizer_file
from tsreduce.llm.token_counts import count_spliced, count_tokens
from tsreduce.session import new_output_dir

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [None, "", " ", "  a  b \n c", "x <|endoftext|> y<|endoftext|>", "it's we'll  I'm 12 34 a1", "é à ü\r\n\t x", "a \x1c b \x85 c",
         "Some words, and some more words.\nNext line.", "日本語 text 🙂 " * 40, "long " * 30_000]


@pytest.mark.parametrize("bits", [1, 5, 16, 17, 20, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 3 * BLOCK + 77, dtype=np.uint64).astype(np.uint32)
    assert (unpack(pack(ids, bits), len(ids), bits) == ids).all()
    file = io.BytesIO()
    writer = IdWriter(bits)
    writer.add(4, ids[:5])
    writer.add(9, ids[5:])
    writer.write(file)
    file.seek(0)
    stored = IdFile(file)
    assert stored.doc_ids.tolist() == [4, 9]
    for start, stop in ((0, len(ids)), (3, 3), (BLOCK - 1, BLOCK + 1), (len(ids) - 2, len(ids)), (BLOCK, 2 * BLOCK)):
        assert (stored.read(start, stop) == ids[start:stop]).all()


def test_files_hold_the_ids_of_whole_texts_in_order(spark):
    docs = spark.createDataFrame([(100 - i, text, 0) for i, text in enumerate(TEXTS)], "doc_id long, text string, start long").repartition(5)
    tokenizer, folder = Tokenizer.from_file(BYTES), new_output_dir(spark, "test-ids")
    found = {row.doc_id: row for row in read_documents(write_token_ids(docs, folder, BYTES, 2), folder).collect()}
    before = 0
    for i, text in sorted(((100 - i, text or "") for i, text in enumerate(TEXTS))):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (before, len(ids), zlib.crc32(ids.tobytes()))
        before += len(ids)
    folder = new_output_dir(spark, "test-ids")
    assert read_documents(write_token_ids(docs.limit(0), folder, BYTES, 2), folder).count() == 0


def test_long_texts_and_forgotten_words_keep_their_ids(monkeypatch):
    monkeypatch.setattr(byte_level, "_LONG", 50)
    monkeypatch.setattr(byte_level, "REMEMBERED", 20)
    tokenizer, memory = Tokenizer.from_file(BYTES), tokenizer_file(BYTES)
    texts = [text or "" for text in TEXTS] + [" ".join(f"word{i % 37}" for i in range(900)), " a" * 90 + "  b \n " * 30]
    for text, ids in zip(texts * 2, memory.encode(texts) + memory.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_spliced_counts_equal_those_of_whole_texts(spark):
    model, draw = SentencePieceProcessor(model_file=PIECES), random.Random(8)
    texts = [text or "" for text in TEXTS[:-1]] + ["ab" * 3000, "a b" * 5 + "x" * 4000 + " q w é" * 900, " " * 3000 + "a b c " * 800,
                                                "".join(draw.choice("ab é\n  ñ日") for _ in range(6000))]
    for text in texts:
        for chunk, overlap in ((2000, 100), (300, 10)):
            assert count_spliced(model, text, chunk, overlap) == len(model.encode(text))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in count_tokens(docs, PIECES, limit=50, chunk=1000, overlap=50).collect():
        text = TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert row.over_limit == (row.n_tokens > 50)
    assert count_tokens(docs.limit(0), PIECES).count() == 0
