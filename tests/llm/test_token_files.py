import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from shelfcast.llm import token_files as tf

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [tf.END_ID]


def test_words_give_the_ids_of_whole_texts(plain):
    rng, encode = random.Random(7), tf.Encoder(PATH)
    signs = list("ab Ée'st'll!?.,0 9\n\t\r\x0b\x0c\x1c\x85\xa0     　  ß😀<|>") + ["<|endoftext|>", "don't", "  \n", " x"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(3000)] + ["", " ", "\n\n", None]
    assert [np.frombuffer(b, "<u4").tolist() for b in encode(texts)] == [plain(t)[:-1] for t in texts]


@pytest.mark.parametrize("frame,file", [(16, 200), (1 << 16, 16 << 20)])
def test_files_hold_all_documents_in_order(spark, scratch, docs, corpus, plain, monkeypatch, frame, file):
    monkeypatch.setattr(tf, "FRAME_IDS", frame)
    monkeypatch.setattr(tf, "FILE_BYTES", file)
    path = os.path.join(scratch, "ids")
    tf.write_token_files(docs, path, PATH)
    start = 0
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in tf.stored_digests(spark, path).collect()}
    assert len(got) == len(corpus)
    for doc_id, text, _ in sorted(corpus):
        ids = plain(text)
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    some = {doc_id: plain(text) for doc_id, text, _ in corpus[::9]}
    assert {r.doc_id: r.ids for r in tf.read_documents(spark, path, list(some)).collect()} == some


def test_a_reader_unpacks_only_what_it_needs(monkeypatch):
    monkeypatch.setattr(tf, "FRAME_IDS", 10)
    packer = tf.Packer()
    ids = [np.arange(i * 7, dtype="<u4").tobytes() for i in range(9)]
    for i, part in enumerate(ids):
        packer.add(i, part)
    data = packer.close()
    # Any Zstandard tool reads the whole stream, skipping index and seek table.
    with zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True) as stream:
        assert stream.read() == b"".join(ids)
    unpacked = []
    monkeypatch.setattr(tf.zstandard, "decompress", lambda d, real=zstandard.decompress: unpacked.append(1) or real(d))
    file = tf.TokenFile(data)
    assert file.ids(3) == ids[3] and len(unpacked) == 1 + 3  # the index, and ids 21 to 41
    damaged = bytearray(data)
    damaged[-9 - 12 * len(file.table) + 8] ^= 1  # made-up damage to the first checksum
    with pytest.raises(ValueError):
        tf.TokenFile(bytes(damaged)).ids(1)


def test_repeated_ids_nulls_and_no_rows(spark, scratch, no_docs, plain):
    rows = [(None, "a b"), (None, None), (4, "same"), (4, "same"), (4, "other")]
    path = os.path.join(scratch, "odd")
    tf.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, PATH)
    found = tf.stored_digests(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 4, 4, 4]
    assert sorted(r.n_tokens for r in found) == sorted(len(plain(t)) for _, t in rows)
    tf.write_token_files(no_docs, os.path.join(scratch, "none"), PATH)
    assert tf.stored_digests(spark, os.path.join(scratch, "none")).collect() == []
