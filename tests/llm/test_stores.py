"""Exact duplicates, top-k search and token files against plain Python on small made-up rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from adledger.llm import bit_sliced, exact, token_files


def test_exact_duplicates_match_brute_force(frame, monkeypatch):
    monkeypatch.setattr(exact, "FREQUENT", 10)
    texts = ["a b", "a \t b", "a  b ", None, "", " ", "c" * 5000, " ", "a b"] + ["common text"] * 40
    random.Random(1).shuffle(texts)
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    want = [
        (i, plain.index(p), plain.count(p), plain.index(p) == i, hashlib.sha256(p.encode()).hexdigest())
        for i, p in enumerate(plain)
    ]
    assert sorted(map(tuple, exact.exact_duplicates(frame(list(enumerate(texts)))).collect())) == want
    assert exact.exact_duplicates(frame([])).collect() == []
    odd = frame([(None, "x", "y"), (4, "x", "y"), (4, "x", None)], "doc_id long, text string, digest string")
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(odd).collect()) == [
        ("4", 4, 3, True), ("4", 4, 3, True), ("None", 4, 3, False)
    ]


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(bit_sliced, "ROWS", 150)
    monkeypatch.setattr(bit_sliced, "QUERIES", 4)
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.2, (400, 7)).astype(np.float32)
    vectors[50:80] = vectors[0]  # ties
    vectors[90] = 0
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1050, [1.0, None] + [0.0] * 5, 1), (1100, [float("nan")] * 7, 1), (1150, [float("inf")] * 7, 1),
           (1200, [1.0], 1), (1250, [], 1), (None, [1.0] * 7, 1), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    got = bit_sliced.top_k(df, df.where("vec_id % 50 = 0")).collect()
    whole = np.floor(vectors.astype(np.float64) * 256).astype(int)
    want = []
    for q in range(0, 400, 50):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        want += [(q, r + 1, i, score[i]) for r, i in enumerate(best)]
    assert sorted(map(tuple, got)) == want
    assert bit_sliced.top_k(df.limit(0), df.limit(0)).collect() == []


def test_packing_round_trip():
    rng = np.random.default_rng(3)
    lengths = np.array([1, 0, 128, 129, 3000, 2, 60, 700])
    ids = rng.integers(0, 2 ** rng.integers(1, 33, lengths.sum()))
    ids[-500:-300] = 0
    ids[5] = 2**59 + 1
    words, ends, blocks = token_files.pack(ids, lengths)
    begin = np.cumsum(blocks) - blocks
    size = np.diff(ends, prepend=0)
    size[begin[blocks > 0]] = ends[begin[blocks > 0]]
    block_ids = np.concatenate([np.diff(np.append(np.arange(0, n, 128), n)) for n in lengths]).astype(int)
    assert (token_files.unpack(words, size, block_ids) == ids).all()
    assert len(words) < len(ids)


def test_token_files_match_direct_encoding(frame):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's a Test, isn't it?", None, "", " \n", "é ́x İ ΣΣ a b c", "x<|startoftext|>y z",
             "<|endoftext|>", "'s ' s 12345 \U0001f600‍\U0001f600!!", "word " * 5000, "café\tNaïve", "dup", "dup"]
    tokenizer = Tokenizer.from_file(path)
    want, start = [], 0
    for i, t in enumerate(texts):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    rows = list(enumerate(texts))
    random.Random(2).shuffle(rows)
    files = token_files.write_token_ids(frame(rows), path)
    assert sorted(map(tuple, token_files.token_index(files).collect())) == want
    assert token_files.token_index(token_files.write_token_ids(frame([]), path)).collect() == []
