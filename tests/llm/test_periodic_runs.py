"""Periodic runs against a search through all periods; texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from adledger.llm import periodic_runs


def all_runs(words, least):
    """Every (start, length, period), by comparing the words at each distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                if i - start + period >= max(least, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def stays(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def some_text(rng):
    words = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 3)):
        passage = [rng.choice("abxyz") for _ in range(rng.randint(1, 30))]
        at = rng.randint(0, len(words))
        words[at:at] = (passage * rng.randint(2, 9))[: rng.randint(1, 150)]
    return words


def test_transforms_multiply_exactly():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, periodic_runs.PRIME, (2, 3, 16)).astype(np.uint64)
    got = periodic_runs.restore(periodic_runs.transform(a) * periodic_runs.transform(b) % periodic_runs.PRIME)
    for x, y, z in zip(a.tolist(), b.tolist(), got.tolist()):
        assert z == [sum(x[i] * y[(k - i) % 16] for i in range(16)) % periodic_runs.PRIME for k in range(16)]


@pytest.mark.parametrize("least", [4, 12, 13, 40])
def test_runs_match_a_full_search(spark, frame, least):
    rng = random.Random(least)
    texts = [some_text(rng) for _ in range(400)]
    rows = [(i, "\t".join(words) + " ") for i, words in enumerate(texts)]
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(frame(rows).repartition(3), least).collect()}
    for i, words in enumerate(texts):
        want = sorted(all_runs(words, least), key=lambda r: (r[0], r[2]))
        assert [tuple(r) for r in got[i].runs] == want, words
        assert (got[i].n_words, got[i].collapsed) == (len(words), stays(words, want))


def test_report_and_odd_rows(spark, frame):
    long = [f"w{i % 3000}" for i in range(9001)]
    texts = {1: None, 2: "", 3: " \n ", 4: "a " * 50_000, 5: " ".join(long), 6: "x y " * 6 + "z " * 12, 7: "é\u00a0b " * 13, None: "a b"}
    rows = [(i, t, "kept", 1) for i, t in texts.items()] + [(5, texts[5], None, None)]
    df = frame(rows, "doc_id long, text string, runs string, start int")
    got = {r.doc_id: r for r in periodic_runs.run_report(df).collect()}
    assert {i: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for i, r in got.items()} == {
        1: (0, None, None, None, None), 2: (0, None, None, None, None), 3: (0, None, None, None, None), None: (0, None, None, None, None),
        4: (1, 0, 50_000, 1, 50_000_000), 5: (1, 0, 9001, 3000, 3000), 6: (2, 0, 12, 2, 6000), 7: (1, 0, 13, 1, 13_000),
    }
    sha = {k: hashlib.sha256(t.encode()).hexdigest() for k, t in {"none": "", "runs": "0,12,2\n12,12,1\n", "text": "x y z", "two": "a b"}.items()}
    assert (got[6].runs_sha256, got[6].collapsed_sha256) == (sha["runs"], sha["text"])
    assert (got[1].runs_sha256, got[1].collapsed_sha256, got[None].collapsed_sha256) == (sha["none"], sha["none"], sha["two"])
    assert periodic_runs.run_report(df).count() == len(rows) and periodic_runs.run_report(df.limit(0)).collect() == []
