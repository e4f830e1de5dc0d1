"""Near-copy groups and passage removal against brute force over small made-up texts."""

import random
import re

import pytest

from adledger.llm import ngram_join
from adledger.llm.ngram_join import similar_documents
from adledger.llm.storage import stored
from adledger.llm.substrings import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed):
    """Near copies of near copies, shared passages, exact copies, odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice(["", "é", "X", "ing"]) + str(rng.randrange(40))
    base = [[word() for _ in range(rng.randrange(1, 90))] for _ in range(12)]
    texts = []
    for _ in range(110):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = word()
        if rng.random() < 0.3:
            words[rng.randrange(len(words)) :] = rng.choice(base)[:30]
        base.append(words)
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts + [None, "", " \n ", "one", "ONE", "one two", "two one", texts[0].upper(), "x " * 3000, texts[3]]


def brute_groups(texts, size=4, percent=85):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = [WORD.findall((t or "").translate(lower)) for t in texts]
    sets = [{tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for w in words]
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]))[::-1]
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_brute_force(frame, seed):
    texts = made_up_texts(seed)
    rows = similar_documents(frame(list(enumerate(texts)))).collect()
    assert sorted(map(tuple, rows)) == brute_groups(texts)


def test_long_candidate_lists_are_dealt_in_blocks(frame, monkeypatch):
    monkeypatch.setattr("adledger.llm.ngram_join.LIST_BLOCK", 6)
    monkeypatch.setattr("adledger.llm.repeats.FREQUENT", 3)
    texts = made_up_texts(3)
    rows = similar_documents(frame(list(enumerate(texts)))).collect()
    assert sorted(map(tuple, rows)) == brute_groups(texts)


def test_groups_of_odd_rows(frame):
    assert similar_documents(frame([])).collect() == []
    rows = [(None, "a b c d e", "x"), (5, "a b c d e", None), (5, "a b c d e", None), (3, "A b c  d e", "y")]
    odd = frame(rows, "doc_id long, text string, component string")
    assert sorted(map(str, map(tuple, similar_documents(odd).collect()))) == [
        "(3, 2, 3)", "(5, 2, 3)", "(5, 2, 3)", "(None, 2, None)"
    ]


def test_repeated_rows_do_not_add_to_an_overlap(frame):
    """A long document that occurs twice stays apart from one that shares half its words."""
    shared, one, other = (" ".join(f"{x}{i}" for i in range(2500)) for x in "abc")
    texts = [f"{shared} {one}", f"{shared} {other}", *[one, other] * 3]  # the shared half is the rarest
    rows = similar_documents(frame([(0, texts[0]), *enumerate(texts)])).collect()
    expected = brute_groups(texts)
    assert sorted(map(tuple, rows)) == [expected[0], *expected]


def test_texts_of_candidates_are_not_exchanged(frame, monkeypatch):
    plans = {}

    def keep(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, purpose)

    monkeypatch.setattr(ngram_join, "stored", keep)
    similar_documents(frame(list(enumerate(made_up_texts(4)))))
    assert "Exchange" not in plans["fragments"]


def brute_removal(texts, length=13):
    words = [WORD.findall(t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - length + 1):
            first.setdefault(tuple(w[k : k + length]), i)
    out = []
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - length + 1) if first[tuple(w[k : k + length])] < i for j in range(k, k + length)}
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


@pytest.mark.parametrize("seed,bits,frequent", [(1, 28, 4096), (2, 16, 5)])
def test_removal_matches_brute_force(frame, monkeypatch, seed, bits, frequent):
    monkeypatch.setattr("adledger.llm.repeats.FREQUENT", frequent)
    texts = made_up_texts(seed)
    rows = remove_repeated_passages(frame(list(enumerate(texts))), sketch_bits=bits).collect()
    assert sorted(map(tuple, rows)) == brute_removal(texts)


def test_removal_of_odd_rows(frame):
    assert remove_repeated_passages(frame([])).collect() == []
    text = " ".join(map(str, range(20)))
    odd = frame([(None, text, 1), (2, text, 2), (2, text, 2), (1, text, None)], "doc_id long, text string, window int")
    rows = sorted(map(str, map(tuple, remove_repeated_passages(odd).collect())))
    assert rows == [f"(1, 20, 0, '{text}')", "(2, 20, 20, '')", "(2, 20, 20, '')", f"(None, 20, 0, '{text}')"]


def test_only_texts_with_repeats_are_exchanged(frame):
    """The texts that keep all their words reach the result without an exchange."""
    plan = remove_repeated_passages(frame(list(enumerate(made_up_texts(3)))))._jdf.queryExecution().optimizedPlan()
    union = next(node for node in _nodes(plan) if node.nodeName() == "Union")
    assert [any(n.nodeName() == "Join" for n in _nodes(union.children().apply(i))) for i in (0, 1)] == [False, True]


def _nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from _nodes(plan.children().apply(i))
