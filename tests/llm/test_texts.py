"""Toxicity, mixing, secrets and pieces on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adledger.llm import mixing, pieces, secrets, toxicity


@pytest.fixture(scope="module")
def corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_toxicity_on_held_out_labels(corpus):
    docs, labels = corpus
    held_out = F.xxhash64("doc_id", F.lit(1)) % 3 == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    assert (np.diff(model.thresholds) > 0).all()
    rows = toxicity.grade_toxicity(docs, model).join(labels.where(held_out), "doc_id").collect()
    flagged = {toxic: np.mean([r.toxic_severity >= 0.5 for r in rows if r.toxic == toxic]) for toxic in (0, 1)}
    # two fifths of the toxic labels stand on texts without a toxic word
    assert len(rows) > 500 and flagged[0] < 0.005 and flagged[1] > 0.5
    assert all(0 <= r.toxic_severity <= 3 for r in rows)


def test_severity_follows_given_grades(spark, frame):
    rng = random.Random(4)
    insults = {1: ["silly", "dull"], 2: ["nasty", "vile"], 3: ["hateful", "deadly"]}

    def text(grade):
        words = [f"w{rng.randrange(300)}" for _ in range(40)]
        return " ".join(words + rng.sample(insults[grade], rng.randint(1, 2)) if grade else words)

    grades = [rng.choice([0, 0, 0, 0, 1, 2, 3]) for _ in range(1500)]
    docs = frame([(i, text(g)) for i, g in enumerate(grades)])
    labels = frame([(i, int(g > 0), g) for i, g in enumerate(grades) if i % 3], "doc_id long, toxic int, severity int")
    rated = toxicity.grade_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    means = [np.mean([r.toxic_severity for r in rated if r.doc_id % 3 == 0 and grades[r.doc_id] == g]) for g in range(4)]
    assert all(abs(mean - grade) < 0.3 for grade, mean in enumerate(means)), means


def test_toxicity_of_odd_rows(spark, frame):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1)], "doc_id long, toxic int")
    odd = frame([(1, None, 5), (None, "", None), (3, "a " * 5000, 1), (3, "a", 1)], "doc_id long, text string, toxic int")
    for some in (labels, labels.limit(0)):
        rows = toxicity.grade_toxicity(odd, toxicity.fit_toxicity(odd, some)).collect()
        assert len(rows) == 4 and rows[0]["toxic"] == 5
    assert toxicity.grade_toxicity(odd.limit(0), toxicity.fit_toxicity(odd.limit(0), labels)).collect() == []


def test_mix_reaches_its_shares(spark):
    rng = random.Random(1)
    size = {"big": 3000, "mid": 900, "small": 500, None: 200}
    rows = [(i, "w " * rng.randrange(40), s, i) for i, s in enumerate(s for s, n in size.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, block long")
    mixed = mixing.mix_sources(docs, max_passes=3.5).collect()
    words, base = Counter(), Counter()
    for r in mixed:
        words[r.source] += len(r.text.split())
    for r in rows:
        base[r[2]] += len(r[1].split())
    want = mixing.passes(dict(base), mixing.find_exponent(dict(base), 3.5))
    assert max(want.values()) == pytest.approx(3.5, rel=1e-3) and min(want.values()) == 1
    for source in size:
        assert words[source] / base[source] == pytest.approx(want[source], abs=0.02)
    assert max(Counter((r.doc_id, r.mix_pass) for r in mixed).values()) == 1
    assert {r.doc_id for r in mixed if r.mix_pass == 0} == {r[0] for r in rows}
    even = mixing.find_exponent(dict(base), entropy=1.9)
    shares = np.array(list(mixing.temper(dict(base), even).values()))
    assert -(shares * np.log2(shares)).sum() == pytest.approx(1.9, abs=1e-6)


def test_mix_of_odd_rows(frame):
    schema = "doc_id long, text string, source string, mix_pass string"
    assert mixing.mix_sources(frame([], schema)).collect() == []
    rows = [(None, None, None, "x"), (1, "", "a", "x"), (2, "b c", "a", None), (2, "b c", "a", None), (3, "d", "b", "x")]
    mixed = mixing.mix_sources(frame(rows, schema)).collect()
    assert Counter(r.doc_id for r in mixed if r.mix_pass == 0) == {None: 1, 1: 1, 2: 2, 3: 1}


def random_string(rng, n):
    """Stands for a key; made up for the test."""
    return "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(n))


def test_secrets_found_by_pattern_and_model(frame):
    rng = random.Random(3)
    names = ["customer", "account", "update", "history", "request", "handler", "table", "session", "value", "index"]
    name = lambda: "_".join(rng.choice(names) for _ in range(4))
    samples = frame([(random_string(rng, 30), True) for _ in range(500)] + [(name(), False) for _ in range(500)], "text string, random boolean")
    ratio = secrets.train(samples)
    # all credentials below are made up
    key = random_string(rng, 32)
    texts = [f"é {key} {name()}", 'API_KEY = "abcdefghijkl" toKen:short', "AKIA" + "Z" * 14 + " AKIAZZ", "0123456789abcdef0 beef", None, "", "paſſword: customer_account"]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(frame(list(enumerate(texts))), ratio).collect()}
    assert found == {0: [(2, 34, "random")], 1: [(0, 23, "assign")], 2: [(0, 18, "access")], 3: [(0, 17, "hex")], 4: [], 5: [], 6: []}
    hits = secrets.find_secrets(frame([(i, random_string(rng, 24) if i % 2 else name()) for i in range(400)]), ratio).collect()
    assert np.mean([bool(r.spans) == bool(r.doc_id % 2) for r in hits]) > 0.97
    assert secrets.find_secrets(frame([]), secrets.train(samples.limit(0))).collect() == []


def test_labelled_strings_are_balanced_and_repeat(frame):
    docs = frame([(1, "token=" + "a" * 12), (2, None), (3, ""), (4, "Read the next few lines, and stop")])
    rows = sorted((r.random, r.text) for r in secrets.labelled_strings(docs).collect())
    assert [x for random, x in rows if not random] == ["fewLinesAnd", "read_the_next"]
    made = [x for random, x in rows if random and x != "a" * 12]
    assert sorted(map(len, made)) == [11, 13] and len(rows) == 5
    assert rows == sorted((r.random, r.text) for r in secrets.labelled_strings(docs.repartition(3)).collect())


def test_training_texts_are_about_as_many_as_asked_for(frame):
    docs = frame([(i, "the same text") for i in range(3000)] + [(None, None)])
    assert secrets.training_texts(docs).count() == 3001
    assert 400 < secrets.training_texts(docs, 500).count() < 600


def test_models_learned_from_texts_tell_random_strings_from_names(corpus, frame):
    ratio = secrets.train(secrets.labelled_strings(secrets.training_texts(corpus[0])))
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    alphabets = {
        "base58": "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz",
        "base64": letters + letters.upper() + "0123456789+/",
        "lower": letters + "0123456789",
        "upper": letters.upper() + "0123456789",
    }
    made = [(name, size) for name in alphabets for size in (20, 32, 40) for _ in range(200)]
    texts = ["see " + "".join(rng.choice(alphabets[name]) for _ in range(size)) + " there" for name, size in made]
    found = Counter(made[r.doc_id] for r in secrets.find_secrets(frame(list(enumerate(texts))), ratio).collect() if r.spans)
    assert all(found[case] >= 0.9 * 200 for case in set(made)), found
    names = """
        /usr/local/lib/python3 /var/log/nginx/access /home/user/projects/report src/main/java/com/example/App
        customer_account_history getElementByIdentifier AbstractSingletonProxyFactoryBean MAX_CONNECTION_POOL_SIZE
        content-security-policy 2024-01-01-backup-full internationalization org/apache/spark/sql/functions
        application/x-www-form-urlencoded calculateMonthlyInterestRate DEFAULT_REQUEST_TIMEOUT_SECONDS
        docs/getting-started/installation ==================== -------------------- training_batch_size_128
    """.split()
    hits = [names[r.doc_id] for r in secrets.find_secrets(frame(list(enumerate(names))), ratio).collect() if r.spans]
    assert len(hits) <= 1, hits


def spans_by_hand(text):
    """Known secrets of a text by reading it character by character, without patterns."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    digits = "0123456789"

    def run(at, allowed):
        end = at
        while end < len(text) and text[end] in allowed:
            end += 1
        return end

    def assigned(at):
        small = "".join(c.lower() if c in letters else c for c in text[at : at + 8])
        for word in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if small.startswith(word):
                to = at + len(word)
                to = run(to + (text[to : to + 1] in ("'", '"')), " ")
                if text[to : to + 1] in (":", "="):
                    to = run(to + 1, " ")
                    to += text[to : to + 1] in ("'", '"')
                    end = run(to, letters + letters.lower() + digits + "+/_.=-")
                    return end, end - to
        return at, 0

    def access(at):
        end = run(at + 4, letters + digits) if text.startswith("AKIA", at) else at
        return (end, end - at) if end > at + 4 else (at, 0)

    def hexadecimal(at):
        end = run(at, digits + "abcdef")
        return end, end - at

    found = []
    for order, (kind, match, least) in enumerate([("assign", assigned, 12), ("access", access, 18), ("hex", hexadecimal, 16)]):
        at = 0
        while at < len(text):
            end, size = match(at)
            if size >= least:
                found.append((at, order, f"{kind}:{at}:{end}"))
            at = max(end, at + 1) if size else at + 1
    return [x[2] for x in sorted(found)]


def test_secrets_of_a_table_match_a_plain_reading(spark, frame, tmp_path):
    rng = random.Random(12)
    # parts of credentials made up for the test
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "api-key", "'", '"', " ", "  ", ":", "=", "\n", "é", "\U0001f600",
             "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "abc", "f00d", "x.y-z/", "_", "Zebra9", "long words stay here"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(1500)] + [None, "", "token=" * 3000, "a" * 50000]
    frame(list(enumerate(texts))).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        known = spans_by_hand(text or "")
        assert [s for s in rows[i].spans.split(",") if s and not s.startswith("random")] == known, text
        assert rows[i].base_sha256 == hashlib.sha256(",".join(known).encode()).hexdigest()
        assert [rows[i][f"n_{k}"] for k in ("assign", "access", "hex")] == [sum(s.startswith(k) for s in known) for k in ("assign", "access", "hex")]


def test_pieces_round_trip_and_repeat(frame):
    from sentencepiece import SentencePieceProcessor

    texts = ["The cat  sat.\n\tOn", " lead", "", None, "ñandú 日本語 \U0001f600 ▁x <s> <0x0A>", "a", " ", "x" * 3000, "é" * 700, "word " * 3000, "same text", "same text"]
    rows = list(enumerate(texts))
    model = pieces.model_path()
    coded = pieces.encode_texts(frame(rows), model, seed=7)
    got = {r.doc_id: r for r in pieces.decode_pieces(coded, model).collect()}
    assert [got[i].text for i, _ in rows] == [t or "" for t in texts]
    library = SentencePieceProcessor(model_file=model)
    assert library.decode(got[0].pieces) == texts[0] and library.decode(got[9].pieces) == texts[9]
    again = {r.doc_id: r.pieces for r in pieces.encode_and_decode(frame(rows[::-1]).repartition(3), model, seed=7).collect()}
    assert again == {i: r.pieces for i, r in got.items()}
    assert pieces.encode_texts(frame([]), model).collect() == []
    odd = frame([(None, "a b", 1), (None, "a b", 2)], "doc_id long, text string, pieces int")
    assert len({tuple(r.pieces) for r in pieces.encode_texts(odd, model).collect()}) == 1


def test_segmentations_follow_their_probabilities(frame):
    """Sampled shares of all segmentations of one word against their weights, listed by brute force."""
    model = pieces.model_path()
    vocabulary = pieces.Vocabulary(model, 0.5)
    weight = dict(zip(vocabulary.id.tolist(), vocabulary.weight.tolist()))
    spell = {i: vocabulary.text[vocabulary.start[i] : vocabulary.start[i] + vocabulary.size[i]].tobytes().decode() for i in weight}
    ways = {"": [((), 0.0)]}

    def cut(text):
        if text not in ways:
            ways[text] = [((*p, i), w + weight[i]) for i, s in spell.items() if text.endswith(s) for p, w in cut(text[: len(text) - len(s)])]
        return ways[text]

    chance = {p: np.exp(w) for p, w in cut(" than")}
    rows = pieces.encode_texts(frame([(i, "than") for i in range(20000)]), model, sharpness=0.5).collect()
    seen = Counter(tuple(r.pieces) for r in rows)
    assert set(seen) <= set(chance)
    for way, p in chance.items():
        p /= sum(chance.values())
        assert seen[way] / 20000 == pytest.approx(p, abs=5 * (p / 20000) ** 0.5 + 1e-4)


def test_long_runs_without_spaces_are_one_lattice(frame):
    """In a repeating text a piece ends after byte 256 as often as at the same place of another repeat."""
    model, runs = pieces.model_path(), 2000
    size = pieces.Vocabulary(model, 1.0).size
    rows = pieces.encode_texts(frame([(i, "than" * 130) for i in range(runs)]), model).collect()
    ends = Counter(end for r in rows for end in np.cumsum(size[r.pieces]).tolist())
    assert ends[256] / runs == pytest.approx(ends[240] / runs, abs=0.06) and ends[256] < 0.95 * runs
    long = "than" * 20000
    assert pieces.encode_and_decode(frame([(1, long)]), model).first().text == long
