"""Quality rules, hard negatives and target samples against brute force, with odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import edgeflow.llm.hard_negatives as mining
from edgeflow.llm.quality_rules import COUNTS, DecisionList, fit_rules, learn_rules, with_verdict
from edgeflow.llm.queries import benchmark_like_documents, mined_negatives, rule_verdicts
from edgeflow.llm.radix_ranks import with_rank
from edgeflow.llm.target_sampling import target_sample

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def _texts():
    """Made-up texts, odd ones among them."""
    rng = random.Random(5)
    texts = [_prose(rng, n) for n in (3, 19, 20, 49, 50, 300, 20_000)]
    return texts + [None, "", " \t\n\x0b", "a a a a", "x y z x y z", "l\n\nl\n l\nl", "été #1|2 <b> ÉTÉ", "a\x1cb c d", "x" * 5000, "same " * 60]


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(enumerate(_texts())) + [(None, "no id " * 30), (3, _texts()[3]), (3, _texts()[3])]
    # Columns that clash with names the operators use inside.
    schema = "doc_id long, text string, n_words string, kept string, rank string, _at string, score string"
    return spark.createDataFrame([(i, t, "a", "b", "c", "d", "e") for i, t in rows], schema)


def _statistics(text):
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def _base_failed(n_words, n_repeat_words):
    return n_words < 50 or 100 * n_repeat_words > 50 * n_words


def test_text_statistics(docs):
    for r in with_verdict(docs, DecisionList()).collect():
        assert tuple(r[c] for c in COUNTS) == _statistics(r.text)
        assert r.base_failed == _base_failed(r.n_words, r.n_repeat_words) and r.kept == (not r.base_failed)


def test_rules_find_a_conjunction_and_hold_on_other_rows():
    rng = np.random.default_rng(1)
    values = {name: rng.random(3_000) for name in ("a", "b", "noise")}
    bad = (values["a"] > 0.7) & (values["b"] <= 0.4)
    rules = learn_rules({k: v[:2_000] for k, v in values.items()}, ~bad[:2_000])
    left, kept = np.ones(3_000, bool), np.full(3_000, rules.default)
    for rule in rules.rules:
        covered = rule.covers(values, left)
        kept[covered], left = rule.good, left & ~covered
    assert (kept[2_000:] == ~bad[2_000:]).mean() > 0.97
    assert "noise" not in str(rules)


def test_rules_without_examples_keep_everything(spark, docs):
    labels = spark.createDataFrame([(None, 0), (5, None)], "doc_id long, quality int")
    assert fit_rules(docs, labels) == DecisionList()
    assert learn_rules({"a": np.zeros(3)}, np.zeros(3, bool)).default is False


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_rule_verdicts(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    labels = dict(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").collect())
    got = rule_verdicts(spark, folder).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    assert all(tuple(r)[1:6] == _statistics(texts[r.doc_id]) and r.base_failed == _base_failed(r.n_words, r.n_repeat_words) for r in got)
    unseen = [r for r in got if labels.get(r.doc_id) is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1 and not r.base_failed]
    assert sum(r.kept == (labels[r.doc_id] == 1) for r in unseen) >= 0.95 * len(unseen)


def _hard_negatives(rows, anchors):
    """Rows as (id, vector, label)."""
    rows = [r for r in rows if None not in r and r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.floor(np.array([r[1] for r in rows], float) * 256)
    out = []
    for a in np.flatnonzero(ids % anchors == 0):
        scores = (vectors @ vectors[a]).astype(int).tolist()
        order = sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if j != a and labels[j] == labels[a]][:5]:
            fit = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out += [(ids[a], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(fit[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard,anchors", [(50_000, 100_000), (90, 13)])
def test_hard_negatives(spark, monkeypatch, shard, anchors):
    monkeypatch.setattr(mining, "SHARD_VECTORS", shard)
    monkeypatch.setattr(mining, "ANCHORS_PER_TASK", anchors)
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=6).tolist(), int(rng.integers(3))) for i in range(300)]
    rows += [(i, rows[7][1], i % 2) for i in range(300, 420)]  # many equal vectors: ties
    odd = [(420, None, 1), (425, [], 1), (430, [1.0, None] * 3, 1), (435, [float("nan")] * 6, 1), (440, [0.0] * 6, 1), (None, rows[0][1], 1), (445, rows[0][1], None)]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows + odd + rows[:20]], "vec_id long, embedding array<double>, label int, cluster string, size int")
    got = mining.hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == _hard_negatives(rows + odd, 5)
    assert not mining.hard_negatives(vectors.limit(0), F.lit(True)).collect()


def test_mined_negatives(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").collect()
    noisy = [(r.vec_id, r.embedding, r.label if r.label is None or r.vec_id % 7 else (r.label + 1) % 10) for r in rows]
    assert sorted(map(tuple, mined_negatives(spark, f"{data_dir}/odd").collect())) == _hard_negatives(noisy, 50)


def test_radix_ranks(spark):
    rng = random.Random(7)
    rows = [(rng.randint(-3, 3), rng.randint(-(2**63), 2**63 - 1)) for _ in range(900)] + [(1, -(2**63)), (1, 2**63 - 1), (1, 5), (1, 5)]
    ranked = with_rank(spark.createDataFrame(rows, "a long, b long"), ["a", "b"], chunk_rows=100).orderBy("rank").collect()
    assert [tuple(r)[:2] for r in ranked] == sorted(rows) and [r.rank for r in ranked] == list(range(1, len(rows) + 1))


def _target_sample(rows, target):
    terms = lambda t: [zlib.crc32(w.encode()) % 10_000 for w in TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
    found = [(i, terms(t)) for i, t in rows]
    s, t = Counter(b for _, own in found for b in own), Counter(b for text in target for b in terms(text))
    corpus, aim = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (corpus + 10_000) / ((s[b] + 1) * (aim + 10_000))))
    out = []
    for i, own in found:
        weight, h = sum(map(gain, own)), int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(own), weight, None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in out if r[0] is not None and r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) * 10 // 100], 1):
        row[4] = rank
    return sorted(map(str, map(tuple, out)))


def test_target_sample(spark, docs):
    rng = random.Random(9)
    more = spark.createDataFrame([(i, _prose(rng, 30)) for i in range(100, 150)], "doc_id long, text string")
    rows, target = docs.select("doc_id", "text").unionByName(more), [_texts()[5], None, ""]
    got = target_sample(docs.unionByName(more, allowMissingColumns=True), spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted(map(str, map(tuple, got))) == _target_sample(rows.collect(), target)
    assert not target_sample(docs.limit(0), docs).collect()


def test_benchmark_like_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert sorted(map(str, map(tuple, benchmark_like_documents(spark, folder).collect()))) == _target_sample(rows, target)
