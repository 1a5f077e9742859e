"""Document operators against brute force, on small texts with odd rows."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import distinct_documents
from edgeflow.llm.benchmark_leaks import benchmark_leaks, without_leaks
from edgeflow.llm.bpe import ChunkEncoder, encode_texts, read_tokenizer, with_decoded
from edgeflow.llm.compression_quality import CompressionClassifier, fit_quality, with_quality
from edgeflow.llm.id_files import read_id_files, write_id_files
from edgeflow.llm.license_notices import license_notices
from edgeflow.llm.near_duplicates import near_duplicates
from edgeflow.llm.personal_data import masked_documents, pattern_spans, personal_data, trained_tagger
from edgeflow.llm.repeated_windows import remove_repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns that clash with names the operators use inside.
SCHEMA = "doc_id long, text string, doc string, tag int, class string, score string, row int, text_key string, shingle string"


def _passage(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))


def _texts():
    """Made-up texts: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(3)
    base, shared = _passage(rng, 120), _passage(rng, 30)
    texts = [base, base, base.replace(base.split()[60], "changed"), f"{shared} {_passage(rng, 40)}", f"{_passage(rng, 25)} {shared}"]
    texts += [None, "", " \t\n", "one two", "One two", "x" * 5000, "same " * 60, _passage(rng, 20_000), "a\x1cb c d", "été " * 30]
    return texts


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(_texts())) + [(None, _texts()[0]), (3, _texts()[3]), (3, _texts()[3])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "d", 1, "c", "s", 2, "k", "h") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _without_repeats(rows, width):
    order = lambda i: 2**63 if i is None else i
    texts = {(order(i), t): WORD.findall(t or "") for i, t in rows}
    first = {}
    for (i, t), words in texts.items():
        for s in range(len(words) - width + 1):
            key = tuple(words[s : s + width])
            first[key] = min(first.get(key, (i, s)), (i, s))
    out = []
    for i, t in rows:
        words = texts[order(i), t]
        gone = set()
        for s in range(len(words) - width + 1):
            if first[tuple(words[s : s + width])] != (order(i), s):
                gone |= set(range(s, s + width))
        out.append((i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return sorted(out, key=str)


def test_repeated_windows(docs, rows):
    for slice_chars in (500, 10_000_000):
        got = remove_repeated_windows(docs, slice_chars=slice_chars).collect()
        assert sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in got), key=str) == _without_repeats(rows, 20)
        assert all(sum(e.end - e.start for e in r.removed) == r.n_removed for r in got)


def _shingles(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(words)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _near_duplicates(rows, percent=85):
    sets = [_shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    ids = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, len(s), ids[g], i == ids[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)


def test_near_duplicates(docs, rows, monkeypatch):
    import edgeflow.llm.near_duplicates as module

    want = _near_duplicates(rows)
    for block in (2_000, 1):  # one task per group, and groups cut into blocks
        monkeypatch.setattr(module, "BLOCK_CLASSES", block)
        assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == want


def test_near_duplicates_are_linked_when_another_component_outgrows_theirs(spark):
    words = _passage(random.Random(11), 1_200).split()
    # Each excerpt is similar to the next; the last two make the second half of the chain the larger one.
    excerpts = [(0, 1000), (60, 1050), (120, 1090), (180, 1160), (190, 1160)]
    rows = [(i, " ".join(words[a : b + 4])) for i, (a, b) in enumerate(excerpts)]
    want = _near_duplicates(rows)
    assert {r[2] for r in want} == {0}
    assert sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str) == want


def test_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark):
    words = _passage(random.Random(13), 1_200).split()
    rows = [(i, " ".join(words[a : a + 1_004])) for i, a in enumerate((0, 100))]  # 900 of 1,100 shingles are shared
    assert [r.doc_id for r in distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()] == [0]


def test_corpus_keeps_one_near_copy_where_ids_are_missing_or_repeated(spark):
    rng = random.Random(17)
    a, b, c, d = (_passage(rng, 120) for _ in range(4))
    rows = [(1, a), (None, f"{a} x"), (None, ""), (None, b), (None, f"{b} x"), (3, c), (3, f"{a} y"), (4, d), (4, f"{d} x")]
    kept = distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text.removesuffix(" x") for r in kept) == sorted(["", a, b, c, d])


def test_benchmark_leaks(spark, docs, rows):
    texts = dict(rows)
    leaked = " ".join(texts[4].split()[5:40])
    items = spark.createDataFrame([(1, leaked.upper()), (2, "not there at all in any text"), (3, None), (4, "one two"), (4, "one two")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()}
    assert found == {(4, 1), (8, 4), (9, 4)}
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 3
    assert without_leaks(docs, items.limit(0)).count() == len(rows)


def test_texts_are_not_shuffled_to_find_leaks(spark, docs, capsys):
    items = docs.select(F.col("doc_id").alias("item_id"), "text").where("doc_id = 3")
    without_leaks(docs, items).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    benchmark_leaks(docs, items).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_partly_leaked_items_are_found_up_to_the_threshold(spark):
    rng = random.Random(5)
    items, docs, want = [], [], set()
    for n in range(5, 60, 3):
        item = _passage(rng, n).split()
        items.append((n, " ".join(item)))
        for cut in range(0, n, 4):
            docs.append((1000 * n + cut, f"{_passage(rng, 50)} . {' '.join(item[cut:])}"))
            if (n - cut - 4) / (n - 4) >= 0.8 - 1e-9:
                want.add((1000 * n + cut, n))
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_items_of_a_few_words_are_found_in_longer_documents(spark):
    words = _passage(random.Random(7), 60).split()
    docs = [(0, " ".join(words[:40])), (1, " ".join(words[11:])), (2, " ".join(words[10:12])), (3, " ".join(words[::-1]))]
    items = [(n, " ".join(words[10 : 10 + n])) for n in (1, 2, 4, 6)]
    want = {(d, n) for d, text in docs for n, item in items if f" {item} " in f" {text} "}
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = found.collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and all(r.containment == 1 for r in found)


def test_ids_are_those_of_the_whole_text(docs, rows, tokenizer, scratch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    whole = lambda t: library.encode(t or "", add_special_tokens=False).ids
    got = with_decoded(encode_texts(docs, tokenizer), tokenizer).collect()
    assert sorted(((r.doc_id, r.ids) for r in got), key=str) == sorted(((i, whole(t)) for i, t in rows), key=str)
    assert sorted(r.decoded for r in got) == sorted(t or "" for _, t in rows)
    odd = ["<|endoftext|> a<|endoftext|>b " * 40, "a  b\n c" * 200, " 　 \x1c \r\n  don't " * 60]
    assert [ids.tolist() for ids in ChunkEncoder(tokenizer).encode(odd)] == [whole(t) for t in odd]

    write_id_files(docs, f"{scratch}/ids", tokenizer, end_id=2)
    stored = sorted(read_id_files(docs.sparkSession, f"{scratch}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in stored] == sorted((i for i, _ in rows), key=lambda i: (i is None, i))
    assert sorted(map(str, (r.ids for r in stored))) == sorted(str([*whole(t), 2]) for _, t in rows)
    assert all(b.start == a.start + a.n_tokens for a, b in zip(stored, stored[1:]))


def test_quality_is_learned_from_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(docs, labels.where(~held_out))
    scored = with_quality(docs, model).join(labels.where(held_out), "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in scored if r.quality == k] for k in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad)) > 0.9
    assert all(0 <= s <= 1 for s in good + bad)


def _fitted(spark, good, bad):
    """A model of made-up examples."""
    rows = [(i, text, int(i < len(good))) for i, text in enumerate(good + bad)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    return fit_quality(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, quality int"))


def test_quality_tells_vocabularies_apart(spark):
    rng = random.Random(19)
    # Words of equal shape: all have five letters.
    terms = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(400)]
    text = lambda own: " ".join(rng.choices(own, k=rng.randint(40, 400)))
    good, bad = ([text(own) for _ in range(90)] for own in (terms[:200], terms[200:]))
    model = _fitted(spark, good[:60], bad[:60])
    assert model.score(good[60:]).min() > 0.5 > model.score(bad[60:]).max()
    again = _fitted(spark, good[:60], bad[:60])
    assert again.dictionaries == model.dictionaries and again.score(good).tolist() == model.score(good).tolist()


def test_quality_is_learned_from_whole_texts(spark):
    rng = random.Random(23)
    ends = [_passage(rng, 300).split() for _ in range(2)]
    # Good and bad texts differ only in the words of their last third, far behind the start.
    text = lambda k: f"{_passage(rng, 12_000)} {' '.join(rng.choices(ends[k], k=6_000))}"
    model = _fitted(spark, [text(1) for _ in range(20)], [text(0) for _ in range(20)])
    assert model.score([text(1)])[0] > 0.5 > model.score([text(0)])[0]


def test_quality_of_odd_rows(spark, docs, rows):
    model = _fitted(spark, ["Good words, in a row."] * 9, ["BAD!! BAD!! "] * 9)
    assert model.dictionaries
    scored = with_quality(docs, model).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert _fitted(spark, ["good"], []).score(["a", None]).tolist() == [0.5, 0.5]
    assert CompressionClassifier().score([]).tolist() == []


def test_license_notices(spark, docs, rows):
    # Notices made up for the test, two of them misspelt.
    texts = ["x MIT License, mit license", "Released undr the MIT Licence", "Permission is hereby grantd, free of charge, to any persn obtaining a copy", "mitt license", None]
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(m.label, m.word) for m in found[0].mentions] == [("mit", 1), ("mit", 3)]
    assert [(n.label, n.start_word, n.edits) for n in found[1].notices] == [("mit", 0, 2)]
    assert [(n.label, n.edits) for n in found[2].notices] == [("mit", 2)]
    assert not found[3].mentions and found[4].n_words == 0
    assert license_notices(docs).count() == len(rows)


def test_personal_data(spark, docs, rows):
    # Contact data and card numbers made up for the test; the second card fails its check digit.
    text = "Write to ann.b@example.org or +44 20 7946 0958 from 10.0.0.1 with 4111 1111 1111 1111 and 4111111111111112 ok"
    assert [(k, text[a:b]) for k, a, b in pattern_spans(text)] == [
        ("email", "ann.b@example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958")
    ]
    assert pattern_spans("a" * 300_000 + "1" * 300_000 + "@") == []
    tagger = trained_tagger()
    found = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), tagger).first()
    assert {text[s.start : s.end] for s in found.spans} >= {"ann.b@example.org", "4111111111111112"}
    assert "<EMAIL>" in found.text and "1111" not in found.text
    assert all(not r.spans for r in personal_data(docs, tagger).collect())
    masked = masked_documents(docs, tagger)
    assert masked.columns == docs.columns and sorted(map(str, masked.collect())) == sorted(map(str, docs.collect()))


def test_empty_tables(docs, tokenizer, scratch):
    none = docs.limit(0)
    for result in (remove_repeated_windows(none), near_duplicates(none), license_notices(none), encode_texts(none, tokenizer), personal_data(none, trained_tagger())):
        assert result.count() == 0
    write_id_files(none, f"{scratch}/none", tokenizer, end_id=2)
    assert read_id_files(none.sparkSession, f"{scratch}/none").count() == 0
