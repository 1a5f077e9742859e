"""Vector search against brute force; archives and the range coder by round trips."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import edgeflow.llm.nearest_vectors as nearest
from edgeflow.llm import range_coder
from edgeflow.llm.char_tagger import CharTagger
from edgeflow.llm.legacy_archives import convert_archives, gzip_member, read_arc, read_archives


def test_nearest_vectors(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=4).round(1).tolist() for i in range(300)} | {i: [0.5] * 4 for i in range(300, 340)}
    odd = [(400, None), (401, []), (402, [1.0, None, 0.0, 0.0]), (403, [float("nan")] * 4), (None, [9.0] * 4), (0, vectors[0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int) for i, v in vectors.items()}
    want = set()
    for q in range(0, 340, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    for shard, block in ((20_000, 2_000), (60, 4)):
        monkeypatch.setattr(nearest, "SHARD_VECTORS", shard)
        monkeypatch.setattr(nearest, "BLOCK_QUERIES", block)
        assert {tuple(r) for r in nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()} == want
    assert nearest.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_range_coder_round_trips():
    rng = np.random.default_rng(4)
    for n in (1, 2, 1023, 1024, 5000):
        for top in (1, 2, 50_000, 2**32):
            ids = rng.integers(0, top, n, np.uint64).astype(np.uint32)
            assert (range_coder.decode(*range_coder.encode(ids), n) == ids).all()
    repeated = np.tile(np.arange(50, dtype=np.uint32), 200)
    data, sizes, sums = range_coder.encode(repeated)
    assert len(data) < len(repeated) / 2
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode(data, sizes, [s ^ 1 for s in sums], len(repeated))


def test_tagger_gradients():
    rng = np.random.default_rng(1)
    tagger = CharTagger.start(3)
    tagger.weights = [w.astype(float) for w in tagger.weights]
    x, y = rng.integers(0, 128, (12, 3)), rng.integers(0, 3, (12, 3))
    gradients = tagger.loss(x, y)[1]
    for weights, gradient in zip(tagger.weights, gradients):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, losses = weights[at], []
        for step in (1e-3, -1e-3):
            weights[at] = kept + step
            losses.append(tagger.loss(x, y)[0])
        weights[at] = kept
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(gradient[at], rel=1e-2)


def _archive(version, captures):
    """An ARC file made up for the test."""
    middle = "200 - - 0 a.arc " if version == 2 else ""
    head = f"{version} 0 test\nfields\n\n"
    out = f"filedesc://a.arc 0.0.0.0 20000101000000 text/plain {middle}{len(head)}\n{head}\n".encode()
    for url, date, body in captures:
        out += f"{url} 1.2.3.4 {date} text/html {middle}{len(body)}\n".encode() + body + b"\n"
    return out


def test_archives_become_warc(spark, scratch):
    http = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"
    tricky = b"\r\n\r\nWARC/1.1\r\n\x00\xff" * 3
    archives = [
        _archive(1, [("http://a/", "20010101000000", http + b"same"), ("http://a/with space", "20010101000001", http + tricky)]),
        gzip_member(_archive(2, [("http://b/", "20000101000000", http + b"same"), ("dns:b", "20000102000000", b"plain"), ("http://c/", "20010101000002", http)])),
        None,
    ]
    table = spark.createDataFrame([(a,) for a in archives], "content binary")
    convert_archives(table, f"{scratch}/warc")
    found = {r.url: r for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert {u: r.record_type for u, r in found.items()} == {
        "http://a/": "revisit", "http://a/with space": "response", "http://b/": "response", "dns:b": "resource", "http://c/": "response"
    }
    assert found["http://a/"].refers_to == found["http://b/"].record_id and found["http://a/"].payload_length == 4
    assert bytes(found["http://a/with space"].payload) == tricky and found["http://c/"].payload_length == 0
    convert_archives(table.limit(0), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_damaged_archives_are_errors():
    whole = _archive(1, [("http://a/", "20010101000000", b"body")])
    with pytest.raises(ValueError, match="cut off"):
        list(read_arc(whole[:-3]))
    with pytest.raises(ValueError, match="unknown"):
        list(read_arc(whole.replace(b"1 0 test", b"7 0 test")))
