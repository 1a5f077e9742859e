"""License notices in documents, also with typing errors.

Plain mentions (``mit license``) are found as exact word sequences.  Longer
notices are searched with errors: a notice that may hold ``k`` edits is split
into ``k + 1`` seeds, and by the pigeonhole principle at least one seed must
occur unchanged.  One pass finds the seeds of all notices; around each, the
regex library's bounded-error matching confirms the notice and gives its span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from edgeflow.llm.words import slices

# Phrases that name a license, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening words of common notices, and the label of each.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this work is licensed under the gnu general public license version": "gpl",
    "this program is free software you can redistribute it and or modify": "gpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under a creative commons attribution": "cc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
CHARS_PER_EDIT = 12
SLICE_CHARS = 2_000_000

# A-Z folded; every other ASCII character than a letter or digit separates words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

RESULT = (
    "doc_id long, n_words long, mentions array<struct<label:string,word:long>>, "
    "notices array<struct<label:string,start_word:long,end_word:long,edits:int,similarity:double>>"
)


def edits_allowed(notice: str) -> int:
    return len(notice) // CHARS_PER_EDIT


@lru_cache(maxsize=1)
def _seeds() -> ahocorasick.Automaton:
    """All seeds of all notices, each with the notices it may belong to."""
    found: dict[str, list[tuple[str, int]]] = {}
    for notice in NOTICES:
        parts = edits_allowed(notice) + 1
        cuts = [len(notice) * i // parts for i in range(parts + 1)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            found.setdefault(notice[a:b], []).append((notice, a))
    seeds = ahocorasick.Automaton()
    for seed, uses in found.items():
        seeds.add_word(seed, (len(seed), uses))
    seeds.make_automaton()
    return seeds


@lru_cache(maxsize=None)
def _pattern(notice: str) -> regex.Pattern:
    return regex.compile(f"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits_allowed(notice)}}}")


def _fuzzy(text: str) -> list[dict]:
    """Notices in a text of folded words joined by single spaces."""
    spans: dict[tuple[str, int, int], int] = {}
    tried: set[tuple[str, int]] = set()
    for end, (length, uses) in _seeds().iter(text):
        for notice, offset in uses:
            k = edits_allowed(notice)
            begin = end + 1 - length - offset
            # Seeds of one occurrence lie within k of the same beginning and need one attempt.
            if any((notice, near) in tried for near in (begin // (k + 1) - 1, begin // (k + 1))):
                continue
            if not _resembles(text, begin, notice):
                continue
            tried.add((notice, begin // (k + 1)))
            low = max(0, begin - 2 * k)
            match = _pattern(notice).search(text, low, begin + len(notice) + 3 * k)
            if match:
                spans[notice, match.start(), match.end()] = sum(match.fuzzy_counts)
    out = []
    for (notice, a, b), edits in sorted(spans.items(), key=lambda s: (s[0][1], s[0])):
        # Notices that differ in a word or two match the same place; the closest one names it.
        if any(a < d and c < b and other < edits for (_, c, d), other in spans.items()):
            continue
        start = text.count(" ", 0, a)
        out.append({
            "label": NOTICES[notice],
            "start_word": start,
            "end_word": start + text.count(" ", a, b) + 1,
            "edits": edits,
            "similarity": 1 - edits / len(notice),
        })
    return out


def _resembles(text: str, begin: int, notice: str) -> bool:
    """Cheap certain test: with at most k edits, at most k letters of the notice can be missing nearby."""
    k = edits_allowed(notice)
    near = text[max(0, begin - k) : begin + len(notice) + k]
    return sum(max(0, n - near.count(c)) for c, n in _letters(notice)) <= k


@lru_cache(maxsize=None)
def _letters(notice: str) -> list[tuple[str, int]]:
    return [(c, notice.count(c)) for c in sorted(set(notice))]


def _mentions(text: str) -> list[dict]:
    """Every place where the words of a phrase stand one after another."""
    padded, out = f" {text} ", []
    for phrase, label in PHRASES.items():
        at = padded.find(f" {phrase} ")
        while at >= 0:
            out.append({"label": label, "word": padded.count(" ", 0, at)})
            at = padded.find(f" {phrase} ", at + 1)
    return sorted(out, key=lambda m: (m["word"], m["label"]))


def _scan(batches: Iterator[pa.RecordBatch], schema: pa.Schema):
    for rows in slices(batches, 1, SLICE_CHARS):
        out = []
        for doc_id, text in rows:
            words = (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split(b" ")
            words = [w for w in words if w]
            joined = b" ".join(words).decode("utf-8", "surrogatepass")
            out.append({"doc_id": doc_id, "n_words": len(words), "mentions": _mentions(joined), "notices": _fuzzy(joined)})
        yield pa.RecordBatch.from_pylist(out, schema)


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, mentions, notices`` for every row of ``docs``.

    ``mentions`` are the places of the phrases in ``PHRASES`` (label and word
    number from 0); ``notices`` those of ``NOTICES``, with up to one edit per
    twelve characters: label, words covered (end exclusive), edits and
    similarity.  Of overlapping notices only those with the fewest edits count.

    Null and empty texts have no words and no finds.  Repeated rows and rows
    without an id are scanned like any other.  Other columns are ignored.  An
    empty table gives an empty result.
    """
    schema = to_arrow_schema(docs.sparkSession.createDataFrame([], RESULT).schema)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(lambda batches: _scan(batches, schema), RESULT)
