"""Personal data in texts: exact patterns, and a trained tagger for what they miss.

The patterns find well-formed e-mail and IP addresses, card numbers that pass
the Luhn check and international phone numbers.  A character-level tagger
(``char_tagger``), trained on labelled examples, adds spans that look like such
data but break a pattern: a card number with a typing error, a phone number
without its country code, an address written out with "at" and "dot".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from edgeflow.llm.char_tagger import WINDOW, CharTagger, codes_of
from edgeflow.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
SLICE_CHARS = 800_000
LEAST_TAGGED = 7  # characters of the shortest span that the tagger may add
RESULT = "doc_id long, text string, spans array<struct<kind:string,start:long,end:long,found_by:string>>"

# Each pattern is written so that a long run of letters or digits is read only once.
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for host in HOST.finditer(text):
        start = host.start()
        while start > done and text[start - 1] in MAILBOX:
            start -= 1
        if start < host.start():
            done = host.end()
            yield start, done


def _luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(d)) for d in digits[-2::-2])
    # Both digits of a doubled figure count.
    return (sum(map(int, digits[-1::-2])) + sum(map(int, doubled))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Well-formed data as kind, start and end (code points, end exclusive), by kind, then start."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _digits(m[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def training_examples(n: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``n`` made-up lines of text with labelled personal data, as codes and labels (time, lines)."""
    rng = np.random.default_rng(seed)
    letters = list("eeeetttaaaooiinnsshhrrdlucmfwypvbgkjqxz") + ["é", "ñ", "ü"]

    def digits(k: int) -> str:
        return "".join(map(str, rng.integers(0, 10, k)))

    def word(low: int = 1, high: int = 11) -> str:
        return "".join(rng.choice(letters, rng.integers(low, high)))

    def one_of(*ways):
        return ways[rng.integers(len(ways))]()

    def plain() -> str:
        w = word()
        return one_of(
            *[lambda: w] * 14, lambda: w.capitalize(), lambda: w + rng.choice(list(".,;:!?")), lambda: w.upper() + "!!",
            lambda: w + str(rng.choice(["###", "&&&", "$$$", "***", "%%%", " |"])), lambda: digits(rng.integers(1, 6)),
            lambda: f"{digits(1)}.{digits(1)}", lambda: f"20{digits(2)}-0{digits(1)}-1{digits(1)}",
            lambda: "".join(rng.choice(list("0123456789abcdef"), rng.integers(16, 41))), lambda: f"{w} = \"{digits(3)}{w}\"",
        )

    def name() -> str:
        return word(3, 9).encode("ascii", "ignore").decode() or "info"

    def private(kind: int) -> str:
        if kind == 1:
            at, dot = ("@", ".") if rng.random() < 0.8 else (" at ", " dot ") if rng.random() < 0.5 else (" @ ", ".")
            user = one_of(name, lambda: f"{name()}.{name()}", lambda: name() + digits(2))
            return f"{user}{at}{name()}{dot}{rng.choice(['com', 'org', 'net', 'de', 'example'])}"
        if kind == 2:
            return ".".join(str(p) for p in rng.integers(0, 300, 4))
        if kind == 3:
            gap = rng.choice(["", "", " ", "-"])
            return gap.join(digits(4) for _ in range(4))
        lead = rng.choice(["+1 ", "+4", "+33-", "", "("])
        return one_of(
            lambda: f"{lead}{digits(3)}{') ' if lead == '(' else '-'}{digits(3)}-{digits(4)}",
            lambda: f"+{digits(2)} {digits(3)} {digits(7)}", lambda: f"+{digits(11)}",
        )

    x, y = np.full((n, 128), 10, np.uint8), np.zeros((n, 128), np.int64)
    for line in range(n):
        text, marks = "", []
        while len(text) < 128:
            if rng.random() < 0.12:
                kind = int(rng.integers(1, 5))
                value = private(kind)
                marks.append((kind, len(text), len(text) + len(value)))
                text += value
            else:
                text += plain()
            text += "\n" if rng.random() < 0.05 else " "
        x[line] = codes_of(text)[:128]
        for kind, a, b in marks:
            y[line, a:b] = kind
    return np.ascontiguousarray(x.T), np.ascontiguousarray(y.T)


@lru_cache(maxsize=1)
def trained_tagger(lines: int = 3_000, rounds: int = 250) -> CharTagger:
    """The tagger, trained once per session."""
    tagger = CharTagger.start(len(KINDS) + 1)
    tagger.fit(*training_examples(lines), rounds=rounds)
    return tagger


def _tagged_spans(text: str, labels: np.ndarray, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Runs of one label over this text that no exact pattern touches."""
    edges = np.flatnonzero(np.diff(labels, prepend=0, append=0))
    found = []
    for a, b in zip(edges.tolist(), edges[1:].tolist(), strict=False):
        if not labels[a]:
            continue
        while a < b and text[a].isspace():
            a += 1
        while a < b and (text[b - 1].isspace() or text[b - 1] in ".,;:!?"):
            b -= 1
        kind, value = KINDS[labels[min(a, len(labels) - 1)] - 1], text[a:b]
        enough = len(_digits(value)) >= LEAST_TAGGED - 1 if kind != "email" else "@" in value or re.search(" at .* dot ", value)
        if b - a >= LEAST_TAGGED and enough and not any(a < d and c < b for _, c, d in taken):
            found.append((kind, a, b))
    return found


def find_spans(texts: list[str], tagger: CharTagger) -> list[list[tuple[str, int, int, str]]]:
    """All spans of each text with what found them, by kind, then start."""
    # One stream of all texts keeps the windows full; a line of padding parts them.
    codes = [codes_of(text) for text in texts]
    gap = np.full(WINDOW // 8, 10, np.uint8)
    labels = tagger.tag(np.concatenate([part for c in codes for part in (c, gap)])) if codes else None
    out, at = [], 0
    for text, own in zip(texts, codes, strict=True):
        exact = pattern_spans(text)
        added = _tagged_spans(text, labels[at : at + len(own)].astype(np.int8), exact)
        at += len(own) + len(gap)
        spans = [(*span, "pattern") for span in exact] + [(*span, "tagger") for span in added]
        out.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    return out


def mask(text: str, spans: list[tuple[str, int, int, str]]) -> str:
    """The text with every span replaced by its kind; overlapping spans become one."""
    out, done = [], 0
    for kind, a, b, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= done:
            out += [text[done:a], f"<{kind.upper()}>"]
        done = max(done, b)
    return "".join([*out, text[done:]])


def personal_data(docs: DataFrame, tagger: CharTagger, id_col: str = "doc_id", text_col: str = "text", masked: bool = True) -> DataFrame:
    """``doc_id, text, spans`` for every row of ``docs``, in its order.

    ``spans`` lists kind, start, end (code points, end exclusive) and whether a
    pattern or the tagger found it.  ``text`` is the text with spans replaced
    by ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>``, or null unless
    ``masked``.

    Null texts count as empty; those have no spans.  Repeated rows and rows
    without an id are searched like any other.  Other columns are ignored.  An
    empty table gives an empty result.
    """
    schema = to_arrow_schema(docs.sparkSession.createDataFrame([], RESULT).schema)

    def search(batches: Iterator[pa.RecordBatch]):
        for rows in slices(batches, 1, SLICE_CHARS):
            texts = [row[1] or "" for row in rows]
            found = find_spans(texts, tagger)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row[0] for row in rows], pa.int64()),
                    pa.array([mask(t, s) if masked else None for t, s in zip(texts, found, strict=True)], pa.string()),
                    pa.array([[dict(zip(("kind", "start", "end", "found_by"), s, strict=True)) for s in spans] for spans in found], schema.field(2).type),
                ],
                schema=schema,
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(search, RESULT)


def masked_documents(docs: DataFrame, tagger: CharTagger, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with personal data masked in the text, and the length, if there is one, adjusted.

    A null text stays null.  All rows and other columns stay as they are.
    """

    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts, out = batch.tolist(), []
            for rows in slices(iter([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])]), 0, SLICE_CHARS):
                own = [row[0] or "" for row in rows]
                found = find_spans(own, tagger)
                out += [None if row[0] is None else mask(t, s) for row, t, s in zip(rows, own, found, strict=True)]
            yield pd.Series(out, dtype=object)

    out = docs.withColumn(text_col, F.pandas_udf(masked, "string")(F.col(text_col)))
    return out.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType)) if length_col in docs.columns else out
