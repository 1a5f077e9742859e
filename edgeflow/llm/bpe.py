"""Byte-level BPE encoding that reuses chunks shared by documents.

Texts are cut where a rolling hash of the last characters says so, hence equal
passages are cut alike wherever they stand.  A task encodes each distinct chunk
once and reuses its ids in all documents.

A cut may fall inside a word, where the ids of both sides are wrong.  Each
join is repaired: the text between the last certain token boundary before the
cut and the first one after it is encoded again, widening over whole chunks
that hold no such boundary.  Before a space that follows a non-space, a
byte-level BPE tokenizer always starts a new token, whatever surrounds it, so
the ids are exactly those of the whole text encoded at once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from edgeflow.llm.words import slices

CHUNK_CHARS = 1024  # average distance of cuts
HASHED_CHARS = 8
MULTIPLIER = 0x9E3779B1  # odd, of the rolling hash modulo 2**32
CACHED_CHARS = 8_000_000
LONG_SPAN = 20_000
SLICE_CHARS = 1_000_000

BOUNDARY = re.compile(r"(?<=\S)(?= )")
# How byte-level BPE tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENCODED = "doc_id long, ids array<int>"


class ChunkEncoder:
    """Encodes texts as the tokenizer would, keeping the ids of every chunk it has met."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.fast = _by_rank(tokenizer_json)
        self.kept: dict[str, bytes] = {}
        self.kept_chars = 0

    def cuts(self, text: str) -> list[int]:
        """Where a rolling (Rabin-Karp) hash of the last ``HASHED_CHARS`` characters is small."""
        hashes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        width = 1
        while width < HASHED_CHARS:  # the hashes of two neighbouring windows make that of one twice as wide
            hashes = hashes[:-width] * np.uint32(pow(MULTIPLIER, width, 2**32)) + hashes[width:]
            width *= 2
        return (np.flatnonzero(hashes * np.uint32(MULTIPLIER) < 2**32 // CHUNK_CHARS) + HASHED_CHARS).tolist()

    def spans(self, text: str) -> list[str]:
        """The text as inner parts of chunks and repaired joins, all between certain token boundaries."""
        out, join, begin = [], 0, 0
        for cut in [*self.cuts(text), len(text)]:
            first = BOUNDARY.search(text, begin + 1, cut)
            if first:
                last = text.rfind(" ", first.start(), cut)
                while last > first.start() and text[last - 1].isspace():
                    last = text.rfind(" ", first.start(), last)
                if last > first.start():
                    out += [text[join : first.start()], text[first.start() : last]]
                    join = last
            # A chunk without an inner part belongs to the join, which goes on to the next one.
            begin = cut
        out.append(text[join:])
        return out

    def _encode_new(self, span: str) -> bytes:
        if self.fast is None or len(span) > LONG_SPAN:
            return np.array(self.tokenizer.encode(span, add_special_tokens=False).ids, np.uint32).tobytes()
        return self.fast.encode_to_numpy(span, allowed_special="all").astype(np.uint32, copy=False).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for null and empty texts."""
        out = []
        for text in texts:
            parts = []
            for span in self.spans(text) if text else ():
                ids = self.kept.get(span)
                if ids is None:
                    if self.kept_chars > CACHED_CHARS:
                        self.kept.clear()
                        self.kept_chars = 0
                    ids = self.kept[span] = self._encode_new(span)
                    self.kept_chars += len(span)
                parts.append(ids)
            out.append(np.frombuffer(b"".join(parts), np.uint32))
        return out

    def encode_whole(self, texts: list[str | None]) -> list[np.ndarray]:
        """The same ids, without looking for chunks met before: quicker where texts share little."""
        # Long texts are cut, because one endless word would take the fast encoder very long.
        return [
            self.encode([text])[0] if len(text or "") > LONG_SPAN else np.frombuffer(self._encode_new(text or ""), np.uint32)
            for text in texts
        ]


def _by_rank(tokenizer_json: str) -> tiktoken.Encoding | None:
    """The same tokenizer in a faster library, if the rank of each merge is the order of its id."""
    spec = json.loads(tokenizer_json)
    vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
    splits = spec["pre_tokenizer"] or {}
    plain = splits.get("type") == "ByteLevel" and splits.get("use_regex", True) and not splits.get("add_prefix_space", True)
    made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if spec["normalizer"] or not plain or made != list(range(len(vocabulary) - len(made), len(vocabulary))):
        return None
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {token: i for i, token in enumerate(token_bytes(tokenizer_json)) if token and i not in added.values()}
    return tiktoken.Encoding("by-rank", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder per Python worker, so that tasks share what is kept."""
    return ChunkEncoder(tokenizer_json)


@lru_cache(maxsize=2)
def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes that each id stands for."""
    # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokenizer = Tokenizer.from_str(tokenizer_json)
    added = {t["id"]: t["content"].encode() for t in json.loads(tokenizer_json)["added_tokens"]}
    table = [b""] * (max(tokenizer.get_vocab().values(), default=-1) + 1)
    for token, i in tokenizer.get_vocab().items():
        table[i] = added[i] if i in added else bytes(byte_of[c] for c in token)
    return table


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, which travels to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``: the token ids of the whole text, without special tokens added.

    Null and empty texts have no ids.  Repeated rows and rows without an id are
    encoded like any other.  Other columns are ignored.  An empty table gives
    an empty result.
    """
    schema = to_arrow_schema(docs.sparkSession.createDataFrame([], ENCODED).schema)

    def encode(batches: Iterator[pa.RecordBatch]):
        for rows in slices(batches, 1, SLICE_CHARS):
            ids = encoder(tokenizer_json).encode([row[1] for row in rows])
            flat = pa.array(np.concatenate(ids).astype(np.int32))
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), flat)
            yield pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], pa.int64()), lists.cast(schema.field(1).type)], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, ENCODED)


def with_decoded(encoded: DataFrame, tokenizer_json: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ids stand for; bytes that form no character become U+FFFD.

    Null ids give an empty text.
    """

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = token_bytes(tokenizer_json).__getitem__
        for batch in batches:
            yield pd.Series([b"".join(map(of, [] if ids is None else ids.tolist())).decode("utf-8", "replace") for ids in batch], dtype=object)

    return encoded.withColumn(text_col, F.pandas_udf(decode, "string")(F.col(ids_col)))
