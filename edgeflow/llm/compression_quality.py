"""Text quality from how well good and bad examples help to compress a text.

zstandard dictionaries are built from labelled text, good and bad apart.  A text
resembles the examples whose dictionary makes it smaller.  The difference of the
two compressed sizes, divided by their sum, tells which.

Each text is compared in two views.  One is its shape: letters of a kind, digits and
repeated characters each fold into one, which tells junk from prose in any
language.  The other is the text itself, which tells vocabularies apart.  A logistic
curve, fitted on other labelled rows, turns both differences into the probability
that the text is good.

Texts are compressed in blocks, since a dictionary only helps at the start of a long
input; the sizes of all blocks add up, so whole texts count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.session import written

BLOCK = 256  # bytes compressed at a time
DICTIONARY = 16_384  # bytes of each dictionary
SMOOTHING = 100  # bytes added to the sum of sizes, so that short texts stay near the middle
LEVEL = 3

# a for a-z and other alphabets, A for A-Z, 0 for digits; other characters as they are.
KINDS = bytes(97 if 97 <= c <= 122 or c >= 128 else 65 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else c for c in range(256))


def _views(text: str | None) -> tuple[bytes, bytes]:
    """The text's shape, and the text itself."""
    data = (text or "").encode("utf-8", "surrogatepass")
    kinds = np.frombuffer(data.translate(KINDS), np.uint8)
    return kinds[np.flatnonzero(np.diff(kinds, prepend=kinds[:1] ^ 1))].tobytes(), data


def _blocks(view: bytes) -> list[bytes]:
    return [view[i : i + BLOCK] for i in range(0, len(view), BLOCK)]


def _dictionary(blocks: list[bytes]) -> bytes:
    try:
        # Segments of 200 bytes matched by 8 are zstandard's own choice for text; naming them skips a long search.
        return zstandard.train_dictionary(DICTIONARY, blocks, k=200, d=8).as_bytes()
    except zstandard.ZstdError:  # too few examples to pick from: all of them are the dictionary
        return b"".join(blocks)[:DICTIONARY]


def _size(view: bytes, packer: zstandard.ZstdCompressor) -> int:
    """Compressed bytes of all blocks."""
    return sum(len(packer.compress(block)) for block in _blocks(view))


def _packer(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_checksum=False, write_dict_id=False)


@dataclass
class CompressionClassifier:
    """Scores texts; without examples of both kinds every score is 0.5."""

    # Per view, the dictionaries of good and of bad text.
    dictionaries: tuple[tuple[bytes, bytes], ...] = ()
    curve: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """Per text and view, how much smaller the good dictionary makes it than the bad one."""
        packers = [[_packer(dictionary) for dictionary in pair] for pair in self.dictionaries]
        out = np.zeros((len(texts), len(packers)))
        for row, text in zip(out, texts, strict=True):
            for i, (view, pair) in enumerate(zip(_views(text), packers, strict=True)):
                good, bad = (_size(view, packer) for packer in pair)
                row[i] = 10 * (bad - good) / (bad + good + SMOOTHING)
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is good; null and empty texts get that of no difference."""
        if not self.dictionaries:
            return np.full(len(texts), 0.5)
        return 1 / (1 + np.exp(-(self.curve[0] + self.differences(texts) @ self.curve[1:])))


def _fit_curve(differences: np.ndarray, good: np.ndarray) -> np.ndarray:
    x = np.column_stack([np.ones(len(good)), differences])
    curve = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps of a slightly damped logistic regression
        p = 1 / (1 + np.exp(-x @ curve))
        slope = x.T @ (good - p) - 1e-2 * curve
        curve = curve + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(curve)), slope)
    return curve


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 3_000,
    blocks_per_row: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> CompressionClassifier:
    """Fit on at most ``rows_per_label`` labelled documents of each label, picked by a hash of the id.

    Every other example of a label goes into its dictionaries, with up to
    ``blocks_per_row`` blocks spread evenly over the whole text; only these blocks
    are collected.  The others fit the curve, with their whole texts.  Of documents
    that share an id, the smallest text counts, so every run fits the same model.
    """
    wanted = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("good")).where("_id is not null").distinct()
    picked = [wanted.where(F.col("good") == k).orderBy(F.xxhash64("_id"), "_id").limit(rows_per_label) for k in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # at most 2 * rows_per_label ids
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text")).where("text != ''")
    examples = texts.join(sample, F.col("_doc") == F.col("_id")).groupBy("_id", "good").agg(F.min("text").alias("text"))
    examples = written(examples.withColumn("teaches", F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(2)) == 0))

    def spread(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                views = [_blocks(view) for view in _views(text)]
                rows.append([[v[i] for i in np.unique(np.linspace(0, len(v) - 1, blocks_per_row).astype(int))] for v in views])
            yield pd.DataFrame(rows, columns=["shape", "words"])

    blocks = F.pandas_udf(spread, "shape array<binary>, words array<binary>")(F.col("text"))
    taught = sorted(examples.where("teaches").select("_id", "good", blocks.alias("blocks")).collect(), key=lambda r: (r["_id"], r["good"]))
    dictionaries = []
    for view in ("shape", "words"):
        by_label = [[bytes(b) for r in taught if r["good"] == k for b in r["blocks"][view]] for k in (1, 0)]
        if not all(by_label):
            return CompressionClassifier()
        dictionaries.append(tuple(map(_dictionary, by_label)))
    model = CompressionClassifier(tuple(dictionaries))

    def compare(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.differences(batch.tolist()).tolist())

    told = sorted(examples.where("not teaches").select("_id", "good", F.pandas_udf(compare, "array<double>")(F.col("text")).alias("d")).collect())
    if not told:
        return CompressionClassifier()
    return CompressionClassifier(model.dictionaries, _fit_curve(np.array([r["d"] for r in told]), np.array([r["good"] for r in told], float)))


def with_quality(docs: DataFrame, model: CompressionClassifier, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the score of every whole text in ``score_col``, which replaces a column of that name.

    Null and empty texts get the score of a text that neither dictionary
    helps.  Repeated rows get equal scores.  An empty table stays empty.
    """

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.tolist()))

    return docs.withColumn(score_col, F.pandas_udf(scores, "double")(F.col(text_col)))
