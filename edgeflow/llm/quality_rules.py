"""Readable quality rules, learned from labelled documents.

Statistics such as the share of symbols describe each text.  From those of
labelled documents a decision list is learned by sequential covering (after
Fürnkranz and Widmer, "Incremental Reduced Error Pruning", 1994): grow a
conjunction of thresholds that picks out one label, drop the conditions that
don't hold up on rows set aside, remove the documents it covers, and go on with
the rest.  The first rule that applies to a document decides.

Statistics and rules are Spark expressions, so whole texts are judged where they
are read, without a shuffle.  Only the numbers of a bounded sample of labelled
documents go to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[ \t-\r]+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
THRESHOLDS = 32  # quantiles of a statistic that are tried as its thresholds
MAX_CONDITIONS = 3
MAX_RULES = 12
LEAST_COVER = 5  # documents set aside that a rule must apply to
CERTAINTY = 2  # standard errors by which a rule must beat picking documents blindly


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even if ``use`` needs it for every element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeat_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text has twice or more."""
    windows = F.transform(words, lambda w, i: F.struct(F.concat_ws(" ", w, F.get(words, i + 1), F.get(words, i + 2)).alias("text"), i.alias("start")))
    in_order = F.sort_array(F.slice(windows, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))

    def starts(s: Column) -> Column:
        same = lambda w, k: F.coalesce(w["text"] == F.get(s, k)["text"], F.lit(False))
        return F.filter(F.transform(s, lambda w, k: F.when(same(w, k - 1) | same(w, k + 1), w["start"])), lambda i: i.isNotNull())

    covered = F.flatten(F.transform(_let(in_order, starts), lambda i: F.array(i, i + 1, i + 2)))
    return F.size(F.array_distinct(covered))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts and shares that describe the whole text; null and empty texts have zeros.

    Counts: ``n_words`` between ASCII white space, ``word_chars`` in them,
    ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` equal to an earlier line of the
    text, and ``n_repeat_words`` in repeated windows of three words.  Existing
    columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    of_words = lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.length(F.array_join(w, "")).alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words"),
        F.size(F.array_distinct(w)).alias("n_distinct"),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]"))
    only = lambda kept: F.length(F.regexp_replace(text, f"[^{kept}]+", ""))
    counted = docs.withColumns(
        {
            "_words": _let(words, of_words),
            "n_symbols": only("#*$%&|<>").cast("long"),
            "n_dup_lines": _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long"),
            "_upper": only("A-Z"),
            "_marks": only("!?.,;:"),
        }
    )
    n, chars = F.greatest(F.col("_words.n_words"), F.lit(1)), F.greatest(F.col("_words.word_chars"), F.lit(1))
    return counted.withColumns(
        {name: F.col(f"_words.{name}").cast("long") for name in ("n_words", "word_chars", "n_repeat_words")}
        | {
            "word_length": F.col("_words.word_chars") / n,
            "symbol_share": F.col("n_symbols") / chars,
            "upper_share": F.col("_upper") / chars,
            "mark_share": F.col("_marks") / chars,
            "repeat_share": F.col("_words.n_repeat_words") / n,
            "distinct_share": F.col("_words.n_distinct") / n,
        }
    ).drop("_words", "_upper", "_marks")


SHARES = ["word_length", "symbol_share", "upper_share", "mark_share", "repeat_share", "distinct_share"]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    good: bool

    def covers(self, values: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
        """Which of ``rows`` meet every condition."""
        for condition in self.conditions:
            rows = rows & condition.holds(values[condition.statistic])
        return rows

    def __str__(self) -> str:
        return f"{'good' if self.good else 'bad'} if {' and '.join(map(str, self.conditions))}"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; documents that none applies to are ``default``."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def verdict(self) -> Column:
        """Whether a document with the columns of ``text_statistics`` is good."""
        # The innermost expression is the last resort, so the list is built from its end.
        out = F.lit(self.default)
        for rule in reversed(self.rules):
            applies = F.lit(True)
            for condition in rule.conditions:
                applies = applies & condition.holds(F.col(condition.statistic))
            out = F.when(applies, F.lit(rule.good)).otherwise(out)
        return out

    def __str__(self) -> str:
        return "\n".join([*map(str, self.rules), f"else {'good' if self.default else 'bad'}"])


def _precision(rule: Rule, values: dict[str, np.ndarray], good: np.ndarray, rows: np.ndarray) -> float:
    covered = rule.covers(values, rows)
    return ((good[covered] == rule.good).sum() + 1) / (covered.sum() + 2)


def _grow(target: bool, values: dict[str, np.ndarray], good: np.ndarray, rows: np.ndarray, tried: list[Condition]) -> Rule:
    """Add the condition with the highest information gain until only ``target`` rows are left."""
    rule = Rule((), target)
    for _ in range(MAX_CONDITIONS):
        hits, total = (good[rows] == target).sum(), rows.sum()
        if hits in (0, total):
            break
        best, gain = None, 0.0
        for condition in tried:
            covered = rows & condition.holds(values[condition.statistic])
            p = (good[covered] == target).sum()
            if p and (found := p * (np.log2(p / covered.sum()) - np.log2(hits / total))) > gain:
                best, gain = condition, found
        if best is None:
            break
        rule, rows = Rule((*rule.conditions, best), target), rows & best.holds(values[best.statistic])
    return rule


def learn_rules(values: dict[str, np.ndarray], good: np.ndarray) -> DecisionList:
    """A decision list from the statistics and labels of documents; every third row is set aside for pruning."""
    if not len(good):
        return DecisionList()
    aside = np.arange(len(good)) % 3 == 2
    left = np.ones(len(good), bool)
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and 0 < good[left].sum() < left.sum():
        tried = [
            Condition(name, above, float(t))
            for name, column in values.items()
            for t in np.unique(np.quantile(column[left], np.linspace(0, 1, THRESHOLDS + 2)[1:-1]))
            for above in (True, False)
        ]
        found = []
        for target in (False, True):
            grown = _grow(target, values, good, left & ~aside, tried)
            pruned = [Rule(grown.conditions[:k], target) for k in range(1, len(grown.conditions) + 1)]
            found += [(_precision(r, values, good, left & aside), r) for r in pruned if r.covers(values, left & aside).sum() >= LEAST_COVER]
        # Equally precise rules: the shorter one, which comes first, covers more.
        precision, rule = max(found, key=lambda f: f[0], default=(0.0, None))
        if rule is None:
            break
        usual, cover = (good[left] == rule.good).mean(), rule.covers(values, left & aside).sum()
        if precision <= max(usual + CERTAINTY * np.sqrt(usual * (1 - usual) / cover), 0.5):
            break
        rules.append(rule)
        left &= ~rule.covers(values, left)
    rest = good[left] if left.any() else good
    return DecisionList(tuple(rules), bool(rest.mean() >= 0.5))


def fit_rules(
    docs: DataFrame, labels: DataFrame, rows_per_label: int = 5_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DecisionList:
    """Learn from at most ``rows_per_label`` labelled documents of each label, picked by a hash of the id.

    Labels are 1 for good and 0 for bad; others, and null ids and texts, are
    left out.  Without labels every document is good.
    """
    wanted = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_good")).where("_id is not null").distinct()
    picked = [wanted.where(F.col("_good") == k).orderBy(F.xxhash64("_id"), "_id").limit(rows_per_label) for k in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # at most 2 * rows_per_label ids
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text")).where("_text is not null")
    described = text_statistics(texts.join(sample, F.col("_doc") == F.col("_id")), "_text")
    # Labelled ids are few, so a document that is repeated is counted once.
    rows = sorted(described.select("_id", "_good", *SHARES).groupBy("_id", "_good").agg(*(F.min(s).alias(s) for s in SHARES)).collect())
    # The hash of an id has nothing to do with its label, and neither has its order.
    values = {name: np.array([r[name] for r in rows], float) for name in SHARES}
    return learn_rules(values, np.array([r["_good"] == 1 for r in rows], bool))


def with_verdict(docs: DataFrame, rules: DecisionList, text_col: str = "text", least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """``docs`` with ``text_statistics``, ``base_failed`` and ``kept``.

    The base rule turns down texts of fewer than ``least_words`` words, and those
    with more than ``most_repeated`` percent of their words in repeated windows;
    null and empty texts are among the former.  Of the others those stay that
    ``rules`` find good.  Every row is judged by itself; an empty table stays empty.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = text_statistics(docs, text_col).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & rules.verdict())
