"""Quality rules: decision lists over simple statistics of a text, learned from labels.

A learned list is a handful of readable conditions, tried in order. It becomes
an ordinary Spark ``CASE WHEN`` expression, so it can be printed, edited and run
without this module.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import text as tx
from cartwheel.llm.learning import bounded_sample

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_BEGINS = (np.arange(256) & 0xC0) != 0x80
STATISTICS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_capitals bigint, n_lines bigint"


def text_statistics(text: pa.Array, window: int = 8) -> list[np.ndarray]:
    """The columns of STATISTICS for every whole text; null and empty texts have zeros.

    Words are runs of anything but ASCII white space. word_chars: characters in
    words. n_dup_lines: lines with a word that equal an earlier line.
    n_repeat_words: words inside a run of ``window`` words that the text has twice
    or more, the first time included.
    """
    words = tx.split(text)
    texts, n = len(text), len(words.hashes)
    if not n:
        none = np.zeros(texts, np.int64)
        return [none, none, _per_text(_SYMBOL[words.data], words.offsets), none, none, none, none]
    run, at = tx.shingles(words, window)
    owner = words.texts()
    _, again = _repeats(run, owner[at])
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, at[again], 1)
    np.add.at(edges, at[again] + window, -1)
    repeated = np.r_[0, np.cumsum(np.cumsum(edges[:-1]) > 0)][words.first]
    lines = tx.split(text, tx.NOT_NEWLINE)
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_owner = lines.texts()[with_word]
    later, _ = _repeats(lines.hashes[with_word], line_owner)
    return [
        words.counts,
        _per_text(_BEGINS[words.data] & tx.NOT_SPACE[words.data], words.offsets),
        _per_text(_SYMBOL[words.data], words.offsets),
        np.bincount(line_owner[later], minlength=texts),
        np.diff(repeated),
        _per_text(_CAPITAL[words.data], words.offsets),
        np.bincount(line_owner, minlength=texts),
    ]


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of hashes seen earlier in the same text, and of all that it has twice or more."""
    key = tx.mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    return order[1:][same], order[np.r_[False, same] | np.r_[same, False]] if len(order) else order


#: What rules may test. Shares are of words (of lines for repeated lines), so that length alone decides little.
FEATURES = {
    "n_words": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.feature] > self.threshold if self.above else table[self.feature] <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule], initial=True) & np.ones(len(next(iter(table.values()))), bool)


def _grow(table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition of the greatest information gain until no good text is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while (inside & ~bad).any() and len(rule) < len(table):
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best, gain = None, 1e-9
        for name, values in table.items():
            own = values[inside]
            for threshold in np.unique(np.quantile(own, np.linspace(0, 1, 33)).round(4)).tolist():
                high = own > threshold
                for above in (True, False):
                    chosen = high if above else ~high
                    p1 = (chosen & bad[inside]).sum()
                    if p1 and (g := p1 * (np.log2(p1 / chosen.sum()) - np.log2(p / (p + n)))) > gain:
                        best, gain = Condition(name, above, threshold), g
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, least: int = 3) -> list[Rule]:
    """Learn an ordered list of rules that reject bad texts, by sequential covering.

    Each rule is grown on two thirds of the texts left and pruned on the rest: its
    last conditions go while that doesn't worsen it there. The list ends with the
    first rule that covers fewer than ``least`` bad texts or is right for a smaller
    share than ``precision`` of those it covers.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    third = np.arange(len(bad)) % 3 == 2
    part = lambda rows: {k: v[rows] for k, v in table.items()}
    while (left & bad & ~third).any():
        rule = _grow(part(left & ~third), bad[left & ~third])
        held, truth = part(left & third), bad[left & third]

        def worth(rule: Rule, held=held, truth=truth) -> float:
            covered = _covers(rule, held)
            return (2 * (covered & truth).sum() - covered.sum()) / max(1, covered.sum())

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (worth(r), -len(r)), default=())
        covered = _covers(rule, table) & left
        if not rule or (covered & bad).sum() < least or (covered & bad).sum() < precision * covered.sum():
            break
        rules.append(rule)
        left &= ~covered
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The first rule that rejects a text, as text; null for texts that all rules keep."""
    column = F.lit(None).cast("string")
    for rule in reversed(rules):
        test = " AND ".join(f"({FEATURES[c.feature]}) {'>' if c.above else '<='} double('{c.threshold!r}')" for c in rule)
        column = F.when(F.expr(test), F.lit(" and ".join(map(str, rule)))).otherwise(column)
    return column


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id", most: int = 20_000) -> list[Rule]:
    """Learn rules from about ``most`` labelled documents, read whole; 0 marks bad ones."""
    known = bounded_sample(labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("_label")), key, most)
    rows = tx.annotate(docs.select(key, text).join(F.broadcast(known), key), text_statistics, STATISTICS, text, [key, "_label"])
    found = rows.selectExpr(f"`{key}`", "_label", *(f"{e} AS {n}" for n, e in FEATURES.items())).toPandas()
    found = found.sort_values(list(found.columns), ignore_index=True)
    return learn_rules({n: found[n].to_numpy(float) for n in FEATURES}, (found["_label"] == 0).to_numpy())


def apply_rules(docs: DataFrame, rules: list[Rule], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the statistics, base_failed, rejected_by and kept.

    base_failed: fewer than 20 words, or over 30 % of them in repeated runs; so
    null and empty texts fail. rejected_by: the learned rule that applies, if any.
    """
    found = tx.annotate(docs, text_statistics, STATISTICS, text, keep)
    return found.withColumns({"base_failed": F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"), "rejected_by": verdict(rules)}).withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the base limits and the learned rules keep."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return apply_rules(docs, fit_rules(docs, spark.read.parquet(f"{root}/labels.parquet")), keep=["doc_id"])
