"""Quality filtering by a learned decision list over text statistics.

Statistics are SQL expressions on the text. From labelled documents a list of
rules is learned by sequential covering: a rule grows one threshold at a time
while that separates rejected from accepted documents better, is pruned on
documents it has not seen, and the documents it covers are set aside before
the next one grows. The list becomes one ``CASE WHEN`` expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize

_WHITE = " \t\n\x0b\x0c\r"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``_COUNTS`` added (replacing any of these names); a null text counts as empty.

    Words are split at ASCII white space. ``word_chars`` counts the characters
    in words, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines
    with a word that equal an earlier line, ``n_repeat_words`` the words that
    lie in a run of three words which the text holds at least twice.
    """
    keep = [F.col(c) for c in docs.columns if c not in _COUNTS]
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(_WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(_WHITE)) != "")
    marks = F.regexp_replace(body, "[^A-Z!#*$%&|<>]+", "")
    step = docs.select(*keep, words.alias("_words"), lines.alias("_lines"), marks.alias("_marks"))
    runs = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    runs = F.slice(runs, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))
    capitals = F.length(F.regexp_replace("_marks", "[^A-Z]+", ""))
    exclamations = F.length(F.regexp_replace("_marks", "[^!]+", ""))
    step = step.select(
        *keep, runs.alias("_runs"), F.size("_words").alias("n_words"), F.length(F.array_join("_words", "")).alias("word_chars"),
        (F.length("_marks") - capitals - exclamations).alias("n_symbols"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.size("_lines").alias("n_lines"), capitals.alias("n_capitals"), exclamations.alias("n_exclamations"),
    )
    return step.select(*keep, *(F.col(c) if c != "n_repeat_words" else _repeated_words().alias(c) for c in _COUNTS)).select(
        *keep, *(F.col(c).cast("long").alias(c) for c in _COUNTS)
    )


def _repeated_words() -> Column:
    """Words in runs that occur at least twice, from the hashes of all runs in ``_runs``.

    Only texts with a repeated hash are looked at closely: each run becomes one
    number, its hash followed by its place, so that equal runs are neighbours
    once the numbers are sorted.
    """
    width = F.length(F.bin(F.size("_runs")))
    numbered = F.transform("_runs", lambda h, i: F.call_function("shiftleft", h, width).bitwiseOR(i.cast("long")))
    # the partition number is only known at run time, which keeps the optimiser
    # from copying this expression, and the splitting below it, into filters
    unique = (F.spark_partition_id() >= 0) & (F.size(F.array_distinct("_runs")) == F.size("_runs"))
    return F.when(unique, F.lit(0)).otherwise(
        F.aggregate(
            F.array(F.sort_array(numbered)), F.lit(0),
            lambda _, run: F.size(F.array_distinct(F.flatten(F.transform(
                F.filter(run, lambda v, k: _same(v, F.get(run, k - 1), width) | _same(v, F.get(run, k + 1), width)),
                lambda v: F.transform(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda d: _place(v, width) + d),
            )))),
        )
    )


def _place(value: Column, width: Column) -> Column:
    return value.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), width) - 1).cast("int")


def _same(value: Column, other: Column, width: Column) -> Column:
    """Whether two numbered runs are equal: first by the bits at hand, then by their whole hashes."""
    near = F.call_function("shiftrightunsigned", value.bitwiseXOR(other), width) == 0
    return F.coalesce(near & (F.get("_runs", _place(value, width)) == F.get("_runs", _place(other, width))), F.lit(False))


def _share(part: str, whole: str) -> Column:
    return F.round(F.col(part) / F.greatest(F.col(whole), F.lit(1)), 2)




def measures() -> dict[str, Column]:
    """What rules may ask about; shares are rounded so that thresholds stay readable."""
    return {
        "words": F.col("n_words").cast("double"),
        "characters per word": _share("word_chars", "n_words"),
        "symbols per word": _share("n_symbols", "n_words"),
        "exclamations per word": _share("n_exclamations", "n_words"),
        "share of capitals": _share("n_capitals", "word_chars"),
        "share of repeated lines": _share("n_dup_lines", "n_lines"),
        "share of repeated words": _share("n_repeat_words", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = measures()[self.measure]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a document is rejected by the first whose conditions all hold, and accepted by none."""

    rules: list[list[Condition]] = field(default_factory=list)

    def accepts(self) -> Column:
        """The list as one expression over the columns of :func:`text_statistics`."""
        verdict = F
        for rule in self.rules:
            verdict = verdict.when(_all(rule), F.lit(False))
        return verdict.otherwise(F.lit(True)) if self.rules else F.lit(True)

    def __str__(self) -> str:
        lines = [" and ".join(f"{c.measure} {'>' if c.above else '<='} {c.threshold:g}" for c in rule) for rule in self.rules]
        return "\n".join([*(f"reject if {line}" for line in lines), "else accept"])


def _all(rule: list[Condition]) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


@dataclass(frozen=True)
class Covering:
    """``sample`` bounds the labelled documents used; a rule must be right on ``precision`` of the unseen documents it covers."""

    sample: int = 20_000
    rules: int = 8
    conditions: int = 3
    precision: float = 0.8
    least_docs: int = 5


def _best_condition(rows: DataFrame, bad: int, good: int) -> tuple[Condition, int, int] | None:
    """The threshold with the highest information gain, from one count per measure and value.

    Thresholds lie half way between values; of equal gains the wider gap wins.
    """
    values = F.array(*(F.struct(F.lit(name).alias("measure"), column.alias("value")) for name, column in measures().items()))
    counted = rows.select("bad", F.explode(values).alias("m")).groupBy("m.measure", "m.value").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good"))
    best, before = None, math.log2(bad / (bad + good))
    by_measure: dict[str, list] = {}
    for r in sorted(counted.collect()):  # a few values per measure, as shares are rounded and the sample is bounded
        by_measure.setdefault(r["measure"], []).append((r["value"], r["bad"], r["good"]))
    for measure, steps in by_measure.items():
        below_bad = below_good = 0
        for (value, b, g), (next_, _, _) in pairwise(steps):
            middle, gap = (value + next_) / 2, (next_ - value) / next_
            below_bad, below_good = below_bad + b, below_good + g
            for above, p, n in ((False, below_bad, below_good), (True, bad - below_bad, good - below_good)):
                gain = p * (math.log2(p / (p + n)) - before) if p else 0.0
                if gain > 0 and (best is None or (round(gain, 6), gap) > best[0]):
                    best = (round(gain, 6), gap), (Condition(measure, above, middle), p, n)
    return best and best[1]


def _counts(rows: DataFrame, conditions: list[Column]) -> list[tuple[int, int]]:
    """Rejected and accepted documents for which each condition holds."""
    sums = [F.coalesce(F.sum(F.when(c, v)), F.lit(0)) for c in conditions for v in (F.col("bad"), 1 - F.col("bad"))]
    row = rows.agg(*(s.alias(f"c{i}") for i, s in enumerate(sums))).first()
    return list(zip(row[::2], row[1::2], strict=True))


def learn(statistics: DataFrame, covering: Covering = Covering()) -> DecisionList:
    """A decision list from ``statistics``: the columns of :func:`text_statistics` and ``bad``, 1 for documents to reject, else 0.

    Two thirds of the rows, drawn by a hash of their statistics, grow the
    rules, the others prune them. Without rows of both kinds the list is empty and accepts everything.
    """
    rows = materialize(statistics.select("bad", *_COUNTS, (F.pmod(F.xxhash64(*_COUNTS), F.lit(3)) > 0).alias("grows")), "quality-statistics")
    rules: list[list[Condition]] = []
    while len(rules) < covering.rules:
        left = rows.filter(reduce(lambda a, rule: a & ~_all(rule), rules, F.lit(True)))
        grow, prune = left.filter("grows"), left.filter("not grows")
        (bad, good), rule = _counts(grow, [F.lit(True)])[0], []
        while len(rule) < covering.conditions and bad and good and (best := _best_condition(grow.filter(_all(rule)), bad, good)):
            condition, bad, good = best
            rule.append(condition)
        if not rule or bad < covering.least_docs:
            break
        lengths = range(1, len(rule) + 1)
        unseen = _counts(prune, [_all(rule[:k]) for k in lengths])
        right, k = max(((p + 1) / (p + n + 2), -k) for k, (p, n) in zip(lengths, unseen, strict=True))
        if right < covering.precision:
            break
        rules.append(rule[:-k])
    return DecisionList(rules)


def base_failed() -> Column:
    """Documents no list needs to judge: fewer than 50 words, or more than half of the words in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def learn_from_labels(docs: DataFrame, labels: DataFrame, covering: Covering = Covering()) -> DecisionList:
    """Learn from ``labels(doc_id, quality)`` (0: reject) of documents that pass the base rules."""
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg((1 - F.min("quality")).alias("bad"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(covering.sample)
    # the sample's size is bounded, so it can go to every task
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return learn(text_statistics(sample).filter(~base_failed()), covering)


def quality_verdicts(spark, root: str) -> DataFrame:
    """Statistics and verdict of each document of the table folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rules = learn_from_labels(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return text_statistics(docs.select("doc_id", "text")).select(
        "doc_id", *_COUNTS[:5], base_failed().alias("base_failed"), (~base_failed() & rules.accepts()).alias("kept")
    )


def remove_poor(docs: DataFrame, labels: DataFrame, covering: Covering = Covering()) -> DataFrame:
    """``docs`` without the rows that the base rules or the learned list reject."""
    rules = learn_from_labels(docs, labels, covering)
    # whole rows in one column, so that no name of theirs meets that of a statistic
    rows = docs.select(F.struct("*").alias("row"))
    return text_statistics(rows, "row.text").filter(~base_failed() & rules.accepts()).select("row.*")
