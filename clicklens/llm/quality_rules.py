"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering finds one rule after another. A rule is a conjunction of
thresholds on text statistics, grown on two thirds of the labelled documents
and pruned on the rest; the documents that it covers are set aside before the
next rule is sought. The list becomes one Spark ``CASE WHEN`` expression, so
both learning and applying it are plain DataFrame work: each step of the search
is one aggregation to a histogram whose size depends on the number of
statistics only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import known_labels, read_table, stored
from clicklens.llm.text_stats import with_text_statistics


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``feature <= threshold`` if not ``above``."""

    feature: str
    above: bool
    threshold: float

    def column(self, features: dict[str, Column]) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def features(stats: str = "stats") -> dict[str, Column]:
    """The shares and means that rules are made of, from a struct of text statistics."""
    s = lambda name: F.col(f"{stats}.{name}").cast("double")
    per_word = lambda name: s(name) / F.greatest(s("n_words"), F.lit(1.0))
    return {
        "words": s("n_words"),
        "mean_word_length": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "repeated_words_share": per_word("n_repeat_words"),
        "exclamations_per_word": per_word("n_exclaims"),
        "stops_per_word": per_word("n_stops"),
        "repeated_lines_share": s("n_dup_lines") / F.greatest(s("n_lines"), F.lit(1.0)),
    }


def _thresholds(rows: DataFrame, names: list[str], steps: int) -> dict[str, list[float]]:
    """Candidate thresholds: quantiles of each feature within either label."""
    shares = [i / steps for i in range(1, steps)]
    found = rows.groupBy("label").agg(*[F.percentile_approx(n, shares, 10_000).alias(n) for n in names]).collect()
    return {n: sorted({v for r in found for v in r[n] or []}) for n in names}


def _bin(value: Column, cuts: list[float]) -> Column:
    return F.size(F.filter(F.array(*[F.lit(float(t)) for t in cuts]), lambda t: t < value))


def learn_rules(
    labelled: DataFrame,
    names: list[str],
    max_conditions: int = 3,
    steps: int = 24,
    min_covered: int = 5,
    min_precision: float = 0.9,
) -> list[Rule]:
    """Learn rules that reject documents of label 0.

    ``labelled`` has ``doc_id``, ``label`` and a numeric column for each of
    ``names``. A rule counts if it covers ``min_covered`` rejects and if, on
    the rows kept for pruning, at least ``min_precision`` of what it covers are
    rejects. Without labelled rows the list is empty and rejects nothing.
    """
    cuts = _thresholds(labelled, names, steps)
    # A value's bin is the number of thresholds below it: "above threshold j" means a bin over j.
    names = [n for n in names if cuts[n]]
    if not names:
        return []
    bins = [_bin(F.col(n), cuts[n]).alias(n) for n in names]
    part = F.when(F.crc32(F.concat(F.lit("part"), F.col("doc_id").cast("string")).cast("binary")) % 3 == 0, "prune").otherwise("grow")
    rows = stored(labelled.select("label", part.alias("part"), *bins).groupBy("label", "part", *names).count(), "rule-bins")

    def holds(rule: list[tuple[str, bool, int]]) -> Column:
        return reduce(and_, [F.col(n) > j if above else F.col(n) <= j for n, above, j in rule], F.lit(True))

    rules: list[list[tuple[str, bool, int]]] = []
    while True:
        left = rows.where(~reduce(or_, map(holds, rules), F.lit(False)))
        rule: list[tuple[str, bool, int]] = []
        precision: list[float] = []
        while len(rule) < max_conditions:
            seen = left.where(holds(rule)).select("label", "part", "count", F.explode(F.array(*[
                F.struct(F.lit(n).alias("feature"), F.col(n).alias("bin")) for n in names])).alias("at"))
            counts = {(r.feature, r.bin, r.part, r.label): r.n for r in seen.groupBy(
                "at.feature", "at.bin", "part", "label").agg(F.sum("count").alias("n")).collect()}
            best = _best_condition(counts, names, cuts, min_covered)
            if not best:
                break
            rule.append(best[0])
            precision.append(best[1])
            if best[2]:
                break
        if not rule:
            break
        # Prune: the shortest start of the rule that does best on the rows it was not grown on.
        upto = max(range(len(rule)), key=lambda i: (precision[i], -i))
        if precision[upto] < min_precision:
            break
        rules.append(rule[: upto + 1])
    return [tuple(Condition(n, above, cuts[n][j]) for n, above, j in rule) for rule in rules]


def _best_condition(counts: dict, names: list[str], cuts: dict[str, list[float]], min_covered: int):
    """The condition of the largest gain in information about rejects: itself,
    its precision on the pruning rows, and whether it leaves no wrong rejects.
    None if no condition makes the rule purer."""
    total = lambda part, label: sum(counts.get((names[0], b, part, label), 0) for b in range(len(cuts[names[0]]) + 1))
    bad, good = total("grow", 0), total("grow", 1)
    if bad < min_covered or not good:
        return None
    best, most = None, 1e-9
    for n in names:
        at = lambda part, label, bins: sum(counts.get((n, b, part, label), 0) for b in bins)
        for j in range(len(cuts[n])):
            for above in (True, False):
                bins = range(j + 1, len(cuts[n]) + 1) if above else range(j + 1)
                p, q = at("grow", 0, bins), at("grow", 1, bins)
                if p < min_covered:
                    continue
                gain = p * (math.log2(p / (p + q)) - math.log2(bad / (bad + good)))
                if gain > most:
                    held_p, held_q = at("prune", 0, bins), at("prune", 1, bins)
                    best, most = ((n, above, j), (held_p + 1) / (held_p + held_q + 1), q == 0), gain
    return best


def accepts(rules: list[Rule], values: dict[str, Column]) -> Column:
    """The ordered list as one expression: false at the first rule that holds, else true."""
    verdict = None
    for rule in rules:
        holds = reduce(and_, [c.column(values) for c in rule])
        verdict = F.when(holds, False) if verdict is None else verdict.when(holds, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def base_failed(stats: str = "stats") -> Column:
    """Too short (under 50 words), or more than half of the words lie in repeated windows."""
    s = lambda name: F.col(f"{stats}.{name}")
    return (s("n_words") < 50) | (100 * s("n_repeat_words") > 50 * s("n_words"))


def learn_from(measured: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules from a table with ``doc_id`` and ``stats`` and the ``quality`` labels."""
    values = features()
    labelled = known_labels(labels, "quality").join(measured, "doc_id").select(
        "doc_id", "label", *[c.alias(n) for n, c in values.items()])
    return learn_rules(labelled, list(values))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document: its statistics, whether it fails the fixed limits
    (``base_failed``) and whether it is kept, which needs the learned list's
    consent too. A null or empty text has no words and is not kept; repeated
    rows are judged alike."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    measured = stored(with_text_statistics(docs).select("doc_id", "stats"), "text-statistics")
    rules = learn_from(measured, read_table(spark, folder, "labels"))
    return measured.select(
        "doc_id",
        *[F.col(f"stats.{n}") for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed().alias("base_failed"),
        (~base_failed() & accepts(rules, features())).alias("kept"),
    )
