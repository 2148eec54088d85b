"""Quality rules learned as a decision list.

Sequential covering grows one rule after another: a conjunction of thresholds on text
statistics that picks out poor documents, judged by counts of labelled rows. Each rule is pruned on
rows kept apart from its growth. The result is an ordered Spark conditional expression that anyone can read.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitreach.llm.tables import save
from transitreach.llm.text_statistics import with_statistics

#: Labelled documents that rules are learned from, at most about so many.
TRAINING_ROWS = 20_000
MAX_RULES = 8
MAX_CONDITIONS = 3
#: Share of poor documents that a rule must reach on the pruning rows.
MIN_PRECISION = 0.9
MIN_COVERED = 5


@dataclass(frozen=True)
class Condition:
    """A statistic at or over a threshold, or under it."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.at_least else value < self.threshold


#: The statistics that conditions may use, as SQL.
FEATURES = {
    "symbols per character": "coalesce(try_divide(n_symbols, word_chars), 0D)",
    "marks per character": "coalesce(try_divide(n_marks, word_chars), 0D)",
    "repeated words": "coalesce(try_divide(n_repeat_words, n_words), 0D)",
    "repeated lines per word": "coalesce(try_divide(n_dup_lines, n_words), 0D)",
    "characters per word": "coalesce(try_divide(word_chars, n_words), 0D)",
    "words": "cast(n_words as double)",
}

Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    """Whether a row with text statistics meets all conditions of a rule."""
    met = F.lit(True)
    for condition in rule:
        met = met & condition.column()
    return met


def decision(rules: list[Rule]) -> Column:
    """The decision list: false at the first rule that a document meets, true if it meets none."""
    verdict = None
    for rule in rules:
        verdict = F.when(matches(rule), False) if verdict is None else verdict.when(matches(rule), False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def learn_rules(measured: DataFrame) -> list[Rule]:
    """Learn rules for poor documents from `(statistics..., good)`, a bounded table of labelled rows.

    Without poor rows there are no rules.
    """
    names = list(FEATURES)
    measured = save(measured, "statistics")
    points = [k / 48 for k in range(49)]
    cuts = (
        measured.groupBy("good")
        .agg(*(F.percentile_approx(F.expr(FEATURES[name]), points, 1000).alias(f"c{k}") for k, name in enumerate(names)))
        .collect()
    )
    values = [sorted({value for row in cuts for value in row[f"c{k}"] or []}) for k in range(len(names))]
    thresholds = [[(low + high) / 2 for low, high in pairwise(found)] for found in values]
    bins = F.array(
        *(
            F.struct(F.lit(k).alias("feature"), _bin(F.expr(FEATURES[name]), values).alias("bin"))
            for k, (name, values) in enumerate(zip(names, thresholds, strict=True))
        )
    )
    rows = measured.withColumns({"pruning": F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0, "bins": bins})
    rules: list[Rule] = []
    left = F.lit(True)
    while len(rules) < MAX_RULES:
        rule = _prune(rows.where(left), _grow(rows.where(left & ~F.col("pruning")), names, thresholds))
        if not rule:
            break
        rules.append(rule)
        left = left & ~matches(rule)
    return rules


def _bin(value: Column, thresholds: list[float]) -> Column:
    """How many of the thresholds the value reaches."""
    return F.size(F.filter(F.lit(thresholds).cast("array<double>"), lambda cut: value >= cut))


def _grow(rows: DataFrame, names: list[str], thresholds: list[list[float]]) -> Rule:
    """Add the condition of the highest information gain until only poor rows are left."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        found = (
            rows.where(matches(rule))
            .select("good", F.inline("bins"))
            .groupBy("feature", "bin")
            .agg(F.count_if(~F.col("good")).alias("poor"), F.count_if("good").alias("good"))
            .collect()
        )
        counts = {(r["feature"], r["bin"]): (r["poor"], r["good"]) for r in found}
        poor, good = (sum(n[side] for (feature, _), n in counts.items() if feature == 0) for side in (0, 1))
        if not poor or not good:
            break
        best, chosen = 0.0, None
        for k, values in enumerate(thresholds):
            above = [0, 0]
            for cut in range(len(values), 0, -1):
                above = [a + n for a, n in zip(above, counts.get((k, cut), (0, 0)), strict=True)]
                for at_least, (p, n) in ((True, above), (False, (poor - above[0], good - above[1]))):
                    gain = p * (log2(p / (p + n)) - log2(poor / (poor + good))) if p >= MIN_COVERED else 0.0
                    if gain > best * 1.0001:
                        best, chosen = gain, Condition(names[k], at_least, values[cut - 1])
        if not chosen:
            break
        rule = (*rule, chosen)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """Cut the rule after the condition where it does best on the pruning rows; drop it if it isn't precise."""
    if not rule:
        return ()
    measures = []
    for k in range(1, len(rule) + 1):
        hit = F.col("pruning") & matches(rule[:k])
        measures += [F.count_if(hit & ~F.col("good")), F.count_if(hit & F.col("good"))]
    found = rows.agg(*measures).first()
    worth = [(p - n) / (p + n) if p + n else -1.0 for p, n in zip(found[::2], found[1::2], strict=True)]
    length = worth.index(max(worth)) + 1
    return rule[:length] if max(worth) >= 2 * MIN_PRECISION - 1 else ()


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """The texts of about `rows` labelled documents at most, picked by a hash of doc_id, with the label columns."""
    share = min(1.0, rows / max(labels.count(), 1))
    picked = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn rules from `labels (doc_id, quality)`, 1 for good and 0 for poor, and judge every document.

    Returns the statistics of every row with `base_failed`, true for under 20 words or over 30% of words in
    repeated windows, and `kept`, false for those and for rows that a learned rule rejects. A null or empty text
    has no words. Rows with a null label teach nothing; without labels only the base rules hold.
    """
    known = labels.where("quality is not null").select("doc_id", (F.col("quality") > 0).alias("good"))
    rules = learn_rules(with_statistics(labelled_sample(docs, known), "good"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        with_statistics(docs)
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & decision(rules))
        .drop("n_marks")
    )
