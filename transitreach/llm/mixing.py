"""Mixing documents so that the tokens of each domain meet target weights.

Documents belong to domains softly: a naive Bayes classifier over discretised text
statistics, learned from a labelled table, gives every document a probability per domain.
Projected-gradient least squares then finds a nonnegative rate per document, as close to the others' as the targets allow,
under which the expected tokens of every domain match. The driver only ever sees sums per domain.
"""

from __future__ import annotations

from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitreach.llm.quality_rules import labelled_sample
from transitreach.llm.tables import save
from transitreach.llm.text_statistics import BLANKS, SYMBOLS, occurrences, without, words

#: Labelled documents that the classifier is learned from, at most about so many.
TRAINING_ROWS = 10_000
#: Words typical of each domain that the classifier looks for.
TYPICAL_WORDS = 40
BINS = 8
STEPS = 40
TOLERANCE = 1e-4

#: Shares of all tokens that the domains of `label_domains` should have.
DOMAIN_TARGETS = {"prose": 0.87, "poor": 0.08, "toxic": 0.05}

#: Text statistics that the classifier reads, as SQL over `_measure`.
FEATURES = (
    "coalesce(try_divide(symbols, characters), 0D)",
    "coalesce(try_divide(marks, characters), 0D)",
    "coalesce(try_divide(characters, tokens), 0D)",
    "coalesce(try_divide(different, tokens), 0D)",
)


def label_domains(labels: DataFrame) -> DataFrame:
    """Name the domain of each row of `labels (doc_id, quality, toxic)`: toxic, else poor, else prose."""
    domain = F.when(F.col("toxic") > 0, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") > 0, "prose")
    return labels.select("doc_id", domain.alias("domain"))


def _measure(docs: DataFrame, *labels: str) -> DataFrame:
    text = F.col("text")
    return docs.select("doc_id", *labels, "text", words(F.lower("text")).alias("words")).select(
        "doc_id",
        *labels,
        "words",
        F.size("words").cast("long").alias("tokens"),
        F.size(F.array_distinct("words")).alias("different"),
        F.char_length(without(text, BLANKS)).alias("characters"),
        occurrences(text, SYMBOLS).alias("symbols"),
        occurrences(text, "!?").alias("marks"),
    )


def typical_words(measured: DataFrame, domains: list[str]) -> list[list[str]]:
    """Per domain, the words in at least 5% of its documents that are most typical of it, TYPICAL_WORDS at most."""
    sizes = {r["domain"]: r["count"] for r in measured.groupBy("domain").count().collect()}
    counts = (
        measured.select("domain", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(*(F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)))
    )
    found = []
    for k, domain in enumerate(domains):
        own, rest = sizes.get(domain, 0), sum(n for d, n in sizes.items() if d != domain)
        other = sum((F.col(f"n{j}") for j in range(len(domains)) if j != k), F.lit(0))
        lift = (F.col(f"n{k}") / max(own, 1)) / ((other + 1) / (rest + 1))
        likely = counts.where((F.col(f"n{k}") >= max(3, own // 20)) & (lift > 5))
        found.append([r["word"] for r in likely.orderBy(lift.desc(), "word").limit(TYPICAL_WORDS).collect()])
    return found


def learn_posteriors(labelled: DataFrame, domains: list[str]) -> list[Column]:
    """Learn naive Bayes from `(doc_id, text, domain)`; gives each domain's probability as a column over `_measure`."""
    measured = save(_measure(labelled, "domain"), "measured")
    typical = typical_words(measured, domains)
    cuts = measured.agg(
        *(F.percentile_approx(F.expr(f), [k / 40 for k in (1, 4, 12, 20, 28, 34, 36, 38)]).alias(f"c{k}") for k, f in enumerate(FEATURES))
    ).first()
    bins = [
        _bin(F.expr(feature), sorted(set(points or [])))
        for feature, points in zip(FEATURES, cuts, strict=True)
    ]
    bins += [
        F.least(F.size(F.array_intersect("words", F.lit(found).cast("array<string>"))), F.lit(BINS)) for found in typical
    ]
    counts = {
        (r["domain"], r["feature"], r["bin"]): r["count"]
        for r in measured.select("domain", F.posexplode(F.array(*bins)).alias("feature", "bin"))
        .groupBy("domain", "feature", "bin")
        .count()
        .collect()
    }
    scores = []
    for domain in domains:
        size = sum(n for (d, feature, _), n in counts.items() if d == domain and feature == 0)
        score = F.lit(log(size + 1))
        for k, at in enumerate(bins):
            table = [log((counts.get((domain, k, b), 0) + 0.5) / (size + 0.5 * (BINS + 1))) for b in range(BINS + 1)]
            score = score + F.get(F.lit(table), at)
        scores.append(score)
    most = F.greatest(*scores) if len(scores) > 1 else scores[0]
    total = sum((F.exp(score - most) for score in scores), F.lit(0.0))
    return [F.exp(score - most) / total for score in scores]


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many of the cuts the value exceeds."""
    return F.size(F.filter(F.lit(cuts).cast("array<double>"), lambda cut: value > cut))


def fit_rates(documents: DataFrame, targets: list[float], most: float, whole: int | None = None) -> Column:
    """The rate of each document of `(tokens, posteriors)`, between 0 and `most`.

    Of all rates that meet the targets these have the least squared distance from 1, weighted by tokens. One pull
    per domain moves every rate, which is then projected into the bounds; gradient steps on the pulls close the misfit of
    the expected tokens. A step needs only sums over the documents. It is scaled by how the domains overlap in documents
    that can still move, and retaken shorter if the objective grew.

    If documents may not repeat, the scarcest domain sets the number of tokens, or the domain `whole` if given. Then a domain
    with too few tokens for its share keeps what it has, and the others are not thinned out for it.
    """
    size = range(len(targets))
    wanted = np.array(targets) / sum(targets)
    belongs = [F.get("posteriors", F.lit(k)) for k in size]
    pull, best, length, budget = np.zeros(len(targets)), None, 1.0, None

    def project(pull: np.ndarray) -> tuple[Column, Column]:
        moved = F.lit(1.0) - sum((belongs[k] * float(pull[k]) for k in size), F.lit(0.0))
        return F.least(F.lit(float(most)), F.greatest(F.lit(0.0), moved)), moved

    for _ in range(STEPS):
        rate, moved = project(pull)
        free = F.col("tokens") * ((moved >= 0) & (moved <= most)).cast("double")
        sums = documents.agg(
            *(F.sum(F.col("tokens") * belongs[k] * rate) for k in size),
            *(F.sum(free * belongs[i] * belongs[j]) for i in size for j in size),
            F.sum(F.col("tokens") * rate * (moved - rate / 2)),
        ).first()
        totals = np.array([x or 0.0 for x in sums[: len(targets)]])
        overlap = np.array([x or 0.0 for x in sums[len(targets) : -1]]).reshape(len(targets), -1)
        if budget is None:
            if whole is not None:
                budget = totals[whole] / wanted[whole]
            else:
                budget = totals.sum() if most > 1 else min(t / w for t, w in zip(totals, wanted, strict=True) if w)
            amounts = wanted * budget if whole is None else np.minimum(wanted * budget, totals)
        misfit = totals - amounts
        objective = (sums[-1] or 0.0) + float(pull @ amounts)
        if best is None or objective <= best[0]:
            best = objective, pull, np.linalg.lstsq(overlap + 1e-6 * budget * np.eye(len(targets)), misfit, rcond=None)[0]
            length = min(1.0, 2 * length)
        else:
            length /= 4
        if np.abs(misfit).max() <= TOLERANCE * budget or length < 1e-6:
            break
        pull = best[1] + length * best[2]
    return project(best[1])[0]


def text_draw() -> Column:
    """A hash of a document's id and text, which decides how its rate is rounded."""
    return F.xxhash64("doc_id", "text")


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], most: float = 4.0) -> DataFrame:
    """Give every document a rate so that the domains' expected tokens stand in the target proportions.

    `labelled` has `(doc_id, domain)` for some documents. Returns `(doc_id, tokens, posteriors, rate, copies)`
    for every input row: `posteriors` in the order of `targets`, and `copies` the whole number of times to
    use the document, the rate rounded up or down by a hash of its id and text. With `most` at 1 documents are only
    thinned out; above 1 they may repeat. A null or empty text has no tokens and follows the rates of its statistics.
    Null labels and domains without a target teach nothing.
    """
    return rate_documents(docs, labelled, targets, most).drop("text_key")


def rate_documents(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], most: float, whole: str | None = None
) -> DataFrame:
    """The rows of `mix_to_targets` with the `text_draw` of each as `text_key`; no other domain's lack thins out `whole`.

    If the labels name fewer than two domains, nothing tells documents apart, and every rate is 1.
    """
    domains = list(targets)
    known = labelled.where(F.col("domain").isin(domains)).select("doc_id", "domain")
    posteriors = learn_posteriors(labelled_sample(docs, known, TRAINING_ROWS), domains)
    table = save(
        _measure(docs.withColumn("draw", text_draw()), "draw").select(
            "doc_id", "tokens", "draw", F.array(*posteriors).alias("posteriors")
        ),
        "posteriors",
    )
    if known.select("domain").distinct().count() > 1:
        rate = fit_rates(table, list(targets.values()), most, domains.index(whole) if whole else None)
    else:
        rate = F.lit(1.0)
    rated = table.withColumn("rate", rate)
    draw = F.pmod("draw", F.lit(1_000_003)) / 1_000_003
    return rated.select(
        "doc_id", "tokens", "posteriors", "rate", F.floor(F.col("rate") + draw).alias("copies"), F.col("draw").alias("text_key")
    )
