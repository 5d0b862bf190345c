"""Rates at which to repeat documents so that domains reach target weights.

A document belongs to every domain to a degree: a classifier, counted from
labelled texts, gives the chance of each. Each document then gets a rate, how
often it is used on average, such that the expected tokens of every domain
match its target. Rates minimise the squared differences, each relative to the
domain's present size, by projected gradient descent from a rate of 1.

With that weighting a step of length 1 never overshoots, and a document's step
depends on its chances alone. So rates need not be stored between steps: a
rate is a short computation from the chances and the sums of past steps, and a
step costs one aggregation that returns a number for each domain. Documents
are repeated the same way, where they are read, so no text is sent anywhere.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.plans.outputs import new_output_dir, write_table
from batchlens.sources.tables import read_table

#: Hash buckets for words, in each domain's table of weights.
BUCKETS = 4096
#: Labelled texts whose words are counted for each domain; all of them if there are fewer.
TEXTS_PER_DOMAIN = 2000


def word_buckets(text: Column) -> Column:
    """A hash bucket for each word of the text; NULL has none."""
    words = F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), "[ \t\n\r]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)))


def _numbers(values: list[float]) -> Column:
    """An array of constants."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")


class DomainClassifier(NamedTuple):
    """Per domain: its share of the labelled texts and each bucket's log weight."""

    domains: list[str]
    priors: list[float]
    weights: list[list[float]]

    def with_chances(self, rows: DataFrame, buckets: str, chances: str) -> DataFrame:
        """``rows`` with the ``chances`` of each domain, in order; without words the priors.

        Evidence is divided by the root of the text's length, as neighbouring
        words repeat each other's.
        """
        def total(weights: list[float]) -> Column:
            table = _numbers(weights)
            return F.aggregate(buckets, F.lit(0.0), lambda s, b: s + F.element_at(table, b + 1))

        root = F.sqrt(F.greatest(F.size(buckets), F.lit(1)))
        scores = F.array(*(F.lit(math.log(p)) + total(w) / root for p, w in zip(self.priors, self.weights)))

        def chance(score: Column) -> Column:
            return F.lit(1.0) / F.aggregate("_scores", F.lit(0.0), lambda a, other: a + F.exp(other - score))

        # The scores are a column of their own: inside the function they would be added up anew for each domain.
        return rows.withColumn("_scores", scores).withColumn(chances, F.transform("_scores", chance)).drop("_scores")


def fit_domain_classifier(
    labelled: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    domain_col: str = "domain",
    texts_per_domain: int = TEXTS_PER_DOMAIN,
) -> DomainClassifier:
    """Count all labelled texts of each domain, and the words of some.

    Every label counts towards its domain's share, so that small domains are
    found in labels of any size. Words are counted in about
    ``texts_per_domain`` texts of each domain, chosen by a hash of the id.
    Rows with a NULL domain are not used. There may be a few hundred domains.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(domain_col).cast("string").alias("domain")
    ).filter("domain IS NOT NULL")
    sizes = dict(sorted((domain, n) for domain, n in rows.groupBy("domain").count().collect()))
    if not sizes:
        return DomainClassifier([], [], [])
    shares = F.create_map(*(F.lit(x) for domain, n in sizes.items() for x in (domain, min(1.0, texts_per_domain / n))))
    place = F.pmod(F.xxhash64(F.lit("words"), "id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = rows.filter(place < F.element_at(shares, F.col("domain")))
    words = chosen.select("domain", F.explode(word_buckets(F.col("text"))).alias("bucket"))
    counts = {domain: [1.0] * BUCKETS for domain in sizes}
    for domain, bucket, n in words.groupBy("domain", "bucket").count().collect():
        counts[domain][bucket] += n
    every = [sum(column) for column in zip(*counts.values())]
    all_words = sum(every)
    weights = []
    for own in counts.values():
        own_words = sum(own)
        weights.append([math.log(n / own_words) - math.log(a / all_words) for n, a in zip(own, every)])
    total = sum(sizes.values())
    return DomainClassifier(list(sizes), [n / total for n in sizes.values()], weights)


class Mixture(NamedTuple):
    """A classifier and the steps that lead to every document's rate."""

    classifier: DomainClassifier
    steps: list[list[float]]
    min_rate: float

    def rate(self, chances: Column) -> Column:
        """The rate of a document with these chances."""
        return _rate(chances, self.steps, self.min_rate)


def _rate(chances: Column, steps: list[list[float]], min_rate: float) -> Column:
    if not steps:
        return F.lit(1.0)
    n = len(steps[0])
    flat = _numbers([x for step in steps for x in step])

    def move(rate: Column, at: Column) -> Column:
        change = sum((F.element_at(chances, k + 1) * F.element_at(flat, at * n + k + 1) for k in range(n)), F.lit(0.0))
        return F.greatest(F.lit(float(min_rate)), rate - change)

    return F.aggregate(F.sequence(F.lit(0), F.lit(len(steps) - 1)), F.lit(1.0), move)


def _profiles(docs: DataFrame, classifier: DomainClassifier, id_col: str, text_col: str) -> DataFrame:
    """Each document's tokens and chances, written down once."""
    rows = docs.select(F.col(id_col).alias("doc_id"), word_buckets(F.col(text_col)).alias("buckets"))
    rows = classifier.with_chances(rows, "buckets", "chances")
    rows = rows.select("doc_id", F.size("buckets").cast("long").alias("n_tokens"), "chances")
    return write_table(rows, new_output_dir(docs.sparkSession, "domain_chances"))


def fit_mixture(
    profiles: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float] | None = None,
    *,
    min_rate: float = 0.0,
    max_growth: float = 1.0,
    turns: int = 50,
    tolerance: float = 1e-3,
) -> Mixture:
    """Find the rates at which ``profiles`` reach ``targets``.

    ``targets`` maps domains to weights; those left out get none, and without
    it all domains weigh the same. Weights of domains that hold no tokens go
    to the others, with a warning for domains without labelled texts.

    The mixture is so large that no domain must shrink, but at most
    ``max_growth`` times as large as the documents are. Targets that can't be
    reached, within that size or with ``min_rate``, give a warning.
    """
    unknown = sorted(d for d, weight in (targets or {}).items() if weight and d not in classifier.domains)
    if unknown:
        warnings.warn(f"no labelled texts for the target domains {unknown}; their weight goes to the others", stacklevel=2)
    n = len(classifier.domains)
    tokens = [F.col("n_tokens") * F.element_at("chances", k + 1) for k in range(n)]
    present = [float(x or 0.0) for x in profiles.agg(*map(F.sum, tokens)).first()] if n else []
    weights = [float((targets or {d: 1.0 for d in classifier.domains}).get(d, 0.0)) for d in classifier.domains]
    weights = [w if p > 0 else 0.0 for w, p in zip(weights, present)]
    if not sum(weights):
        return Mixture(classifier, [], min_rate)
    weights = [w / sum(weights) for w in weights]
    size, low = max(p / w for p, w in zip(present, weights) if w), 0.0
    limit = max_growth * sum(present) * (1 + 1e-9)
    if sum(max(min_rate * p, w * size) for p, w in zip(present, weights)) > limit:
        # Domains that are above their targets and can't shrink take a part of the size.
        for _ in range(60):
            middle = (low + size) / 2
            fits = sum(max(min_rate * p, w * middle) for p, w in zip(present, weights)) <= limit
            low, size = (middle, size) if fits else (low, middle)
    steps: list[list[float]] = []
    reached = present
    for _ in range(turns):
        steps.append([(r - w * size) / p if p else 0.0 for r, w, p in zip(reached, weights, present)])
        if max(map(abs, steps[-1])) < tolerance:
            break
        rate = _rate(F.col("chances"), steps, min_rate)
        before = reached
        reached = list(profiles.withColumn("rate", rate).agg(*(F.sum(t * F.col("rate")) for t in tokens)).first())
        if all(abs(r - b) <= tolerance * p for r, b, p in zip(reached, before, present)):
            break
    shares = {d: r / (sum(reached) or 1.0) for d, r in zip(classifier.domains, reached)}
    missed = {d: round(shares[d], 3) for d, w in zip(classifier.domains, weights) if abs(shares[d] - w) > 0.01}
    if missed:
        warnings.warn(f"domains miss their targets; they reach the shares {missed}", stacklevel=2)
    return Mixture(classifier, steps, min_rate)


def document_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float] | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    domain_col: str = "domain",
) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``rate`` and the expected tokens by domain, for every row.

    ``labelled`` holds texts with their ``domain_col``. Tokens are words. A
    text that is NULL or empty has none and a rate by the domains' shares;
    repeated rows get equal rates. Without labelled rows every rate is 1. An
    empty table gives no rows. Other columns are not read.
    """
    classifier = fit_domain_classifier(labelled, id_col=id_col, text_col=text_col, domain_col=domain_col)
    profiles = _profiles(docs, classifier, id_col, text_col)
    mixture = fit_mixture(profiles, classifier, targets)
    rated = profiles.withColumn("rate", mixture.rate(F.col("chances")))
    names = F.array(*map(F.lit, classifier.domains)).cast("array<string>")
    expected = F.transform("chances", lambda c: c * F.col("n_tokens") * F.col("rate"))
    return rated.select("doc_id", "n_tokens", "rate", F.map_from_arrays(names, expected).alias("domain_tokens"))


def repeat_to_targets(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float] | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    domain_col: str = "domain",
    max_growth: float = 4.0,
) -> DataFrame:
    """``docs`` with rows repeated so that domains reach their targets.

    Every row stays at least once, and the expected tokens grow to at most
    ``max_growth`` times what they were; if that isn't enough, a warning gives
    the shares reached. What a row's rate has beyond whole numbers becomes one
    more copy with that chance, decided by a hash of its id, so equal rows are
    repeated alike. Rows without an id are never repeated. Columns are
    unchanged.
    """
    classifier = fit_domain_classifier(labelled, id_col=id_col, text_col=text_col, domain_col=domain_col)
    profiles = _profiles(docs, classifier, id_col, text_col)
    mixture = fit_mixture(profiles, classifier, targets, min_rate=1.0, max_growth=max_growth)
    rows = docs.select(F.struct(*docs.columns).alias("_row"), word_buckets(F.col(text_col)).alias("_buckets"))
    rows = classifier.with_chances(rows, "_buckets", "_chances")
    row_id = F.col("_row")[id_col]
    chance = F.pmod(F.xxhash64(F.lit("copies"), row_id.cast("long")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    copies = F.when(row_id.isNull(), 1).otherwise(F.floor(mixture.rate(F.col("_chances")) + chance).cast("int"))
    return rows.select("_row", F.explode(F.sequence(F.lit(1), copies))).select("_row.*")


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts that reviewers have labelled, with their language as the domain."""
    return docs.select("doc_id", "text", F.col("lang").alias("domain")).join(
        labels.select("doc_id").distinct(), "doc_id", "left_semi"
    )


def language_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that give every language of ``documents`` the same number of words."""
    docs = read_table(spark, tables_dir, "documents")
    return document_rates(docs, labelled_languages(docs, read_table(spark, tables_dir, "labels")))
