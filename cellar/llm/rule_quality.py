"""Text quality by a sparse ensemble of rules that are taken from trees and compiled to column expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import as_bytes, labelled_texts, stored

#: Statistics of a text, in the order in which ``statistics`` returns them.
STATISTICS = ("log_words", "word_length", "distinct_share", "repeat_share", "longest_repeat_share", "symbol_share",
              "bar_share", "digit_share", "stop_share", "capital_share", "line_words")
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{}~"
CAPITALS = bytes(range(65, 91))


def _longest_run(words: list[bytes]) -> int:
    best = run = 1
    for same in map(eq, words, words[1:]):
        run = run + 1 if same else 1
        best = max(best, run)
    return best


def _statistics_of(text: bytes) -> list[float]:
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    share = lambda chars: (len(text) - len(text.translate(None, chars))) / n
    repeats = sum(map(eq, words, words[1:]))
    return [math.log(n), sum(map(len, words)) / n, len(set(words)) / n, repeats / n,
            _longest_run(words) / n if repeats else 1 / n, share(SYMBOLS), share(b"|"), share(b"0123456789"),
            share(b".,;:!?"), share(CAPITALS), n / (text.count(b"\n") + 1)]


def statistics(text: Column) -> Column:
    """Array of the numbers named in ``STATISTICS`` over the whole text; all 0 without words."""
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([_statistics_of(t) for t in as_bytes(texts)], pa.list_(pa.float64()))
    return measure(text)


#: (position in STATISTICS, True for "at most" or False for "above", threshold)
Condition = tuple[int, bool, float]


@dataclass(frozen=True)
class RuleModel:
    """Rules, each a set of conditions that all hold, with their weights in a logistic score."""

    rules: tuple[tuple[frozenset[Condition], float], ...]
    intercept: float

    def score(self, stats: Column) -> Column:
        """Score from 0 to 1, as a plain column expression over the statistics."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(_holds(conditions, stats), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(conditions: frozenset[Condition], stats: Column) -> Column:
    holds = F.lit(True)
    for i, at_most, threshold in sorted(conditions):
        holds = holds & (stats[i] <= threshold if at_most else stats[i] > threshold)
    return holds


def _paths(node, conditions: frozenset[Condition] = frozenset()) -> set[frozenset[Condition]]:
    """Every path from the root of a fitted tree to a node below it."""
    found = {conditions} if conditions else set()
    if node.subtreeDepth():
        split = node.split()
        for child, at_most in ((node.leftChild(), True), (node.rightChild(), False)):
            found |= _paths(child, conditions | {(split.featureIndex(), at_most, split.threshold())})
    return found


def fit(docs: DataFrame, labels: DataFrame, train: Column, trees: int = 12, depth: int = 3, lasso: float = 0.002,
        max_rows: int = 100_000) -> RuleModel:
    """Fit rules to about ``max_rows`` labelled texts at most.

    A random forest of shallow trees proposes rules, one for each path from a
    root. A logistic regression with an L1 penalty then weighs them all, which
    leaves most at 0; the others are dropped. ``train`` is a condition on
    ``doc_id``. If all labels are equal the score is constant, 0.5 without labels.
    """
    rows = stored(labelled_texts(docs, labels, "quality", train, max_rows).select(
        statistics(F.col("text")).alias("stats"), "label"), "quality-statistics")
    n, good = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n or good in (0, n):
        return RuleModel((), 0.0 if not n else 5.0 if good else -5.0)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, labelCol="label", featuresCol="features").fit(
        rows.select(array_to_vector("stats").alias("features"), "label"))
    paths = set().union(*(_paths(tree._java_obj.rootNode()) for tree in forest.trees))
    rules = sorted(paths, key=lambda path: sorted(path))
    if not rules:
        return RuleModel((), math.log(good / (n - good)))
    held = F.array(*[_holds(rule, F.col("stats")).cast("double") for rule in rules])
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=60, labelCol="label", featuresCol="features").fit(
        rows.select(array_to_vector(held).alias("features"), "label"))
    weights = fitted.coefficients.toArray()
    return RuleModel(tuple((rule, float(w)) for rule, w in zip(rules, weights) if w), float(fitted.intercept))


def quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Score of every document, 0 to 1 and higher for good text: row (all input columns), score."""
    measured = docs.select(F.struct("*").alias("row"), statistics(F.col("text")).alias("stats"))
    return measured.select("row", model.score(F.col("stats")).alias("score"))
