"""Score text quality with a sparse set of rules over text statistics.

Small decision trees are grown on labelled texts.  Every path from a root to a node is a rule: a
conjunction of bounds on statistics.  A logistic regression with a lasso penalty gives weights to few
of the rules, and these become one Spark column expression that scores any number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.text_batches import byte_class, slices, words
from tallyline.sources.tables import shared_folder, stored

STATISTICS = ("bytes", "word_length", "upper", "digits", "blanks", "marks", "symbols", "beyond_ascii", "lines", "repeats", "distinct")
#: Labelled texts that the rules are learned from, on average; more are sampled by id.
TRAINING_TEXTS = 50_000
TREES, DEPTH, PENALTY = 20, 3, 0.0005

_CLASSES = {
    "upper": byte_class(range(65, 91)),
    "digits": byte_class(range(48, 58)),
    "blanks": byte_class(b" \t"),
    "marks": byte_class(b".,;:!?'\"-()"),
    "symbols": byte_class(b"#$%&*+/<=>@[\\]^_`{|}~"),
    "beyond_ascii": byte_class(range(128, 256)),
    "lines": byte_class(b"\n"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of every text: doc_id and one double for each name in ``STATISTICS``.

    Shares are of the text's bytes, ``repeats`` and ``distinct`` of its words.  For NULL and empty
    texts all are 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                size = np.diff(part.offsets).astype(float)
                found = words(part)
                n = np.diff(found.first)
                total = np.maximum(n, 1)
                made = {"bytes": size, "word_length": np.bincount(found.row, found.end - found.start, len(n)) / total}
                for name, members in _CLASSES.items():
                    counts = np.concatenate([[0], np.cumsum(members[part.data])])
                    made[name] = np.diff(counts[part.offsets]) / np.maximum(size, 1)
                again = (found.hash[1:] == found.hash[:-1]) & (found.row[1:] == found.row[:-1])
                made["repeats"] = np.bincount(found.row[1:][again], minlength=len(n)) / total
                made["distinct"] = np.array([len(np.unique(found.hash[a:b])) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]) / total
                yield pa.record_batch([batch.column(0).slice(part.lo, len(n)), *[pa.array(made[k], pa.float64()) for k in STATISTICS]], ["doc_id", *STATISTICS])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, " + ", ".join(f"{k} double" for k in STATISTICS))


#: Bounds on statistics that must all hold: (statistic, whether it must exceed the bound, bound).
Rule = tuple[tuple[str, bool, float], ...]


def holds(rule: Rule) -> Column:
    """The rule as a boolean column over statistics."""
    met = F.lit(True)
    for name, above, bound in rule:
        met = met & (F.col(name) > bound if above else F.col(name) <= bound)
    return met


def tree_rules(model) -> list[Rule]:
    """The distinct paths from the root to every other node of a forest's trees."""
    rules = set()

    def walk(node, path: Rule) -> None:
        if path:
            rules.add(path)
        if node.subtreeDepth():
            split = node.split()
            name, bound = STATISTICS[split.featureIndex()], split.threshold()
            walk(node.leftChild(), (*path, (name, False, bound)))
            walk(node.rightChild(), (*path, (name, True, bound)))

    for tree in model.trees:
        walk(tree._java_obj.rootNode(), ())
    return sorted(rules)


@dataclass
class RuleModel:
    """Weighted rules; a text's score is the logistic function of the weights of those that hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def learned(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> RuleModel:
    """Learn from ``labelled``: doc_id, the statistics, and ``label`` 0 or 1.

    With rows of one label only, or none, every text scores that label's share (or 0.5).
    """
    counts = {r["label"]: r["count"] for r in labelled.where("label in (0, 1)").groupBy("label").count().collect()}
    n = sum(counts.values())
    if len(counts) < 2:
        share = counts.get(1, 0) / n if n else 0.5
        return RuleModel(float(np.log((share + 1e-6) / (1 - share + 1e-6))), {})
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.where(F.col("label").isin(0, 1) & (chance < texts / n)).withColumn("label", F.col("label").cast("double"))
    sample = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(sample)
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, seed=7, minInstancesPerNode=5)
    rules = tree_rules(forest.fit(sample))
    if not rules:
        share = counts[1] / n
        return RuleModel(float(np.log(share / (1 - share))), {})
    met = F.transform(F.array(*[holds(rule) for rule in rules]), lambda x: x.cast("double"))
    lasso = LogisticRegression(featuresCol="met", regParam=PENALTY, elasticNetParam=1.0, maxIter=60)
    fit = lasso.fit(sample.select("label", array_to_vector(met).alias("met")))
    return RuleModel(fit.intercept, {rule: float(w) for rule, w in zip(rules, fit.coefficients.toArray(), strict=True) if w})


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``labels(doc_id, label)`` and score every text of ``docs(doc_id, text)`` from 0 to 1.

    Returns doc_id and score, higher where label 1 is likelier; NULL and empty texts are scored by the
    same rules.  Labels other than 0 and 1 are left out; repeated rows are each scored.
    """
    statistics = stored(text_statistics(docs), shared_folder(docs.sparkSession, "text-statistics"))
    model = learned(statistics.join(labels.select("doc_id", "label"), "doc_id"))
    return statistics.select("doc_id", model.score().alias("score"))
