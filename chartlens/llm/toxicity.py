"""Severity of toxic language by cumulative-link ordinal regression.

Texts are graded from 0 (not toxic) to 3. The model has one weight for each
term, shared by all grades, and an ordered threshold between neighbouring
grades: P(grade > k) = sigmoid(weights . terms - threshold[k]). The expected
grade is the sum of these probabilities.

Labels say only whether a text is toxic. Its grade comes from how many terms it
holds that are typical of toxic texts: the toxic texts of the sample are split
into three equal parts by that number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.llm.batches import text_slices
from chartlens.llm.samples import in_share
from chartlens.session import cut_lineage
from chartlens.sources.tables import read_table

#: Labelled documents to fit on, at most (on average over hashes of their ids).
SAMPLE_DOCS = 15_000
#: Terms with a weight, at most.
MAX_TERMS = 2000
#: Least number of sampled documents that hold a term.
MIN_DOCS = 3
#: Standard errors from which on a term is typical of toxic texts.
TYPICAL = 6.0
GRADES = 3

TERM = re.compile(r"[^\W\d_]+")


@dataclass
class Model:
    """Weights by term, and a threshold below each grade from 1 on."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def above(self, counts: Counter) -> np.ndarray:
        """P(grade > k) for each k from 0 on."""
        score = sum(self.weights[t] * np.log1p(n) for t, n in counts.items())
        return 1 / (1 + np.exp(self.thresholds - score))


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_columns: int,
    steps: int = 400, rate: float = 0.05, decay: float = 1e-4,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the most likely cumulative-link model, by gradient ascent.

    ``rows``, ``columns`` and ``values`` list the features that are not zero; grades run from 0 to the largest one.
    """
    n, top = len(grades), int(grades.max())
    # The first threshold, then the logarithms of the gaps to the next ones.
    free = np.concatenate([np.zeros(n_columns), [1.0], np.zeros(top - 1)])
    mean, spread = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, steps + 1):
        weights, gaps = free[:n_columns], np.exp(free[n_columns + 1 :])
        thresholds = free[n_columns] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[columns] * values, minlength=n)
        ends = np.concatenate([[-np.inf], thresholds, [np.inf]])
        below = 1 / (1 + np.exp(np.clip(score - ends[grades], -40, 40)))
        under = 1 / (1 + np.exp(np.clip(score - ends[grades + 1], -40, 40)))
        below[grades == 0], under[grades == top] = 0, 1
        likely = np.maximum(under - below, 1e-12)
        by_lower, by_upper = -below * (1 - below) / likely, under * (1 - under) / likely
        by_score = -(by_lower + by_upper)
        by_threshold = np.bincount(grades, by_upper, minlength=top + 1)[:top] + np.bincount(grades, by_lower, minlength=top + 1)[1:]
        slope = np.concatenate([
            np.bincount(columns, by_score[rows] * values, minlength=n_columns) / n - decay * weights,
            [by_threshold.sum() / n], np.cumsum(by_threshold[::-1])[::-1][1:] * gaps / n])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        free += rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return free[:n_columns], free[n_columns] + np.concatenate([[0], np.cumsum(np.exp(free[n_columns + 1 :]))])


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fit on a sample of the documents that ``labels`` (doc_id, toxic 0 or 1) covers.

    Without toxic or without other texts among them, the model finds nothing toxic.
    """
    labels = labels.select(F.col("doc_id").alias("_doc"), F.col("toxic").cast("int").alias("toxic")).dropna()
    # At most about sample_docs rows, so they can go to every task.
    chosen = F.broadcast(labels.filter(in_share("_doc", sample_docs / max(1, labels.count()))))
    sample = docs.join(chosen, docs["doc_id"] == F.col("_doc")).select(
        "toxic", F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)).alias("terms"))
    sample = cut_lineage(sample.filter("terms is not null"))
    totals = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    nothing = Model({}, np.full(GRADES, 40.0))
    if not 0 < totals[1] < totals[0]:
        return nothing
    n_toxic, n_other = totals[1], totals[0] - totals[1]
    by_term = sample.select("toxic", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_DOCS)
    p, q = F.col("t") / n_toxic, (F.col("n") - F.col("t")) / n_other
    pooled = F.col("n") / (n_toxic + n_other)
    error = F.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_other)) + 1e-9
    terms = by_term.select("term", ((p - q) / error).alias("z")).orderBy(F.abs("z").desc(), "term").limit(MAX_TERMS).collect()
    if not terms:
        return nothing
    column = {r["term"]: i for i, r in enumerate(terms)}
    typical = np.array([r["z"] for r in terms]) >= min(TYPICAL, max(r["z"] for r in terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(column[t] for t in ts if t in column) for ts in batch.column("terms").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([list(c) for c in found], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))], names=["toxic", "columns", "counts"])

    rows = sample.mapInArrow(count, "toxic int, columns array<int>, counts array<int>").toPandas()
    sizes = rows["columns"].map(len).to_numpy()
    at = np.repeat(np.arange(len(rows)), sizes)
    columns, counts = (np.concatenate(rows[c].to_list()).astype(np.int64) for c in ("columns", "counts"))
    toxic = rows["toxic"].to_numpy() == 1
    strength = np.bincount(at, counts * typical[columns], minlength=len(rows))
    cuts = np.quantile(strength[toxic], np.arange(1, GRADES) / GRADES)
    grades = np.where(toxic, 1 + np.searchsorted(np.unique(cuts), strength, side="left"), 0)
    weights, thresholds = fit_ordinal(at, columns, np.log1p(counts), grades, len(column))
    return Model({t: float(weights[i]) for t, i in column.items()}, thresholds)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, severity, toxic_probability, toxic) for every row of ``docs``.

    ``severity`` is the expected grade of the whole text and ``toxic`` says
    whether a grade above 0 is the more likely. A null text, or one without any
    letter, has severity 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.weights
        for batch in text_slices(batches):
            above = np.zeros((batch.num_rows, len(model.thresholds)))
            for row, text in enumerate(batch.column("text").to_pylist()):
                if text and (terms := TERM.findall(text.lower())):
                    above[row] = model.above(Counter([t for t in terms if t in weights]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= 0.5)],
                names=["doc_id", "severity", "toxic_probability", "toxic"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, severity double, toxic_probability double, toxic boolean")


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read_table(spark, data_dir, "documents")
    return score(docs, fit(docs, read_table(spark, data_dir, "labels")))
