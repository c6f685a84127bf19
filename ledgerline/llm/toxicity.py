"""Grading how toxic a text is, by cumulative-link ordinal regression on its words.

One weighted sum of a text's terms is held against ordered thresholds, so all grades
share the weights: P(grade > k) = logistic(sum - threshold k). Terms are words and their
first letters, which catch inflected forms that the labelled texts do not have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table
from ledgerline.workspace import run_folder

GRADES = ["clean", "toxic", "severe"]
# Labelled texts to learn from, at most; the model is made from these alone.
SAMPLE_ROWS = 20_000
VOCABULARY = 2_000
STEMS = (4, 5)
_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, and the first letters of the longer ones, with a star."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {f"{word[:n]}*" for n in STEMS for word in words if len(word) > n}


@dataclass
class SeverityModel:
    """Weights of terms, and the thresholds between grades in rising order."""

    weights: dict[str, float] = field(default_factory=dict)
    thresholds: list[float] = field(default_factory=lambda: [10.0, 20.0])

    def severity(self, text: str | None) -> tuple[float, bool]:
        """The expected grade, from 0, and whether the text is more likely toxic than clean."""
        total = sum(self.weights.get(term, 0.0) for term in terms(text))
        above = 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - total, -500, 500)))
        return float(above.sum()), bool(above[0] >= 0.5)

    def score(self, text: str) -> Column:
        """A struct of ``severity`` and ``toxic`` for a text column; null and empty texts have no terms."""
        severity = self.severity

        @F.pandas_udf("severity double, toxic boolean")
        def graded(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([severity(t) for t in texts], columns=["severity", "toxic"])

        return graded(F.col(text))


def fit_weights(rows: list[list[int]], grades: np.ndarray, size: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest likelihood, with a small penalty on large weights.

    ``rows`` has the term numbers of each text. The gaps between thresholds are
    fitted as logarithms, which keeps the thresholds in order.
    """
    levels = int(grades.max()) + 1
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.array([i for r in rows for i in r], np.int64)
    values = np.concatenate([np.zeros(size), [1.0], np.zeros(levels - 2)])
    first, second = np.zeros_like(values), np.zeros_like(values)
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -500, 500)))
    for step in range(1, steps + 1):
        gaps = np.exp(values[size + 1 :])
        cuts = values[size] + np.concatenate([[0.0], np.cumsum(gaps)])
        total = np.bincount(row, values[column], len(rows))
        bounds = np.concatenate([[-np.inf], cuts, [np.inf]])
        with np.errstate(invalid="ignore"):
            lower, upper = logistic(bounds[grades] - total), logistic(bounds[grades + 1] - total)
        likely = np.maximum(upper - lower, 1e-12)
        by_total = upper + lower - 1
        by_cut = np.bincount(grades, upper * (1 - upper) / likely, levels)[:-1] - np.bincount(
            grades, lower * (1 - lower) / likely, levels
        )[1:]
        slope = np.concatenate([
            np.bincount(column, by_total[row], size) - 0.05 * values[:size],
            [by_cut.sum()],
            gaps * np.cumsum(by_cut[::-1])[::-1][1:],
        ]) / len(rows)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return values[:size], values[size] + np.concatenate([[0.0], np.cumsum(np.exp(values[size + 1 :]))])


def _term_rows(sample: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(terms(text)) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.string()))], ["toxic", "terms"])

    return sample.select("toxic", "text").mapInArrow(read, "toxic int, terms array<string>")


def choose_labels(labels: DataFrame, most: int) -> DataFrame:
    """doc_id and toxic of at most ``most`` labelled documents, those whose ids have the least hashes.

    Ids are sorted in one task. Those with hashes too large to be chosen are left out
    before, so that task gets about twice ``most`` rows however large the table is.
    """
    labels = labels.where("toxic is not null and doc_id is not null")
    found = labels.agg(F.approx_count_distinct("doc_id")).first()[0]
    order = F.xxhash64("doc_id")
    if found > 2 * most:
        labels = labels.where(order < -(2**63) + 2**64 * 2 * most // found)
    return labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(order, "doc_id").limit(most)


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Learn from the ``labels`` (doc_id, toxic 0 or 1) of ``documents`` (doc_id, text).

    At most ``sample_rows`` labelled texts are read, chosen by a hash of their id.
    Labels only say whether a text is toxic; a toxic text with more telling terms
    than half of them is graded severe. Telling terms are those that toxic texts
    have ten times as often. Without toxic and clean examples, nothing is toxic.
    """
    spark = documents.sparkSession
    chosen = choose_labels(labels, sample_rows)
    path = f"{run_folder(spark, 'toxicity')}/sample"
    _term_rows(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).write.parquet(path)
    sample = spark.read.parquet(path)

    toxic_rows, clean_rows = F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") <= 0)
    n_toxic, n_clean = sample.select(toxic_rows, clean_rows).first()
    if not n_toxic or not n_clean:
        return SeverityModel()
    # How far apart the two shares are, in standard errors.
    in_toxic, in_clean = toxic_rows / n_toxic, clean_rows / n_clean
    share = F.count("*") / (n_toxic + n_clean)
    gap = (in_toxic - in_clean) / F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean) + 1e-9)
    best = (
        sample.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"), gap.alias("gap"), (in_toxic > 10 * in_clean).alias("telling"))
        .where("n >= 3 and abs(gap) > 4")
        .orderBy(F.desc(F.abs("gap")), "term")
        .limit(VOCABULARY)
        .collect()
    )
    number = {row["term"]: i for i, row in enumerate(best)}
    telling = np.array([row["telling"] for row in best], bool)
    known = F.array(*[F.lit(term) for term in number]) if number else F.array().cast("array<string>")
    texts = sample.select("toxic", F.array_intersect("terms", known).alias("terms")).collect()
    rows = [[number[term] for term in text["terms"]] for text in texts]
    toxic = np.array([text["toxic"] > 0 for text in texts])
    hits = np.array([int(telling[r].sum()) for r in rows])
    grades = toxic.astype(np.int64) + (toxic & (hits > np.median(hits[toxic])))
    weights, thresholds = fit_weights(rows, grades, len(number))
    return SeverityModel(dict(zip(number, weights.tolist())), thresholds.tolist())


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, expected severity and the toxic decision for every stored document."""
    documents = read_table(spark, folder, "documents")
    model = fit(documents, read_table(spark, folder, "labels"))
    return documents.select("doc_id", model.score("text").alias("score")).select("doc_id", "score.*")
