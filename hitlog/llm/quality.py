"""Quality classifier: a regularised quadratic discriminant on statistics of
the text.

Every document becomes a short vector of log-transformed statistics (shares of
character kinds, word and line lengths, repetition).  Each class gets a mean and
a covariance shrunk towards the pooled one; a document's score is the posterior
from the difference of the two Gaussian log-densities, with the Cholesky factors
computed once.

Training needs only sums over the labelled rows, which Spark adds up, so all
labelled rows count and the driver sees one small matrix per class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from hitlog.llm.tables import crc_remainder, in_small_batches, read_documents, utf8
from hitlog.sources.tables import read_dataset

# Kinds of bytes: 0 other symbols, 1 lower case, 2 upper case, 3 digits,
# 4 white space, 5 sentence punctuation, 6 beyond ASCII.
BYTE_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r", b".,;:?'\"()-"), start=1
):
    BYTE_KINDS[list(_bytes)] = _kind
BYTE_KINDS[128:] = 6

SPACE = 4
N_STATISTICS = 14


def text_statistics(text: bytes) -> np.ndarray:
    """The transformed statistics of one whole text.  All are defined for the
    empty text."""
    size = len(text)
    kinds = BYTE_KINDS[np.frombuffer(text, np.uint8)]
    words, lines = text.split(), text.split(b"\n")
    edges = np.flatnonzero(np.diff(kinds != SPACE, prepend=False, append=False)).reshape(-1, 2)
    lengths, last = edges[:, 1] - edges[:, 0], kinds[edges[:, 1] - 1]
    n = len(lengths)
    return np.concatenate([
        np.log((np.bincount(kinds, minlength=7) + 0.5) / (size + 3.5)),
        np.log([
            n + 1.0,
            (lengths.sum() + 5.0) / (n + 1),
            lengths.std() + 0.5 if n else 0.5,
            (len(set(words)) + 1.0) / (n + 1) ** 0.8,
            (len(set(lines)) + 0.5) / (len(lines) + 0.5),
            (n + 1.0) / len(lines),
            # Words that end in a letter or a mark of a sentence.
            (np.isin(last, (1, 2, 5, 6)).sum() + 0.5) / (n + 1),
        ]),
    ])


@F.pandas_udf(ArrayType(DoubleType()))
def statistics_udf(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(bytes(t)) for t in texts], dtype=object)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Fitted class densities.  ``factors`` are the inverted Cholesky factors
    of the shrunk covariances, ``offsets`` the log-priors less half the
    log-determinants; both are None when a class has no labelled row."""

    means: np.ndarray | None
    factors: np.ndarray | None
    offsets: np.ndarray | None
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        if self.means is None or not len(x):
            return np.full(len(x), self.prior)
        logs = [
            offset - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1)
            for mean, factor, offset in zip(self.means, self.factors, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def moment_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task and class: the sums of 1, x and x xT, one row per entry."""
    size = 1 + N_STATISTICS
    sums = np.zeros((2, size, size))
    for batch in batches:
        y = np.asarray(batch.column("y"))
        x = np.array(batch.column("x").to_pylist(), dtype=float).reshape(-1, N_STATISTICS)
        x = np.hstack([np.ones((len(x), 1)), x])
        for label in (0, 1):
            sums[label] += x[y == label].T @ x[y == label]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["entry", "value"])


def fit_quality(labelled: DataFrame, shrinkage: float = 0.2) -> QuadraticDiscriminant:
    """Fit on ``x`` (statistics) and ``y`` (0 or 1; rows with other labels are
    left out).

    ``shrinkage`` is the weight of the pooled covariance in each class's own;
    a hundredth of the mean variance is added to the diagonal, so statistics
    that never vary do no harm.  With rows of one class only, every score is
    that class; with none, a half.
    """
    rows = labelled.where("y in (0, 1)").select("x", F.col("y").cast("int").alias("y"))
    entries = rows.mapInArrow(moment_sums, "entry long, value double").groupBy("entry").agg(F.sum("value")).collect()
    size = 1 + N_STATISTICS
    sums = np.zeros(2 * size * size)
    for entry, value in entries:
        sums[entry] = value
    sums = sums.reshape(2, size, size)
    counts = sums[:, 0, 0]
    if not counts.all():
        return QuadraticDiscriminant(None, None, None, float(counts[1] / counts.sum()) if counts.any() else 0.5)
    means = sums[:, 0, 1:] / counts[:, None]
    scatter = sums[:, 1:, 1:] - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(axis=0) / counts.sum()
    # A class with few rows leans on the pooled covariance more.
    weight = (1 - shrinkage) * (counts / (counts + N_STATISTICS))[:, None, None]
    covariances = weight * scatter / counts[:, None, None] + (1 - weight) * pooled
    covariances += np.eye(N_STATISTICS) * (0.01 * np.trace(pooled) / N_STATISTICS + 1e-9)
    lower = np.linalg.cholesky(covariances)
    offsets = np.log(counts / counts.sum()) - np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(axis=1)
    return QuadraticDiscriminant(means, np.linalg.inv(lower), offsets, float(counts[1] / counts.sum()))


def quality_score(model: QuadraticDiscriminant, text: str | Column) -> Column:
    """Score of each whole text, 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([text_statistics(bytes(t)) for t in texts]).reshape(-1, N_STATISTICS)
        return pd.Series(model.score(x))

    return score(utf8(text))


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Fit on the labelled documents outside the held-out third."""
    in_small_batches(documents)
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("labelled_id"), F.col("quality").alias("y"))
    x = documents.where(crc_remainder("doc_id", 3) != 1).select("doc_id", statistics_udf(utf8("text")).alias("x"))
    return fit_quality(x.join(known, x.doc_id == known.labelled_id))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out`` (its label was not
    learned from), ``score`` and ``predicted``.  A null text counts as empty."""
    documents = read_documents(spark, data_dir)
    model = fit_on_labels(documents, read_dataset(spark, data_dir, "labels"))
    return documents.select(
        "doc_id", (crc_remainder("doc_id", 3) == 1).alias("held_out"), quality_score(model, "text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
