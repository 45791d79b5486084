"""A classifier chain over document labels.

Categories are predicted one after the other.  Each linear model sees the
text's features and the probabilities of all earlier categories.  For training,
those probabilities come from models that did not see the row (out-of-fold), so
later models learn how far earlier ones can be trusted on new text.

Models are fitted on a bounded sample of labelled documents; scoring covers
every whole text, partition by partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.native import read_table
from starloom.llm.word_codes import LOWER, coded_words, mixed
from starloom.llm.workers import send_package

_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


@dataclass(frozen=True)
class Settings:
    """Parameters of the fit.

    most_rows bounds the labelled documents that models are fitted on (about
    4 KB each on the driver).  Features of fewer than least_texts of them, or with less than
    least_evidence of a link to the label, get no weight.
    """

    most_rows: int = 8_000
    folds: int = 3
    features: int = 1 << 20
    least_texts: int = 10
    least_evidence: float = 25.0
    penalty: float = 1e-4
    steps: int = 60


def features(text: str | None, count: int) -> np.ndarray:
    """Numbers of the words, and of the first four bytes of words, that a text holds."""
    data = (text or "").encode().translate(LOWER, _MARKS)
    codes, starts, ends = coded_words(data)
    if not len(codes):
        return np.empty(0, np.int64)
    letters = np.frombuffer(data + b"    ", np.uint8)
    stems = np.zeros(len(codes), np.uint64)
    for i in range(4):
        stems = stems << np.uint64(8) | np.where(starts + i < ends, letters[starts + i], 0).astype(np.uint64)
    return np.unique(np.concatenate([codes, mixed(stems + np.uint64(1 << 40))]) % np.uint64(count)).astype(np.int64)


@dataclass
class Model:
    """A logistic model over binary text features and the log-odds of earlier categories."""

    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, found: np.ndarray, lengths: np.ndarray, odds: np.ndarray) -> np.ndarray:
        """One value for each text; `found` holds all texts' features in turn, `odds` a row for each text."""
        totals = np.concatenate([[0.0], np.cumsum(self.weights[found])])
        ends = np.cumsum(lengths)
        return _sigmoid(totals[ends] - totals[ends - lengths] + odds @ self.earlier + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_odds(p: np.ndarray) -> np.ndarray:
    return np.log(np.clip(p, 1e-3, 1 - 1e-3) / np.clip(1 - p, 1e-3, 1 - 1e-3))


def fit(texts: list[np.ndarray], odds: np.ndarray, labels: np.ndarray, settings: Settings) -> Model:
    """Full-gradient descent with a step of its own for each weight (Adagrad); both label values weigh the same."""
    found = np.concatenate([*texts, np.empty(0, np.int64)])
    held, rate = np.bincount(found, minlength=settings.features), labels.mean() if len(labels) else 0.5
    labelled = np.bincount(found, np.repeat(labels, [len(t) for t in texts]), settings.features)
    # Squared standard deviations between a feature's positive texts and what chance would give it.
    evidence = (labelled - held * rate) ** 2 / np.maximum(held * rate * (1 - rate), 1e-9)
    common = (held >= settings.least_texts) & (evidence >= settings.least_evidence)
    lengths = np.array([common[t].sum() for t in texts], np.int64)
    found = found[common[found]]
    model = Model(np.zeros(settings.features), np.zeros(odds.shape[1]), 0.0)
    squares = np.full(settings.features + odds.shape[1] + 1, 1e-8)
    share = np.where(labels > 0, labels.sum(), (1 - labels).sum()) * 2
    for _ in range(settings.steps):
        error = (model.probability(found, lengths, odds) - labels) / share
        slope = np.concatenate([np.bincount(found, np.repeat(error, lengths), settings.features) + settings.penalty * model.weights,
                                error @ odds, [error.sum()]])
        squares += slope**2
        step = 0.3 * slope / np.sqrt(squares)
        model.weights -= step[:settings.features]
        model.earlier -= step[settings.features:-1]
        model.bias -= step[-1]
    return model


def fitted(docs: DataFrame, labels: DataFrame, categories: list[str], settings: Settings = Settings()) -> list[Model]:
    """One model for each of the 0/1 columns `categories` of labels, in that order; none without any labelled document.

    docs has doc_id and text, labels doc_id.  Rows with a null category are left
    out.  The documents to learn from are drawn by their ids, at most
    settings.most_rows of them, so only their texts are ever fetched.
    """
    send_package(docs.sparkSession)
    complete = labels.dropna(subset=["doc_id", *categories]).select("doc_id", *categories)
    drawn = (complete.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id", *categories)
             .limit(settings.most_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t, settings.features) for t in batch.column("text").to_pylist()]
            yield batch.drop_columns(["text"]).append_column("found", pa.array(found, pa.list_(pa.int64())))

    schema = ", ".join(f"{c} int" for c in categories)
    rows = sample.select("text", *(F.col(c).cast("int").alias(c) for c in categories)).mapInArrow(
        describe, f"{schema}, found array<long>").toPandas()
    if not len(rows):
        return []
    texts, odds = [np.asarray(t, np.int64) for t in rows["found"]], np.zeros((len(rows), 0))
    folds, models = np.arange(len(rows)) % settings.folds, []
    for number, name in enumerate(categories):
        labels = rows[name].to_numpy(float)
        models.append(fit(texts, odds, labels, settings))
        if number < len(categories) - 1:
            unseen = np.zeros(len(rows))
            for fold in range(settings.folds):
                inside, outside = np.flatnonzero(folds == fold), np.flatnonzero(folds != fold)
                model = fit([texts[i] for i in outside], odds[outside], labels[outside], settings)
                held_out = [texts[i] for i in inside]
                unseen[inside] = model.probability(np.concatenate([*held_out, np.empty(0, np.int64)]),
                                                   np.array([len(t) for t in held_out], np.int64), odds[inside])
            odds = np.column_stack([odds, _log_odds(unseen)])
    return models


def scored(docs: DataFrame, models: list[Model], categories: list[str], settings: Settings = Settings()) -> DataFrame:
    """doc_id and p_<category> for every row; a null or empty text gets the models' base rates.  Without models all are null."""
    send_package(docs.sparkSession)
    if not models:
        return docs.select(F.col("doc_id").cast("long"), *(F.lit(None).cast("double").alias(f"p_{c}") for c in categories))
    chain = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t, settings.features) for t in batch.column("text").to_pylist()]
            lengths, odds, out = np.array([len(f) for f in found], np.int64), np.zeros((len(found), 0)), []
            joined = np.concatenate([*found, np.empty(0, np.int64)])
            for model in chain.value:
                out.append(model.probability(joined, lengths, odds))
                odds = np.column_stack([odds, _log_odds(out[-1])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, out)],
                                             ["doc_id", *(f"p_{c}" for c in categories)])

    schema = ", ".join(f"p_{c} double" for c in categories)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, f"doc_id long, {schema}")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.4) -> DataFrame:
    """Probability of junk and of toxic content for every document, and whether it counts as toxic."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    categories = ["junk", "toxic"]
    models = fitted(docs, labels, categories)
    return scored(docs, models, categories).withColumn("toxic", F.col("p_toxic") >= threshold)
