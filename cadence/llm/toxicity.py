"""A toxicity detector trained from confirmed toxic examples and unlabelled text.

Text without a toxic label is not known to be clean, so it is treated as what it is: a mixture in
which a known share, the class prior, is toxic. Training minimises the non-negative
positive-unlabelled risk: the loss of calling unlabelled text toxic, less what its toxic share adds
to that, never counted below zero; plus the loss of missing the confirmed examples.

Features are whole words and the first letters of words, which also catch inflected forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm import hashes
from cadence.llm.batches import bounded
from cadence.session import scratch_path, ship_package

BEGINNINGS = (4, 5, 6)  # bytes
SLOT_BITS = 20
PART_BYTES = 1 << 20  # of text looked at together; its features take some thirty times as much


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text with the text's number, repeats included."""
    raw, offsets = hashes.text_bytes(column)
    starts, ends, whole, firsts = hashes.words(raw, offsets, hashes.FOLDED_CODES)
    text = np.repeat(np.arange(len(column)), np.diff(firsts))
    found, owners = [whole], [text]
    value = np.zeros(len(starts), np.uint64)
    for i, power in enumerate(hashes.powers(max(BEGINNINGS))):
        inside = starts + i < ends
        at = np.minimum(starts + i, max(0, len(raw) - 1))
        value += np.where(inside, hashes.FOLDED_CODES[raw[at]] * power, np.uint64(0))
        if i + 1 in BEGINNINGS:
            found.append(hashes.mix(value[inside] + np.uint64(i + 1)))
            owners.append(text[inside])
    return np.concatenate(found), np.concatenate(owners)


@dataclass
class Features:
    """A list of features with a table to find them by their hashes."""

    names: np.ndarray

    def __post_init__(self):
        self.table = np.zeros(1 << SLOT_BITS, np.int32)
        self.table[self._slots(self.names)] = np.arange(len(self.names))

    @staticmethod
    def _slots(names: np.ndarray) -> np.ndarray:
        return (names >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def present(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The listed features that each text has: text number and feature number, each pair once."""
        if not len(self.names):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        names, texts = text_features(column)
        at = self.table[self._slots(names)]
        hit = np.flatnonzero(self.names[at] == names)
        pairs = np.unique(texts[hit] * len(self.names) + at[hit])
        return pairs // len(self.names), pairs % len(self.names)


@dataclass
class Detector:
    features: Features
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability-like score of each text; one without known features gets that of the bias."""
        texts, features = self.features.present(column)
        return sigmoid(self.bias + np.bincount(texts, self.weights[features], minlength=len(column)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(texts: np.ndarray, features: np.ndarray, positive: np.ndarray, size: int, prior: float,
          rounds: int = 600, rate: float = 0.03, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear model by the non-negative positive-unlabelled risk.

    ``texts`` and ``features`` list the features that each text has; ``positive`` marks the confirmed
    examples. All texts together serve as the unlabelled ones. Uses the logistic loss and Adam.
    """
    weights = np.zeros(size + 1)
    weights[-1] = np.log(prior / (1 - prior))
    moments = np.zeros((2, size + 1))
    n, share = len(positive), positive / max(1, positive.sum())
    for step in range(1, rounds + 1):
        score = sigmoid(weights[-1] + np.bincount(texts, weights[features], minlength=n))
        loss = -np.log1p(-np.minimum(score, 1 - 1e-12))  # of calling each text toxic if it is clean
        push = score / n - prior * share * score
        if loss.mean() >= prior * (share * loss).sum():
            push -= prior * share * (1 - score)
        else:  # below zero the clean part is overfitted: step back on it alone
            push = -push
        gradient = np.append(np.bincount(features, push[texts], minlength=size), push.sum()) + decay * weights
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        weights -= rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit(examples: DataFrame, features: int = 500) -> Detector:
    """Train on ``examples`` (text, toxic: 1 where confirmed, null where nobody looked), some ten thousand at most.

    Only features in five confirmed examples and one in a hundred or more are looked at, and of these the
    ``features`` that are most typical of them, at least three times as common there as in all text. The class
    prior is the share of confirmed examples among labelled ones. Without any, all texts score near 0.
    """
    ship_package(examples.sparkSession)
    rows = examples.select(F.coalesce("text", F.lit("")).alias("text"),
                           F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("positive"))
    looked_at, confirmed = examples.agg(F.count("toxic"), F.count_if(F.col("toxic") == 1)).first()
    if not confirmed:
        return Detector(Features(np.empty(0, np.uint64)), np.empty(0), -10.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, limit=PART_BYTES):
            names, texts = text_features(batch.column("text"))
            order = np.lexsort((texts, names))
            names, texts = names[order], texts[order]
            once = np.r_[True, (names[1:] != names[:-1]) | (texts[1:] != texts[:-1])] if len(names) else []
            names, n = np.unique(names[once], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n)], ["name", "n"])

    least = max(5, confirmed / 100)
    known = (rows.filter("positive").mapInArrow(count, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= least).toPandas())
    candidates = Features(np.sort(known["name"].to_numpy(np.int64).view(np.uint64)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, limit=PART_BYTES):
            texts, found = candidates.present(batch.column("text"))
            ends = np.searchsorted(texts, np.arange(batch.num_rows), side="right")
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(found.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("positive"), lists], ["positive", "features"])

    table = rows.mapInArrow(look_up, "positive boolean, features array<int>").toArrow()
    positive = table.column("positive").to_numpy()
    lists = table.column("features").combine_chunks()
    texts = np.repeat(np.arange(len(positive)), lists.value_lengths().to_numpy())
    found = lists.flatten().to_numpy()
    size = len(candidates.names)
    inside = np.bincount(found, positive[texts], minlength=size) / max(1, positive.sum())
    overall = np.bincount(found, minlength=size) / max(1, len(positive))
    typical = inside * np.log((inside + 1e-9) / (overall + 1e-9))
    typical[inside < 3 * overall] = 0
    top = np.argsort(-typical, kind="stable")[:features]
    top = np.sort(top[typical[top] > 0])
    number = np.full(size, -1)
    number[top] = np.arange(len(top))
    use = number[found] >= 0
    weights, bias = train(texts[use], number[found[use]], positive.astype(float), len(top),
                          min(0.9, confirmed / looked_at))
    return Detector(Features(candidates.names[top]), weights, bias)


def score(documents: DataFrame, detector: Detector, column: str = "score") -> DataFrame:
    """``documents`` with the detector's score (0 to 1) of every whole text; null counts as empty."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(detector)  # a few thousand weights

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        parts = bounded([pa.RecordBatch.from_arrays([texts], ["text"])], limit=PART_BYTES)
        return pa.array(np.concatenate([shared.value.score(part.column("text")) for part in parts] or [[]]))

    return documents.withColumn(column, rate("text"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, from which no label is learnt."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def training_texts(documents: DataFrame, labels: DataFrame, most: int = 20_000, others: float = 0.05) -> DataFrame:
    """text and toxic to train on, as a table in the scratch folder: bounded samples, the same in every run.

    Up to ``most`` labelled documents outside the held-out quarter, and for each of them ``others`` of all documents
    outside it as unlabelled text, with a null label. They are chosen by a hash of doc_id before any text is read.
    Labels of "not toxic" are better evidence than no label, so most texts have one where there are enough.
    """
    spark = documents.sparkSession
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
    known = known.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    share = min(1.0, others * min(most, known.count()) / max(1, documents.count()))
    by_chance = ~held_out(F.col("doc_id")) & (F.pmod(F.xxhash64("doc_id", F.lit("others")), F.lit(1 << 20)) < share * (1 << 20))
    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(F.broadcast(chosen), "doc_id", "left").filter(F.col("toxic").isNotNull() | by_chance))
    path = scratch_path(spark, "training-texts")
    rows.select("text", "toxic").write.parquet(path)
    return spark.read.parquet(path)


def scored(documents: DataFrame, detector: Detector, threshold: float = 0.3) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from ``threshold`` on).

    Null texts score as empty ones do; repeated rows give repeated results.
    """
    rows = score(documents.select("doc_id", "text"), detector)
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                       (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, detector: Detector, threshold: float = 0.3) -> DataFrame:
    """``documents`` with all columns, without those that score ``threshold`` or more."""
    return score(documents, detector, "__score").filter(F.col("__score") < threshold).drop("__score")
