"""A text-quality classifier learnt from trusted good texts and unlabelled ones.

Good texts are easy to trust; a fair sample of bad ones is hard to get. So the
classifier never sees a bad label. It minimises the non-negative unbiased risk
of positive-unlabelled learning: the loss of unlabelled texts as bad ones, less
the part that good texts among them are expected to add, which must not fall
below zero. The share of good texts among the unlabelled is estimated first,
from all of them; only the fitting uses a sample.

Inputs are properties of the text alone: how its characters of different
classes follow each other, and how varied its words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.words import slices, text_or_empty

#: Character classes: lower case, capital, digit, space, line break, symbol, punctuation, beyond ASCII.
_CLASS = np.full(256, 7, np.uint8)
_CLASS[:128] = 6
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[[9, 11, 12, 13, 32]], _CLASS[10] = 0, 1, 2, 3, 4
_CLASS[[ord(c) for c in "#*$%&|<>"]] = 5

#: Texts of each kind, trusted and unlabelled, that the classifier is fitted on at most.
SAMPLE_ROWS = 10_000


def features(text: str) -> np.ndarray:
    """Shares of the 64 pairs of adjacent character classes, then word measures; all zero for an empty text."""
    out = np.zeros(70, np.float32)
    classes = _CLASS[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    if len(classes) > 1:
        out[:64] = np.bincount(classes[:-1] * 8 + classes[1:], minlength=64) / (len(classes) - 1)
    words = text.split()
    if n := len(words):
        pairs, lines = list(zip(words, words[1:])), text.split("\n")
        out[64:] = (
            np.log1p(n) / 5, np.log1p(len(text) / n), len(set(words)) / n, len(set(pairs)) / max(1, len(pairs)),
            sum(a == b for a, b in pairs) / n, len(set(lines)) / len(lines),
        )
    return out


@dataclass
class QualityModel:
    """One hidden layer over standardised features; ``score`` is the chance that a text is good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    #: The share of good texts among the unlabelled that the fit assumed.
    prior: float = 0.5

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -4, 4)

    def logit(self, inputs: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        return np.tanh(inputs @ w + b) @ v + c[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logit(self.inputs(x)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _descend(model: QualityModel, good: np.ndarray, unlabelled: np.ndarray, prior: float | None, epochs: int, seed: int = 3) -> None:
    """Adam on the non-negative risk under ``prior``; without one, on telling the two samples apart."""
    rng, size, step = np.random.default_rng(seed), 256, 0
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights]
    for epoch in range(epochs):
        for _ in range(max(25, max(len(good), len(unlabelled)) // size)):
            p, u = good[rng.integers(0, len(good), size)], unlabelled[rng.integers(0, len(unlabelled), size)]
            x = np.concatenate([p, u])
            w, b, v, c = model.weights
            hidden = np.tanh(x @ w + b)
            s = _sigmoid(hidden @ v + c[0])
            if prior is None:
                d = np.concatenate([s[:size] - 1, s[size:]]) / size
            else:
                as_bad = lambda z: -np.log(np.maximum(1 - z, 1e-7)).mean()
                if as_bad(s[size:]) - prior * as_bad(s[:size]) >= 0:
                    d = np.concatenate([prior * (s[:size] - 1) - prior * s[:size], s[size:]]) / size
                else:  # the estimate of the bad texts' loss fell below zero: step back up
                    d = np.concatenate([prior * s[:size], -s[size:]]) / size
            back = np.outer(d, v) * (1 - hidden**2)
            step += 1
            for i, g in enumerate((x.T @ back + 1e-4 * w, back.sum(0), hidden.T @ d + 1e-4 * v, np.array([d.sum()]))):
                m, r = moments[i]
                m += 0.1 * (g - m)
                r += 0.01 * (g * g - r)
                model.weights[i] = model.weights[i] - 0.01 * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(r / (1 - 0.99**step)) + 1e-8)


def _new_model(x: np.ndarray, hidden: int = 12, seed: int = 5) -> QualityModel:
    rng = np.random.default_rng(seed)
    weights = [rng.standard_normal((x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden), rng.standard_normal(hidden) * 0.1, np.zeros(1)]
    return QualityModel(x.mean(0), np.maximum(x.std(0), 1e-3), weights)


@dataclass
class Separator:
    """Tells good texts from unlabelled ones; ``shares`` of ``n_good`` further good texts score at least ``thresholds``."""

    model: QualityModel
    thresholds: np.ndarray
    shares: np.ndarray
    n_good: int

    def reached(self, x: np.ndarray) -> np.ndarray:
        """How many of the thresholds each text reaches."""
        return np.searchsorted(self.thresholds, self.model.score(x), side="right")


def fit_separator(good: np.ndarray, unlabelled: np.ndarray, further_good: np.ndarray) -> Separator:
    model = _new_model(np.concatenate([good, unlabelled]))
    _descend(model, model.inputs(good), model.inputs(unlabelled), None, epochs=6)
    scores = np.sort(model.score(further_good))
    thresholds = np.quantile(scores, np.linspace(0, 0.6, 61))
    return Separator(model, thresholds, 1 - np.searchsorted(scores, thresholds) / len(scores), len(scores))


def estimate_prior(separator: Separator, counts: np.ndarray) -> float:
    """Share of good texts among the unlabelled, of which ``counts[k]`` reach k thresholds.

    Any set of texts holds at least this share of its good part among the
    unlabelled, so the smallest ratio of the two kinds' shares above a
    threshold bounds it from above.
    """
    above = counts[::-1].cumsum()[::-1][1:] / counts.sum()
    margin = sum(np.sqrt(np.log(20) / (2 * n)) for n in (counts.sum(), separator.n_good))
    best = np.argmin((above + margin) / separator.shares)
    return float(np.clip(above[best] / separator.shares[best], 0.05, 0.98))


def fit_quality(good: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 15) -> QualityModel:
    """Features of trusted good texts and of unlabelled ones to a model. Without either, every text scores 0.5."""
    model = _new_model(np.concatenate([good, unlabelled, np.zeros((1, 70), np.float32)]))
    model.prior = prior
    if not len(good) or not len(unlabelled):
        model.weights = [np.zeros_like(w) for w in model.weights]
        return model
    _descend(model, model.inputs(good), model.inputs(unlabelled), prior, epochs)
    return model


def held_out(doc_id: Column) -> Column:
    """Rows kept for measuring the classifier: the CRC-32 of the id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _half(doc_id: str = "doc_id") -> Column:
    """0 or 1, by the id's hash."""
    return F.pmod(F.xxhash64(doc_id), F.lit(2)).cast("int")


def unlabelled_prior(docs: DataFrame, labelled: DataFrame, separators: dict[int, Separator]) -> float:
    """Share of good texts among all documents not ``labelled`` (doc_id) and not held out.

    ``separators[h]`` scores the documents of half h and was fitted on the other
    half, so no text is judged by a separator that has seen it. Only counts
    reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x, half = np.stack([features(t) for t in batch.column("text").to_pylist()]), batch.column("half").to_numpy()
            reached = np.zeros(len(x), np.int32)
            for h, separator in separators.items():
                reached[half == h] = separator.reached(x[half == h])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("half"), pa.array(reached)], ["doc_id", "half", "reached"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.where(~held_out(F.col("doc_id"))).select("doc_id", _half().alias("half"), text_or_empty().alias("text")).where(F.col("half").isin(*separators))
    scored = rows.mapInArrow(run, f"doc_id {kind}, half int, reached int")
    counts = {h: np.zeros(len(s.thresholds) + 1) for h, s in separators.items()}
    for row in scored.join(labelled, "doc_id", "left_anti").groupBy("half", "reached").count().collect():
        counts[row["half"]][row["reached"]] = row["count"]
    priors = [(estimate_prior(separators[h], n), n.sum()) for h, n in counts.items() if n.sum()]
    return float(sum(prior * n for prior, n in priors) / sum(n for _, n in priors)) if priors else 0.5


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` texts labelled good and as many without a label, none of them held out.

    The rows are those whose ids hash lowest, so reruns take the same ones.
    Labels without a document, null ids and null labels are passed over. The
    share of good texts is estimated from all unlabelled texts, not the sample.
    Where every text has a label, all serve as unlabelled ones, their labels ignored.
    """
    order, ids = F.xxhash64("doc_id"), docs.select("doc_id").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    first = lambda rows: rows.select("doc_id").orderBy(order, "doc_id").limit(sample_rows)
    good = first(labels.where((F.col("quality") == 1) & ~held_out(F.col("doc_id"))).join(ids, "doc_id", "left_semi"))
    labelled = labels.select("doc_id")
    if ids.join(labelled, "doc_id", "left_anti").isEmpty():
        labelled = labelled.limit(0)
    unlabelled = first(ids.join(labelled, "doc_id", "left_anti"))
    sample = good.withColumn("good", F.lit(True)).unionByName(unlabelled.withColumn("good", F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = np.stack([features(t) for t in batch.column("text").to_pylist()])
            columns = [*(batch.column(c) for c in ("doc_id", "good", "half")), pa.array([r.tobytes() for r in x], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "good", "half", "x"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    # At most twice sample_rows ids, so every task can hold them.
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(sample.withColumn("half", _half())), "doc_id").select("doc_id", "good", "half", "text")
    rows = texts.mapInArrow(run, f"doc_id {kind}, good boolean, half int, x binary").toPandas().sort_values(["doc_id", "x"])
    stacked = lambda part: np.stack([np.frombuffer(x, np.float32) for x in part.x]) if len(part) else np.zeros((0, 70), np.float32)
    good, unlabelled, separators = rows[rows.good], rows[~rows.good], {}
    for h in (0, 1):
        parts = good[good.half != h], unlabelled[unlabelled.half != h], good[good.half == h]
        if all(map(len, parts)):
            separators[h] = fit_separator(*map(stacked, parts))
    prior = unlabelled_prior(docs, labelled, separators) if separators else 0.5
    return fit_quality(stacked(good), stacked(unlabelled), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).

    Null text counts as empty and is scored too. Repeated rows each give a row;
    further columns are ignored; no rows give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.score(np.stack([features(t) for t in batch.column("text").to_pylist()]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores, pa.float64()), pa.array(scores >= 0.5, pa.int32())], ["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), text_or_empty().alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double, predicted int")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least 0.5."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.score(np.stack([features(t or "") for t in batch.column(at).to_pylist()]))
            yield batch.filter(pa.array(scores >= 0.5))

    return docs.mapInArrow(run, docs.schema)
