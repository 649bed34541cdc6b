"""Toxicity by a chain of linear classifiers.

Each category has a logistic model over the words of a text.  The models stand in a fixed
order, and each later one also sees the probabilities that the earlier ones
gave.  In training those come from models that did not see the row (out-of-fold), so a
later model learns how far to trust them.

Features are whole words and the first five letters of longer ones, which also catches
inflected forms.  The models are fitted on a bounded sample of labelled rows; every text is
scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.textops import Words, mix, pick, small_batches
from shelfcast.session import join_path, ship_by_value

#: Labelled rows used for training, at most; the rows with the smallest hashed ids.
TRAIN_ROWS = 8_000
FOLDS = 4
#: A text is rejected from this probability of the last category on.
THRESHOLD = 0.5
#: Hashed features are numbers below this; so many that words hardly ever share one.
SPACE = 1 << 31
STEM = 5
#: A feature is used if its count among positive rows is this many standard deviations from chance.
SIGNAL = 3.0
#: and if the logarithm of its odds among them differs by this much.
CONTRAST = 1.0
#: Features of fewer training rows are left out from the start.
LEAST_ROWS = 3
#: Share of marked words from which a toxic text counts as heavily toxic.
HEAVY = 0.02


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every distinct word and stem of each text; case and outer punctuation do not count."""
    w = Words(pc.utf8_lower(texts.fill_null("")))
    letter = (w.raw >= 0x80) | ((w.raw >= 97) & (w.raw <= 122)) | ((w.raw >= 48) & (w.raw <= 57))
    w.ink &= letter
    # A word is what is left between its first and last letter; stems end before the sixth code point.
    seen = np.concatenate([[0], np.cumsum(w.ink)])
    full = seen[w.end] > seen[w.start]
    start, end, text = w.start[full], w.end[full], w.text[full]
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    head = w.ink & ((w.raw & 0xC0) != 0x80)
    heads = np.concatenate([[0], np.cumsum(head)])
    w.start, w.end = start, end
    whole = w.hashes()
    bounds = np.concatenate([[0], start, [len(w.raw)]])
    nth = heads[1:] - np.repeat(heads[bounds[:-1]], np.diff(bounds))
    long_ = heads[end] - heads[start] > STEM
    w.ink = w.ink & (nth <= STEM)
    stem = w.hashes()[long_]
    feature = np.concatenate([whole, mix(stem + np.uint64(1))]) % np.uint64(SPACE)
    key = np.unique(np.concatenate([text, text[long_]]) * SPACE + feature.astype(np.int64))
    return key // SPACE, key % SPACE


@dataclass
class Linear:
    """Logistic regression on the presence of chosen features, plus dense inputs."""

    features: np.ndarray
    weights: np.ndarray
    dense: np.ndarray
    bias: float

    def score(self, rows: np.ndarray, features: np.ndarray, extra: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.features, features)
        at[at == len(self.features)] = 0
        hit = self.features[at] == features if len(self.features) else np.zeros(len(features), bool)
        total = np.bincount(rows[hit], self.weights[at[hit]], minlength=len(extra)) if hit.any() else np.zeros(len(extra))
        return 1 / (1 + np.exp(-np.clip(total + extra @ self.dense + self.bias, -30, 30)))


def fit_linear(rows: np.ndarray, features: np.ndarray, extra: np.ndarray, y: np.ndarray, steps: int = 300) -> Linear:
    """Choose the features that tell positives apart and fit their weights by gradient steps (Adam)."""
    n, positive = len(y), max(int(y.sum()), 1)
    used, inverse = np.unique(features, return_inverse=True)
    count = np.bincount(inverse, minlength=len(used))
    found = np.bincount(inverse, y[rows], minlength=len(used))
    expected = count * positive / max(n, 1)
    # a feature's scale is its log-odds, so that strong marks need small weights
    odds = np.log((found + 0.5) / (positive + 1)) - np.log((count - found + 0.5) / (n - positive + 1))
    chosen = (np.abs(found - expected) > SIGNAL * np.sqrt(expected + 0.25)) & (np.abs(odds) > CONTRAST)
    place = np.cumsum(chosen) - 1
    keep = chosen[inverse]
    row, column, scale = rows[keep], place[inverse[keep]], odds[chosen]
    value = scale[column]
    size = len(scale)
    theta = np.zeros(size + extra.shape[1] + 1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.bincount(row, value * theta[column], minlength=n) + extra @ theta[size:-1] + theta[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / max(n, 1)
        gradient = np.concatenate([np.bincount(column, value * error[row], minlength=size), extra.T @ error, [error.sum()]])
        gradient[:-1] += 1e-4 * theta[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Linear(used[chosen], theta[:size] * scale, theta[size:-1], float(theta[-1]))


def fit_chain(rows: np.ndarray, features: np.ndarray, labels: Sequence[np.ndarray], folds: int = FOLDS) -> list[Linear]:
    """One model per category, in order; ``labels`` holds a 0/1 array per category."""
    n = len(labels[0]) if labels else 0
    fold, extra, chain = np.arange(n) % folds, np.zeros((n, 0)), []
    for k, y in enumerate(labels):
        chain.append(fit_linear(rows, features, extra, y))
        if k + 1 == len(labels):
            break
        unseen = np.zeros(n)
        for f in range(folds):
            inside = fold != f
            number = np.cumsum(inside) - 1
            mine = inside[rows]
            model = fit_linear(number[rows[mine]], features[mine], extra[inside], y[inside])
            unseen[~inside] = model.score(rows, features, extra)[~inside]
        extra = np.column_stack([extra, unseen])
    return chain


def score_chain(chain: Sequence[Linear], rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
    extra = np.zeros((n, 0))
    for model in chain:
        extra = np.column_stack([extra, model.score(rows, features, extra)])
    return extra


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        rows, features = text_features(batch.column(1))
        cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        packed = [features[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(packed, pa.binary()), batch.column(2).cast(pa.int32())],
                                         names=["doc_id", "features", "toxic"])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS) -> list[Linear]:
    """Fit the chain on documents that ``labels`` (``doc_id``, ``toxic`` 0/1) covers.

    The categories grade the label: *mild* and *heavy* toxic texts, by the share of their
    features that the labelled sample holds almost only in toxic texts, and *toxic* last.
    Rows with a NULL label do not train.  Without labelled rows the chain rejects nothing.
    """
    ship_by_value("shelfcast.llm")
    known = pick(labels, "doc_id", "toxic").filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    found = pick(docs, "doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic").mapInArrow(
        _featured, "doc_id long, features binary, toxic int").collect()
    # In hashed order, so that folds do not follow a pattern in the ids.
    found.sort(key=lambda r: (int(mix(np.array([r.doc_id]).astype(np.uint64))[0]), bytes(r.features)))
    each = [np.frombuffer(r.features, np.int32) for r in found]
    toxic = np.array([float(r.toxic) for r in found])
    del found
    rows = np.repeat(np.arange(len(each), dtype=np.int32), [len(x) for x in each])
    features = np.concatenate([np.zeros(0, np.int32), *each])
    _, place, count = np.unique(features, return_inverse=True, return_counts=True)
    common = count[place] >= LEAST_ROWS
    rows, features, place = rows[common], features[common], place[common]
    marked = np.bincount(place, toxic[rows], minlength=len(count)) > 0.9 * count
    share = np.bincount(rows, marked[place], minlength=len(each)) / np.maximum([len(x) for x in each], 1)
    heavy = toxic * (share >= HEAVY)
    return fit_chain(rows, features, [toxic - heavy, heavy, toxic])


def score_toxicity(docs: DataFrame, chain: Sequence[Linear], threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, a probability per category and ``rejected``.

    A NULL or empty text has no features and gets the base rate of each category; repeated
    rows score alike; an empty table gives no rows; other columns are ignored.
    """
    ship_by_value("shelfcast.llm")
    models = list(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            p = score_chain(models, *text_features(batch.column(1)), batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), *[pa.array(c) for c in p.T], pa.array(p[:, -1] >= threshold)],
                                             names=["doc_id", "p_mild", "p_heavy", "p_toxic", "rejected"])

    return pick(docs, "doc_id", "text").mapInArrow(score, "doc_id long, p_mild double, p_heavy double, p_toxic double, rejected boolean")


def drop_toxic(docs: DataFrame, chain: Sequence[Linear], threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with all columns, without the rows that ``score_toxicity`` rejects."""
    ship_by_value("shelfcast.llm")
    models, column = list(chain), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, column):
            p = score_chain(models, *text_features(batch.column(column)), batch.num_rows)
            yield batch.filter(pa.array(p[:, -1] < threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a chain fitted on the labelled ones."""
    docs = spark.read.parquet(join_path(tables_dir, "documents.parquet"))
    return score_toxicity(docs, train_toxicity(docs, spark.read.parquet(join_path(tables_dir, "labels.parquet"))))
