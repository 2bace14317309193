"""A quality classifier for documents: a factorisation machine over words, structure and metadata.

Each document is a sparse vector of hashed word shares, structure statistics of its
text and numeric metadata columns.  The model adds a weight per feature and a low-rank
weight per pair of features.  The pairs cost no more than the features, since
``sum over pairs <v_i, v_j> x_i x_j = ((sum v_i x_i)^2 - sum (v_i x_i)^2) / 2``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketledger.llm.quality_rules import ROWS_AT_ONCE, repeated_words, text_measures
from ticketledger.llm.tables import with_own_names
from ticketledger.llm.words import word_hashes

STRUCTURE = ("log_words", "symbol_share", "dup_line_share", "repeat_share", "shouted_share", "mean_word_chars")


@dataclass
class Rows:
    """Sparse feature rows: the features of row r are those from ``bounds[r]`` to ``bounds[r + 1]``."""

    bounds: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.bounds[rows] - bounds[:-1], sizes) + np.arange(bounds[-1])
        return Rows(bounds, self.index[at], self.value[at])


def word_rows(texts: pa.Array, buckets: int) -> Rows:
    """Word counts by hash bucket, each row scaled to length one; a text without words has no features."""
    words, bounds = word_hashes(texts)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys, counts = np.unique(row * buckets + (words % np.uint64(buckets)).astype(np.int64), return_counts=True)
    row, value = keys // buckets, np.sqrt(counts)
    norm = np.sqrt(np.bincount(row, value**2, len(bounds) - 1))
    return Rows(np.searchsorted(row, np.arange(len(bounds))), keys % buckets, value / norm[row])


def structure_rows(texts: pa.Array) -> np.ndarray:
    """One row of structure statistics per text; all zero for a text without words."""
    n_words, repeats = repeated_words(texts)
    chars, symbols, dup_lines, lines, shouted = text_measures(texts).T
    words = np.maximum(n_words, 1)
    lines = np.maximum(lines, 1)
    return np.column_stack(
        [np.log1p(n_words), symbols / np.maximum(chars, 1), dup_lines / lines, repeats / words, shouted / lines, chars / words]
    )


@dataclass
class FactorizationMachine:
    """Weights of a trained model.  Dense features follow the word buckets, standardised and clipped."""

    buckets: int
    mean: np.ndarray
    scale: np.ndarray
    factors: int = 8
    bias: float = 0.0
    linear: np.ndarray = field(init=False)
    pairs: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        size = self.buckets + len(self.mean)
        self.linear = np.zeros(size)
        self.pairs = np.random.default_rng(7).normal(0, 0.05, (size, self.factors))

    def rows(self, words: Rows, dense: np.ndarray) -> Rows:
        """Join word features and dense features; a missing (NaN) value counts as the mean."""
        dense = np.clip(np.nan_to_num((dense - self.mean) / self.scale, nan=0.0), -4, 4) / 2
        count, width = dense.shape
        bounds = words.bounds + np.arange(count + 1) * width
        index, value = np.zeros(bounds[-1], np.int64), np.zeros(bounds[-1])
        own = (bounds[1:, None] - width + np.arange(width)).ravel()
        index[own], value[own] = np.tile(self.buckets + np.arange(width), count), dense.ravel()
        rest = np.ones(len(index), bool)
        rest[own] = False
        index[rest], value[rest] = words.index, words.value
        return Rows(bounds, index, value)

    def raw(self, rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each row; also its factor sums and the factor terms, which training reuses."""
        terms = self.pairs[rows.index] * rows.value[:, None]
        sums = np.add.reduceat(terms, rows.bounds[:-1], axis=0)
        squares = np.add.reduceat(terms**2, rows.bounds[:-1], axis=0)
        linear = np.add.reduceat(self.linear[rows.index] * rows.value, rows.bounds[:-1])
        return self.bias + linear + (sums**2 - squares).sum(axis=1) / 2, sums, terms

    def score(self, rows: Rows) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(rows)[0], -30, 30)))

    def fit(self, rows: Rows, labels: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.1, decay: float = 1e-4) -> None:
        """Logistic loss, minimised in shuffled batches with per-weight step sizes."""
        order = np.random.default_rng(11)
        seen_linear, seen_pairs, seen_bias = np.full(self.linear.shape, 1e-4), np.full(self.pairs.shape, 1e-4), 1e-4
        for _ in range(epochs):
            for some in np.array_split(order.permutation(len(labels)), max(1, len(labels) // batch)):
                part = rows.take(some)
                raw, sums, terms = self.raw(part)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[some]) / len(some)
                spread = np.repeat(np.arange(len(some)), np.diff(part.bounds))
                pull = (error[spread] * part.value)[:, None]
                step_linear, step_pairs = decay * self.linear / len(some), decay * self.pairs / len(some)
                np.add.at(step_linear, part.index, pull[:, 0])
                np.add.at(step_pairs, part.index, pull * (sums[spread] - terms))
                seen_linear += step_linear**2
                seen_pairs += step_pairs**2
                seen_bias += error.sum() ** 2
                self.linear -= rate * step_linear / np.sqrt(seen_linear)
                self.pairs -= rate * step_pairs / np.sqrt(seen_pairs)
                self.bias -= rate * error.sum() / np.sqrt(seen_bias)


def _dense(batch: pa.RecordBatch) -> np.ndarray:
    """Structure statistics, then the logarithm of each metadata column (null: missing)."""
    extra = [np.log1p(np.maximum(column.cast(pa.float64()).to_numpy(zero_copy_only=False), 0)) for column in batch.columns[2:]]
    return np.column_stack([structure_rows(batch.column(1)), *extra])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_AT_ONCE):
            yield whole.slice(at, ROWS_AT_ONCE)


def train_classifier(
    labelled: DataFrame, label: str, key: str, text: str = "text", metadata: tuple[str, ...] = (), sample_rows: int = 8000, buckets: int = 4096
) -> FactorizationMachine:
    """Fit a model on at most ``sample_rows`` labelled documents, chosen by a hash of their ``key``.

    Rows with a null label are left out.  Their features are computed on the executors;
    the driver receives at most ``buckets`` numbers for each sampled document.  Without any
    labelled row, every document scores one half.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words, dense = word_rows(batch.column(1), buckets), _dense(batch)
            bounds = pa.array(words.bounds, pa.int32())
            width = pa.array(np.arange(len(dense) + 1) * dense.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.ListArray.from_arrays(bounds, pa.array(words.index, pa.int32())),
                    pa.ListArray.from_arrays(bounds, pa.array(words.value, pa.float32())),
                    pa.ListArray.from_arrays(width, pa.array(dense.ravel(), pa.float64())),
                ],
                ["label", "index", "value", "dense"],
            )

    known = labelled.where(F.col(label).isNotNull())
    place = F.xxhash64(key)
    last = known.select(place.alias("place")).orderBy("place").limit(sample_rows).agg(F.max("place")).first()[0]
    chosen = known.where(place <= F.lit(last)).select(F.col(label).cast("double").alias("label"), F.col(text).alias("text"), *metadata)
    chosen = chosen.limit(sample_rows)
    table = chosen.mapInArrow(features, "label double, index array<int>, value array<float>, dense array<double>").toArrow()
    width = len(STRUCTURE) + len(metadata)
    if not table.num_rows:
        return FactorizationMachine(buckets, np.zeros(width), np.ones(width))
    columns = {name: table.column(name).combine_chunks() for name in table.column_names}
    index = columns["index"]
    words = Rows(np.concatenate([[0], np.cumsum(index.value_lengths().to_numpy())]), index.flatten().to_numpy().astype(np.int64), columns["value"].flatten().to_numpy())
    dense = columns["dense"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    filled = np.where(np.isfinite(dense), dense, np.nan)
    filled = np.where(np.isnan(filled).all(axis=0), 0.0, filled)
    model = FactorizationMachine(buckets, np.nanmean(filled, axis=0), np.nanstd(filled, axis=0) + 1e-3)
    model.fit(model.rows(words, dense), columns["label"].to_numpy())
    return model


def score_documents(docs: DataFrame, model: FactorizationMachine, keys: list[str], text: str = "text", metadata: tuple[str, ...] = ()) -> DataFrame:
    """The ``keys`` columns of every document with its ``score``: the probability of label 1.

    Null and empty texts are scored by their structure and metadata.  The model has a fixed
    size, whatever the number of documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in _slices(batches):
            scores = model.score(model.rows(word_rows(batch.column(1), model.buckets), _dense(batch)))
            fields = batch.column(0).flatten()
            yield pa.RecordBatch.from_arrays([*fields, pa.array(scores, pa.float64())], [*names, "score"])

    names = [f"k{i}" for i in range(len(keys))]
    packed = F.struct(*(docs[key].alias(name) for key, name in zip(keys, names)))
    slim = docs.select(packed.alias("keys"), docs[text].alias("text"), *(docs[name].alias(f"m{i}") for i, name in enumerate(metadata)))
    types = {field.name: field.dataType.simpleString() for field in slim.schema["keys"].dataType.fields}
    scored = slim.mapInArrow(score, ", ".join([*(f"{name} {kind}" for name, kind in types.items()), "score double"]))
    return scored.withColumnsRenamed(dict(zip(names, keys)))


def keep_documents(docs: DataFrame, model: FactorizationMachine, least: float = 0.5, text: str = "text", metadata: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, unchanged."""
    own, names = with_own_names(docs)
    of = {name: own_name for own_name, name in names.items()}
    scored = score_documents(own, model, own.columns, of[text], tuple(of[name] for name in metadata))
    return scored.where(F.col("score") >= least).select(*(F.col(own_name).alias(name) for own_name, name in names.items()))
