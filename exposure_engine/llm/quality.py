"""Text quality by a factorisation machine.

A text's features are its words, hashed into BUCKETS and weighted by their share, and bands of
its structure: how much of it is capitals, digits, punctuation, line breaks or letters beyond
ASCII, how long its words and lines are, how often it repeats words, and its length. The model adds
a weight for each feature and, for each pair of features, the product of their low-rank
vectors. The sum over all pairs takes linear time: half of (sum of vectors) squared minus the
sum of squared vectors.

Defined results: null and empty texts get the score of a text without words; without labels
of both kinds every score is the share of good labels (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.llm.bpe import slices
from exposure_engine.llm.worker import release
from exposure_engine.llm.words import word_hashes

BUCKETS = 1 << 15
BANDS = 12
RANK = 4
_CLASS = np.full(256, 4, np.uint8)  # 0 lower case, 1 capitals, 2 digits, 3 blanks, 4 punctuation, 5 beyond ASCII, 6 line feeds
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 5
_CLASS[[9, 11, 12, 13, 32]], _CLASS[10] = 3, 6
_STATS = 10


class Features(NamedTuple):
    """Sparse rows: row i has the features index[first[i]:first[i + 1]] with those values."""

    index: np.ndarray
    value: np.ndarray
    first: np.ndarray


def features(texts: pa.Array) -> Features:
    """Features of every text; a row has one band of each statistic, and its distinct word buckets."""
    n = len(texts)
    words = word_hashes(texts)
    keys = np.sort((words.owner << 15) | (words.hashes >> np.uint64(49)).astype(np.int64))
    start = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(np.append(start, len(keys)))
    owner, bucket = keys[start] >> 15, keys[start] & (BUCKETS - 1)
    distinct = np.bincount(owner, minlength=n)
    counts = np.zeros((n, 7))
    for i, t in enumerate(texts.cast(pa.binary()).to_pylist()):
        for at in range(0, len(t or b""), 1 << 22):
            counts[i] += np.bincount(_CLASS[np.frombuffer(t[at : at + (1 << 22)], np.uint8)], minlength=7)
    size, letters = np.maximum(counts.sum(1), 1), np.maximum(counts[:, [0, 1, 5]].sum(1), 1)
    total = np.maximum(words.counts, 1)
    stats = np.stack([
        counts[:, 1] / letters, counts[:, 2] / size, counts[:, 4] / size * 2, counts[:, 5] / size, 20 * counts[:, 6] / size,
        1 - distinct / total, letters / total / 20, counts[:, 4] / total / 4, np.log1p(words.counts) / 12, np.log1p(size / (1 + counts[:, 6])) / 12,
    ], 1)
    band = np.minimum((np.sqrt(np.clip(stats, 0, 1)) * BANDS).astype(np.int64), BANDS - 1) + BUCKETS + BANDS * np.arange(_STATS)
    rows = np.concatenate((owner, np.repeat(np.arange(n), _STATS)))
    order = np.argsort(rows, kind="stable")
    index = np.concatenate((bucket, band.ravel()))[order]
    value = np.concatenate((times / total[owner], np.full(n * _STATS, 1.0)))[order]
    return Features(index, value.astype(np.float32), np.concatenate(([0], np.cumsum(distinct + _STATS))))


class FactorisationMachine(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, x: Features) -> np.ndarray:
        """The likelihood of label 1 of every row."""
        return 1 / (1 + np.exp(-np.clip(self._parts(x)[0], -30, 30)))

    def _parts(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.vectors[x.index] * x.value[:, None]
        sums = np.add.reduceat(scaled, x.first[:-1])
        pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, x.first[:-1])).sum(1)
        return self.bias + np.add.reduceat(self.weights[x.index] * x.value, x.first[:-1]) + pairs, sums, scaled


def fit(x: Features, labels: np.ndarray, passes: int = 12, batch: int = 256, rate: float = 0.02, shrink: float = 1e-4, seed: int = 3) -> FactorisationMachine:
    """Logistic loss, minimised by Adam over random batches."""
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    size = BUCKETS + BANDS * _STATS
    params = np.zeros((size, 1 + RANK), np.float32)
    bias = float(np.log(share / (1 - share)))
    if 0 < labels.sum() < len(labels):
        params[:, 1:] = rng.normal(0, 0.05, (size, RANK))
        mean, square, step = np.zeros_like(params), np.zeros_like(params), 0
        for _ in range(passes):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                lengths = x.first[rows + 1] - x.first[rows]
                first = np.concatenate(([0], np.cumsum(lengths)))
                take = np.arange(first[-1]) + np.repeat(x.first[rows] - first[:-1], lengths)
                part = Features(x.index[take], x.value[take], first)
                model = FactorisationMachine(bias, params[:, 0], params[:, 1:])
                out, sums, scaled = model._parts(part)
                error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - labels[rows]) / len(rows)
                by = (np.repeat(error, lengths) * part.value)[:, None]
                slope = np.concatenate((by, by * (np.repeat(sums, lengths, 0) - scaled)), 1)
                used, inverse = np.unique(part.index, return_inverse=True)
                grad = shrink * params[used]
                for f in range(1 + RANK):
                    grad[:, f] += np.bincount(inverse, slope[:, f], len(used))
                step += 1
                mean[used] = 0.9 * mean[used] + 0.1 * grad
                square[used] = 0.99 * square[used] + 0.01 * grad**2
                params[used] -= rate * (mean[used] / (1 - 0.9**step)) / (np.sqrt(square[used] / (1 - 0.99**step)) + 1e-6)
                bias -= rate * float(error.sum())
    return FactorisationMachine(bias, params[:, 0].copy(), params[:, 1:].copy())


def fit_sample(sample: DataFrame) -> FactorisationMachine:
    """Fit on the columns text and label of a bounded sample. Tasks turn texts into features;
    Spark's driver gets those alone."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b, 0):
                x = features(part.column(0))
                lists = [pa.ListArray.from_arrays(pa.array(x.first, pa.int32()), pa.array(v)) for v in (x.index.astype(np.int32), x.value)]
                yield pa.record_batch([part.column(1), *lists], ["label", "index", "value"])

    rows = sample.select("text", "label").mapInArrow(of_task, "label int, index array<int>, value array<float>").toArrow().combine_chunks()
    index, value = (rows.column(c).combine_chunks() for c in ("index", "value"))
    first = np.concatenate(([0], np.cumsum(index.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))))
    return fit(Features(index.flatten().to_numpy().astype(np.int64), value.flatten().to_numpy(), first), rows.column("label").to_numpy().astype(float))


def with_quality(documents: DataFrame, model: FactorisationMachine, text: str = "text", score: str = "score") -> DataFrame:
    """`documents` with the double column `score`, in place of one of that name."""
    documents = documents.drop(score)
    sent = documents.sparkSession.sparkContext.broadcast(tuple(model))  # a fixed size
    names = [*documents.columns, score]

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        own = FactorisationMachine(*sent.value)
        at = names.index(text)
        for b in batches:
            for part in slices(b, at):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own.scores(features(part.column(at))).astype(float))], names)

    schema = documents.withColumn(score, F.lit(0.0)).schema
    return documents.mapInArrow(of_task, schema)
