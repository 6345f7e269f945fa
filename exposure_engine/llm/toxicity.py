"""Toxic texts by a subsequence-kernel support vector machine with landmarks.

Two words are alike when they share letters in the same order, even with other letters between
them: the kernel counts common triples of letters that lie within SPAN letters, each gap
weighing less. So an insult is still recognised with letters inserted, dropped or appended.
Landmarks are words that stand in toxic training texts far more often than in clean ones;
kernel values against them place every word in a small space (the Nyström method), where a
linear support vector machine is fitted. A few toxic words make a text toxic, so its TOP most
toxic words stand for it, in training as in scoring.

Landmark vectors and the machine's weights combine into one weight for each letter triple, so
scoring a word takes time in proportion to its length.

Defined results: null and empty texts, and words under three letters, are as clean as can be;
without labels of both kinds every score is the share of toxic labels (0 without any).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.llm.bpe import slices

SPAN = 6
GAP = 0.6
LANDMARKS = 160
TOP = 3
_WORD = re.compile(r"[\w*@$'.-]+")
MOST_WORDS = 600_000  # word scores that a task remembers
_STEPS = [(a, b, GAP ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]


def distinct_words(text: str | None) -> set[str]:
    """Lower-cased words, cut at blanks and at punctuation that nobody puts in place of letters."""
    return set(_WORD.findall((text or "").lower()))


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes (1 to 31) of all words in a row, and the word each belongs to. ASCII punctuation is left out."""
    points = np.frombuffer("\n".join(words).encode("utf-32-le", "replace"), np.uint32)
    owner = np.cumsum(points == 10)
    code = np.where((points >= 97) & (points <= 122), points - 96, np.where((points >= 48) & (points <= 57), 27, np.where(points > 127, 28 + points % 4, 0))).astype(np.int64)
    return code[code > 0], owner[code > 0]


def triples(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Word numbers, letter-triple codes and weights of all subsequences of three letters."""
    code, owner = letters(words)
    for a, b, weight in _STEPS:
        inside = np.flatnonzero(owner[b:] == owner[: len(owner) - b]) if len(owner) > b else np.zeros(0, np.int64)
        yield owner[inside], (code[inside] << 10) | (code[inside + a] << 5) | code[inside + b], weight


def scales(words: list[str]) -> np.ndarray:
    """One over the length of each word's vector if its triples all differ; 0 for words without triples."""
    n = np.bincount(letters(words)[1], minlength=len(words))
    square = sum(np.maximum(n - b, 0) * weight**2 for _, b, weight in _STEPS)
    return np.where(square > 0, 1 / np.sqrt(np.maximum(square, 1e-9)), 0.0)


def vectors(words: list[str], only: np.ndarray | None = None) -> np.ndarray:
    """Scaled triple vectors, dense over the triples in `only` (all of them without it)."""
    place = np.full(1 << 15, -1)
    place[only if only is not None else np.arange(1 << 15)] = np.arange(len(only) if only is not None else 1 << 15)
    out = np.zeros((len(words), place.max() + 1), np.float32)
    for word, triple, weight in triples(words):
        kept = place[triple] >= 0
        np.add.at(out, (word[kept], place[triple[kept]]), weight)
    return out * scales(words)[:, None]


class ToxicWords(NamedTuple):
    table: np.ndarray  # a weight for each letter triple
    bias: float
    slopes: np.ndarray  # these two turn the scores of a text's top words into a likelihood
    level: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        total = np.zeros(len(words))
        for word, triple, weight in triples(words):
            total += np.bincount(word, self.table[triple] * weight, len(words))
        return total * scales(words) + self.bias

    def likelihoods(self, tops: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(tops @ self.slopes + self.level, -30, 30)))


def top_scores(scores: np.ndarray) -> np.ndarray:
    """The TOP largest scores of a text's words, largest first; -1 for missing ones."""
    padded = np.maximum(np.concatenate((scores, np.full(TOP, -1.0))), -1.0)
    return -np.sort(np.partition(-padded, TOP - 1)[:TOP])[:TOP]


def squared_hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        active = y * (x @ w) < 1
        a = x[active] * weight[active, None]
        new = np.linalg.solve(a.T @ x[active] + penalty * np.eye(x.shape[1]), a.T @ y[active])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def fit(texts: list[list[str]], labels: np.ndarray, landmarks: int = LANDMARKS, rounds: int = 3, seed: int = 5) -> ToxicWords:
    """Fit on the distinct words of each text and its label."""
    share = labels.mean() if len(labels) else 0.0
    if not 0 < share < 1:
        return ToxicWords(np.zeros(1 << 15), 0.0, np.zeros(TOP), 30.0 if share else -30.0)
    toxic, clean, seen = Counter(), Counter(), set()
    for words, label in zip(texts, labels):
        longest = set(sorted(words, key=len)[-3:])  # copies of a text share all of these, and count once
        if not label or not longest <= seen:
            (toxic if label else clean).update(words)
        if label:
            seen |= longest
    lift = {w: n * (1 - share) / (share * (clean[w] + 0.5)) for w, n in toxic.items() if n > 1 and len(w) > 2}
    telling = sorted((w for w in lift if lift[w] > 8), key=lambda w: (-toxic[w] * np.log(lift[w]), w))[:landmarks]
    telling = telling or [w for w, _ in toxic.most_common(landmarks)]
    own = vectors(telling)
    used = np.flatnonzero(own.any(0))
    own = own[:, used].astype(float)
    values, axes = np.linalg.eigh(own @ own.T)
    kept = values > 1e-3 * max(values.max(), 1e-9)
    project = own.T @ axes[:, kept] / np.sqrt(values[kept])  # triples to landmark space

    rng = np.random.default_rng(seed)
    known = sorted(clean)
    others = [known[i] for i in rng.permutation(len(known))[:20_000]]
    first = set(telling)
    positive = [w for words, label in zip(texts, labels) if label for w in words if w in first]
    negative = others
    model = ToxicWords(np.zeros(1 << 15), 0.0, np.zeros(TOP), 0.0)
    everything = sorted(set().union(*texts))
    number = {w: i for i, w in enumerate(everything)}
    places = [np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in texts]
    for _ in range(rounds):
        words = [*positive, *negative]
        x = np.column_stack((np.concatenate([vectors(words[i : i + 5000], used) @ project for i in range(0, len(words), 5000)]), np.ones(len(words))))
        y = np.repeat([1.0, -1.0], [len(positive), len(negative)])
        w = squared_hinge(x, y, np.where(y > 0, len(negative) / len(positive), 1.0), 1.0)
        table = np.zeros(1 << 15)
        table[used] = project @ w[:-1]
        model = ToxicWords(table, float(w[-1]), np.zeros(TOP), 0.0)
        known_scores = np.concatenate([model.word_scores(everything[i : i + 50_000]) for i in range(0, len(everything), 50_000)])
        scores = [known_scores[at] for at in places]
        best = [words[int(x.argmax())] if words else "" for words, x in zip(texts, scores)]
        positive = [w for w, label in zip(best, labels) if label and w]
        negative = [*others, *(w for w, label in zip(best, labels) if not label and w)]
    x = np.column_stack((np.stack([top_scores(s) for s in scores]), np.ones(len(texts))))
    line, ridge = np.zeros(TOP + 1), np.diag([0.1] * TOP + [1e-6])
    for _ in range(100):  # logistic regression by damped Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        line -= np.clip(np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - labels) + ridge @ line), -1, 1)
    return model._replace(slopes=line[:-1], level=float(line[-1]))


def fit_sample(sample: DataFrame) -> ToxicWords:
    """Fit on the columns text and label of a bounded sample, of which Spark's driver gets distinct words."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b, 0):
                yield pa.record_batch([pa.array([sorted(distinct_words(t)) for t in part.column(0).to_pylist()], pa.list_(pa.string())), part.column(1)], ["words", "label"])

    rows = sample.select("text", F.col("label").cast("int").alias("label")).mapInArrow(of_task, "words array<string>, label int").toPandas()
    return fit([list(w) for w in rows["words"]], rows["label"].to_numpy(float))


def with_toxicity(documents: DataFrame, model: ToxicWords, text: str = "text", score: str = "score") -> DataFrame:
    """`documents` with the double column `score`, in place of one of that name."""
    documents = documents.drop(score)
    sent = documents.sparkSession.sparkContext.broadcast(tuple(model))  # a fixed size
    names = [*documents.columns, score]

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, at = ToxicWords(*sent.value), names.index(text)
        known: dict[str, float] = {}
        for b in batches:
            for part in slices(b, at):
                texts = [distinct_words(t) for t in part.column(at).to_pylist()]
                new = list(set().union(*texts) - known.keys())
                if len(known) + len(new) > MOST_WORDS:
                    known, new = {}, list(set().union(*texts))
                for i in range(0, len(new), 50_000):
                    known.update(zip(new[i : i + 50_000], own.word_scores(new[i : i + 50_000]).tolist()))
                tops = [top_scores(np.fromiter(map(known.__getitem__, words), float, len(words))) for words in texts]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own.likelihoods(np.reshape(tops, (-1, TOP))))], names)

    schema = documents.withColumn(score, F.lit(0.0)).schema
    return documents.mapInArrow(of_task, schema)
