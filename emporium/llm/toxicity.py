"""Toxicity scores from a string-kernel support vector machine."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.hashing import WHITE, find_words, slices

DECAY = 0.6
REACH = 5  # steps from the first to the last letter of a subsequence, at most
#: Steps to the second, third and fourth letter of a subsequence, and its weight.
GAPS = [(a, b, c, DECAY ** (c - 3)) for c in range(3, REACH + 1) for b in range(2, c) for a in range(1, b)]
CODES = 32**4
#: Single letters with one other character, but no digit or line end, between each two.
SPELLED = re.compile(rb"(?<![A-Za-z])(?:[A-Za-z][\t -/:-@\[-`{-~]){2,}[A-Za-z](?![A-Za-z])")
NO_LETTERS = re.compile(rb"[^A-Za-z]")

#: 32 kinds of bytes: white space 0, a-z 1 to 26, other ASCII 27, bytes of other letters 28 to 31.
LETTER = np.full(256, 27, np.uint32)
LETTER[WHITE] = 0
LETTER[97:123] = np.arange(1, 27)
LETTER[128:] = 28 + np.arange(128) % 4


def word_norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's feature vector, its subsequences taken as distinct."""
    counts = [np.maximum(lengths + 2 - c, 0) * w * w for _, _, c, w in GAPS]
    return np.sqrt(np.maximum(sum(counts), 1))


def subsequences(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Four-letter subsequences of the words in ``data``, with gaps of up to two letters.

    Yields (place of the letter after the first one, code, weight).  The white
    space around a word counts as a letter, so its two ends are marked.
    """
    letter = LETTER[data]
    white = np.concatenate([[0], np.cumsum(letter == 0, dtype=np.int32)])
    first, second, third = (letter << np.uint32(bits) for bits in (15, 10, 5))
    inside = {}
    for a, b, c, weight in GAPS:
        if c not in inside:  # no white space between the first and the last letter
            inside[c] = np.flatnonzero(white[c : len(letter)] == white[1 : len(letter) - c + 1])
        place = inside[c]
        yield place + 1, first[place] + second[place + a] + third[place + b] + letter[place + c], weight


def normal_text(text: bytes) -> bytes:
    """Join words that are spelled letter by letter, such as ``a b c`` or ``a.b.c``."""
    return SPELLED.sub(lambda found: NO_LETTERS.sub(b"", found[0]), text)


class Landmarks:
    """Words that others are compared with, as columns of feature vectors."""

    def __init__(self, words: list[bytes]):
        data, start, end, _ = find_words([b" " + b" ".join(words)])
        found = [(code, np.searchsorted(start, place, side="right") - 1, weight) for place, code, weight in subsequences(data)]
        self.codes = np.unique(np.concatenate([code for code, _, _ in found]))
        self.row_of = np.full(CODES, len(self.codes), np.int32)
        self.row_of[self.codes] = np.arange(len(self.codes))
        self.features = np.zeros((len(self.codes) + 1, len(words)), np.float32)
        for code, owner, weight in found:
            np.add.at(self.features, (self.row_of[code], owner), weight)
        self.features /= word_norms(end - start).astype(np.float32)

    def kernel(self, words: list[bytes]) -> np.ndarray:
        """Kernel values of each word with every landmark."""
        data, start, end, _ = find_words([b" " + b" ".join(words)])
        out = np.zeros((len(words), self.features.shape[1]), np.float32)
        for place, code, weight in subsequences(data):
            row = self.row_of[code]
            some = np.flatnonzero(row < len(self.codes))
            owner, row = np.searchsorted(start, place[some], side="right") - 1, row[some]
            turn = np.arange(len(owner)) - np.searchsorted(owner, owner)
            for k in range(turn.max(initial=-1) + 1):  # each word once at a time
                now = turn == k
                out[owner[now]] += np.float32(weight) * self.features[row[now]]
        return out / word_norms(end - start)[:, None].astype(np.float32)


class ToxicityModel(NamedTuple):
    """The machine folded into one weight per subsequence, and the scale of its scores."""

    weights: np.ndarray
    bias: float
    scale: np.ndarray

    def word_margins(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The margin of every word, and each text's first word number."""
        data, start, end, first = find_words([b" " + text for text in texts])
        sums = np.zeros(len(data) + 1, np.float32)
        for place, code, weight in subsequences(data):
            sums[place] += np.float32(weight) * self.weights[code]
        if not len(start):
            return np.empty(0), first
        lengths = end - start
        return np.add.reduceat(sums, start) / word_norms(np.arange(lengths.max() + 1))[lengths] + self.bias, first

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """Per text: its three largest word margins, the logarithm of its length, and 1."""
        margins, first = self.word_margins([normal_text(text) for text in texts])
        out = np.full((len(texts), 5), -3.0)
        for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            top = np.sort(np.partition(margins[a:b], max(b - a - 3, 0))[-3:])[::-1] if b > a else margins[:0]
            out[i, : len(top)] = np.maximum(top, -3)
            out[i, 3:] = np.log1p(b - a), 1
        return out

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.scale, -30, 30)))


def _train_machine(points: np.ndarray, signs: np.ndarray, cost: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([points, np.ones((len(points), 1), np.float32)]).astype(np.float64)
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(rounds):
        active = signs * (x @ w) < 1
        xa, ca = x[active], cost[active, None]
        new = np.linalg.solve(ridge + xa.T @ (ca * xa), xa.T @ (ca[:, 0] * signs[active]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_toxicity(texts: list[str | None], toxic: list[int], landmarks: int = 256) -> ToxicityModel:
    """Learn from labelled texts which words make a text toxic.

    A toxic text needs one toxic word, a clean one has none.  The words that
    occur in toxic texts out of proportion stand for these texts; every word of
    the clean texts is a counter-example, hard ones first.  Kernel values with a
    few landmark words of both kinds (Nystroem's method) make the machine linear.
    Last, the scores are scaled to probabilities on the same texts.

    With labels of one kind only, every text scores that kind's share.
    """
    data = [normal_text((text or "").encode()).lower() for text in texts]
    labels = np.array(toxic) == 1
    if labels.all() or not labels.any():
        same = 30.0 if len(labels) and labels.all() else -30.0
        return ToxicityModel(np.zeros(CODES, np.float32), 0.0, np.array([0, 0, 0, 0, same]))
    clean, bad = Counter(), Counter()
    for text, label in zip(data, labels, strict=True):
        (bad if label else clean).update(set(text.split()))
    share = (~labels).sum() / labels.sum()
    weight = {word: n * share / (clean[word] + 1) for word, n in bad.items() if clean[word] <= 0.02 * n * share}
    witness: list[bytes] = []
    for text, label in zip(data, labels, strict=True):
        words = [word for word in set(text.split()) if word in weight] if label else []
        if words:
            witness.append(max(words, key=lambda word: (bad[word] * (clean[word] == 0), weight[word], word)))
    guilty = Counter(witness)
    pool = sorted(clean)
    random = np.random.default_rng(7)
    chosen = [word for word, _ in guilty.most_common(landmarks // 2)]
    chosen += [pool[i] for i in random.permutation(len(pool))[: landmarks - len(chosen)]]
    return _fit_words(data, labels, guilty, pool, chosen)


def _fit_words(
    data: list[bytes], labels: np.ndarray, guilty: Counter, pool: list[bytes], chosen: list[bytes]
) -> ToxicityModel:
    basis = Landmarks(chosen)
    values, vectors = np.linalg.eigh(basis.kernel(chosen).astype(np.float64))
    root = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])
    positive = list(guilty)
    good = basis.kernel(positive) @ root
    hard = pool[:: max(1, len(pool) // 10_000)]
    model = ToxicityModel(np.zeros(CODES, np.float32), 0.0, np.zeros(5))
    for _ in range(3):
        points = np.vstack([good, basis.kernel(hard) @ root])
        signs = np.repeat([1.0, -1.0], [len(good), len(hard)])
        cost = np.concatenate([np.array([guilty[w] for w in positive], float).clip(1, 20), np.full(len(hard), 2.0)])
        w = _train_machine(points, signs, cost)
        model.weights[basis.codes] = basis.features[:-1] @ (root @ w[:-1])
        model = model._replace(bias=float(w[-1]))
        margins = np.concatenate([model.word_margins([b" ".join(pool[i : i + 50_000])])[0] for i in range(0, len(pool), 50_000)])
        hard = list({*hard, *(pool[i] for i in np.argsort(-margins)[:8_000])})
    x = np.concatenate([model.evidence(data[i : i + 200]) for i in range(0, len(data), 200)])
    return model._replace(scale=_fit_scale(x, labels.astype(float)))


def _fit_scale(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on the evidence.

    Newton steps, halved until the penalised loss falls, so they settle also
    where the evidence tells all texts apart.
    """

    def loss(scale: np.ndarray) -> float:
        z = x @ scale
        return float(np.sum(np.logaddexp(0, z) - labels * z) + 0.5e-2 * scale @ scale)

    scale = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(scale))
        step = np.linalg.solve(curve, x.T @ (labels - p) - 1e-2 * scale)
        now = loss(scale)
        while loss(scale + step) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        if np.abs(step).max() <= 1e-9:
            break
        scale = scale + step
    return scale


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = 6_000) -> tuple[list[str | None], list[int]]:
    """At most ``rows`` labelled texts, half of them toxic if there are so many.

    Always the rows with the least hashed ids, so a repeated run learns the same.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    picked = known.where("toxic = 1").orderBy(order).limit(rows // 2).union(
        known.where("toxic = 0").orderBy(order).limit(rows // 2)
    )
    found = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy("doc_id").toArrow()
    return found.column("text").to_pylist(), found.column("toxic").to_pylist()


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score``, 0 to 1, and ``predicted``, 1 from ``threshold`` on, to doc_id.

    Whole texts are read; NULL, empty and blank ones get the lowest score.  One
    row per row of ``documents``, repeated ones too; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in slices(batch.column(1).to_pylist()):
                found = model.scores(run)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(run)), pa.array(found)], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
