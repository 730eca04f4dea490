"""Toxicity of documents by a linear-chain conditional random field over their words.

The field has two states per word, clean and toxic. Its features are whole
words and word beginnings, so it knows inflected forms that it never saw.
Labels exist for documents only; words get theirs from features that
are far more frequent in toxic documents than in clean ones, in changing company.
The marginals of forward-backward give a score per word. A document's score
follows from the number of toxic words to expect by them, against the length of
the text, so a single doubtful word in a long clean text does not decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
PREFIXES = range(4, 9)
SEGMENT = 32  # words of a training sequence


def features(word: str) -> list[str]:
    """The word as a whole, then its beginnings, longest first."""
    return ["=" + word] + [word[:n] for n in reversed(PREFIXES) if len(word) > n]


def telling_features(toxic: list[list[str]], clean: list[list[str]], share: float = 0.9, least: int = 5, errors: float = 5.0) -> list[str]:
    """Features that words of toxic documents have far more often than words of clean ones.

    With both classes brought to equal size, at least ``share`` of a feature's
    words lie in toxic documents, and their number is ``errors`` standard errors
    above chance; a word counts once per document. Clean
    documents may hold it too, and how much it says is left to the field. Each
    must follow at least ``least`` different words: what is merely part of a
    passage that toxic documents share always follows the same one. A beginning
    counts only if ``least`` different words have it, as else the whole word says
    as much.
    """
    support, against, spread = Counter(), Counter(), [0, 0]
    for side, (counts, texts) in enumerate(((support, toxic), (against, clean))):
        for words in texts:
            distinct = set(words)
            spread[side] += len(distinct)
            counts.update(f for w in distinct for f in features(w))
    scale = spread[0] / max(spread[1], 1)
    chance = spread[0] / max(sum(spread), 1)

    def tells(n: int, others: int) -> bool:
        excess, total = n - chance * (n + others), n + others
        return n >= share * (n + scale * others) and excess >= errors * (total * chance * (1 - chance)) ** 0.5

    before = {f: set() for f, n in support.items() if n >= least and tells(n, against[f])}
    endings = {f: set() for f in before}
    for words in toxic:
        for last, word in zip(["", *words], words):
            for feature in features(word):
                if feature in before:
                    before[feature].add(last)
                    endings[feature].add(word)
    return sorted(f for f in before if len(before[f]) >= least and (f[0] == "=" or len(endings[f]) >= least))


class _FeatureOf(dict):
    """Word to the number of the first of its features that a model has, or -1; remembers what it looked up."""

    def __init__(self, index: dict[str, int]):
        self._index = index

    def __missing__(self, word: str) -> int:
        value = self[word] = next((self._index[f] for f in features(word) if f in self._index), -1)
        return value


class ToxicSpans:
    """A conditional random field over the states clean (0) and toxic (1)."""

    def __init__(self, chosen: list[str]):
        self.index = {f: i for i, f in enumerate(chosen)}
        self.weights = np.zeros(len(chosen))
        self.bias = 0.0
        self.steps = np.zeros((2, 2))
        self.decision = np.array([0.0, 1.0, -1.0])  # of a document: constant, log of toxic words, log of all words
        self.feature_of = _FeatureOf(self.index)
        self.gaps: dict[int, np.ndarray] = {}  # of the fitted field, by number of words

    def __reduce__(self):
        return _restored, (list(self.index), self.weights, self.bias, self.steps, self.decision)

    def fit(self, found: np.ndarray, labels: np.ndarray, weight: np.ndarray, rounds: int = 80, rate: float = 0.2,
            penalty: float = 1e-2) -> "ToxicSpans":
        """Maximise the likelihood of ``labels`` for segments ``found`` of feature numbers, each counted ``weight`` times.

        -1 stands for a word without features, -2 for a place after the text's end, which is always clean.
        """
        if not len(found) or not len(self.weights):
            return self
        self.gaps.clear()
        size, length = weight.sum(), found.shape[1]
        inside, many = found != -2, weight[:, None]
        seen_steps = np.array([[(((labels[:, :-1] == a) & (labels[:, 1:] == b)) * many).sum() for b in (0, 1)] for a in (0, 1)])
        moments = [np.zeros(len(self.weights) + 5), np.zeros(len(self.weights) + 5)]
        for turn in range(1, rounds + 1):
            emitted = self.bias + np.where(found >= 0, self.weights[found], 0.0)
            node = np.stack([np.ones_like(emitted), np.exp(emitted) * inside], axis=2)
            step = np.exp(self.steps)
            ahead, back = np.empty_like(node), np.ones_like(node)
            ahead[:, 0] = node[:, 0] / node[:, 0].sum(1, keepdims=True)
            for t in range(1, length):
                ahead[:, t] = ahead[:, t - 1] @ step * node[:, t]
                ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
            for t in range(length - 2, -1, -1):
                back[:, t] = (back[:, t + 1] * node[:, t + 1]) @ step.T
                back[:, t] /= back[:, t].sum(1, keepdims=True)
            marginal = ahead * back
            marginal = (marginal / marginal.sum(2, keepdims=True))[:, :, 1]
            pairs = ahead[:, :-1, :, None] * step * (back * node)[:, 1:, None, :]
            pairs = (pairs / pairs.sum((2, 3), keepdims=True) * many[:, :, None, None]).sum((0, 1))
            error = (labels - marginal) * many
            gradient = np.concatenate([
                np.bincount(found[found >= 0], error[found >= 0], len(self.weights)), [error.sum()], (seen_steps - pairs).ravel()]) / size
            gradient -= penalty / size * np.concatenate([self.weights, [self.bias], self.steps.ravel()])
            for k, power in enumerate((1, 2)):
                moments[k] = (0.9, 0.999)[k] * moments[k] + (0.1, 0.001)[k] * gradient**power
            move = rate * moments[0] / (1 - 0.9**turn) / (np.sqrt(moments[1] / (1 - 0.999**turn)) + 1e-8)
            self.weights += move[:-5]
            self.bias += move[-5]
            self.steps += move[-4:].reshape(2, 2)
        return self

    def _gap(self, words: int) -> np.ndarray:
        """Potentials from one word to another with ``words`` words without features between them."""
        if words in self.gaps:
            return self.gaps[words]
        step, length = np.exp(self.steps), words
        between, power = np.eye(2), step * np.array([1.0, np.exp(self.bias)])
        while words:
            if words & 1:
                between = between @ power
                between /= between.sum()
            power = power @ power
            power /= power.sum()
            words >>= 1
        self.gaps[length] = between @ step
        return self.gaps[length]

    def marginals(self, at: list[int], found: list[int], length: int) -> np.ndarray:
        """Probability of the toxic state for the words at positions ``at``, out of ``length`` words.

        Words without features all look the same, so runs of them are a power of one matrix.
        """
        node = np.stack([np.ones(len(at)), np.exp(self.bias + self.weights[found])], axis=1)
        if len(self.gaps) > 100_000:
            self.gaps.clear()
        gaps = [self._gap(b - a - 1) for a, b in zip([-1, *at], [*at, length])]
        # Before the first word any state may stand; a virtual clean word keeps the form of a step.
        ahead, back = np.empty_like(node), np.empty_like(node)
        state = np.array([1.0, 0.0])
        for i in range(len(at)):
            state = state @ gaps[i] * node[i]
            state = ahead[i] = state / state.sum()
        state = gaps[-1] @ np.array([1.0, 0.0])
        for i in range(len(at) - 1, -1, -1):
            back[i] = state / state.sum()
            state = gaps[i] @ (back[i] * node[i])
        both = ahead * back
        return both[:, 1] / both.sum(1)

    def _toxic_words(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Positions of the words with features, and their probabilities of being toxic."""
        if len(self.feature_of) > 1_000_000:
            self.feature_of.clear()
        found = list(map(self.feature_of.__getitem__, words))
        at = [i for i, f in enumerate(found) if f >= 0] if max(found, default=-1) >= 0 else []
        return at, self.marginals(at, [found[i] for i in at], len(words)) if at else np.zeros(0)

    def fit_decision(self, texts: list[list[str]], toxic: np.ndarray, common: float, penalty: float = 1e-4) -> "ToxicSpans":
        """Learn how many toxic words, out of how many, make a document toxic, where a share of ``common`` of all documents is."""
        if len(set(toxic)) < 2:
            return self
        x = np.array([_amounts(self._toxic_words(words)[1], len(words)) for words in texts])
        share = np.where(toxic == 1, common / toxic.mean(), (1 - common) / (1 - toxic.mean())) / len(toxic)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ self.decision, -30, 30)))
            slope = x.T @ (share * (toxic - p)) - penalty * self.decision
            curve = (x * (share * p * (1 - p))[:, None]).T @ x + penalty * np.eye(3)
            self.decision = self.decision + np.clip(np.linalg.solve(curve, slope), -1, 1)
        return self

    def score(self, text: str) -> tuple[float, list[tuple[int, int]]]:
        """Probability that the text is toxic, and the offsets of words that probably are."""
        words = WORD.findall(text.lower())
        at, p = self._toxic_words(words)
        if not at:
            return 0.0, []
        score = float(1 / (1 + np.exp(-np.clip(_amounts(p, len(words)) @ self.decision, -30, 30))))
        if not (p >= 0.5).any():
            return score, []
        offsets = [m.span() for m in WORD.finditer(text)]
        return score, [offsets[i] for i, q in zip(at, p) if q >= 0.5 and i < len(offsets)]


def _amounts(p: np.ndarray, words: int) -> np.ndarray:
    return np.array([1.0, np.log(p.sum() + 0.01), np.log(words + 50)])


def _restored(chosen: list[str], weights: np.ndarray, bias: float, steps: np.ndarray, decision: np.ndarray) -> ToxicSpans:
    model = ToxicSpans(chosen)
    model.weights, model.bias, model.steps, model.decision = weights, bias, steps, decision
    return model


def fitted(toxic: list[list[str]], clean: list[list[str]], common: float | None = None) -> ToxicSpans:
    """A field and a decision learnt from the words of toxic and of clean documents.

    ``common`` is the share of toxic documents among all, by default that of the documents given.
    Words with a telling feature are labelled toxic in toxic documents only.
    """
    model = ToxicSpans(telling_features(toxic, clean))
    segments: Counter = Counter()
    for label, texts in ((1, toxic), (0, clean)):
        for words in texts:
            found = [model.feature_of[w] for w in words]
            found += [-2] * (-len(found) % SEGMENT)
            segments.update((label * (max(s) >= 0), *s) for s in zip(*[iter(found)] * SEGMENT))
    rows = np.array(list(segments), int).reshape(-1, SEGMENT + 1)
    found = rows[:, 1:]
    model.fit(found, (found >= 0) * rows[:, :1], np.array(list(segments.values()), float))
    if common is None:
        common = len(toxic) / max(len(toxic) + len(clean), 1)
    return model.fit_decision(toxic + clean, np.repeat([1, 0], [len(toxic), len(clean)]), common)


def train(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> ToxicSpans:
    """Fit the field to at most ``sample`` toxic and ``sample`` clean documents of ``labels(doc_id, toxic)``."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = None
    for value in (0, 1):
        some = known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = some if chosen is None else chosen.unionByName(some)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", F.lower("text").alias("text")).distinct()
    texts: dict[int, list[list[str]]] = {0: [], 1: []}
    for toxic, text in zip(*(c.to_pylist() for c in rows.toArrow().columns)):
        texts[toxic].append(WORD.findall(text or ""))
    common = known.where("toxic IN (0, 1)").agg(F.avg("toxic")).first()[0]
    return fitted(texts[1], texts[0], common)


def toxicity(docs: DataFrame, model: ToxicSpans, threshold: float = 0.7) -> DataFrame:
    """Score each row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``score`` from 0 to 1, ``predicted`` (1 from
    ``threshold`` on) and ``spans``, the offsets of toxic words. NULL and empty
    texts score 0; repeated rows give equal rows.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array([int(s >= threshold) for s, _ in found], pa.int32()),
                 pa.array([",".join(f"{a}:{b}" for a, b in spans) for _, spans in found], pa.string())],
                ["doc_id", "score", "predicted", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        scored, "doc_id long, score double, predicted int, spans string")


def held_out(doc_id: Column) -> Column:
    """The third of all ids that never trains the model; a NULL id is not in it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return toxicity(docs, train(docs, labels)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "spans")
