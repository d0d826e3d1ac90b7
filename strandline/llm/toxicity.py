"""Toxic spans by a linear-chain conditional random field.

A token is background or toxic; the chance of each depends on its neighbours'
state and on its own features, which are its spelling and its first letters.
The field learns from labelled tokens: those of toxic documents whose features
hardly occur in clean ones.  Forward-backward marginals give each token's
chance to be toxic; their sum over a document gives the document's score.

Most tokens carry no feature that the field knows.  A stretch of them moves the
chain on by a power of one fixed matrix, so only the few tokens with known
features are visited, and results equal those of a pass over every token.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w+")
#: Lengths of the word beginnings that serve as features.
STEMS = (3, 4, 5, 6, 7, 8)
#: Labelled documents of either class that the field learns from, and the
#: longest text among them.
SAMPLE_DOCS = 3_000
SAMPLE_CHARS = 20_000
#: A feature counts if this share of toxic documents has it, and if it is this
#: many times as common in them as in clean ones.
LEAST_SHARE = 0.01
LEAST_RATIO = 12.0
#: Least evidence (the G statistic) that its commonness isn't by chance among
#: the many features tried.
LEAST_EVIDENCE = 24.0
#: Tokens on either side of a labelled token that the field learns from.
CONTEXT = 6
STEPS = 150


def features(word: str) -> list[str]:
    """A word's features; the whole word is marked by an ending."""
    return [word[:n] for n in STEMS if len(word) >= n] + [word + "$"]


@dataclass(frozen=True)
class Field:
    """Weights of the toxic state against background, whose own are 0.

    ``moves[a, b]`` is the weight of going from state ``a`` to ``b``, ``bias``
    that of a toxic token, ``weights`` those of features.  ``slope`` and
    ``offset`` turn the expected number of toxic tokens into a score.
    """

    moves: np.ndarray
    bias: float
    weights: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, word: str) -> float | None:
        """The sum of a word's known weights; None if it has none."""
        found = [self.weights[f] for f in features(word) if f in self.weights]
        return sum(found) if found else None


class Tagger:
    """Marginals and scores of whole texts under one field."""

    KEPT_WORDS = 500_000

    def __init__(self, field: Field):
        self.field = field
        step = np.exp(field.moves) * np.array([1.0, np.exp(field.bias)])
        self.values, self.vectors = np.linalg.eig(step)
        self.inverse = np.linalg.inv(self.vectors)
        self.values = self.values / self.values.max()
        self.known: dict[str, float | None] = {}
        self.powers: dict[int, np.ndarray] = {}

    def gap(self, tokens: int) -> np.ndarray:
        """The matrix of a stretch of tokens without known features."""
        if tokens not in self.powers:
            if len(self.powers) > 10_000:
                self.powers = {}
            self.powers[tokens] = (self.vectors * self.values**tokens) @ self.inverse
        return self.powers[tokens]

    def marginals(self, places: list[int], evidence: list[float], tokens: int) -> list[float]:
        """The chance of the toxic state at each of ``places``."""
        move, bias = np.exp(self.field.moves), self.field.bias
        own = [np.array([1.0, np.exp(bias + e)]) for e in evidence]
        ahead, at = [], np.array([1.0, 0.0])
        for place, last, emit in zip(places, [-1, *places], own):
            at = (at @ self.gap(place - last - 1) @ move) * emit
            at = at / at.sum()
            ahead.append(at)
        out, back, after = [], np.ones(2), tokens
        for k in range(len(places) - 1, -1, -1):
            back = self.gap(after - places[k] - 1) @ back
            both = ahead[k] * back
            out.append(float(both[1] / both.sum()))
            back = move @ (own[k] * back)
            back, after = back / back.sum(), places[k]
        return out[::-1]

    def tag(self, text: str) -> tuple[float, list[tuple[int, int]]]:
        """The document's score and the offsets of its toxic tokens."""
        low = text.lower()
        words = TOKEN.findall(low) if len(low) == len(text) else [w.lower() for w in TOKEN.findall(text)]
        known = self.known
        for word in {w for w in words if w not in known}:
            known[word] = self.field.evidence(word)
        if len(known) > self.KEPT_WORDS:
            self.known = {}
        places = [i for i, w in enumerate(words) if known[w] is not None]
        toxic = self.marginals(places, [known[words[i]] for i in places], len(words)) if places else []
        score = 1 / (1 + np.exp(-(self.field.slope * np.log1p(sum(toxic)) + self.field.offset)))
        if not any(p >= 0.5 for p in toxic):
            return float(score), []
        spots = [m.span() for m in TOKEN.finditer(text)]
        return float(score), [spots[i] for i, p in zip(places, toxic) if p >= 0.5]


def _chain(moves: np.ndarray, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of states (window, token, state) and of moves, summed over
    tokens, for windows of equal length with weights ``emit``."""
    n, length, _ = emit.shape
    move, own = np.exp(moves), np.exp(emit)
    ahead, back = np.empty_like(own), np.ones_like(own)
    ahead[:, 0] = own[:, 0] * move[0]
    ahead[:, 0] /= ahead[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        ahead[:, t] = (ahead[:, t - 1] @ move) * own[:, t]
        ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(length - 2, -1, -1):
        back[:, t] = (own[:, t + 1] * back[:, t + 1]) @ move.T
        back[:, t] /= back[:, t].sum(1, keepdims=True)
        joint = ahead[:, t, :, None] * move * (own[:, t + 1] * back[:, t + 1])[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
    states = ahead * back
    states /= states.sum(2, keepdims=True)
    pairs[0] += states[:, 0].sum(0)
    return states, pairs


def _groups(docs: list[list[str]]) -> list[int]:
    """One number for each document, equal for most copies of one text: the
    smallest hash of three words in a row."""
    return [min((crc32(" ".join(x).encode()) for x in zip(w, w[1:], w[2:])), default=crc32(" ".join(w).encode())) for w in docs]


def _evidence(toxic: int, clean: int, of_toxic: int, of_clean: int) -> float:
    """The G statistic of a feature's counts in toxic and clean documents."""
    rate = (toxic + clean) / (of_toxic + of_clean)
    return 2 * sum(n * np.log(n / (rate * of)) for n, of in ((toxic, of_toxic), (clean, of_clean)) if n)


def fit(texts: Iterable[tuple[str, int]], least_share: float = LEAST_SHARE, least_ratio: float = LEAST_RATIO) -> Field:
    """Learn a field from pairs of a text and its label, 1 for toxic.

    Copies of a text count once for the choice of features.  Without toxic
    texts or features that tell them apart, every text gets a score below 0.5.
    """
    docs = [(TOKEN.findall(text.lower()), int(label)) for text, label in texts]
    found: tuple[Counter, Counter] = (Counter(), Counter())
    seen, number = set(), [0, 0]
    for (words, label), group in zip(docs, _groups([w for w, _ in docs])):
        if (label, group) not in seen:
            seen.add((label, group))
            number[label] += 1
            found[label].update({f for w in set(words) for f in features(w)})
    clean, toxic = found
    chosen = [
        f
        for f, n in toxic.items()
        if n >= least_share * number[1]
        and n / number[1] >= least_ratio * (clean[f] + 0.5) / (number[0] + 1)
        and _evidence(n, clean[f], number[1], number[0]) >= LEAST_EVIDENCE
    ]
    if not chosen:
        return Field(np.zeros((2, 2)), -20.0, {}, 1.0, -5.0)
    index = {f: i for i, f in enumerate(sorted(chosen))}

    def own(word: str) -> list[int]:
        return [index[f] for f in features(word) if f in index]

    length, rows, labels = 2 * CONTEXT + 1, [], []
    for words, label in docs:
        marked = [i for i, w in enumerate(words) if own(w)]
        for middle in marked[:20] or [len(words) // 2]:
            window = [own(words[i]) if 0 <= i < len(words) else [] for i in range(middle - CONTEXT, middle + CONTEXT + 1)]
            rows.append(window)
            labels.append([int(bool(label and x)) for x in window])
    where = np.array([(r, t, f) for r, window in enumerate(rows) for t, x in enumerate(window) for f in x])
    truth = np.array(labels)
    before = np.concatenate([np.zeros((len(truth), 1), int), truth[:, :-1]], 1)
    seen_moves = np.bincount((2 * before + truth).ravel(), minlength=4).reshape(2, 2)
    # Weights in one vector: four moves, the bias, the features.
    w, mean, square = np.zeros(5 + len(index)), 0.0, 0.0
    w[4] = -2.0
    true_tokens = truth.sum()
    true_features = np.bincount(where[:, 2], truth[where[:, 0], where[:, 1]], len(index))
    for step in range(1, STEPS + 1):
        emit = np.zeros((*truth.shape, 2))
        emit[:, :, 1] = w[4]
        np.add.at(emit[:, :, 1], (where[:, 0], where[:, 1]), w[5 + where[:, 2]])
        states, pairs = _chain(w[:4].reshape(2, 2), emit)
        expected = np.bincount(where[:, 2], states[where[:, 0], where[:, 1], 1], len(index))
        slope = np.concatenate([(seen_moves - pairs).ravel(), [true_tokens - states[:, :, 1].sum()], true_features - expected]) - 0.5 * w
        slope /= len(truth)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    field = Field(w[:4].reshape(2, 2), float(w[4]), {f: float(w[5 + i]) for f, i in index.items()})

    # Logistic regression of the label on the expected number of toxic tokens.
    tagger, amounts = Tagger(field), []
    for words, _ in docs:
        places = [(i, e) for i, x in enumerate(words) if (e := field.evidence(x)) is not None]
        amounts.append(sum(tagger.marginals([i for i, _ in places], [e for _, e in places], len(words))) if places else 0.0)
    x, y = np.stack([np.log1p(amounts), np.ones(len(docs))], 1), np.array([label for _, label in docs])
    line = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ line))
        line += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * line)
    return Field(field.moves, field.bias, field.weights, float(line[0]), float(line[1]))


def fit_labels(docs: DataFrame, labels: DataFrame, most_docs: int = SAMPLE_DOCS, most_chars: int = SAMPLE_CHARS) -> Field:
    """Learn from the documents of ``docs`` that ``labels`` marks by ``toxic``.

    The field learns from about ``most_docs`` documents of either class,
    chosen by a hash of their id, of at most ``most_chars`` characters each.
    Rows without text, id or label take no part.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    number = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, most_docs / max(number.get(1, 0), most_docs)).otherwise(most_docs / max(number.get(0, 0), most_docs))
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(2**40)) / F.lit(float(2**40))
    # The sample's ids are broadcast: most_docs bounds their number.
    sample = F.broadcast(known.where(draw < share).dropDuplicates(["doc_id"]))
    rows = docs.where(F.length("text") <= most_chars).select("doc_id", "text").join(sample, "doc_id").select("doc_id", "text", "toxic")
    return fit((r["text"], r["toxic"]) for r in sorted(rows.toLocalIterator(), key=lambda r: r["doc_id"]))


def toxicity(text: Column | str, field: Field) -> Column:
    """``score`` (0 to 1) and ``spans`` (``start`` and ``end`` of each toxic
    token, in characters) of whole texts.  Null counts as empty."""

    @F.arrow_udf("struct<score: double, spans: array<struct<start: int, end: int>>>")
    def tagged(texts: pa.Array) -> pa.Array:
        tagger = _tagger(field)
        rows = [tagger.tag(text or "") for text in texts.to_pylist()]
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        spans = pa.array([[{"start": a, "end": b} for a, b in x] for _, x in rows], pa.list_(span))
        return pa.StructArray.from_arrays([pa.array([s for s, _ in rows], pa.float64()), spans], ["score", "spans"])

    return tagged(text)


_TAGGERS: dict[tuple, Tagger] = {}


def _tagger(field: Field) -> Tagger:
    """The tagger of ``field`` in this process, with the words it has met."""
    key = (field.bias, field.slope, field.offset, len(field.weights))
    if key not in _TAGGERS:
        _TAGGERS.clear()
        _TAGGERS[key] = Tagger(field)
    return _TAGGERS[key]


def score_documents(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``score`` and ``spans`` for each row of ``docs``, repeated rows
    included."""
    tagged = docs.select(F.col(id_col).alias("id"), toxicity(F.col(text_col), field).alias("found"))
    return tagged.select("id", "found.score", "found.spans")


def drop_toxic(docs: DataFrame, field: Field, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``."""
    return docs.where(toxicity(F.col(text_col), field)["score"] < threshold)
