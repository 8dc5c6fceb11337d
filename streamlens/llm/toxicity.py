"""Toxicity scores by weak supervision.

Many voters look at each text: insult lists, patterns, and word lists mined from
labelled rows.  A generative label model estimates from their votes over the whole
corpus how often each is right and how much they repeat each other.  Its posterior
labels train a linear classifier over words and word beginnings, which scores
every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.decontaminate import words

# Common English insults, by what they attack; each list is one voter.
LEXICONS = {
    "mind": "idiot moron stupid dumb imbecile fool brainless halfwit dimwit retard",
    "worth": "worthless loser pathetic scum trash garbage vermin useless filth pig",
    "disgust": "disgusting gross revolting clown freak creep ugly disgrace jerk bastard",
}
PATTERNS = {
    "address": re.compile(rb"\byou(?: re| are)? (?:an? |all |such an? )?(?:idiot|moron|loser|scum|trash|clown|pathetic|stupid|disgusting|worthless)"),
    "wish": re.compile(rb"shut up|go to hell|drop dead|hate you|kill yourself"),
}
#: Lengths in bytes of the word beginnings that count as features beside whole words.
STEMS = (4, 5, 6)


def features(word: bytes) -> list[bytes]:
    """The word itself and its beginnings, each marked with its length."""
    return [word, *(b"%d:" % n + word[:n] for n in STEMS if len(word) > n)]


class WordVotes(dict):
    """One bit for each list that holds a word or one of its beginnings; fills itself and is emptied when full."""

    def __init__(self, lists: list[frozenset[bytes]]):
        super().__init__()
        self.bits: dict[bytes, int] = {}
        for i, listed in enumerate(lists):
            for f in listed:
                self.bits[f] = self.bits.get(f, 0) | 1 << i

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        out = 0
        for f in features(word):
            out |= self.bits.get(f, 0)
        self[word] = out
        return out


class Voters:
    """Stated and mined lists of features, then the patterns; each is one voter."""

    def __init__(self, lists: list[frozenset[bytes]]):
        self.lists, self.size = lists, len(lists) + len(PATTERNS)
        self.by_word = WordVotes(lists)

    def votes(self, text: str | None) -> int:
        """One bit for each voter that calls the text toxic."""
        own, out = words(text or ""), 0
        for bits in set(map(self.by_word.__getitem__, own)):
            out |= bits
        plain = b" ".join(own)
        for i, pattern in enumerate(PATTERNS.values(), len(self.lists)):
            out |= (pattern.search(plain) is not None) << i
        return out


def mine(texts: list[set[bytes]], toxic: np.ndarray, most: int = 400) -> Voters:
    """Lists of features that toxic texts hold far more often than others, by kind and by hash."""
    bad, good = Counter(), Counter()
    for own, label in zip(texts, toxic):
        (bad if label else good).update({f for w in own for f in features(w)})
    n_bad, n_good = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    strong = {f: a / n_bad for f, a in bad.items() if a >= 5 and a / n_bad > 30 * (good[f] + 0.5) / n_good}
    lists = [frozenset(x.encode().split()) for x in LEXICONS.values()]
    for kind in (None, *STEMS):
        own = [f for f in strong if (f[:2] == b"%d:" % kind if kind else f[1:2] != b":")]
        own = sorted(own, key=lambda f: (-strong[f], f))[:most]
        lists += [frozenset(own[i::2]) for i in range(2)]
    return Voters(lists)


@dataclass
class LabelModel:
    """Vote rates of each voter among toxic and other texts, and its weight beside voters that repeat it."""

    prior: float
    rates: np.ndarray  # (2, voters): other, toxic
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of toxic for rows of 0/1 votes.

        A voter that is silent abstains: its list may just not hold the text's
        insults.  Only the silence of all of them speaks for a clean text.
        """
        ratio = np.log(self.rates[1] / self.rates[0])
        other = np.log((1 - self.rates[1]) / (1 - self.rates[0]))
        silent = (votes.sum(axis=1, keepdims=True) == 0) * other
        logit = np.log(self.prior / (1 - self.prior)) + (votes * ratio + silent) @ self.weight
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 60) -> LabelModel:
    """Expectation maximisation over distinct vote rows and how many texts cast them."""
    share = counts / counts.sum()
    toxic = np.where(votes.sum(axis=1) >= 1, 0.9, 0.01)
    for _ in range(rounds):
        mass = np.stack([share * (1 - toxic), share * toxic])
        prior = float(np.clip(mass[1].sum(), 1e-4, 0.5))
        rates = np.clip((mass @ votes + 1e-6) / (mass.sum(axis=1, keepdims=True) + 1e-3), 1e-5, 1 - 1e-5)
        # Correlation of the voters beyond what the label explains.
        repeat = np.zeros((votes.shape[1],) * 2)
        for m, r in zip(mass, rates):
            centred = votes - r
            cov = (centred * m[:, None]).T @ centred / max(m.sum(), 1e-9)
            spread = np.sqrt(np.maximum(np.diag(cov), 1e-6))
            repeat += m.sum() * cov / np.outer(spread, spread)
        np.fill_diagonal(repeat, 0)
        model = LabelModel(prior, rates, 1 / (1 + np.clip(repeat, 0, 1).sum(axis=1)))
        toxic = model.posterior(votes)
    return model


@dataclass
class Classifier:
    weights: dict[bytes, float]
    bias: float


def fit_classifier(texts: list[set[bytes]], target: np.ndarray, most: int = 4000, steps: int = 400) -> Classifier:
    """Logistic regression on posterior labels over the ``most`` telling features."""
    total, bad = Counter(), Counter()
    for own, t in zip(texts, target):
        held = {f for w in own for f in features(w)}
        total.update(held)
        if t > 0.5:
            bad.update(held)
    share = max(1, (target > 0.5).sum()) / max(1, len(texts))
    gain = {f: abs(bad[f] - n * share) / np.sqrt(n * share * (1 - share) + 1) for f, n in total.items() if n >= 4}
    # Below three standard deviations a feature mostly remembers single texts.
    chosen = sorted((f for f, g in gain.items() if g >= 3), key=lambda f: (-gain[f], f))[:most]
    del total, bad, gain
    place = {f: i for i, f in enumerate(chosen)}
    entries = []
    for r, own in enumerate(texts):
        counts = Counter(place[f] for w in own for f in features(w) if f in place)
        entries += [(r, i, min(n, 3)) for i, n in counts.items()]
    if not entries:
        return Classifier({}, -5.0)
    row, column, value = (np.array(x) for x in zip(*entries))
    w, bias, m, v = np.zeros(len(chosen)), -2.0, np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, w[column] * value, len(texts)) + bias
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - target) / len(texts)
        g = np.append(np.bincount(column, error[row] * value, len(w)) + 1e-5 * w, error.sum())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        move = 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
        w, bias = w - move[:-1], bias - move[-1]
    return Classifier({f: float(x) for f, x in zip(chosen, w) if abs(x) > 1e-3}, float(bias))


def vote_counts(docs: DataFrame, voters: Voters, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct vote rows over all of ``docs`` with their counts; at most 2 to the number of voters."""

    @F.arrow_udf("bigint")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((voters.votes(t.as_py()) for t in texts), pa.int64())

    rows = docs.select(run(F.col(text)).alias("votes")).groupBy("votes").count().collect()
    bits = np.array([[r[0] >> i & 1 for i in range(voters.size)] for r in rows], float).reshape(-1, voters.size)
    return bits, np.array([r[1] for r in rows], float)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
          per_class: int = 2000) -> Classifier:
    """Learn from ``docs``, and from ``labels`` of about ``per_class`` texts of each class.

    Rows without label, and null or repeated labels, do no harm.  Without any
    labelled row the stated lists and patterns alone vote.
    """
    known = labels.where(F.col(toxic).isin(0, 1)).groupBy(key).agg(F.max(toxic).alias("label"))
    counts = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, min(1.0, per_class / counts.get(1, 1))).otherwise(min(1.0, per_class / counts.get(0, 1)))
    picked = known.where(F.pmod(F.xxhash64(F.col(key), F.lit(23)), F.lit(1_000_000)) < share * 1_000_000)
    own, label = [], []
    # About two times ``per_class`` keys at any size, so every task can have them and no text moves.
    for t, y in docs.select(key, text).join(F.broadcast(picked), key).orderBy(F.xxhash64(text)).select(text, "label").toLocalIterator():
        own.append((t or "", set(words(t or ""))))
        label.append(y == 1)
    sets, label = [s for _, s in own], np.array(label, bool)
    voters = mine(sets, label)
    votes, weights = vote_counts(docs, voters, text)
    if not own or not len(votes):
        return Classifier({w: 5.0 for listed in LEXICONS.values() for w in listed.encode().split()}, -3.0)
    model = fit_label_model(votes, weights)
    cast = np.array([voters.votes(t) for t, _ in own])
    return fit_classifier(sets, model.posterior((cast[:, None] >> np.arange(voters.size) & 1).astype(float)))


class WordWeights(dict):
    """Summed feature weights of each word, kept as ``WordVotes`` keeps its bits."""

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) > 500_000:
            self.clear()
        total = self[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return total


def score(model: Classifier, text: str = "text") -> Column:
    """Probability that the whole text is toxic; null and empty texts get the score of no words."""

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = WordWeights(model.weights)
        for texts in batches:
            z = np.array([sum(map(weights.__getitem__, set(words(t.as_py() or "")))) for t in texts]) + model.bias
            yield pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))), pa.float64())

    return run(F.col(text))
