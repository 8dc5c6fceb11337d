"""Language identification with a small byte convolutional network.

A text is cut into fixed-length windows of UTF-8 bytes.  Filters of several
widths slide over each window, the largest response of each filter is kept, and
a softmax layer turns those into language probabilities.  The text's answer is
the mean over all its windows.  Training runs in numpy on a bounded sample of
labelled rows; applying the model runs inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 128
WIDTHS = (2, 3, 4)
UNKNOWN = "und"
PREDICTION = "struct<lang_pred: string, score: double>"


@dataclass
class ByteConvNet:
    """filters[w]: (w, 256, n) response of each byte at each offset; dense: pooled responses to classes."""

    classes: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray


def windows(text: str) -> np.ndarray:
    """The whole text as rows of WINDOW bytes, ASCII lower-cased, zero-padded at the end."""
    data = text.encode("utf-8", "replace").lower()
    data += b"\0" * (-len(data) % WINDOW)
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_network(x: np.ndarray, y: np.ndarray, classes: list[str], per_width: int = 16,
                steps: int = 700, batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteConvNet:
    """Train by Adam on windows ``x`` with class numbers ``y``."""
    rng = np.random.default_rng(seed)
    total = per_width * len(WIDTHS)
    params = {f"w{w}": rng.normal(0, 0.1, (w, 256, per_width)).astype(np.float32) for w in WIDTHS}
    params |= {"bias": np.zeros(total, np.float32), "offset": np.zeros(len(classes), np.float32),
               "dense": rng.normal(0, 0.2, (total, len(classes))).astype(np.float32)}
    first = {k: np.zeros_like(v) for k, v in params.items()}
    second = {k: np.zeros_like(v) for k, v in params.items()}
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), batch)
        xb, yb = x[rows], y[rows]
        pooled, at = [], {}
        for w in WIDTHS:
            span = WINDOW - w + 1
            z = sum(params[f"w{w}"][j][xb[:, j:j + span]] for j in range(w))
            at[w] = z.argmax(axis=1)
            pooled.append(np.take_along_axis(z, at[w][:, None], 1)[:, 0])
        z = np.concatenate(pooled, axis=1) + params["bias"]
        hidden = np.maximum(z, 0)
        error = softmax(hidden @ params["dense"] + params["offset"])
        error[np.arange(batch), yb] -= 1
        error /= batch
        back = (error @ params["dense"].T) * (z > 0)
        grads = {"dense": hidden.T @ error, "offset": error.sum(0), "bias": back.sum(0)}
        for k, w in enumerate(WIDTHS):
            part = back[:, k * per_width:(k + 1) * per_width]
            g = np.zeros_like(params[f"w{w}"])
            for j in range(w):
                np.add.at(g[j], (np.take_along_axis(xb, at[w] + j, 1), np.arange(per_width)[None]), part)
            grads[f"w{w}"] = g
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            params[k] -= now * ((first[k] / (1 - 0.9 ** step))
                                / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8) + 1e-3 * params[k])
    return ByteConvNet(classes, {w: params[f"w{w}"] for w in WIDTHS}, params["bias"],
                       params["dense"], params["offset"])


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          per_language: int = 600, windows_per_text: int = 8, most_texts: int = 120_000) -> ByteConvNet:
    """Fit on about ``per_language`` texts of every language, fewer where all would exceed ``most_texts``.

    Rows are picked by a hash of ``key``, so the sample does not depend on
    partitioning.  Null texts and null languages are left out.  Without any
    labelled row the model knows no language and answers ``und`` for every text.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = dict(rows.groupBy(lang).count().collect())
    classes = sorted(counts)
    if not classes:
        return ByteConvNet([], {}, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    number = {name: i for i, name in enumerate(classes)}
    texts = min(per_language, max(20, most_texts // len(classes)))
    shares = labelled.sparkSession.createDataFrame([(k, min(1.0, texts / n)) for k, n in counts.items()],
                                                   "__name string, __share double")
    rows = rows.select(F.col(key).alias("__key"), text, lang).join(F.broadcast(shares), F.col(lang) == F.col("__name"))
    picked = F.pmod(F.xxhash64("__key", F.lit(11)), F.lit(1_000_000)) < F.col("__share") * 1_000_000
    rng, x, y = np.random.default_rng(3), [], []
    for t, name in rows.where(picked).select(text, lang).orderBy(F.xxhash64(text), lang).toLocalIterator():
        if t:
            own = windows(t)
            x.append(own[rng.permutation(len(own))[:windows_per_text]])
            y += [number[name]] * len(x[-1])
    if not x:
        return ByteConvNet([], {}, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    x, y = np.concatenate(x), np.array(y)
    # Every language counts alike in a batch.
    each = np.bincount(y, minlength=len(classes))
    rows = np.random.default_rng(5).choice(len(y), 4 * len(y), p=(1 / each[y]) / (1 / each[y]).sum())
    return fit_network(x[rows], y[rows], classes)


class Scorer:
    """Applies a network to many windows at once through tables of byte pairs."""

    def __init__(self, net: ByteConvNet):
        import regex

        self.net, self.letter = net, regex.compile(r"\p{L}").search
        if not net.classes:
            return
        lo, hi = np.arange(65536) & 255, np.arange(65536) >> 8  # little-endian: first byte is low
        f2, f3, f4 = (net.filters[w] for w in WIDTHS)
        head = np.concatenate([f2[0][lo] + f2[1][hi], f3[0][lo] + f3[1][hi], f4[0][lo] + f4[1][hi]], axis=1)
        tail = np.concatenate([f3[2][lo], f4[2][lo] + f4[3][hi]], axis=1)
        self.scale = 8000 / max(np.abs(head).max(), np.abs(tail).max())
        self.head = np.ascontiguousarray(np.round(head * self.scale), np.int16)
        self.tail = np.ascontiguousarray(np.round(tail * self.scale), np.int16)
        self.last = np.round(f3[2] * self.scale).astype(np.int16)
        self.n = f2.shape[2]

    def probabilities(self, x: np.ndarray, block: int = 64) -> np.ndarray:
        """Class probabilities of each window."""
        out = np.empty((len(x), len(self.net.classes)))
        n = self.n
        for at in range(0, len(x), block):
            b = np.ascontiguousarray(x[at:at + block].T).astype(np.uint16)  # one row for each place
            pairs = b[:-1] | b[1:] << 8
            head = np.take(self.head, pairs, axis=0)  # (WINDOW - 1, rows, filters)
            pooled = head[-2:, :, :n].max(axis=0)
            triple = head[-2, :, n:2 * n] + self.last[b[-1]]
            head = head[:-2]
            head[:, :, n:] += np.take(self.tail, pairs[2:], axis=0)
            while len(head) > 1:  # halves of contiguous memory are faster than max(axis=0)
                half = len(head) // 2
                head = np.concatenate([np.maximum(head[:half], head[half:2 * half]), head[2 * half:]])
            # The last two places hold pairs, and one triple, beside the full four bytes.
            head[0, :, :n] = np.maximum(head[0, :, :n], pooled)
            head[0, :, n:2 * n] = np.maximum(head[0, :, n:2 * n], triple)
            pooled = head[0].astype(np.float32)
            hidden = np.maximum(pooled / self.scale + self.net.bias, 0)
            out[at:at + block] = softmax(hidden @ self.net.dense + self.net.offset)
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        known = [i for i, t in enumerate(texts) if t and self.net.classes and self.letter(t)]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        held, size = [], 0
        for k, i in enumerate(known):
            held.append((i, windows(texts[i])))
            size += len(held[-1][1])
            if size >= 4096 or k == len(known) - 1:
                starts = np.cumsum([0] + [len(w) for _, w in held[:-1]])
                means = np.add.reduceat(self.probabilities(np.concatenate([w for _, w in held])), starts)
                for (j, w), mean in zip(held, means):
                    best = int(mean.argmax())
                    names[j], scores[j] = self.net.classes[best], min(1.0, float(mean[best] / len(w)))
                held, size = [], 0
        return names, scores


def predict(net: ByteConvNet, text: str = "text") -> Column:
    """A struct column of predicted language and its probability, from the whole text.

    Null texts and texts without a letter give ``und`` with score 0.
    """
    @F.arrow_udf(PREDICTION)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(net)
        for texts in batches:
            names, scores = scorer.predict(texts.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang_pred", "score"])

    return run(F.col(text))
