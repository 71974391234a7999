"""Text quality by logistic regression over hashed word n-grams.

Features are single words and word pairs, once as written in lower case and
once as word shapes (letters, capitals, digits and marks), hashed into one
weight table. Training follows the regularised leader, one example after
another, with a step size per weight; a score is the sparse dot product of a text's
feature frequencies and the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from callwire.llm import textscan
from callwire.llm.grouped import SLICES, in_slices, summed

TABLE_BITS = 18
# Examples that training reads at most, taken evenly by a hash of doc_id; more of them hardly change the weights.
MAX_EXAMPLES = 20_000
# Tasks that train at once on a share of the examples each; their weights are averaged.
SHARES = 6
KEEP_FROM = 0.3
_SCALE = 120


def _shapes() -> textscan.WordKind:
    kind = textscan.WordKind(b" \t\n\v\f\r")
    kind.fold[ord("a"):ord("z") + 1] = ord("a")
    kind.fold[ord("A"):ord("Z") + 1] = ord("A")
    kind.fold[ord("0"):ord("9") + 1] = ord("0")
    kind.fold[128:] = ord("a")
    return kind


SHAPED = _shapes()


def features(texts: pa.Array, bits: int = TABLE_BITS):
    """Per chunk of texts: weight indexes, and first[i], where those of text i begin; first has one entry more."""
    for _, data, bounds in textscan.chunks(texts):
        parts = []
        for salt, kind in enumerate((textscan.SPACED, SHAPED)):
            hashes, first = textscan.words(data, bounds, kind)
            pairs = np.zeros_like(hashes)
            pairs[:-1] = textscan.word_runs(hashes, 2)
            # The last word of a text has no pair with the next text's first word.
            last = first[1:][first[1:] > first[:-1]] - 1
            pairs[last] = hashes[last] * np.uint64(3)
            parts += [hashes + np.uint64(salt), pairs + np.uint64(salt)]
        shift = np.uint64(64 - bits)
        yield (np.stack(parts, 1).reshape(-1) >> shift).astype(np.int32), first * len(parts)


def train_share(examples, bits: int, rate: float = 0.3, l1: float = 0.01, l2: float = 0.1,
                passes: int = 3) -> np.ndarray:
    """Weights (the last one is the bias) fitted to [(indexes, frequencies, label)] in order."""
    size = (1 << bits) + 1
    z, n = np.zeros(size), np.zeros(size)
    for _ in range(passes):
        for at, x, label in examples:
            zi, ni = z[at], n[at]
            w = np.where(np.abs(zi) > l1, -(zi - np.sign(zi) * l1) / ((1 + np.sqrt(ni)) / rate + l2), 0)
            g = (_sigmoid(w @ x) - label) * x
            step = (np.sqrt(ni + g * g) - np.sqrt(ni)) / rate
            z[at] += g - step * w
            n[at] += g * g
    return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2), 0)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(examples: DataFrame, bits: int = TABLE_BITS, max_examples: int = MAX_EXAMPLES,
        shares: int = SHARES) -> np.ndarray:
    """Weights learnt from `examples` (columns doc_id, text, label 0/1); without examples every weight is 0.

    Rows with a null label are left out; a null text counts as empty.
    """
    examples = examples.where("label is not null").select("doc_id", "text", "label")
    count = examples.count()
    keep = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, max_examples / max(count, 1)))

    def train(batches):
        rows = []
        for batch in batches:
            labels = iter(batch.column("label").to_pylist())
            for index, first in features(batch.column("text"), bits):
                for low, high in zip(first[:-1], first[1:]):
                    at, times = np.unique(index[low:high], return_counts=True)
                    x = np.append(times * (_SCALE / max(high - low, 1)), 1.0)
                    rows.append((np.append(at, 1 << bits), x, next(labels)))
        if rows:
            order = np.random.default_rng(7).permutation(len(rows))
            yield in_slices(np.append(train_share([rows[i] for i in order], bits), 1.0) * len(rows))

    sample = examples.where(keep | F.lit(count <= max_examples)).repartition(shares, F.xxhash64("doc_id", F.lit(1)))
    learnt = summed(sample.sortWithinPartitions("doc_id").mapInArrow(train, SLICES), (1 << bits) + 2, np.float64)
    return (learnt[:-1] / max(learnt[-1], 1)).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray, bits: int = TABLE_BITS) -> DataFrame:
    """(doc_id, score) of every whole text, 0 to 1: how likely label 1 is. Null and empty texts get the base rate."""

    def scan(batches):
        for batch in batches:
            scores = [np.zeros(0)]
            for index, first in features(batch.column("text"), bits):
                sums = np.concatenate([[0], np.cumsum(weights[index], dtype=np.float64)])[first]
                scores.append(_sigmoid(np.diff(sums) * _SCALE / np.maximum(np.diff(first), 1) + weights[-1]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores))],
                                             ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, score double")


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, keep_from: float = KEEP_FROM) -> DataFrame:
    """(doc_id, score, predicted) of every document, with labels (doc_id, quality) of the rows `learn_from` picks.

    predicted is 1 from a score of `keep_from`, else 0.
    """
    known = labels.select("doc_id", F.col("quality").alias("label"))
    weights = fit(docs.select("doc_id", "text").where(learn_from).join(known, "doc_id"))
    return score(docs, weights).withColumn("predicted", (F.col("score") >= keep_from).cast("int"))
