"""Language identification by interpolated Kneser-Ney character models.

One model per language, all in the same sorted arrays of n-gram hashes. A
text goes to the language under which it has the lowest cross-entropy per
character. The lead over the other languages becomes a score calibrated on
documents that the counts leave out.

Texts are read as lower-case letters, with one blank for whatever stands between
them.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
CALIBRATION_ROWS = 4_000
_CHUNK = 1 << 17
_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    return _letters


def character_runs(texts: pa.Array):
    """(n-grams, first, letters) per chunk of texts.

    An n-gram packs ORDER characters of 16 bits, the newest in the lowest;
    text i owns n-grams first[i] to first[i + 1] and has letters[i] letters.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    lengths = np.asarray(pc.utf8_length(lowered)) if len(lowered) else np.zeros(0, np.int64)
    low = 0
    while low < len(lowered):
        high = low + max(1, int(np.searchsorted(np.cumsum(lengths[low:]), _CHUNK, "right")))
        joined = "\0".join(lowered.slice(low, high - low).to_pylist()) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum(lengths[low:high] + 1)
        letter = _letter_table()[codes]
        keep = letter.copy()
        keep[1:] |= letter[:-1]  # the first mark after a letter stands for all up to the next
        keep[ends - 1] = True
        first = np.concatenate([[0], np.cumsum(keep)[ends - 1]])
        symbols = np.where(letter, codes & 0xFFFF, 32)[keep].astype(np.uint64)
        grams = symbols.copy()
        for back in range(1, ORDER):
            grams[back:] |= symbols[:-back] << np.uint64(16 * back)
            grams[:back] |= np.uint64(32 << 16 * back)
        # A text starts after blanks, not after the end of the one before it.
        for place in range(ORDER - 1):
            at = first[:-1] + place
            at = at[at < first[1:]]
            blanks = sum(32 << 16 * back for back in range(place + 1, ORDER))
            grams[at] = (grams[at] & np.uint64((1 << 16 * (place + 1)) - 1)) | np.uint64(blanks)
        counts = np.diff(np.concatenate([[0], np.cumsum(letter)[ends - 1]]))
        yield grams, first, counts
        low = high


def count_grams(docs: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each n-gram occurs in the texts of each language (columns lang, text)."""

    def count(batches):
        totals: dict[str, list] = {}

        def merged(parts):
            grams = np.concatenate([p[0] for p in parts])
            order = np.argsort(grams, kind="stable")
            starts = np.flatnonzero(np.diff(grams[order], prepend=~grams[order[:1]]))
            return grams[order][starts], np.add.reduceat(np.concatenate([p[1] for p in parts])[order], starts)

        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
                parts = totals.setdefault(lang, [])
                for grams, _, _ in character_runs(texts):
                    parts.append(np.unique(grams, return_counts=True))
                    if len(parts) > 16:
                        parts[:] = [merged(parts)]
        for lang, parts in totals.items():
            if parts:
                grams, n = merged(parts)
                for low in range(0, len(grams), 100_000):
                    part = grams[low:low + 100_000].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(part), pa.string()), pa.array(part),
                         pa.array(n[low:low + 100_000], pa.int64())], ["lang", "gram", "n"])

    return (docs.select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class Models:
    """Interpolated Kneser-Ney models of several languages in shared sorted arrays.

    For each order, `keys` holds the sorted n-grams of all languages and `logp`
    a row of log-probabilities per n-gram, lower orders already mixed in.
    `contexts` and `weight` hold what a context leaves for the lower order,
    used where an n-gram is in no model.
    """

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        self.languages = languages
        levels = [list(counts)]
        for order in range(ORDER - 1, 0, -1):
            # A shorter n-gram counts once for each character seen before it.
            mask = np.uint64((1 << 16 * order) - 1)
            levels.append([np.unique(grams & mask, return_counts=True) for grams, _ in levels[-1]])
        self.keys, self.logp, self.contexts, self.weight = [], [], [], []
        letters = max(1, len(np.unique(np.concatenate([g for g, _ in levels[-1]] or [np.zeros(0, np.uint64)]))))
        self.floor = -np.log(letters + 1.0)
        for order, level in enumerate(reversed(levels), 1):
            keys = np.unique(np.concatenate([g for g, _ in level] or [np.zeros(0, np.uint64)]))
            contexts = np.unique(keys >> np.uint64(16))
            lower = np.exp(self._below(keys, order))
            logp = np.zeros((len(keys), len(languages)), np.float32)
            weight = np.zeros((len(contexts), len(languages)), np.float32)
            at = np.searchsorted(contexts, keys >> np.uint64(16))
            for i, (grams, n) in enumerate(level):
                own = np.zeros(len(keys))
                own[np.searchsorted(keys, grams)] = n
                total = np.bincount(at, own, len(contexts))
                kinds = np.bincount(at, own > 0, len(contexts))
                left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
                p = np.maximum(own - DISCOUNT, 0) / np.maximum(total, 1)[at] + left[at] * lower[:, i]
                logp[:, i], weight[:, i] = np.log(p), np.log(left)
            self.keys.append(keys)
            self.logp.append(logp)
            self.contexts.append(contexts)
            self.weight.append(weight)

    def _below(self, grams: np.ndarray, order: int) -> np.ndarray:
        if order == 1:
            return np.full((len(grams), len(self.languages)), self.floor)
        return self.log_probabilities(grams & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """One row per n-gram: the log-probability of its last character under each language."""
        keys = self.keys[order - 1]
        if not len(keys):
            return np.full((len(grams), len(self.languages)), self.floor, np.float32)
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out = self.logp[order - 1][at]
        missing = np.flatnonzero(keys[at] != grams)
        if len(missing):
            gone = grams[missing]
            contexts = self.contexts[order - 1]
            place = np.minimum(np.searchsorted(contexts, gone >> np.uint64(16)), len(contexts) - 1)
            left = np.where((contexts[place] == gone >> np.uint64(16))[:, None], self.weight[order - 1][place], 0)
            out[missing] = left + self._below(gone, order)
        return out

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language the cross-entropy per character, and the number of letters per text."""
        out, letters = [np.zeros((0, len(self.languages)))], [np.zeros(0, np.int64)]
        for grams, first, counts in character_runs(texts):
            sums = np.zeros((len(grams) + 1, len(self.languages)))
            np.cumsum(self.log_probabilities(grams), axis=0, out=sums[1:])
            out.append(-np.diff(sums[first], axis=0) / np.diff(first)[:, None])
            letters.append(counts)
        return np.concatenate(out), np.concatenate(letters)


def lead(entropies: np.ndarray, sharpness: float) -> np.ndarray:
    """Probability of the best language, 0 to 1, from how far the others trail it."""
    behind = entropies - entropies.min(axis=1, keepdims=True)
    return 1 / np.exp(-np.minimum(sharpness * behind, 700)).sum(axis=1)


def calibrate(models: Models, known: DataFrame) -> float:
    """The sharpness at which scores of documents of known language are most truthful (least log loss).

    Up to CALIBRATION_ROWS whole texts count, chosen by a hash of doc_id. Only what the models say of each reaches the driver.
    """
    if len(models.languages) < 2:
        return 10.0

    def scan(batches):
        for batch in batches:
            entropies, letters = models.cross_entropies(batch.column("text"))
            best = pa.array(np.array(models.languages)[entropies.argmin(axis=1)], pa.string())
            right = np.asarray(pc.fill_null(pc.equal(best, batch.column("lang")), False))
            rows = np.flatnonzero(letters > 0)
            yield pa.RecordBatch.from_arrays([pa.array(right[rows]), pa.array(entropies[rows].tolist(), pa.list_(pa.float64()))],
                                             ["right", "entropies"])

    chosen = known.orderBy(F.xxhash64("doc_id", F.lit("calibration")), "doc_id").limit(CALIBRATION_ROWS).select("text", "lang")
    judged = chosen.mapInArrow(scan, "right boolean, entropies array<double>").collect()
    if not judged:
        return 10.0
    right, entropies = np.array([r.right for r in judged]), np.array([r.entropies for r in judged])

    def loss(sharpness):
        p = np.clip(lead(entropies, sharpness), 1e-6, 1 - 1e-6)
        return -np.where(right, np.log(p), np.log(1 - p)).mean()

    return min(np.geomspace(0.5, 200, 40), key=loss)


def train(docs: DataFrame) -> tuple[Models, float]:
    """(models, sharpness) from documents of known language (columns doc_id, text, lang).

    Rows without a language are left out. One document in 32 is kept from
    the counts, and up to CALIBRATION_ROWS of these calibrate the score.
    The models keep every n-gram of every language, so they must fit into memory.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(32)) == 0
    grams = count_grams(known.where(~F.coalesce(aside, F.lit(False))))
    kept = grams.toPandas()
    languages = sorted(kept["lang"].unique())
    counts = []
    for lang in languages:
        own = kept[kept["lang"] == lang].sort_values("gram")
        packed = own["gram"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(packed)
        counts.append((packed[order], own["n"].to_numpy()[order]))
    models = Models(languages, counts)
    return models, calibrate(models, known.where(aside))


def identify(docs: DataFrame, models: Models, sharpness: float, reject_below: float = 0.0) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text.

    `und` with score 0 for a null text, one without letters, or where there
    are no models; `und` too where the score is under `reject_below`.
    """

    def scan(batches):
        for batch in batches:
            if models.languages:
                entropies, letters = models.cross_entropies(batch.column("text"))
                best = np.array(models.languages, object)[entropies.argmin(axis=1)]
                scores = np.where(letters > 0, lead(entropies, sharpness), 0.0)
                best[(letters == 0) | (scores < reject_below)] = UNKNOWN
            else:
                best, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(best, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, lang_pred string, score double")
