"""Document fingerprints from the terms in a band of inverse document frequency.

Terms that nearly all documents share and terms that hardly any has say little
about a document; the band between makes up the lexicon. Random subsets of the
lexicon are laid down once for all documents: SUBSETS of each size, from a half of the
lexicon to its 2**-SIZES part. A document's sorted distinct terms are hashed in every
subset. An edit leaves the hashes of all subsets alone that hold none of its terms:
large subsets tell near copies apart, small ones still agree after long edits.

Document frequencies are counted over all documents in a table of 2**TABLE_BITS
hashed terms, so what the tasks get has a fixed size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from callwire.llm import textscan
from callwire.llm.grouped import SLICES, in_slices, summed

TABLE_BITS = 20
SUBSETS = 32
SIZES = 12
# Band of log(documents / documents with the term).
IDF_BAND = (2.0, 12.0)


def document_terms(texts: pa.Array):
    """(sorted distinct term hashes) of each text."""
    for _, data, bounds in textscan.chunks(texts):
        hashes, first = textscan.words(data, bounds, textscan.ALPHANUMERIC)
        for low, high in zip(first[:-1], first[1:]):
            yield np.unique(hashes[low:high])


def lexicon(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> np.ndarray:
    """Which hashed terms lie in the band, counted over every document (column text)."""
    shift = np.uint64(64 - TABLE_BITS)

    def count(batches):
        table, rows = np.zeros(1 << TABLE_BITS, np.int32), 0
        for batch in batches:
            rows += batch.num_rows
            for terms in document_terms(batch.column("text")):
                table[(terms >> shift).astype(np.int64)] += 1
        yield in_slices(np.append(table.astype(np.int64), rows))

    found = summed(docs.select("text").mapInArrow(count, SLICES), (1 << TABLE_BITS) + 1, np.int64)
    n = int(found[-1])
    if not n:
        return np.ones(1 << TABLE_BITS, bool)
    with np.errstate(divide="ignore"):
        idf = np.log(n / found[:-1])
    return (idf >= band[0]) & (idf <= band[1])


# Of a value's first SIZES bits, how many are zero before the first one.
_LEADING_ZEROS = SIZES - np.frexp(np.arange(1 << SIZES))[1]


def fingerprints(texts: pa.Array, in_band: np.ndarray) -> np.ndarray:
    """A 16-bit hash for each text, size (largest first) and subset; 0 where the subset holds no term of the text.

    A text without terms in the band uses all its terms.
    """
    shift = np.uint64(64 - TABLE_BITS)
    seeds = textscan.mix(np.arange(1, SUBSETS + 1, dtype=np.uint64))[:, None]
    row = np.arange(SUBSETS)[:, None] * (SIZES + 1)
    out = np.zeros((len(texts), SIZES, SUBSETS), np.uint16)
    for i, terms in enumerate(document_terms(texts)):
        own = terms[in_band[(terms >> shift).astype(np.int64)]]
        own = own if len(own) else terms
        if len(own):
            values = textscan.mix(own[None, :] ^ seeds)
            # A term with k leading zeros is in the subsets of the k largest sizes. Sums of 32-bit numbers are exact.
            place = row + _LEADING_ZEROS[(values >> np.uint64(64 - SIZES)).astype(np.int64)]
            sums = np.bincount(place.ravel(), (values & np.uint64(0xFFFFFFFF)).ravel(), SUBSETS * (SIZES + 1))
            sums = sums.reshape(SUBSETS, SIZES + 1)[:, :0:-1].cumsum(axis=1)[:, ::-1].T
            hashes = textscan.mix(sums.astype(np.uint64)) >> np.uint64(48)
            out[i] = np.where(sums > 0, np.maximum(hashes, np.uint64(1)), np.uint64(0))
    return out


def written(prints: np.ndarray) -> list[str]:
    """Fingerprints as text: a word for each size, in it four hexadecimal digits for each subset."""
    width = 4 * SUBSETS
    digits = [row.astype(">u2").tobytes().hex() for row in prints]
    return [" ".join(d[i:i + width] for i in range(0, len(d), width)) for d in digits]


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, as `fingerprint` writes them: 1 if equal, near 0 for unrelated texts.

    It is the share of subsets in which they agree, among those of one size that hold terms of either text:
    the smallest size of which at least half do.
    """
    def hashes(word):
        return F.regexp_extract_all(word, F.lit("(.{4})"), F.lit(1))

    def compare(x, y):
        met = F.filter(F.arrays_zip(hashes(x).alias("x"), hashes(y).alias("y")), lambda h: (h.x != "0000") | (h.y != "0000"))
        return F.struct(F.size(met).alias("met"), F.size(F.filter(met, lambda h: h.x == h.y)).alias("agree"))

    sizes = F.zip_with(F.split(a, " "), F.split(b, " "), compare)
    shares = F.transform(F.filter(sizes, lambda s: 2 * s.met >= SUBSETS), lambda s: s.agree / s.met)
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.try_element_at(shares, F.lit(-1)), F.lit(0.0)))


def fingerprint(docs: DataFrame, in_band: np.ndarray | None = None, texts: dict[str, str] | None = None) -> DataFrame:
    """docs with a fingerprint in place of each text column; the other columns stay.

    `texts` maps text columns to the names of their fingerprints, by default text to
    fingerprint; a column that has such a name already is replaced. Whole texts
    count, null counts as empty, and equal texts have equal fingerprints.
    """
    texts = texts or {"text": "fingerprint"}
    band = lexicon(docs) if in_band is None else in_band
    kept = [c for c in docs.columns if c not in texts and c not in texts.values()]

    def scan(batches):
        for batch in batches:
            prints = [pa.array(written(fingerprints(batch.column(c), band)), pa.string()) for c in texts]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *prints], [*kept, *texts.values()])

    kind = T.StructType([docs.schema[c] for c in kept] + [T.StructField(name, T.StringType()) for name in texts.values()])
    return docs.select(*kept, *texts).mapInArrow(scan, kind)
