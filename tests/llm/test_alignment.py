"""Two tokenizers side by side, against whole texts given to each and every pair of tokens compared."""

import hashlib
import os
from collections import Counter

import pytest

from callwire.llm import alignment

# Made-up texts with blanks, scripts, signs and line ends that are easy to cut in the wrong place.
TEXTS = [None, "", " ", "  ", "The cat sat.  On the\n mat,  it   didn't \n\n", "x▁y z", "naïve café à la carte   ok",
         "a\x00b\x1c c", "<s> </s> <|endoftext|> <0x41>", "中文 текст ①②  👩‍👩‍👧", "The cat sat.", "The cat sat.", "tab\t x\r\n y ", "  two",
         "the cat and the other cat sat on the mat " * 300]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def tokens(text, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    found = a.encode(" " + text, add_special_tokens=False)
    signs = {chr(b) if 32 < b < 127 or 160 < b < 173 or b > 173 else None: b for b in range(256)}
    signs |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if not (32 < b < 127 or 160 < b < 173 or b > 173))}
    yield found.ids, [bytes(signs[c] for c in t) for t in found.tokens]
    ids = b.encode(text)
    pieces = [b.id_to_piece(i) for i in ids]
    yield ids, [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces)]


def spans(spelt):
    at, out = 0, []
    for s in spelt:
        out.append((at, at + len(s)))
        at += len(s)
    return out


def expected(texts, files):
    docs = []
    for text in texts:
        (a, spelt_a), (b, spelt_b) = tokens(text or "", files)
        if not text or b"".join(spelt_a) != (" " + text).encode() or b"".join(spelt_b) != (" " + text).encode():
            docs.append(None)
            continue
        at_a, at_b = spans(spelt_a), spans(spelt_b)
        links = [(i, j) for i, (s, e) in zip(a, at_a) for j, (t, f) in zip(b, at_b) if s < f and t < e]
        groups, low = [], 0
        for cut in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, at) if low < e <= cut) for ids, at in ((a, at_a), (b, at_b))))
            low = cut
        docs.append((len(a), len(b), len(groups), links, ";".join(groups)))
    count = Counter(pair for d in docs if d for pair in set(d[3]))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(n, best.get(i, 0))
    return [(0, 0, 0, 0, 0, 0, "") if d is None else (
        *d[:3], len(d[3]), sum(count[p] == best[p[0]] for p in d[3]), sum(count[p] for p in d[3]),
        hashlib.sha256(d[4].encode()).hexdigest()) for d in docs]


@pytest.mark.parametrize("chunk_bytes", [40, 1 << 21])
def test_alignment_equals_a_comparison_of_all_tokens(spark, files, chunk_bytes):
    docs = spark.createDataFrame([(i, t, "row") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string")
    found = alignment.align_tokenizers(docs, *files, chunk_bytes=chunk_bytes)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert [rows[i] for i in range(len(TEXTS))] == expected(TEXTS, files)


def test_repeated_and_null_ids_keep_their_rows(spark, files):
    docs = spark.createDataFrame([(None, "a b"), (None, "a c"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    found = alignment.align_tokenizers(docs, *files)
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in found.collect()) == [(0, 2, 5), (0, 2, 7), (1, 2, 7), (1, 2, 7)]


def test_no_documents_give_no_rows(spark, files):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
