"""Token files: exact round trips of ids and documents, damaged blocks, and the tokenizer's own ids."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from callwire.llm import token_coder
from callwire.llm.token_files import read_token_files, write_token_files
from callwire.llm.tokens import word_tokenizer

# Made-up texts with signs, scripts and special tokens that are easy to cut in the wrong place.
TEXTS = [None, "", " ", "It's the END. ΑΣ σ\x1cx <|endoftext|> İx", "x<|endoftext|>y !<|ENDofTEXT|>?? a<|<|endoftext",
         "Σ İ, don't 'S 'sabc x' s", "≠ ́b é, a\x01 b\x01\x01", "a b　c\x0bd", "×a÷b 12ab3 中文",
         "One two, three!!  four\n" * 900, "x", "x"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_cut_texts_have_the_ids_of_whole_ones(tokenizer_file):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    pieces = [c for t in TEXTS if t for c in (t[:9], t[3:7])] + list("aZ \n.'éİ́<|>9")
    texts = TEXTS + ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(500)]
    plain = Tokenizer.from_file(tokenizer_file)
    for low, ids, bounds in word_tokenizer(tokenizer_file).encode(pa.array(texts)):
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), low):
            assert ids[a:b].tolist() == plain.encode(texts[i] or "", add_special_tokens=False).ids, repr(texts[i])


@pytest.mark.parametrize("top", [0, 1, 300, 2**32 - 1])
def test_blocks_round_trip(top):
    rng = np.random.default_rng(top)
    for count in (0, 1, 2, 255, 257, 5000, 70_001):
        ids = rng.integers(0, top, count, np.uint32, endpoint=True)
        ids[count // 2:] = ids[:count - count // 2]
        assert (token_coder.decode_block(token_coder.encode_block(ids)) == ids).all()


def test_repeating_ids_take_less_room_than_their_frequencies_alone_allow():
    ids = np.tile(np.random.default_rng(1).integers(0, 4096, 3000, np.uint32), 40)
    assert len(token_coder.encode_block(ids)) < 0.6 * len(ids) * 12 / 8


def test_damaged_blocks_are_refused():
    block = token_coder.encode_block(np.arange(3000, dtype=np.uint32) % 700)
    for at in (0, 5, 21, len(block) // 2, len(block) - 3):
        damaged = bytearray(block)
        damaged[at] ^= 4
        with pytest.raises(ValueError):
            token_coder.decode_block(bytes(damaged))
    with pytest.raises(ValueError):
        token_coder.decode_block(block[:-40])


@pytest.mark.parametrize("block_ids", [7, 1 << 20])
def test_documents_come_back_in_order(spark, scratch, tokenizer_file, block_ids):
    from tokenizers import Tokenizer

    ids = [40, 7, None, 12, 12, 3, 99, 5, 6, 8, 1, 2]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in zip(ids, TEXTS)], "doc_id long, text string, start int, part int")
    write_token_files(docs, tokenizer_file, f"{scratch}/tokens", block_ids=block_ids)
    found = sorted(read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(ids, key=lambda i: (i is not None, i))
    plain, start = Tokenizer.from_file(tokenizer_file), 0
    given = sorted((i is not None, i, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in zip(ids, TEXTS) if i != 12)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found if r.doc_id != 12] == [g[2] for g in given]
    for r in found:
        assert (r.start, 4 * r.n_tokens, r.ids_crc32) == (start, len(r.ids), zlib.crc32(r.ids))
        start += r.n_tokens


def test_no_documents_give_no_rows(spark, scratch, tokenizer_file):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").collect() == []
