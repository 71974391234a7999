"""Packing, sharding, URL rules and licence notices on small made-up rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from callwire.llm.licences import scan_licences
from callwire.llm.packing import pack, plan_places, token_pieces
from callwire.llm.sharding import assign_shards
from callwire.llm.url_filter import Cascade, judge_urls


def best_fit(lengths, capacity):
    left = []
    for length in sorted(lengths, reverse=True):
        fits = [(room, i) for i, room in enumerate(left) if room >= length]
        if fits:
            left[min(fits)[1]] -= length
        else:
            left.append(capacity - length)
    return sorted(left)


@pytest.mark.parametrize("capacity", [7, 64, 2048])
def test_the_plan_is_what_best_fit_gives_one_by_one(capacity):
    rng = random.Random(capacity)
    for _ in range(40):
        lengths = [rng.randint(1, capacity) for _ in range(rng.randrange(300))]
        filled = {}
        for length, first, last, each, sequence, offset in plan_places({n: lengths.count(n) for n in lengths}, capacity):
            for k in range(last - first + 1):
                filled.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
        for places in filled.values():
            ends = [0] + [at + n for at, n in sorted(places)]
            assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= capacity
        assert sorted(capacity - sum(n for _, n in p) for p in filled.values()) == best_fit(lengths, capacity)


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "It's the END. ΑΣ σ\x1cx <|endoftext|> İx", "One two, three!! \u00a0four\n" * 900, "x", "x"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = pack(token_pieces(docs, path)).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.piece)
        ids = b"".join(bytes(r.ids) for r in own)
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [int.from_bytes(ids[k:k + 4], "little") for k in range(0, len(ids), 4)] == expected
        assert all(r.length == 2048 for r in own[:-1])


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = spark.range(1003).select(F.when(F.col("id") > 5, F.col("id")).alias("doc_id"), F.lit("x").alias("shard"),
                                    (F.col("id") % 3).alias("n"))
    placed = assign_shards(rows, 24).toPandas()
    sizes = placed.groupby("shard").size()
    assert len(placed) == 1003 and sizes.max() - sizes.min() <= 1
    assert all(sorted(own) == list(range(len(own))) for _, own in placed.groupby("shard")["slot"])
    assert assign_shards(rows.limit(0), 24).count() == 0


def test_few_rows_move_when_a_shard_is_added(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = (assign_shards(rows, n, slack=0.25).toPandas().set_index("doc_id")["shard"] for n in (24, 25))
    assert (before != after.loc[before.index]).mean() < 0.1
    assert before.value_counts().max() <= 1.25 * 20_000 / 24 + 1


def test_the_cascade_knows_every_key_of_the_corpus(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = keys.where("xxhash64(key) % 7 = 0")
    cascade = Cascade(listed, keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.holds(F.col("key")) != (F.expr("xxhash64(key) % 7 = 0"))).count() == 0


def test_the_longest_rule_wins(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "a.example.net", "/en/x")]
    expected = {"http://EXAMPLE.net/en/1": ("example.net/en/", "allow"), "http://a.example.net/en/x?q": ("a.example.net/en/x", "block"),
                "http://example.net": (None, "allow"), "https://b.net/?": ("net/", "block"), "http://xnet/": (None, "allow"),
                "example.net/en/": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
                "x://net:80/": (None, "allow"), "http://example.com/en/": (None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in expected], "url string, verdict string")
    assert {r.url: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == expected
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_licence_notices_by_family(spark):
    # Made-up prose around usual notices.
    prose = "the of to is under this work and any person in the version of that\n"
    texts = {1: prose + "Released under the MIT License.", 2: "This work is licensed under the GNU General Public License, version 3.\n" + prose,
             3: prose * 5, 4: None, 5: "", 6: prose + "LICENSED UNDER CC BY-NC 4.0\nReleased under the MIT License.",
             7: "Released under the Foo License."}
    more = [(100 + i, " ".join(random.Random(i).choices(prose.split(), k=40))) for i in range(200)]
    docs = spark.createDataFrame([*texts.items(), *more], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in scan_licences(docs).collect()}
    assert len(found) == docs.count()
    assert [found[i] for i in range(1, 7)] == [["MIT"], ["GPL-3.0"], [], [], [], ["CC-BY-NC-4.0", "MIT"]]
    assert "MIT" not in found[7]
