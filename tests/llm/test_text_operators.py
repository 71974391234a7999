"""The corpus operators on small made-up texts, against plain restatements of what they promise."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from callwire.llm import contamination, fingerprints, language, quality, repeats, textscan
from callwire.llm.near_duplicates import near_duplicate_groups
from callwire.llm.repeats import cut_repeats, without_repeats

SCHEMA = "doc_id long, text string, copy string, n int"


def invented(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(1 + rng.randrange(vocabulary) % 7)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, repeated rows, null, empty, wordless and very long texts."""
    base, passage = invented(1, 120), invented(2, 60)
    rows = [(1, base), (2, base), (3, base + " one more end"), (4, base[:300] + " X " + base[300:]), (5, None), (6, ""),
            (7, " \n\t "), (8, "two words"), (9, "TWO words"), (10, invented(3, 80) + " " + passage),
            (11, passage + " " + invented(4, 90)), (12, invented(5, 150)), (12, invented(5, 150)),
            (13, "ab " * 2000), (14, "x" * 5000), (15, invented(6, 40_000))]
    rows += [(100 + i, invented(9, 60) + f" tail{i} " + invented(20 + i, i % 9)) for i in range(30)]
    return spark.createDataFrame([(i, t, "extra", 1) for i, t in rows], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("settings", [{}, {"short_list": 2, "cluster_limit": 4}])
def test_near_duplicates_equal_brute_force(docs, settings):
    sets = {}
    for row in docs.collect():
        w = re.findall(r"[^ \t-\r]+", lowered(row.text))
        sets[row.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    found = near_duplicate_groups(docs, **settings).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: r.component_id for r in found} == group
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == group[r.doc_id]) for r in found)


@pytest.fixture()
def weak_hashes(monkeypatch):
    """Substring hashes of six bits, in the tasks too, so that many differing strings share one."""
    strong = textscan.substring_hashes
    monkeypatch.setattr(textscan, "substring_hashes", lambda h, start, end: strong(h, start, end) >> np.uint64(58))
    for module in (textscan, repeats):
        cloudpickle.register_pickle_by_value(module)
    yield
    for module in (textscan, repeats):
        cloudpickle.unregister_pickle_by_value(module)


def without_repeated_strings(texts):
    seen = {}
    for _, b in texts:
        for i in range(len(b) - 199):
            seen[b[i:i + 200]] = seen.get(b[i:i + 200], 0) + 1
    for i, b in texts:
        keep = bytearray(b"\1" * len(b))
        for j in range(len(b) - 199):
            if seen[b[j:j + 200]] > 1:
                keep[j:j + 200] = bytes(200)
        yield i, bytes(c for c, k in zip(b, keep) if k)


def test_repeated_passages_equal_brute_force(docs):
    small = docs.where("doc_id <> 15")
    expected = without_repeated_strings([(r.doc_id, (r.text or "").encode()) for r in small.collect()])
    cut = cut_repeats(small)
    assert sorted((r.doc_id, bytes(r.kept)) for r in cut.collect()) == sorted(expected)
    whole = without_repeats(small)
    assert whole.columns == small.columns
    assert all(r.text is None or "\ufffd" not in r.text for r in whole.collect())


def test_hashes_that_agree_by_chance_remove_nothing(docs, weak_hashes):
    small = docs.where("doc_id <> 15")
    expected = without_repeated_strings([(r.doc_id, (r.text or "").encode()) for r in small.collect()])
    assert sorted((r.doc_id, bytes(r.kept)) for r in cut_repeats(small).collect()) == sorted(expected)


def test_benchmark_hits_equal_brute_force(spark, docs):
    source = invented(1, 120).split()
    items = [("a", " ".join(source[10:40])), ("b", "Two WORDS"), ("c", "ab"), ("d", None), ("e", " . "), (None, "x"),
             ("f", invented(77, 30)), ("a", " ".join(source[10:40]))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-/:-`{-\x7f]+", lowered(t))
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(item)
    for settings in ({}, {"block_bytes": 300}):
        unique = docs.dropDuplicates(["doc_id"])
        found = {r.doc_id: r for r in contamination.benchmark_matches(unique, bench, **settings).collect()}
        for row in unique.collect():
            w, hit, ids = split(row.text), set(), set()
            for size in {len(k) for k in windows}:
                for i in range(len(w) - size + 1):
                    if own := windows.get(tuple(w[i:i + size])):
                        hit.update(range(i, i + size))
                        ids |= own
            got = found[row.doc_id]
            assert (got.n_words, got.n_hit, {m.item_id for m in got.matches}) == (len(w), len(hit), ids)
    assert {r.doc_id for r in contamination.remove_contaminated(docs, bench).collect()}.isdisjoint({1, 2, 8, 9, 13})


def test_equal_texts_have_equal_fingerprints(docs):
    prints = {}
    for r in fingerprints.fingerprint(docs.withColumn("own", F.col("text"))).collect():
        assert prints.setdefault(r.own or "", r.fingerprint) == r.fingerprint and r.copy == "extra"


def test_fingerprints_hash_the_terms_in_fixed_subsets():
    """Two texts agree in a subset just if they hold the same of its terms."""
    texts = pa.array([invented(1, 200), invented(1, 190), "lonely", ""])
    band = np.ones(1 << fingerprints.TABLE_BITS, bool)
    prints = fingerprints.fingerprints(texts, band)
    terms = [set(t.tolist()) for t in fingerprints.document_terms(texts)]
    for subset in range(fingerprints.SUBSETS):
        seed = textscan.mix(np.array([subset + 1], np.uint64))[0]
        for size in range(fingerprints.SIZES):
            held = [{t for t in own if int(textscan.mix(np.array([t], np.uint64) ^ seed)[0]) < 1 << (63 - size)}
                    for own in terms]
            for i in range(4):
                assert (prints[i, size, subset] > 0) == bool(held[i])
                assert (prints[i, size, subset] == prints[0, size, subset]) == (held[i] == held[0])


def test_fingerprints_of_edited_texts_stay_alike(spark):
    band = np.ones(1 << fingerprints.TABLE_BITS, bool)
    texts = [(1, invented(1, 300), invented(1, 300)[:900] + invented(5, 90), invented(8, 300)), (2, None, "", "a")]
    rows = spark.createDataFrame(texts, "doc_id long, text string, edited string, other string")
    prints = fingerprints.fingerprint(rows, band, {"text": "a", "edited": "b", "other": "c"})
    assert prints.columns == ["doc_id", "a", "b", "c"]
    alike = prints.select("doc_id", *[fingerprints.likeness(F.col("a"), F.col(c)).alias(c) for c in "abc"])
    long, empty = alike.orderBy("doc_id").collect()
    assert 1 == long.a > long.b > long.c >= 0 and (empty.b, empty.c) == (1, 0)


def test_language_models_tell_invented_languages_apart(spark):
    rng = random.Random(4)
    words = {"xx": ["thor", "ening", "wha", "ther"], "yy": ["éau", "quel", "ment", "ouï"]}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(30)), lang) for i in range(300) for lang in [("xx", "yy")[i % 2]]]
    known = spark.createDataFrame(rows + [(900, None, "xx"), (901, "thor", None)], "doc_id long, text string, lang string")
    models, sharpness = language.train(known)
    odd = [(1, "thor ening wha ther"), (2, "Éau QUEL ment"), (3, None), (4, ""), (5, "123 !!"), (6, "q")]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(odd, "doc_id long, text string"), models,
                                                    sharpness).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[3].score == 0
    empty, sharpness = language.train(known.limit(0))
    assert language.identify(known, empty, sharpness).where("lang_pred <> 'und'").count() == 0


def test_a_rare_language_keeps_its_model_beside_a_large_one(spark):
    # Made-up text: random ideographs, each n-gram at least twice.
    large = "".join(map(chr, np.random.default_rng(5).integers(0x4E00, 0x9F00, 1_100_000))) * 2
    known = [(i, large, "large") for i in range(2)] + [(i, "ein seltener satz", "rare") for i in range(2, 5)]
    models, sharpness = language.train(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert models.languages == ["large", "rare"]
    texts = spark.createDataFrame([(1, "seltener satz")], "doc_id long, text string")
    assert language.identify(texts, models, sharpness).first().lang_pred == "rare"


def test_quality_is_learnt_and_holds_for_odd_rows(spark):
    rows = [(i, (invented(i, 60) if i % 3 else invented(i, 60).replace(" ", "$$$ "))) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(900, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.score_quality(docs, labels, F.col("doc_id") % 5 != 0).collect()}
    held_out = [found[i].predicted == int(i % 3 > 0) for i in range(0, 300, 5)]
    assert sum(held_out) >= 0.95 * len(held_out) and 0 <= found[900].score == found[901].score <= 1
    assert quality.score_quality(docs.limit(0), labels, F.lit(True)).count() == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    bench = spark.createDataFrame([("a", "b")], "item_id string, text string")
    assert near_duplicate_groups(none).count() == 0
    assert cut_repeats(none).count() == 0
    assert contamination.benchmark_matches(none, bench).count() == 0
    assert contamination.benchmark_matches(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert fingerprints.fingerprint(none).count() == 0


def test_checksums_are_of_the_kept_bytes(docs):
    row = cut_repeats(docs.where("doc_id = 8")).select(F.sha2("kept", 256)).first()
    assert row[0] == hashlib.sha256(b"two words").hexdigest()


def test_large_benchmarks_keep_every_row(spark):
    passage = " ".join(f"word{i}" for i in range(30))
    rows = [(None, passage), (None, "other words"), (1, passage), (1, passage), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(f"i{k}", " ".join(passage.split()[k:k + 15])) for k in range(6)], "item_id string, text string")

    def found(block_bytes):
        matches = contamination.benchmark_matches(docs, items, block_bytes=block_bytes)
        return sorted((r.doc_id or 0, r.n_words, r.n_hit, len(r.matches)) for r in matches.collect())

    assert found(1 << 25) == found(200) == [(0, 2, 0, 0), (0, 30, 20, 6), (1, 30, 20, 6), (1, 30, 20, 6), (2, 0, 0, 0)]


def test_near_duplicate_groups_are_exact_within_a_cluster():
    from callwire.llm.near_duplicates import join_groups

    rng = np.random.default_rng(4)
    for _ in range(60):
        base = [rng.choice(60, 40, replace=False) for _ in range(3)]
        sets = [np.unique(np.append(rng.permutation(base[rng.integers(3)])[:rng.integers(25, 41)], rng.integers(60, 90, rng.integers(0, 9)))).astype(np.uint64)
                for _ in range(rng.integers(1, 40))]
        group, changed = list(range(len(sets))), True
        while changed:
            changed = False
            for i, a in enumerate(sets):
                for j, b in enumerate(sets):
                    both = len(np.intersect1d(a, b))
                    if 100 * both >= 75 * (len(a) + len(b) - both) and group[i] < group[j]:
                        group[j], changed = group[i], True
        assert join_groups(sets, 0.75).tolist() == group
