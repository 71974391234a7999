"""Spelling variants against a comparison of every two words."""

import random
import re
from collections import Counter

import pyarrow as pa
import numpy as np
import pytest

from callwire.llm.spelling import SortedWords, last_forms, spelling_variants


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, factor=2):
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        first = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = first if first and n[first] >= factor * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("letters, longest", [("ab", 9), ("abcÀé÷", 7), ("aB", 16)])
def test_variants_equal_a_comparison_of_every_two_words(spark, letters, longest):
    rng = random.Random(longest)
    words = ["".join(rng.choices(letters, k=rng.randint(4, longest))) for _ in range(400)]
    texts = [None, "", "12 !", "中文 ǅ"] + [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(400)], k=300)) + "\n"
                                          for _ in range(20)]
    texts += ["x" * 20_000, texts[-1]]
    docs = spark.createDataFrame([(i // 2, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    assert len(rows) == len({r.word for r in rows})
    assert {tuple(r) for r in rows} == expected(texts)


def test_a_list_is_searched_within_its_groups_only():
    words = ["aaaaa", "aaaab", "aabbb", "aaaab", "aaaaba", "aaabb"]
    groups, shared = np.array([0, 0, 0, 1, 1, 1]), np.full(6, 2)
    listed = SortedWords(pa.array(words), groups, shared)
    a, b = listed.near(np.arange(6))
    assert sorted(zip(a.tolist(), b.tolist())) == [(0, 1), (1, 0), (3, 4), (3, 5), (4, 3), (5, 3)]


def test_forms_are_followed_to_the_last(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(13)] + [("x", "w3")]
    roots = last_forms(spark.createDataFrame(chain, "word string, form string")).collect()
    assert sorted(map(tuple, roots)) == sorted((w, "w13") for w, _ in chain)


def test_no_texts_give_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
