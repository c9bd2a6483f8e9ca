"""Spelling groups against a plain comparison of all words, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from ferry.llm.spelling import near_in_list, spelling_groups


def one_edit(one, other):
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    shorter, longer = sorted((one, other), key=len)
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("letters,longest", [("ab", 4), ("abé", 3), ("abcde", 7)])
def test_sorted_scan_finds_every_near_pair(letters, longest):
    rng = random.Random(3)
    for _ in range(300):
        words = sorted({"".join(rng.choices(letters, k=rng.randrange(longest + 1))) for _ in range(rng.randrange(1, 40))})
        expected = [(i, j) for i, one in enumerate(words) for j in range(i + 1, len(words)) if one_edit(one, words[j])]
        assert sorted(near_in_list(words)) == expected


def plain_groups(texts, least_letters, least_count, ratio):
    runs = Counter(re.sub("[A-Z]", lambda c: c[0].lower(), run) for text in texts
                   for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in runs.items() if len(word) >= least_letters and n >= least_count}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    forms = {}
    for word, n in words.items():
        best = min(near[word], key=lambda other: (-words[other], other), default=None)
        if best and words[best] >= ratio * n:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(word, forms.get(word), root(word), n, len(near[word]), words.get(forms.get(word))) for word, n in words.items()}


def test_groups_match_a_plain_comparison(spark):
    # invented words of few letters and of very many, with typing errors, in a few odd texts
    rng = random.Random(9)
    stems = ["".join(rng.choices("abcÉé", k=rng.choice([3, 4, 5, 6, 9, 30]))) for _ in range(60)]
    long_word = "ab" * 40_000
    texts = [None, "", "12 34 ·½·", long_word + " " + long_word[:500] + "x" + long_word[500:]]
    for number in range(400):
        words = []
        for stem in rng.choices(stems, weights=[1 / (i + 1) for i in range(60)], k=12):
            if rng.random() < 0.15:
                at = rng.randrange(len(stem))
                stem = stem[:at] + rng.choice(["", "a", "Bc"]) + stem[at + 1:]
            words.append(stem.upper() if rng.random() < 0.1 and stem.isascii() else stem)
        texts.append(rng.choice([" ", "_", "1", "Ā", "\n"]).join(words))
    texts += texts[10:14] * 3 + ["Kabinet " * 40 + "kabine " * 10, "kabin KABIN"]  # made-up forms of forms
    rows = [(text, "other", None) for text in texts]
    table = spark.createDataFrame(rows, "text string, word string, n long").repartition(5)
    got = set(map(tuple, spelling_groups(table, 3, 2, 3).collect()))
    assert got == plain_groups(texts, 3, 2, 3)
    assert any(form and form != root for _, form, root, *_ in got)


def test_one_long_word_and_its_variant(spark):
    long_word = "ab" * 100_000
    table = spark.createDataFrame([(f"{long_word} {long_word} {long_word}",), (long_word[1:],)], "text string")
    got = {(len(row.word), row.n_near, len(row.root)) for row in spelling_groups(table, 6, 1, 3).collect()}
    assert got == {(200_000, 1, 200_000), (199_999, 1, 200_000)}


def test_empty_table(spark):
    assert spelling_groups(spark.createDataFrame([], "text string, n int")).count() == 0
