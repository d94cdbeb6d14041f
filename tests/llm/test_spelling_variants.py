"""Spelling variants against a search of all pairs of words."""

import random
from collections import Counter

import pytest

from ticketlens.llm import spelling_variants
from ticketlens.llm.spelling_variants import group_variants


def _near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("round_blocks", [1 << 22, 7])
def test_variants_equal_all_pairs(spark, monkeypatch, round_blocks):
    """The words are made up. Seven blocks a round need many rounds, even within one word length."""
    monkeypatch.setattr(spelling_variants, "ROUND_BLOCKS", round_blocks)
    draw = random.Random(3)
    words = ["".join(draw.choice("aabé") for _ in range(draw.randint(5, 11))) for _ in range(400)]
    counts = Counter({word: draw.choice([1, 4, 5, 6, 30, 200]) for word in words}) + Counter(
        {"x" * 70: 50, "x" * 71: 6, "mnopqr": 200, "mnopqrs": 30, "mnopqrst": 6})
    rows = [(i, " ".join([word.upper() if "é" not in word and i % 2 else word] * n), word) for i, (word, n)
            in enumerate(counts.items())]
    rows += [(None, None, "x"), (1, "", "x"), (1, "9 --", None)]
    found = group_variants(spark.createDataFrame(rows, "doc_id long, text string, word string"))
    kept = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    form, near = {}, {}
    for word, n in kept.items():
        near[word] = [other for other in kept if _near(word, other)]
        if near[word]:
            best = min(near[word], key=lambda other: (-kept[other], other))
            if kept[best] >= 5 * n:
                form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert {tuple(r) for r in found.collect()} == expected
    assert len(form) > 10 and any(f in form for f in form.values())


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "text string")).count() == 0
    assert group_variants(spark.createDataFrame([("a b",), (None,)], "text string")).count() == 0
