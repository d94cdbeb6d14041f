"""Aligned tokens against cuts found byte by byte, and link counts against counting in plain Python."""

import os
import random
from collections import Counter
from functools import partial

import pytest

from ticketlens.llm import token_alignment
from ticketlens.llm.token_alignment import align_texts, byte_level, count_links, word_pieces

FILES = os.environ.get("TOKENIZER_DIR", "")


first = partial(byte_level, os.path.join(FILES, "byte_bpe_50k.tiktoken"))
second = partial(word_pieces, os.path.join(FILES, "piece_bpe_32k.model"))


def _groups(text):
    """Pairs of id lists, by walking over both lists of tokens until they meet."""
    if not text:
        return []
    a, b = first(), second()
    ids_a, ids_b = a.encode(text).tolist(), b.encode(text).tolist()
    if not (b"".join(a.tokens[i] for i in ids_a) == b"".join(b.tokens[i] for i in ids_b) == b" " + text.encode()):
        return []
    groups, end_a, end_b = [([], [])], 0, 0
    while ids_a or ids_b:
        if end_a == end_b and (groups[-1][0] or end_a):
            groups.append(([], []))
        if end_a <= end_b:
            groups[-1][0].append(ids_a.pop(0))
            end_a += len(a.tokens[groups[-1][0][-1]])
        else:
            groups[-1][1].append(ids_b.pop(0))
            end_b += len(b.tokens[groups[-1][1][-1]])
    return groups


@pytest.mark.parametrize("frequent", [1 << 19, 20, 0])
def test_alignment_and_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    draw = random.Random(1)
    words = ["the", "naïve", "unbelievable", "Straße", "1234567", "日本語", "🙂🙂", "\n\n", "  ", "don't", "<|endoftext|>", "<s>"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(40)]
    texts += [None, "", " ", "▁ is not a space", "a" * 3000, texts[0], texts[0]]
    rows = [(i if i != 5 else None, text, "x") for i, text in enumerate(texts)]
    aligned = align_texts(spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3), first, second,
                          at_once=300)
    found = {r["doc_id"]: r for r in count_links(aligned).collect()}
    links = [Counter((x, y) for a, b in _groups(text) for x in a for y in b) for text in texts]
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    for (key, text, _), own in zip(rows, links):
        groups = _groups(text)
        row = found[key]
        assert row["groups"] == ";".join("|".join(",".join(map(str, ids)) for ids in pair) for pair in groups)
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups),
                                                            len(groups))
        assert row["n_links"] == own.total()
        assert row["n_best"] == sum(n for pair, n in own.items() if counts[pair] == best[pair[0]])
        assert row["count_sum"] == sum(n * counts[pair] for pair, n in own.items())
    assert found[43]["n_a"] == 0


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert count_links(align_texts(empty, first, second)).count() == 0
