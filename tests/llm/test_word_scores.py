"""Scores of single words and what the language model learns from, on made-up texts."""

import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from ticketlens.llm import masked_scores
from ticketlens.llm.byte_words import word_blocks


def test_words_that_share_a_code_score_by_their_own_counts(spark):
    names = [f"x{i}" for i in range(500)]
    hashes = next(word_blocks(pa.array([" ".join(names)]))).hash
    by_code = {}
    for name, code in zip(names, hashes % (masked_scores.EDGE - masked_scores.OWN_CODES)):
        by_code.setdefault(int(code), []).append(name)
    often, seldom = next(same for same in by_code.values() if len(same) > 1)[:2]
    frequent = " ".join(f"f{i}" for i in range(masked_scores.OWN_CODES))
    texts = [frequent] * 30 + [f"f1 f2 {often} f3 f4"] * 20 + [f"f1 f2 {seldom} f3 f4"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["log_probability"] for r in masked_scores.score_documents(docs).collect()}
    assert len(found) == len(texts)
    assert abs(found[30] - found[50] - math.log(10)) < 1e-4


def test_every_word_is_learnt_from():
    texts = pa.array(["one two three", "four", None, " ".join(f"w{i}" for i in range(101))])
    batch = pa.RecordBatch.from_arrays([texts], ["body"])
    coder, weights = SimpleNamespace(value=masked_scores.Coder(np.zeros(0, np.uint64))), masked_scores.first_weights()
    seen = 0
    for turn in range(masked_scores.ROUNDS):
        train = masked_scores._trainer(coder, SimpleNamespace(value=weights), turn)
        seen += sum(out.column("n")[0].as_py() for out in train(iter([batch])))
    assert seen == 3 + 1 + 101
