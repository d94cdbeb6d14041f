"""Documents whose only fault is repetition, among clean peers. All texts are made up."""

import random

from ticketlens.llm.quality_rules import apply_quality_rules

VOCABULARY = [f"w{i}" for i in range(300)]


def test_repetition_alone_rejects_a_document(spark):
    draw = random.Random(7)
    texts = ["\n".join(" ".join(draw.choices(VOCABULARY, k=12)) for _ in range(12)) for _ in range(80)]
    phrase = " ".join(draw.choices(VOCABULARY, k=7))
    phrases = " ".join(f"{phrase} {' '.join(draw.choices(VOCABULARY, k=8))}" for _ in range(12))
    lines = "\n".join(f"{' '.join(draw.choices(VOCABULARY, k=12))}\nw1" for _ in range(12))
    line, others = " ".join(draw.choices(VOCABULARY, k=15)), " ".join(draw.choices(VOCABULARY, k=75))
    one_line = f"{line}\n{others}\n{line}"
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate([*texts, phrases, lines, one_line])],
                                 "doc_id long, text string, lang string, source string")
    found = apply_quality_rules(docs)
    assert found.filter("base_failed").count() == 0
    assert sorted(r["doc_id"] for r in found.filter("not kept").collect()) == [80, 81]
