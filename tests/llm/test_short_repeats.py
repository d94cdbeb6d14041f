"""Short phrases that repeat elsewhere, side by side. All texts are made up."""

import random

from ticketlens.llm.repeated_passages import remove_repeats


def test_short_repeats_side_by_side_stay(spark):
    draw = random.Random(11)

    def words(n):
        return " ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(n))

    texts = []
    for _ in range(300):
        one, other = words(15), words(15)
        texts += [f"{words(20)} {one} {words(20)}", f"{words(20)} {other} {words(20)}", f"{words(20)} {one} {other} {words(20)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert remove_repeats(docs).filter("removed_words > 0").count() == 0
