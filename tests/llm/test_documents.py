"""Operators on documents against brute force, on small made-up texts with odd rows."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ticketlens.llm import balanced_shards, components, quality_rules, similar_documents, source_mix
from ticketlens.llm.byte_words import word_blocks
from ticketlens.llm.masked_scores import score_documents
from ticketlens.llm.packing import _Packer, byte_tokenizer, fill_exactly, pack_documents
from ticketlens.llm.quality_model import score_quality
from ticketlens.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string, name string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [f"w{i}" for i in range(300)]


def prose(draw: random.Random, n: int) -> list[str]:
    return draw.choices(VOCABULARY, k=n)


@pytest.fixture(scope="module")
def rows():
    """Invented texts: plain ones, copies, near copies, a shared passage, and odd cases."""
    draw = random.Random(3)
    texts = [" ".join(prose(draw, draw.randint(60, 300))) for _ in range(60)]
    base = prose(draw, 200)
    for _ in range(25):  # near copies with one to thirty words changed
        copy = list(base)
        for at in draw.sample(range(200), draw.randint(1, 30)):
            copy[at] = draw.choice(VOCABULARY)
        texts.append(" ".join(copy))
    passage = " ".join(prose(draw, 60))
    texts += [" ".join(prose(draw, 80)) + f"\n{passage} \n" + " ".join(prose(draw, 80)) for _ in range(4)]
    texts += [texts[0]] * 5 + ["same " * 200, "Four words are here", "Four words are here", "", None, " \n\t ", "é"]
    texts.append(" ".join(prose(draw, 30_000)))
    return [(i + 1, t, draw.choice(["en", None]), draw.choice(["b", "a", "ü", None]), "x", "y", "z")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_match_a_plain_split(rows):
    texts = [r[1] for r in rows]
    found = {}
    for words in word_blocks(pa.array(texts)[3:]):
        for start, end, doc in zip(words.start, words.end, words.doc):
            found.setdefault(words.first + doc + 3, []).append(words.data[start:end].tobytes().decode())
    assert all(found.get(i, []) == WORD.findall(texts[i] or "") for i in range(3, len(texts)))


def _shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_brute_force(docs, rows, empty):
    sets = {r[0]: _shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = similar_documents.group_similar(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), group[i]) for i, s in sets.items()}
    assert similar_documents.group_similar(empty).count() == 0


def test_linked_sets_share_an_index_entry_within_reach():
    draw = np.random.default_rng(1)
    slots = 1 << similar_documents.SLOT_BITS
    mixed = np.where(draw.random(slots) < 0.3, draw.integers(0, 5, slots), draw.integers(5, 256, slots))
    for levels in (np.zeros(slots, np.uint8), np.full(slots, 9, np.uint8), mixed.astype(np.uint8)):
        for n in (4, 5, 9, 10, 31, 64, 500):
            for _ in range(20):
                own = np.unique(draw.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
                lose = draw.integers(0, n // 9 + 1)
                other = np.unique(np.concatenate([own[draw.permutation(n)[lose:]],
                                                  draw.integers(0, 1 << 63, lose, dtype=np.uint64)]))
                both = len(np.intersect1d(own, other))
                if len(own) != both and similar_documents._linked(both, len(own), len(other)):
                    x, y = (dict(zip(*similar_documents.index_entries(s, levels))) for s in (own, other))
                    assert any(min(x[e], y[e]) >= both for e in x.keys() & y.keys())
                assert both <= similar_documents.most_in_common(
                    len(own), len(other), similar_documents.parity_bits(own), similar_documents.parity_bits(other))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components.component_roots(edges).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_repeated_passage_stays_once(docs, rows, empty):
    out = {r["doc_id"]: r["text"] for r in remove_repeats(docs).collect()}
    assert len(out) == len(rows)
    middle = " ".join(rows[85][1].split("\n")[1].split()[15:45])
    assert sum(middle in (t or "") for t in out.values()) == 1
    untouched = [r for r in rows[1:60]]
    assert all(out[r[0]] == r[1] for r in untouched)
    assert sum(out[r[0]] == rows[0][1] for r in rows if r[1] == rows[0][1]) == 1
    assert out[rows[-3][0]] == rows[-3][1] and [t for t in out.values()].count(None) == 1
    assert remove_repeats(empty).count() == 0


def test_quality_counts_equal_brute_force(docs, rows, empty):
    found = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(docs).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        places = {}
        for k in range(len(words) - 2):
            places.setdefault(tuple(words[k:k + 3]), []).append(k)
        repeated = {k + j for ks in places.values() if len(ks) > 1 for k in ks for j in range(3)}
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert r["kept"] == (not r["base_failed"])
    assert quality_rules.apply_quality_rules(empty).count() == 0


def test_outliers_are_judged_within_their_group(spark):
    draw = random.Random(4)
    texts = [" ".join(prose(draw, 120)) for _ in range(80)]
    odd = " ".join(w + "***" for w in prose(draw, 120))
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate([*texts, odd])],
                                 "doc_id long, text string, lang string, source string")
    assert [r["doc_id"] for r in quality_rules.apply_quality_rules(docs).filter("not kept").collect()] == [80]


def test_shards_are_even_and_keep_equal_texts_together(docs, rows, empty):
    some = docs.filter(F.length("text") < 5000)
    placed = balanced_shards.assign_shards(some, shards=3).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() < 2 * placed["size"].max()
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])
    assert placed.groupby("text")["shard"].nunique().max() == 1
    assert balanced_shards.assign_shards(docs).count() == len(rows)
    assert balanced_shards.assign_shards(empty).count() == 0


def test_mix_meets_targets(docs, rows, empty):
    taken = source_mix.words_taken(source_mix.mix_sources(docs.filter("doc_id != " + str(len(rows))))).toPandas()
    assert len(taken) == len(rows) - 1
    assert (taken["taken"] <= 3 * taken["size"]).all()
    by_target = taken.groupby("source_size").agg({"taken": "sum", "target": "first", "size": "sum"})
    assert (by_target["size"] == by_target.index).all()
    assert (abs(by_target["taken"] - by_target["target"]) <= 0.5).all()
    assert abs(by_target["target"].sum() - taken["size"].sum()) < 1e-6 * taken["size"].sum()
    assert source_mix.words_taken(source_mix.mix_sources(empty)).count() == 0


def test_schedule_stays_close_to_its_weights(spark):
    sources = spark.createDataFrame([(1, 100), (2, 200), (3, 700), (4, 0)], "source_no int, quota long")
    drawn = [r["source_no"] for r in source_mix.schedule(sources, 1000).orderBy("slot").collect()]
    for begin in range(0, 900, 50):
        assert abs(drawn[begin:begin + 100].count(3) - 70) <= 3


def test_exact_filling_equals_brute_force():
    draw = random.Random(5)
    for _ in range(200):
        counts = {draw.randint(1, 12): draw.randint(1, 3) for _ in range(4)}
        room = draw.randint(0, 40)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        taken = fill_exactly(sorted(counts), counts, room)
        assert (taken is not None) == (room in sums)
        if taken is not None:
            assert sum(k * n for k, n in taken.items()) == room and all(n <= counts[k] for k, n in taken.items())


def test_packer_loses_nothing_when_many_rests_never_fit():
    packer = _Packer(16, 0)
    for i in range(9):
        packer.add(i, np.full(15, i, dtype="<u4"))
    packer.pack()
    packer.flush()
    lengths = {}
    for _, _, length, _, sequence, offset, _ in packer.ready:
        assert offset == lengths.get(sequence, 0)
        lengths[sequence] = offset + length
    assert sum(lengths.values()) == 135 and all(n & (n - 1) == 0 for n in lengths.values())


def test_packed_ids_are_the_tokenizers_ids(spark, docs, rows, empty, tmp_path):
    import os

    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    special = spark.createDataFrame([(900, "a<|endoftext|> b  \n\n c's 12é"), (901, "   "), (901, "   ")],
                                    "doc_id long, text string")
    both = docs.select("doc_id", "text").unionByName(special.filter("doc_id = 900"))
    pieces = pack_documents(both, lambda: byte_tokenizer(ranks)).toPandas()
    texts = {r[0]: r[1] for r in rows} | {900: "a<|endoftext|> b  \n\n c's 12é"}
    for key, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*plain.encode(texts[key] or "", add_special_tokens=False).ids, 1]
    assert set(pieces["doc_id"]) == set(texts)
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert ((filled & (filled - 1)) == 0).all() and filled.max() <= 2048
    assert pack_documents(empty, lambda: byte_tokenizer(ranks)).count() == 0
    assert zlib.crc32(b"") == 0


def test_word_order_matters_to_the_language_model(spark, docs, empty):
    cycle = [f"c{i}" for i in range(20)]
    rows = [(i, " ".join((cycle * 60)[i % 20:1000])) for i in range(120)]
    shuffled = random.Random(1).sample(cycle * 50, 1000)
    corpus = spark.createDataFrame([*rows, (500, " ".join(shuffled)), (501, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in score_documents(corpus).collect()}
    assert found[0]["per_word"] > found[500]["per_word"] + 1
    assert found[501]["n_words"] == 0 and found[501]["log_probability"] == 0
    assert score_documents(docs).count() == docs.count() and score_documents(empty).count() == 0


def test_quality_model_on_held_out_rows(spark, docs, empty):
    draw = random.Random(6)
    rows = [(i, " ".join(w + "!!" * (i % 2) for w in prose(draw, 40)), 1 - i % 2) for i in range(400)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = score_quality(corpus, corpus.filter("doc_id < 200"), fit_rows=150).filter("doc_id >= 200").collect()
    assert all((r["score"] > 0.5) == (r["doc_id"] % 2 == 0) for r in scored) and len(scored) == 200
    assert score_quality(docs, corpus.filter("false")).filter("score = 0.5").count() == docs.count()
    assert score_quality(empty, corpus).count() == 0
