import random
import re
from collections import Counter

from swapkit.llm.source_mixing import draw_mix, mix_documents

WEIGHTS, SHARE, EPOCHS = (5, 2, 1), 1.5, 2.0


def water_filled(sizes):
    """Share out by weight, fix sources above their limit, and start again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    left, open_, target = SHARE * sum(sizes.values()), set(names), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > EPOCHS * sizes[s]}
        if not full:
            return target | share
        target |= {s: EPOCHS * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def documents(spark):
    draw = random.Random(8)
    rows = [(i, "w " * draw.randrange(80), draw.choice("aaaaaaaabcdé") if i % 9 else None) for i in range(600)]
    rows += [(900, None, "a"), (901, "", "empty"), (902, "same", "b"), (902, "same", "b"), (None, "no id", "b")]
    return rows, spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int").repartition(5)


def test_targets_and_taken_words(spark):
    rows, docs = documents(spark)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    found, targets, taken = draw_mix(docs).collect(), water_filled(sizes), Counter()
    assert len(found) == len(rows)
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6
        assert 0 <= r.taken <= EPOCHS * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, found), key=key) == sorted(map(tuple, draw_mix(docs.repartition(2)).collect()), key=key)


def test_mixed_corpus_has_the_taken_words(spark):
    _, docs = documents(spark)
    mixed, expected = mix_documents(docs), Counter()
    assert mixed.columns == docs.columns
    for r in draw_mix(docs).collect():
        expected[r.doc_id] += r.taken
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len((r.text or "").split())
    assert +words == +expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert draw_mix(docs).isEmpty() and mix_documents(docs).isEmpty()
    docs = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert [r.taken for r in draw_mix(docs).collect()] == [0, 0]
