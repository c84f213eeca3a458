import random

import numpy as np
import pytest

from swapkit.llm import near_copies
from swapkit.llm.near_copies import connected_classes, keep_one_of_each, near_copy_classes


def made_up_documents():
    """Three groups of near-duplicates among unrelated texts; one group is large."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghij", k=4))
    text = lambda n: [word() for _ in range(n)]
    rows, groups = [(i, " ".join(text(150))) for i in range(100, 160)], []
    for first, size in ((0, 2), (10, 5), (200, 60)):
        original = text(300)
        groups.append(set(range(first, first + size)))
        for i in range(first, first + size):
            copy = list(original)
            copy[draw.randrange(300)] = word()
            rows.append((i, " ".join(copy)))
    return rows, groups


def test_finds_planted_groups_only(spark):
    rows, groups = made_up_documents()
    rows += [(900, None), (901, ""), (902, None), (903, "one two"), (904, "one  two"), (905, "two one"), (None, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.class_id, r.class_size) for r in near_copy_classes(docs).collect()}
    expected = {i: (i, 1) for i, _ in rows if i is not None}
    for group in [*groups, {903, 904}]:
        expected |= {i: (min(group), len(group)) for i in group}
    assert found == expected


def test_keeps_one_of_each_group_with_all_columns(spark):
    rows, groups = made_up_documents()
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows] + [(None, None, "y", 2)], "doc_id long, text string, id string, pivot int")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    gone = {i for group in groups for i in group if i != min(group)}
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows} - gone | {None}


@pytest.mark.parametrize("sent_rows", [0, 200_000])
def test_classes_of_a_long_chain(spark, monkeypatch, sent_rows):
    monkeypatch.setattr(near_copies, "BROADCAST_ROWS", sent_rows)
    links = spark.createDataFrame([(i + 1, i) for i in range(5, 60)] + [(100, 99)], "id long, pivot long")
    found = {r.id: r.class_id for r in connected_classes(links).collect()}
    assert found == {i: 5 for i in range(5, 61)} | {99: 99, 100: 99}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copy_classes(docs).isEmpty() and keep_one_of_each(docs).isEmpty()


def classes_of(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {}
    for r in near_copy_classes(docs).collect():
        found.setdefault(r.class_id, set()).add(r.doc_id)
    return sorted(found.values(), key=min)


def test_finds_pairs_among_many_documents_that_share_a_passage(spark):
    draw = random.Random(8)
    text = lambda n: ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]
    passage, rows = text(600), [(i, " ".join(text(12))) for i in range(5000, 13000)]
    for i in range(150):
        own = text(100)
        edited = list(own)
        for place in range(5, 95, 9):
            edited[place] = text(1)[0]
        rows += [(i, " ".join(passage + own)), (1000 + i, " ".join(passage + edited))]
    assert [x for x in classes_of(spark, rows) if min(x) < 5000] == [{i, 1000 + i} for i in range(150)]


def test_versions_edited_step_by_step_are_one_class(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    rows, chains = [], []
    for first in range(0, 1200, 40):
        text, ids = [word() for _ in range(400)], list(range(first, first + 12))
        chains.append(set(ids))
        draw.shuffle(ids)
        for step, i in enumerate(ids):
            text[30 * step : 30 * step + 22] = [word() for _ in range(22)]
            rows.append((i, " ".join(text)))
    assert classes_of(spark, rows) == chains


def test_size_of_a_group_does_not_change_what_is_similar(spark):
    draw = random.Random(9)
    text = lambda n: ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]
    original, rows = text(400), [(i, " ".join(text(60))) for i in range(1000, 1400)]
    rows += [(i, " ".join(original)) for i in range(150)]
    for i in range(150, 200):
        edited = list(original)
        for place in draw.sample(range(0, 400, 10), 5):
            edited[place] = text(1)[0]
        rows.append((i, " ".join(edited)))
    assert [x for x in classes_of(spark, rows) if len(x) > 1] == [set(range(200))]


def test_documents_that_share_a_passage_leave_a_group_uncompared(spark):
    draw = np.random.default_rng(4)
    names = lambda n: draw.integers(0, 1 << 32, n, dtype=np.uint32)
    passage = names(200)
    lists = [np.concatenate([passage, names(60)]) for _ in range(40)]
    lists.append(np.concatenate([lists[0][:-5], names(5)]))
    compared = spark.createDataFrame([(i, np.sort(x).tobytes()) for i, x in enumerate(lists)], "id long, shingles binary")
    groups = spark.createDataFrame(
        [(i, 7, i, 0.0, float("inf")) for i in range(len(lists))], "id long, key long, class_id long, weight double, most double"
    )
    # With many documents all counters are about equally full.
    shares = np.full(near_copies.COUNTERS, 0.005)
    left = near_copies._split_large(groups, compared, shares)
    assert {r.id for r in left.collect()} == {0, 40}
