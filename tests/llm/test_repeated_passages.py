import random

from swapkit.llm.repeated_passages import WINDOW, remove_repeated_passages


def expected(rows):
    """Every window of every document compared with all smaller documents."""
    words = [(i, (text or "").encode().split()) for i, text in rows]
    first = {}
    for i, own in words:
        for k in range(len(own) - WINDOW + 1):
            window = tuple(own[k : k + WINDOW])
            first[window] = min(first.get(window, i), i)
    out = []
    for i, own in words:
        removed = set()
        for k in range(len(own) - WINDOW + 1):
            if first[tuple(own[k : k + WINDOW])] < i:
                removed |= set(range(k, k + WINDOW))
        kept = b" ".join(w for k, w in enumerate(own) if k not in removed).decode()
        out.append((i, len(own), len(removed), kept))
    return sorted(out)


def test_matches_a_comparison_of_all_windows(spark):
    draw = random.Random(3)
    vocabulary = ["ab", "c", "été", "d.", "e", "no break"]
    passages = [" ".join(draw.choices(vocabulary, k=n)) for n in (12, 13, 14, 40, 400)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "a " * 500), (4, "b " + "a " * 40), (5, "a " * 12)]
    for i in range(6, 90):
        parts = [" ".join(draw.choices(vocabulary, k=draw.randrange(60))) for _ in range(3)]
        parts.insert(draw.randrange(3), draw.choice(passages))
        rows.append((i, draw.choice([" ", "\n", "  \x0b"]).join(parts)))
    rows += [(200 + i, rows[50][1]) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = sorted(tuple(r) for r in remove_repeated_passages(docs).collect())
    assert found == expected(rows)


def test_rows_without_or_with_the_same_id(spark):
    passage = " ".join(map(str, range(20)))
    rows = [(None, passage), (7, passage), (7, passage), (9, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert found == [(0, 0), (7, 0), (7, 0), (9, 20)]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string, id int")).isEmpty()
