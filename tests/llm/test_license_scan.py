import random
import re

from swapkit.llm.license_scan import PHRASES, SENTENCES, WORD, scan_licenses


def expected(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(WORD, lowered)
    places = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_places_of_phrases(spark):
    draw = random.Random(1)
    words = sorted({w for p in PHRASES for w in p.split()}) + ["x", "é", "9"]
    texts = [None, "", "…", "CC-BY-NC", "cc byK nc", "under the mit license " * 300, "Under_the MIT\nLicense"]
    for _ in range(150):
        parts = [draw.choice([*PHRASES, *words]) for _ in range(draw.randrange(120))]
        texts.append(draw.choice([" ", "-", ", "]).join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(text)
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
        assert 0 <= r.score <= 1


def test_sentences_with_changed_words(spark):
    texts = [s.replace("use", "take") for s in SENTENCES] + ["permission is hereby granted to walk on the grass"]
    docs = spark.createDataFrame([(i, "z " * (7 * i) + t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = [r.labels for r in scan_licenses(docs).orderBy("doc_id").collect()]
    assert labels == [*SENTENCES.values(), ""]


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string, hits int")).isEmpty()
