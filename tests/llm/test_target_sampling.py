import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from swapkit.llm.target_sampling import BUCKETS, keep_drawn, resample


def features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [crc32(f.encode()) % BUCKETS for f in words + [" ".join(p) for p in zip(words, words[1:])]], len(words)


def expected(docs, target, percent, min_words, seed):
    s, t = Counter(), Counter()
    for texts, counts in (([text for _, text in docs], s), (target, t)):
        for text in texts:
            counts.update(features(text)[0])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS))))
    rows = []
    for i, text in docs:
        found, n_words = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([i, len(found), weight, score, n_words])
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return sorted((tuple(r[:4]) + (ranks.get(r[0]),) for r in rows), key=str)


def test_matches_plain_python(spark):
    draw = random.Random(4)
    words = ["The", "energy", "été", "of", "swap", "x1", "日本", "İ", "don't", "a-b"]
    docs = [(i, draw.choice(" \n_,").join(draw.choices(words, k=draw.choice([1, 19, 20, 21, 300])))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, " ,.\x00-- "), (None, "swap " * 30), (203, docs[3][1]), (204, "the " * 30_000)]
    target = ["The energy of the swap", None, "", "energy energy, İ"]
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "key long, body string, score int, id string")
    wanted = spark.createDataFrame([(t,) for t in target], "body string")
    found = resample(df, wanted, percent=40, min_words=20, seed=11, id_col="key", text_col="body")
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, target, 40, 20, 11)
    kept = keep_drawn(df, found, "key")
    assert kept.columns == df.columns
    assert {r.key for r in kept.collect()} == {r.key for r in found.where("rank IS NOT NULL AND key IS NOT NULL").collect()}


def test_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "a b " * 10)] * 8 + [(2, "a b")], schema)
    found = resample(docs, docs.select("text"), percent=50)
    assert sorted(r["rank"] for r in found.where("rank IS NOT NULL").collect()) == [1, 2, 3, 4]
    nothing = spark.createDataFrame([], schema)
    assert resample(nothing, docs.select("text")).isEmpty()
    assert resample(docs, nothing.select("text")).count() == 9
