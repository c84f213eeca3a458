import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from swapkit.llm.token_alignment import (
    BYTE_TOKENIZER_FILE,
    LONG_GAP,
    PIECE_TOKENIZER_FILE,
    ByteTokenizer,
    PairNumbers,
    PieceTokenizer,
    align,
)


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER_FILE, PIECE_TOKENIZER_FILE)]


def expected(texts, paths):
    """Links and groups by comparing the ends of all tokens of a text."""
    a_side, b_side = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a_side.encode_special_tokens = True
    a_bytes, b_bytes = ByteTokenizer(paths[0]).tokens, PieceTokenizer(paths[1]).tokens
    cut = []
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if not text or any(b"".join(t[i] for i in ids) != (" " + text).encode() for t, ids in ((a_bytes, a), (b_bytes, b))):
            a = b = []
        ends = [[(sum(len(t[i]) for i in ids[: k + 1]), i) for k, i in enumerate(ids)] for t, ids in ((a_bytes, a), (b_bytes, b))]
        cut.append((ends, [(i, j) for x, i in ends[0] for y, j in ends[1] if x == y]))
    counts = Counter(pair for _, pairs in cut for pair in pairs)
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    out = []
    for (a_ends, b_ends), pairs in cut:
        groups, begin = [], 0
        for end in sorted({x for x, _ in a_ends} & {x for x, _ in b_ends}):
            groups.append("|".join(",".join(str(i) for x, i in side if begin < x <= end) for side in (a_ends, b_ends)))
            begin = end
        best = sum(counts[pair] == highest[pair[1]] for pair in pairs)
        total = sum(counts[pair] for pair in pairs)
        out.append((len(a_ends), len(b_ends), len(groups), len(pairs), best, total, ";".join(groups)))
    return out


def test_matches_a_comparison_of_all_ends(spark, paths):
    draw = random.Random(5)
    words = ["the", "battery", "swapped", "Ünïcode", "日本語", "<|endoftext|>", "</s>", "12345", "\n\n", "\t", "🔋", "I'll", "  ", "x" * 40]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(60)]
    texts += [None, "", " ", "a ▁ b", "ﬁ x y", "\r\n", texts[0], texts[0], "\x00", "a" + " " * 1200 + "b"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    found = sorted(map(tuple, align(docs, *paths).collect()))
    assert found == [(i, *row) for i, row in enumerate(expected(texts, paths))]


def test_long_gaps_and_texts(paths):
    text = "one" + "\n" * 50_000 + "two " * 50_000
    assert LONG_GAP.search(text)
    side = ByteTokenizer(paths[0])
    assert b"".join(side.tokens[i] for i in side.encode(text)).decode() == text


def test_pairs_are_numbered_without_gaps():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 40, 50_000))
    numbers = PairNumbers(keys)
    assert np.array_equal(np.sort(numbers[keys]), np.arange(len(keys)))
    with pytest.raises(KeyError):
        numbers[np.array([keys.max() + 1])]
    assert len(PairNumbers(keys[:0])[keys[:0]]) == 0


def test_empty_tables_and_ids(spark, paths):
    docs = spark.createDataFrame([(None, "word"), (None, "word")], "doc_id long, text string")
    rows = align(docs, *paths).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].count_sum == 2 * rows[0].n_links
    assert align(docs.limit(0), *paths).isEmpty()
