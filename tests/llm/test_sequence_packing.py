import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from swapkit.llm.sequence_packing import END_TOKEN, TOKENIZER_FILE, ChunkTokenizer, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_exact_round_trip_and_full_sequences(spark):
    draw = random.Random(2)
    words = ["Hello", "isn't", "x́", "́", "ΟΔΟΣ", "42", "<|endoftext|>", "a b", "\t", "\r\n", "日本語", "…!", "don'", "'s"]
    rows = [(0, None, "a"), (1, "", None), (2, " \n ", "b"), (3, "word " * 9000, "a"), (4, "twice", "b"), (4, "twice", "b")]
    rows += [(i, "".join(draw.choice(words) + draw.choice(["", " ", "\n"]) for _ in range(draw.randrange(90))), draw.choice("abc")) for i in range(10, 200)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, part int").repartition(4)
    size = 256
    pieces = pack_documents(docs, PATH, size).collect()

    tokenizer = Tokenizer.from_file(PATH)
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_TOKEN] for i, text, _ in rows}
    sequences, again = defaultdict(list), defaultdict(list)
    for p in pieces:
        tokens = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(tokens) == p.length > 0 and p.doc_tokens == len(ids[p.doc_id])
        assert tokens == ids[p.doc_id][p.start : p.start + p.length]
        sequences[p.sequence_id].append((p.offset, p.length, p.source))
        again[p.doc_id].append((p.start, p.length))
    for i, parts in again.items():
        copies = sum(r[0] == i for r in rows)
        assert sum(n for _, n in parts) == copies * len(ids[i])
    total = sum(len(ids[i]) for i, _, _ in rows)
    assert sorted(sequences) == list(range(-(-total // size)))
    for k, parts in sequences.items():
        end = 0
        for offset, length, _ in sorted(parts, key=lambda x: x[0]):
            assert offset == end
            end += length
        assert end == min(size, total - k * size)

    share = sum(len(ids[i]) for i, _, source in rows if source == "a") / total
    for k in range(total // size):
        assert abs(sum(n for _, n, source in sequences[k] if source == "a") - share * size) <= 4


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string, source string"), PATH).isEmpty()


def test_ids_equal_those_of_the_plain_tokenizer():
    signs = [chr(c) for c in [*range(1, 0xD800), *range(0xE000, 0x20000)]]
    texts = [" ".join(f"a{c}b {c} {c}{c}'s {c}." for c in signs[i : i + 64]) for i in range(0, len(signs), 64)]
    texts += ["", " ", "x" * 5000, "<|endoftext|>end", "a<|startoftext|>", "a\x1fb\x1e c", "e\u0301 ΟΔΟΣ İ I'LL"]
    tokenizer = ChunkTokenizer(PATH)
    for text, ids in zip(texts, tokenizer.encode(pa.array(texts)).to_pylist(), strict=True):
        assert np.frombuffer(ids, dtype="<u2").tolist() == tokenizer.plain.encode(text, add_special_tokens=False).ids
