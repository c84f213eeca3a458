"""Alignment of the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the texts are cut into groups, and the two tokens are linked.  How often a
pair of ids is linked in the whole corpus tells good translations from chance.

Of two linked tokens the bytes of one end with those of the other, so the two
vocabularies bound the number of distinct pairs, whatever the size of the
corpus.  A minimal perfect hash numbers the distinct pairs without gaps; every
task counts in one dense vector by these numbers, and the vectors are summed up
a tree.  Each pair is kept beside its number and compared on every lookup.  A
second pass aligns the documents again and looks the counts up.

Texts are tokenised once; their ids are kept in the checkpoint folder.

Defined results: NULL and empty texts, and texts that one of the tokenizers does
not give back byte for byte, have no tokens: all counts are 0 and ``groups`` is
empty.  Repeated rows are aligned, and counted, each on their own; an empty table
gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from swapkit.llm.common import load, text_or_empty
from swapkit.llm.word_hashes import scramble
from swapkit.sources.store import cut_lineage

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"

#: Documents that are worked on together.
CHUNK = 200

#: How byte-level vocabularies split text: contractions, then words, numbers and
#: signs with a space before, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that the fast encoder cannot split.
LONG_GAP = re.compile(r"\s{1000}")


class ByteTokenizer:
    """A byte-level BPE tokenizer; special tokens in texts are plain text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {token["content"] for token in model["added_tokens"]}
        # Printable bytes stand for themselves, the others for code points from 256.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.get, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.path = path

    @cached_property
    def plain(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if LONG_GAP.search(text):
            return self.plain.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokenizer:
    """A sentence-piece tokenizer, which puts a space before each text."""

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


class PairNumbers:
    """A minimal perfect hash: distinct keys get the numbers from 0 up, no gaps.

    Keys that are alone in their slot of the first table are numbered by it; the
    others go on to the next, smaller table, until none is left."""

    def __init__(self, keys: np.ndarray) -> None:
        self.tables: list[np.ndarray] = []
        rest, numbered = keys, 0
        while len(rest):
            slots = self.slots(rest, len(self.tables), 2 * len(rest))
            alone = np.bincount(slots, minlength=2 * len(rest)) == 1
            self.tables.append(np.where(alone, numbered + np.cumsum(alone) - 1, -1))
            numbered += int(alone.sum())
            rest = rest[~alone[slots]]
        self.keys = np.empty_like(keys)
        self.keys[self.hash(keys)] = keys

    @staticmethod
    def slots(keys: np.ndarray, table: int, size: int) -> np.ndarray:
        return (scramble(keys.astype(np.uint64) + np.uint64(table << 48)) % np.uint64(size)).astype(np.int64)

    def hash(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1)
        for i, table in enumerate(self.tables):
            open_ = np.flatnonzero(out < 0)
            out[open_] = table[self.slots(keys[open_], i, len(table))]
        return out

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of known keys; a foreign key is an error."""
        numbers = self.hash(keys)
        if not np.array_equal(self.keys[numbers], keys):
            raise KeyError("a pair was never numbered")
        return numbers


class Aligner:
    """Finds where tokens of two vocabularies end at the same byte."""

    def __init__(self, a_tokens: list[bytes], b_tokens: list[bytes]) -> None:
        self.a_sizes, self.b_sizes = (np.array([*map(len, tokens)]) for tokens in (a_tokens, b_tokens))
        self.id_type = np.min_scalar_type(max(len(a_tokens), len(b_tokens)))

    def ids(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, self.id_type).astype(np.int64)

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``a`` and in ``b`` of the tokens that end together."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        near = np.searchsorted(a_ends, b_ends)
        b_at = np.flatnonzero(a_ends[near] == b_ends)
        return near[b_at], b_at

    def keys(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for each pair of ids."""
        return a * len(self.b_sizes) + b

    def linked_keys(self, rows: pd.DataFrame) -> np.ndarray:
        """The pairs of all links in some documents."""
        found = [np.empty(0, dtype=np.int64)]
        for a, b in zip(map(self.ids, rows["a"]), map(self.ids, rows["b"])):
            a_at, b_at = self.links(a, b)
            found.append(self.keys(a[a_at], b[b_at]))
        return np.concatenate(found)


class GroupWriter:
    """Writes groups as decimal ids: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, aligner: Aligner) -> None:
        n_a, n_b = len(aligner.a_sizes), len(aligner.b_sizes)
        # Ids with the sign after them, twice: within a group and at its end.
        ids = [f"{i}{sign}" for n, signs in ((n_a, ",|"), (n_b, ",;")) for i in range(n) for sign in signs]
        self.written, self.b_start = np.array(ids, dtype=object), 2 * n_a

    def write(self, a: np.ndarray, b: np.ndarray, a_at: np.ndarray, b_at: np.ndarray) -> str:
        a_sizes, b_sizes = np.diff(a_at, prepend=-1), np.diff(b_at, prepend=-1)
        a_codes, b_codes = 2 * a, 2 * b + self.b_start
        a_codes[a_at] += 1
        b_codes[b_at] += 1
        codes = np.empty(len(a) + len(b), dtype=np.int64)
        codes[np.arange(len(a)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)] = a_codes
        codes[np.arange(len(b)) + np.repeat(np.cumsum(a_sizes), b_sizes)] = b_codes
        return "".join(self.written[codes].tolist())[:-1]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for i in range(0, len(rows), CHUNK):
            yield rows.iloc[i : i + CHUNK]


def tokenise(docs: DataFrame, a_path: str, b_path: str, id_type: np.dtype) -> DataFrame:
    """Columns id, a and b: the ids of each text by both tokenizers, empty where
    one of them changes the text."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a_side, b_side = ByteTokenizer(a_path), PieceTokenizer(b_path)

        def both(text: str) -> tuple[bytes, bytes]:
            if not text:
                return b"", b""
            a, b, data = a_side.encode(" " + text), b_side.encode(text), (" " + text).encode()
            for ids, tokens in ((a, a_side.tokens), (b, b_side.tokens)):
                if b"".join(map(tokens.__getitem__, ids)) != data:
                    return b"", b""
            return np.array(a, dtype=id_type).tobytes(), np.array(b, dtype=id_type).tobytes()

        for rows in _chunks(batches):
            coded = [both(text) for text in rows["text"]]
            yield pd.DataFrame({"id": rows["id"].array, "a": [a for a, _ in coded], "b": [b for _, b in coded]})

    return docs.mapInPandas(encode, "id string, a binary, b binary")


def number_pairs(tokens: DataFrame, aligner: Aligner) -> PairNumbers:
    """Numbers for the distinct pairs, which the vocabularies bound."""

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.empty(0, dtype=np.int64)
        for rows in _chunks(batches):
            seen = np.union1d(seen, aligner.linked_keys(rows))
        yield pd.DataFrame({"pair": seen})

    pairs = tokens.select("a", "b").mapInPandas(distinct, "pair long").distinct()
    return PairNumbers(np.sort(pairs.toPandas()["pair"].to_numpy(dtype=np.int64)))


def count_pairs(tokens: DataFrame, aligner: Aligner, numbers: PairNumbers) -> np.ndarray:
    """How many links hold each pair, by the pairs' numbers."""
    size = len(numbers.keys)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, dtype=np.int64)
        for rows in _chunks(batches):
            total += np.bincount(numbers[aligner.linked_keys(rows)], minlength=size)
        yield pd.DataFrame({"counts": [total.tobytes()]})

    vectors = tokens.select("a", "b").mapInPandas(count, "counts binary").rdd
    return vectors.treeAggregate(
        np.zeros(size, dtype=np.int64), lambda total, row: total + np.frombuffer(row["counts"], np.int64), np.add
    )


COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def align(
    docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, n_a and n_b (its tokens), n_groups, n_links,
    n_best (links whose pair is the most frequent one of its b id, or as frequent),
    count_sum (over the links, how often their pair is linked in all documents) and
    groups, as ``a1,a2|b1;a3|b2,b3``."""
    aligner = Aligner(ByteTokenizer(byte_tokenizer).tokens, PieceTokenizer(piece_tokenizer).tokens)
    texts = docs.select(F.col(id_col).cast("string").alias("id"), text_or_empty(text_col).alias("text"))
    tokens = cut_lineage(tokenise(texts, byte_tokenizer, piece_tokenizer, aligner.id_type))
    numbers = number_pairs(tokens, aligner)
    counts = count_pairs(tokens, aligner, numbers)
    b_ids = numbers.keys % len(aligner.b_sizes)
    highest = np.zeros(len(aligner.b_sizes), dtype=np.int64)
    np.maximum.at(highest, b_ids, counts)
    best = counts == highest[b_ids]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = GroupWriter(aligner)
        for rows in _chunks(batches):
            out = []
            for a, b in zip(map(aligner.ids, rows["a"]), map(aligner.ids, rows["b"])):
                if not len(a):
                    out.append((0, 0, 0, 0, 0, 0, ""))
                    continue
                a_at, b_at = aligner.links(a, b)
                pairs = numbers[aligner.keys(a[a_at], b[b_at])]
                # Each group ends with the one link that closes it.
                found = len(a), len(b), len(b_at), len(pairs), int(best[pairs].sum()), int(counts[pairs].sum())
                out.append((*found, writer.write(a, b, a_at, b_at)))
            table = pd.DataFrame(out, columns=[*COUNTS, "groups"])
            table.insert(0, "id", rows["id"].array)
            yield table

    found = tokens.mapInPandas(describe, f"id string, {', '.join(f'{name} long' for name in COUNTS)}, groups string")
    return found.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), *COUNTS, "groups")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token alignment of all documents, with a digest of their groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (BYTE_TOKENIZER_FILE, PIECE_TOKENIZER_FILE)]
    found = align(load(spark, data_dir, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", *COUNTS, digest.alias("groups_sha256"))
