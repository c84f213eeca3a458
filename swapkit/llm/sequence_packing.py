"""Packing documents into training sequences with a controlled source mix.

Every source is a queue of tokens.  Queues are served in rounds, one round per
sequence: in each, a queue may send its share of a sequence, and what whole
numbers leave over is carried to the next round as its deficit.  With the
shares equal to the queues' lengths all queues end together, so every sequence
holds the sources in the proportions of the corpus and nothing is left over.

Served this way, the place of every token follows from the queue lengths
alone.  Documents are tokenised once; the lengths per partition and source are
summed; each partition then cuts its documents into pieces on its own, and
deficits carry over partitions exactly.

Defined results: a NULL text is an empty one and yields its end token alone;
NULL is a source of its own; repeated rows are packed each on their own; an
empty table gives an empty result.  Beyond ``MAX_QUEUES`` sources, several
share a queue.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swapkit.llm.common import load, small_side
from swapkit.sources.store import cut_lineage

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
MAX_QUEUES = 256
TOKENIZER_FILE = "word_bpe_49k.json"

#: How tokens end that end a word.
WORD_END = "</w>"
#: Control characters that stand for the ends of words and of chunks.
WORD_MARK, CHUNK_MARK = "\x1f", "\x1e"
#: White space beyond ASCII, which words leave out too.
WIDE_SPACES = r"\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: How the vocabulary splits text: contractions, then words, digits and signs.
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d|\pL+|\pN|[^\t-\r {WIDE_SPACES}{CHUNK_MARK}\pL\pN]+"
#: A word or the end of a chunk, once marked.
MARKED = rf"[^\s{WORD_MARK}{CHUNK_MARK}]+{WORD_MARK}|{CHUNK_MARK}"
#: Chunks for the vocabulary's own tokenizer: with marks, special tokens or
#: scripts so new that not every library knows their letters.
ODD = rf"[{WORD_MARK}{CHUNK_MARK}\x{{1c89}}\x{{1c8a}}\x{{a7cb}}-\x{{a7dc}}\x{{10000}}-\x{{1efff}}]|<\|"

#: Text that is tokenised together.
SLICE_BYTES = 1 << 24

PLACES = ["start", "length", "doc_tokens", "sequence_id", "offset"]
PIECES = pa.schema(
    [("doc_id", pa.string()), ("source", pa.string()), *[(name, pa.int64()) for name in PLACES], ("ids", pa.binary())]
)


class ChunkTokenizer:
    """Ids of texts, with each distinct white-space separated chunk encoded once.

    The vocabulary drops white space and never joins across it, so the ids of a
    text are those of its chunks in a row.  The distinct chunks of many texts are
    cut into words together and go through a byte-pair encoder in one call, with
    ``WORD_MARK`` as the last byte of each word and ``CHUNK_MARK`` after each
    chunk.  Chunks that this could cut differently are left to the vocabulary's
    own tokenizer."""

    def __init__(self, path: str) -> None:
        self.plain = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {token["content"] for token in model["added_tokens"]}
        # Printable bytes stand for themselves, the others for code points from 256.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {}
        for token, i in model["model"]["vocab"].items():
            if token not in special:
                word = token.removesuffix(WORD_END)
                ranks[bytes(map(byte_of.get, word)) + WORD_MARK.encode() * (word != token)] = i
        self.fast = tiktoken.Encoding("words", pat_str=MARKED, mergeable_ranks=ranks, special_tokens={})
        self.chunk_end = ranks[CHUNK_MARK.encode()]

    def _plain_codes(self, chunks: pa.Array) -> pa.Array:
        found = [self.plain.encode(chunk, add_special_tokens=False).ids for chunk in chunks.to_pylist()]
        return pa.array([np.array(ids, dtype="<u2").tobytes() for ids in found], pa.binary())

    def _fast_codes(self, chunks: pa.Array) -> pa.Array:
        text = "".join([chunk + CHUNK_MARK for chunk in chunks.to_pylist()])
        # The vocabulary lowers each letter alone, so a final sigma is no exception.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        text = pc.replace_substring_regex(text, WORDS, r"\0" + WORD_MARK).as_py()
        codes = self.fast.encode_to_numpy(text, disallowed_special=())
        ends = np.flatnonzero(codes == self.chunk_end) - np.arange(len(chunks))
        offsets = np.concatenate([[0], 2 * ends]).astype("<i4")
        ids = codes[codes != self.chunk_end].astype("<u2")
        return pa.Array.from_buffers(pa.binary(), len(chunks), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Little-endian unsigned 16-bit ids of each text."""
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        chunks = coded.dictionary
        odd = pc.match_substring_regex(chunks, ODD)
        codes = pa.concat_arrays([self._fast_codes(chunks.filter(pc.invert(odd))), self._plain_codes(chunks.filter(odd))])
        # Where each chunk went: the odd ones stand behind the others.
        place = np.argsort(np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        codes = codes.take(pa.array(place)).take(coded.indices)
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())]).astype("i4")
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), codes), b"")


def _slices(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows in runs of about ``SLICE_BYTES`` of text."""
    run = np.cumsum(pc.binary_length(rows["text"]).to_numpy(zero_copy_only=False)) // SLICE_BYTES
    borders = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), rows.num_rows]
    for begin, end in zip(borders, borders[1:]):
        yield rows.slice(begin, end - begin)


TOKENS = pa.schema(
    [("doc_id", pa.string()), ("source", pa.string()), ("ids", pa.binary()), ("part", pa.int32()), ("queued", pa.int64())]
)


def _tokenise(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenizer, part = ChunkTokenizer(path), TaskContext.get().partitionId()
    end = pa.scalar(np.array([END_TOKEN], dtype="<u2").tobytes(), pa.binary())
    sent: dict[str | None, int] = {}
    for batch in batches:
        for rows in _slices(batch) if batch.num_rows else ():
            # The vocabulary has fewer than 65,536 ids.
            ids = pc.binary_join_element_wise(tokenizer.encode(rows["text"]), end, b"")
            starts = []
            for source, size in zip(rows["source"].to_pylist(), pc.binary_length(ids).to_pylist()):
                starts.append(sent.get(source, 0))
                sent[source] = starts[-1] + size // 2
            parts = pa.array([part] * len(ids), pa.int32())
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["source"], ids, parts, pa.array(starts)], schema=TOKENS)
    # The worker process lives on: what its batches used goes back to the machine.
    pa.default_memory_pool().release_unused()


class RoundRobin:
    """Places of queue tokens in the served stream.

    After ``r`` of ``rounds`` rounds a queue of ``n`` tokens has sent
    ``floor(n * r / rounds)``; within a round the queues are served in order."""

    def __init__(self, lengths: list[int], size: int) -> None:
        self.lengths, self.size = np.array(lengths, dtype=np.int64), size
        self.rounds = max(1, -(-int(self.lengths.sum()) // size))

    def sent(self, queue: np.ndarray, after: np.ndarray) -> np.ndarray:
        whole, rest = np.divmod(self.lengths[queue], self.rounds)
        return whole * after + rest * after // self.rounds

    def round_of(self, queue: int, token: int) -> int:
        """The round that sends a token: the last one begun at or before it."""
        return ((token + 1) * self.rounds - 1) // int(self.lengths[queue])

    def cut(self, queue: int, first: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of a document: start in it, length, place in the stream."""
        rounds = np.arange(self.round_of(queue, first), self.round_of(queue, first + length - 1) + 1)
        begun = self.sent(np.int64(queue), rounds)
        begin = np.maximum(begun, first)
        end = np.minimum(self.sent(np.int64(queue), rounds + 1), first + length)
        queues = np.arange(len(self.lengths))
        earlier = self.sent(queues[:, None], rounds + (queues[:, None] < queue)).sum(axis=0)
        place = earlier + begin - begun
        # A piece may cross from one sequence into the next.
        border = (place // self.size + 1) * self.size
        over = place + end - begin > border
        start = np.concatenate([begin, (begin + border - place)[over]])
        stop = np.concatenate([np.minimum(end, begin + border - place), end[over]])
        place = np.concatenate([place, border[over]])
        order = np.argsort(start, kind="stable")
        order = order[(stop > start)[order]]
        return start[order] - first, (stop - start)[order], place[order]


def _place(lengths: list[int], size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    served = RoundRobin(lengths, size)
    for rows in batches:
        for i in range(0, rows.num_rows, 200):
            out: list[tuple] = []
            for row in rows.slice(i, 200).to_pylist():
                code = np.frombuffer(row["ids"], dtype="<u2").astype("<u4").tobytes()
                tokens = len(code) // 4
                pieces = served.cut(row["queue"], row["queue_start"] + row["queued"], tokens)
                for start, length, place in zip(*(x.tolist() for x in pieces)):
                    ids = code[4 * start : 4 * (start + length)]
                    out.append((row["doc_id"], row["source"], start, length, tokens, place // size, place % size, ids))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), PIECES.types)], schema=PIECES)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    size: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Pieces of documents with their place in a sequence: doc_id, source, start,
    length, doc_tokens, sequence_id, offset, and the token ids (little-endian
    unsigned 32-bit)."""
    texts = docs.select(
        F.col(id_col).cast("string").alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    tokens = cut_lineage(
        texts.mapInArrow(
            lambda batches: _tokenise(tokenizer_path, batches),
            "doc_id string, source string, ids binary, part int, queued long",
        )
    )
    sums = cut_lineage(
        tokens.groupBy("part", "source").agg(F.sum(F.octet_length("ids") / 2).cast("long").alias("tokens"))
    )
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    queues = sums.select("source").distinct().select(
        F.col("source").alias("of"), ((F.row_number().over(by_name) - 1) % MAX_QUEUES).alias("queue")
    )
    sums = sums.join(queues, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    lengths = [r["n"] for r in sums.groupBy("queue").agg(F.sum("tokens").alias("n")).orderBy("queue").collect()]
    before = Window.partitionBy("queue").orderBy("part", F.asc_nulls_last("source"))
    starts = sums.select(
        F.col("part").alias("of_part"),
        F.col("source").alias("of"),
        "queue",
        (F.sum("tokens").over(before.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")).alias("queue_start"),
    )
    placed = tokens.join(
        small_side(starts), (F.col("part") == F.col("of_part")) & F.col("source").eqNullSafe(F.col("of"))
    ).select("doc_id", "source", "ids", "queued", "queue", "queue_start")
    pieces = placed.mapInArrow(
        lambda batches: _place(lengths, size, batches),
        "doc_id string, source string, " + ", ".join(f"{name} long" for name in PLACES) + ", ids binary",
    )
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids instead of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of packed sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return with_checksums(pack_documents(load(spark, data_dir, "documents"), path))
