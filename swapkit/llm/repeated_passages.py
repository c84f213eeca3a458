"""Removal of passages that repeat across documents, found by recompression.

Each text is a string of word symbols that is shortened in rounds.  A round
names runs of one symbol and then pairs of neighbours, where the symbols
themselves decide which neighbours pair up.  Names are functions of what they
stand for, so they agree on all executors, and equal passages get equal symbols
except near their ends.  For every symbol the words are known on which it
depends; a window that holds all of them has the symbol wherever it occurs.

1. A symbol of an early round that occurs in one document only proves that no
   window around it repeats.  Two neighbouring symbols of a late round are a long
   passage; if a smaller document has them too, all windows in it repeat.  One
   shuffle of symbols settles both.
2. The windows that this leaves open are compared by their own hashes; one
   shuffle finds the smallest document that holds each.
3. Words covered by a window that a smaller document also holds are removed.

Every slice of documents asks once for each symbol or window and settles repeats
within itself, so a passage found in a third of all documents adds one row per
slice to a shuffle, not one per document.

Defined results: ids are whole numbers; a NULL text has no words; texts shorter
than a window keep all their words; rows without an id are neither compared nor
changed; rows that share an id are parts of one document, between which nothing
is removed; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapkit.llm.common import load, text_or_empty
from swapkit.llm.word_hashes import join_names, scramble, slices, whole_windows, window_hashes, word_hashes

WINDOW = 13
#: Early rounds leave symbols of two to three words, late ones of about twenty.
EARLY_ROUNDS, LATE_ROUNDS = 3, 12
SLICE_CHARACTERS = 3_000_000

_FAR = np.int64(1) << 40


class Symbols:
    """The symbols of a batch of texts: name, text, first word, and the range of
    words [needs_from, needs_to) that determines them."""

    def __init__(self, words: np.ndarray, counts: np.ndarray) -> None:
        self.name, self.text = words, np.repeat(np.arange(len(counts)), counts)
        self.first = self.needs_from = np.arange(len(words), dtype=np.int64)
        self.needs_to = self.first + 1

    def _neighbours_need(self) -> tuple[np.ndarray, np.ndarray]:
        """What the neighbours depend on; beyond the text nothing is known."""
        same = self.text[1:] == self.text[:-1]
        left = np.concatenate([[-_FAR], np.where(same, self.needs_from[:-1], -_FAR)])
        right = np.concatenate([np.where(same, self.needs_to[1:], _FAR), [_FAR]])
        return left[: len(self.name)], right[-len(self.name) :] if len(self.name) else right[:0]

    def _keep(self, kept: np.ndarray) -> None:
        for field in ("name", "text", "first", "needs_from", "needs_to"):
            setattr(self, field, getattr(self, field).take(kept))

    def name_runs(self) -> None:
        """Replace a run of one symbol by a symbol for it and the run's length.
        Where a run ends depends on the neighbours."""
        if not len(self.name):
            return
        new = np.concatenate([[True], (self.name[1:] != self.name[:-1]) | (self.text[1:] != self.text[:-1])])
        begins = np.flatnonzero(new)
        lengths = np.diff(np.append(begins, len(new)))
        left, right = self._neighbours_need()
        ends = begins + lengths - 1
        name = np.where(lengths > 1, join_names(self.name[begins], lengths.astype(np.uint64)), self.name[begins])
        needs_from, needs_to = left[begins], right[ends]
        self._keep(begins)
        self.name, self.needs_from, self.needs_to = name, needs_from, needs_to

    def name_pairs(self, round_: int) -> None:
        """A bit of each symbol makes it a left or a right half; neighbours that
        are a left and a right half become one symbol."""
        if not len(self.name):
            return
        right_half = scramble(self.name + np.uint64(round_)) >= np.uint64(1 << 63)
        paired = np.append(~right_half[:-1] & right_half[1:] & (self.text[1:] == self.text[:-1]), False)
        first = np.flatnonzero(paired)
        if round_ < EARLY_ROUNDS:
            left, right = self._neighbours_need()
            needs_from = np.where(right_half, np.minimum(self.needs_from, left), self.needs_from)
            needs_to = np.where(right_half, self.needs_to, np.maximum(self.needs_to, right))
            needs_to[first] = self.needs_to[first + 1]
            self.needs_from, self.needs_to = needs_from, needs_to
        name = self.name.copy()
        name[first] = join_names(self.name[first], self.name[first + 1])
        self.name = name
        kept = np.ones(len(name), dtype=bool)
        kept[first + 1] = False
        self._keep(np.flatnonzero(kept))


def recompress(words: np.ndarray, counts: np.ndarray) -> Symbols:
    """Symbols after the early rounds."""
    symbols = Symbols(words, counts)
    symbols.name_runs()
    for i in range(EARLY_ROUNDS):
        symbols.name_pairs(i)
    return symbols


def long_passages(symbols: Symbols, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Name, text, first word and end of each two neighbours after the late
    rounds, or of the one symbol of a text.  Continues ``symbols`` in place."""
    for i in range(EARLY_ROUNDS, LATE_ROUNDS):
        symbols.name_pairs(i)
    name, text, first = symbols.name, symbols.text, symbols.first
    ends = np.append(first[1:], n_words)
    with_next = np.append(text[1:] == text[:-1], False)[: len(name)]
    only = ~with_next & ~np.append(False, with_next[:-1])[: len(name)]
    two = np.flatnonzero(with_next)
    one = np.flatnonzero(only)
    names = join_names(np.append(name[two], name[one]), np.append(name[two + 1], np.full(len(one), 1, np.uint64)))
    which = np.append(two, one)
    ends = np.append(ends[two + 1], ends[one])
    long = ends - first[which] >= WINDOW
    return names[long], text[which][long], first[which][long], ends[long]


def _usable(symbols: Symbols) -> np.ndarray:
    """Symbols that a window can hold with all that they depend on."""
    return symbols.needs_to - symbols.needs_from <= WINDOW


def _around(symbols: Symbols, which: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows hold all that one of the given usable symbols depends on."""
    last = int(starts[-1]) + 1 if len(starts) else 0
    begin = np.clip(symbols.needs_to[which] - WINDOW, 0, last)
    end = np.clip(symbols.needs_from[which] + 1, 0, last)
    change = np.bincount(begin, minlength=last + 1) - np.bincount(end, minlength=last + 1)
    return np.cumsum(change)[starts] > 0


def _smallest_first(ids: np.ndarray, names: np.ndarray) -> tuple[pd.DataFrame, np.ndarray]:
    """One question for each name, asked by the smallest id that has it, and
    which of the given occurrences belong to other ids."""
    if not len(names):
        return pd.DataFrame({"name": [], "id": [], "documents": []}), np.zeros(0, dtype=bool)
    order = np.argsort(names)
    new = np.flatnonzero(np.concatenate([[True], names[order][1:] != names[order][:-1]]))
    least, most = np.minimum.reduceat(ids[order], new), np.maximum.reduceat(ids[order], new)
    others = np.zeros(len(ids), dtype=bool)
    others[order] = ids[order] != np.repeat(least, np.diff(np.append(new, len(ids))))
    questions = {"name": names[order][new].view(np.int64), "id": least, "documents": np.where(most > least, 2, 1)}
    return pd.DataFrame(questions), others


def _by_text(texts: np.ndarray, values: np.ndarray, n: int) -> list[bytes]:
    """The values of each of n texts, packed; ``values`` may have several columns."""
    order = np.argsort(texts, kind="stable")
    return [x.tobytes() for x in np.split(values[order], np.cumsum(np.bincount(texts, minlength=n))[:-1])]


def _told(ids: np.ndarray, **answers: list[bytes]) -> pd.DataFrame:
    """Rows that tell documents what is settled without asking."""
    return pd.DataFrame({"name": scramble(ids.view(np.uint64)).view(np.int64), "id": ids, **answers})


def _held(names: np.ndarray, texts: np.ndarray, answers: list[np.ndarray]) -> np.ndarray:
    """Whether each name is among the answers for its own text."""
    salts = scramble(np.arange(1, len(answers) + 1, dtype=np.uint64))
    keys = np.sort(np.concatenate(answers).astype(np.uint64) ^ np.repeat(salts, [len(a) for a in answers]))
    wanted = names.astype(np.uint64) ^ salts[texts]
    found = np.zeros(len(wanted), dtype=bool)
    if len(keys):
        marks = np.zeros(1 << 22, dtype=bool)
        marks[keys >> np.uint64(42)] = True
        maybe = np.flatnonzero(marks[wanted >> np.uint64(42)])
        place = np.minimum(np.searchsorted(keys, wanted[maybe]), len(keys) - 1)
        found[maybe] = keys[place] == wanted[maybe]
    return found


def _unpack(column: pd.Series, kind: type) -> list[np.ndarray]:
    """Joined arrays of each row; a cell holds a list of packed ones or NULL."""
    return [np.frombuffer(b"".join(x), dtype=kind) if x is not None else np.zeros(0, kind) for x in column]


def _numbers(column: pd.Series) -> list[np.ndarray]:
    return [np.asarray(x if x is not None else [], dtype=np.int64).view(np.uint64) for x in column]


#: Symbols are looked up by the upper 48 bits of their names, and documents are
#: told 31 bits of these.  A mistake costs an unneeded comparison at most.
ASKED = np.uint64(0xFFFFFFFFFFFF0000)
SHORT = (1 << 31) - 1


def _short(names: np.ndarray) -> np.ndarray:
    return (names >> np.uint64(32)) & np.uint64(SHORT)

SYMBOL_QUESTIONS = "name long, id long, documents int, passage boolean, symbols binary, passages binary"


def _ask_symbols(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in slices(batches, SLICE_CHARACTERS):
        ids, n = rows["id"].to_numpy(), len(rows)
        words, counts = word_hashes(rows["text"].tolist())
        symbols = recompress(words, counts)
        use = _usable(symbols)
        names, texts = symbols.name[use] & ASKED, symbols.text[use]
        # Long runs leave windows without a usable symbol: they are compared in any case.
        starts = whole_windows(counts, WINDOW)
        bare = np.repeat(np.arange(n), counts)[starts[~_around(symbols, use, starts)]]
        asked, told = _smallest_first(ids[texts], names)
        symbols_told = _by_text(texts[told], _short(names[told]).astype(np.uint32), n)

        names, texts, _, _ = long_passages(symbols, len(words))
        asked_passages, told = _smallest_first(ids[texts], names)
        passages_told = _by_text(texts[told], names[told], n)

        some = np.array([bool(a or b) for a, b in zip(symbols_told, passages_told)], dtype=bool)
        some[bare] = True
        answers = _told(ids, symbols=symbols_told, passages=passages_told)[some]
        yield pd.concat([asked.assign(passage=False), asked_passages.assign(passage=True), answers], ignore_index=True).reindex(
            columns=["name", "id", "documents", "passage", "symbols", "passages"]
        )


def _settle_symbols(questions: DataFrame) -> DataFrame:
    """Per document: its symbols that other documents have too, and its passages
    that a smaller document has."""
    same = Window.partitionBy("name")
    shared = F.when(F.col("passage"), F.min("id").over(same) < F.col("id")).otherwise(F.sum("documents").over(same) > 1)
    told = F.col("passage").isNull()
    return (
        questions.withColumn("shared", told | shared)
        .where("shared")
        .groupBy(F.col("id").alias("answered"))
        .agg(
            F.collect_list(F.when(~F.col("passage"), F.shiftright("name", 32).bitwiseAND(F.lit(SHORT)).cast("int"))).alias("asked_symbols"),
            F.collect_list(F.when(F.col("passage"), F.col("name"))).alias("asked_passages"),
            F.collect_list("symbols").alias("symbols"),
            F.collect_list("passages").alias("passages"),
        )
    )


WINDOW_QUESTIONS = "name long, id long, ranges binary"


def _text_codes(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A number that tells texts with the same id apart."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return (sums[ends] - sums[ends - counts]).view(np.int64)


def _ask_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in slices(batches, SLICE_CHARACTERS):
        ids, n = rows["id"].to_numpy(), len(rows)
        words, counts = word_hashes(rows["text"].tolist())
        of, begins = np.repeat(np.arange(n), counts), np.cumsum(counts) - counts
        symbols = recompress(words, counts)
        shared = [np.append(a, b) for a, b in zip(_numbers(rows["asked_symbols"]), _unpack(rows["symbols"], np.uint32))]
        alone = _usable(symbols) & ~_held(_short(symbols.name), symbols.text, shared)
        starts = whole_windows(counts, WINDOW)
        starts = starts[~_around(symbols, alone, starts)]

        names, texts, first, end = long_passages(symbols, len(words))
        known = [np.append(a, b) for a, b in zip(_numbers(rows["asked_passages"]), _unpack(rows["passages"], np.uint64))]
        held = _held(names, texts, known)
        change = np.bincount(first[held], minlength=len(words) + 1)
        change -= np.bincount(end[held] - WINDOW + 1, minlength=len(words) + 1)
        settled = np.cumsum(change)[:-1] > 0
        starts = starts[~settled[starts]]
        asked, told = _smallest_first(ids[of[starts]], window_hashes(words, WINDOW)[starts])

        # What is known to repeat goes on as ranges of window starts.
        settled[starts[told]] = True
        edge = np.flatnonzero(settled & np.append(True, ~settled[:-1] | (of[1:] != of[:-1]))[: len(of)])
        last = np.flatnonzero(settled & np.append(~settled[1:] | (of[1:] != of[:-1]), True)[-len(of) :])
        texts = of[edge]
        ranges = np.stack([_text_codes(words, counts)[texts], edge - begins[texts], last + 1 - begins[texts]], axis=1)
        answers = _told(ids, ranges=_by_text(texts, ranges.astype(np.int64), n))[np.bincount(texts, minlength=n) > 0]
        yield pd.concat([asked, answers], ignore_index=True).reindex(columns=["name", "id", "ranges"])


def _settle_windows(questions: DataFrame) -> DataFrame:
    """Per document its windows that a smaller document has."""
    told = F.col("ranges").isNotNull()
    least = F.min(F.when(~told, F.col("id"))).over(Window.partitionBy("name"))
    return (
        questions.withColumn("repeats", told | (least < F.col("id")))
        .where("repeats")
        .groupBy(F.col("id").alias("answered"))
        .agg(F.collect_list(F.when(~told, F.col("name"))).alias("windows"), F.collect_list("ranges").alias("ranges"))
    )


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in slices(batches, SLICE_CHARACTERS):
        words, counts = word_hashes(rows["text"].tolist())
        ends = np.cumsum(counts)
        begins = ends - counts
        answers = _numbers(rows["windows"])
        starts = whole_windows(counts, WINDOW)
        texts = np.repeat(np.arange(len(counts)), counts)[starts]
        asked = np.array([len(a) > 0 for a in answers], dtype=bool)[texts]
        starts, texts = starts[asked], texts[asked]
        repeated = starts[_held(window_hashes(words, WINDOW)[starts], texts, answers)]
        change = np.zeros(len(words) + 1, dtype=np.int32)
        change[repeated] += 1
        change[repeated + WINDOW] -= 1
        for begin, code, ranges in zip(begins, _text_codes(words, counts), _unpack(rows["ranges"], np.int64)):
            for own, first, last in ranges.reshape(-1, 3):
                if own == code:
                    change[begin + first] += 1
                    change[begin + last + WINDOW - 1] -= 1
        removed = np.cumsum(change)[:-1] > 0
        totals = np.concatenate([[0], np.cumsum(removed)])
        n_removed = totals[ends] - totals[begins]
        kept = []
        for text, begin, end, some in zip(rows["text"], begins, ends, n_removed):
            own = text.encode("utf-8", "replace").split()
            kept.append(b" ".join(compress(own, ~removed[begin:end]) if some else own).decode())
        yield pd.DataFrame({"id": rows["id"], "n_words": counts, "n_removed": n_removed, "kept": kept})


#: Stands for a missing id, so that texts are shuffled once for both joins.
NO_ID = -(2**63)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_words, n_removed, and ``kept``, the
    remaining words joined by single spaces."""
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), text_or_empty(text_col).alias("text")
    )
    own = F.col("id") == F.col("answered")
    symbols = _settle_symbols(texts.where(F.col("id") != NO_ID).mapInPandas(_ask_symbols, SYMBOL_QUESTIONS))
    windows = _settle_windows(texts.join(symbols, own).drop("answered").mapInPandas(_ask_windows, WINDOW_QUESTIONS))
    kept = texts.join(windows, own, "left").drop("answered").mapInPandas(
        _remove, "id long, n_words long, n_removed long, kept string"
    )
    return kept.select(F.nullif("id", F.lit(NO_ID)).alias(id_col), "n_words", "n_removed", "kept")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all documents keep, with a digest of the kept words."""
    kept = remove_repeated_passages(load(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
