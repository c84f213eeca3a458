"""Secrets in text, by fixed patterns and by learned credential formats.

Fixed patterns find credentials that are assigned to a telling name, access key
ids and long hexadecimal strings.  What they find serves as labelled examples:
for each kind a prefix tree over character classes is built and its states are
merged where their outgoing frequencies agree (grammar inference by state
merging), which gives a probabilistic automaton of the kind's format.  Another
automaton is learned from long strings that no pattern matches.  Every long
string of the corpus is then scored: it is reported as ``format`` when some
credential automaton explains it better than the ordinary one by ``MIN_GAIN``
nats for each character.

Examples are a bounded sample: at most ``EXAMPLES`` strings of each kind, one per
hash slot.  Defined results: a NULL text is an empty one; repeated rows are
reported row by row; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapkit.llm.common import load, text_or_empty

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

EXAMPLES = 512
MIN_GAIN = 0.7
#: Confidence of the test that tells the frequencies of two states apart.
ALPHA = 0.05


def fixed_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, credential) of the fixed patterns, in code points."""
    spans = []
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        spans += [(m.start(), m.end(), "assign", m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access", m[0]) for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex", m[0]) for m in HEX.finditer(text)]
    return spans


def long_strings(text: str, known: list[tuple[int, int, str, str]]) -> Iterator[tuple[int, int, str]]:
    """Long strings that no fixed pattern overlaps."""
    for m in LONG_STRING.finditer(text):
        if all(m.end() <= s or m.start() >= e for s, e, _, _ in known):
            yield m.start(), m.end(), m[0]


#: Character classes and the number of characters in each.
CLASSES = [("0123456789", "d"), ("abcdef", "h"), ("ghijklmnopqrstuvwxyz", "l"), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "U"), ("+/_.=-", "s")]
TO_CLASS = str.maketrans({c: name for chars, name in CLASSES for c in chars})
IN_CLASS = {name: len(chars) for chars, name in CLASSES}


class FormatAutomaton:
    """A probabilistic automaton learned by merging prefix-tree states."""

    def __init__(self, examples: list[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[Counter] = [Counter()]
        for text in examples:
            state = 0
            for c in text.translate(TO_CLASS):
                self.seen[state][c] += 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.seen.append(Counter())
                state = self.next[state][c]
            self.seen[state][""] += 1
        classes = Counter("".join(examples).translate(TO_CLASS))
        all_seen = classes.total() + 0.5 * len(IN_CLASS)
        self.usual = {c: (classes[c] + 0.5) / all_seen for c in IN_CLASS}
        self._merge_states()

    def _differ(self, a: int, b: int) -> bool:
        """Whether the frequencies of two states differ by a Hoeffding bound, in
        the states themselves or in those they lead to."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a].total(), self.seen[b].total()
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.seen[a][c] / n - self.seen[b][c] / m) > bound for c in self.seen[a] | self.seen[b]):
                return True
            pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return False

    def _merge_states(self) -> None:
        """Compare the states just outside the settled ones with these; merge a
        state into the first one that agrees, or settle it."""
        settled, frontier = [0], [(0, c) for c in sorted(self.next[0])]
        while frontier:
            parent, c = frontier.pop(0)
            state = self.next[parent][c]
            if state in settled:
                continue
            same = next((s for s in settled if not self._differ(s, state)), None)
            if same is None:
                settled.append(state)
                frontier += [(state, x) for x in sorted(self.next[state])]
                continue
            self.next[parent][c] = same
            folds = [(same, state)]
            while folds:
                into, out = folds.pop()
                self.seen[into] += self.seen[out]
                for x, target in self.next[out].items():
                    if x in self.next[into]:
                        folds.append((self.next[into][x], target))
                    else:
                        self.next[into][x] = target
                        if into in settled:
                            frontier.append((into, x))

    def likelihood(self, text: str) -> float:
        """Mean log-likelihood of a character.  What a state has not seen is as
        likely as in all examples together."""
        state: int | None = 0
        total = 0.0
        for c in text.translate(TO_CLASS):
            seen = self.seen[state] if state is not None else Counter()
            total += math.log((seen[c] + self.usual[c]) / (seen.total() + 1) / IN_CLASS[c])
            state = self.next[state].get(c) if state is not None else None
        return total / max(1, len(text))


def learn_formats(docs: DataFrame, text_col: str = "text") -> dict[str, FormatAutomaton]:
    """One automaton per kind of credential and one, ``ordinary``, of other long
    strings, from at most ``EXAMPLES`` strings each."""

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[tuple[str, int], tuple[str, str]] = {}
        for rows in batches:
            for text in rows["text"]:
                known = fixed_spans(text)
                found = [(kind, s) for _, _, kind, s in known]
                found += [("ordinary", s) for _, _, s in long_strings(text, known)]
                for kind, s in found:
                    digest = hashlib.md5(s.encode()).hexdigest()
                    slot = (kind, int(digest[:4], 16) % EXAMPLES)
                    best[slot] = min(best.get(slot, ("g", "")), (digest, s))
        yield pd.DataFrame([(*slot, *x) for slot, x in best.items()], columns=["kind", "slot", "digest", "string"])

    found = docs.select(text_or_empty(text_col).alias("text")).mapInPandas(
        examples, "kind string, slot int, digest string, string string"
    )
    sample = found.groupBy("kind", "slot").agg(F.min(F.struct("digest", "string")).alias("x"))
    strings: dict[str, list[str]] = {}
    for row in sample.select("kind", "x.string", "x.digest").orderBy("kind", "digest").collect():
        strings.setdefault(row["kind"], []).append(row["string"][:256])
    return {kind: FormatAutomaton(some) for kind, some in strings.items()}


def gain(formats: dict[str, FormatAutomaton], text: str) -> float:
    """How much better the best credential format explains a string than the
    format of ordinary strings, in nats for each character."""
    kinds = [f.likelihood(text) for kind, f in formats.items() if kind != "ordinary"]
    if not kinds or "ordinary" not in formats:
        return -math.inf
    return max(kinds) - formats["ordinary"].likelihood(text)


def find_secrets(
    docs: DataFrame, formats: dict[str, FormatAutomaton], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id and ``found``, an array of (start, end, kind) in
    code points, ordered by start and kind."""

    @F.pandas_udf("array<struct<start: long, end: long, kind: string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text in texts:
                known = fixed_spans(text)
                spans = [x[:3] for x in known]
                spans += [(s, e, "format") for s, e, x in long_strings(text, known) if gain(formats, x) >= MIN_GAIN]
                spans.sort(key=lambda x: (x[0], KINDS.index(x[2])))
                out.append([{"start": s, "end": e, "kind": kind} for s, e, kind in spans])
            yield pd.Series(out)

    return docs.select(F.col(id_col), scan(text_or_empty(text_col)).alias("found"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, spans and a digest of the secrets in all documents."""
    docs = load(spark, data_dir, "documents")
    found = find_secrets(docs, learn_formats(docs))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )
    fixed = F.filter("found", lambda x: x["kind"] != "format")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(joined(fixed), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
