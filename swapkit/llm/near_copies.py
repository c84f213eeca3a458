"""Near-duplicate documents by weighted MinHash over TF-IDF word shingles.

A document is the multiset of its runs of five words, each weighted by its count
and by how rare it is.  Improved consistent weighted sampling draws ``SAMPLES``
shingles so that two documents agree in a draw with the probability of their
weighted Jaccard similarity.  Draws are combined into bands; documents that agree
in a whole band are compared: by all their draws first, and exactly if at least
``LIKELY`` of these agree.

Classes are the connected components of the similar pairs, so only documents of
different classes need a comparison.  In each band group a few pivots are compared
with all documents of other classes and then leave the group; a group ends when
its documents are in one class.  Large groups that are left, such as different
documents with a passage in common, are dealt anew by the shingles that are rarest
among them, of which similar documents always share one.  What comes after the first shingle
that two documents share bounds their similarity, so documents too heavy for all
others in their group leave it.  So no pair of a group that can be similar is
passed over.

Shingle frequencies are counted over one document of each group of copies, in ``COUNTERS`` hashed
counters, so what is broadcast has a fixed size.

Defined results: a document of fewer than five words is one shingle of all its
words; documents without words, NULL texts among them, are alone in their class;
a class is named by its smallest id; rows with a NULL id are left out of
the classes and kept by ``keep_one_of_each``; rows that share an id are one
document; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapkit.llm.common import BROADCAST_ROWS, load, small_side, text_or_empty
from swapkit.llm.word_hashes import scramble, slices, whole_windows, window_hashes, word_hashes
from swapkit.sources.store import cut_lineage

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_DRAWS = 12, 4
SAMPLES = BANDS * BAND_DRAWS
#: Share of the weight of two similar documents together that they have in common.
COMMON_SHARE = SIMILARITY / (1 + SIMILARITY)
#: Of similar documents, one pair in a million agrees in fewer draws.
LIKELY = SAMPLES // 2
COUNTERS = 1 << 16
RARE, COMMON = 0.01, 0.1
#: Keys that tell near copies before shingles have weights, and draws in each.
KINDS, KIND_DRAWS = 6, 4
SLICE_CHARACTERS = 1_000_000
#: Each round takes so many times the pivots of the one before.
MORE_PIVOTS = 4
#: Groups of up to so many documents are never dealt anew.
SMALL_GROUP = 8
#: Later rounds look at ever fewer rows; their tables get a task per so many.
TASK_ROWS, LEAST_TASKS = 2_000, 12


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit shingle names, sorted within each text, and their number per text."""
    words, counts = word_hashes(texts)
    starts = whole_windows(counts, SHINGLE)
    of = np.repeat(np.arange(len(counts)), counts)
    names, texts_of = window_hashes(words, SHINGLE)[starts], of[starts]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    ends = np.cumsum(counts)
    places = np.arange(SHINGLE, dtype=np.uint64)
    rest = [scramble(words[ends[i] - counts[i] : ends[i]] + places[: counts[i]]).sum() for i in short]
    rest = np.array(rest, dtype=np.uint64)
    names = (np.concatenate([names, rest]) >> np.uint64(32)).astype(np.uint32)
    texts_of = np.concatenate([texts_of, short])
    order = np.argsort((texts_of.astype(np.uint64) << np.uint64(32)) | names)
    return names[order], np.bincount(texts_of, minlength=len(texts))


def kinds(names: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``KINDS`` keys for each text that has shingles.  Near copies have at least
    one in common, whatever the shingles weigh."""
    sizes = counts[counts > 0]
    out = np.zeros((len(sizes), KINDS), dtype=np.uint64)
    if not len(names):
        return out.view(np.int64)
    firsts = np.cumsum(sizes) - sizes
    for k in range(KINDS * KIND_DRAWS):
        factor = scramble(np.array([k + 1], dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        least = np.minimum.reduceat(names * factor, firsts).astype(np.uint64)
        out[:, k // KIND_DRAWS] = scramble(out[:, k // KIND_DRAWS] + least + np.uint64(k << 32))
    return out.view(np.int64)


def _one_of_each_kind(docs: DataFrame) -> DataFrame:
    """The documents that share no kind with a document of a smaller id."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches, SLICE_CHARACTERS):
            names, counts = shingles(rows["text"].tolist())
            ids = rows["id"].to_numpy()[counts > 0]
            yield pd.DataFrame({"id": np.repeat(ids, KINDS), "kind": kinds(names, counts).ravel()})

    found = cut_lineage(docs.mapInPandas(find, "id long, kind long"))
    first = found.groupBy("kind").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = found.join(small_side(first.select("kind", "first")), "kind").where("id > first").select("id").distinct()
    return docs.join(small_side(later), "id", "left_anti")


def _frequencies(docs: DataFrame) -> np.ndarray:
    """Share of documents that hold a shingle of each counter.  A group of copies
    counts about once, so its size does not change how much its text weighs."""
    docs = _one_of_each_kind(docs)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows_seen = np.zeros(COUNTERS, dtype=np.int64), 0
        for rows in slices(batches, SLICE_CHARACTERS):
            names, counts = shingles(rows["text"].tolist())
            of = np.repeat(np.arange(len(counts), dtype=np.int64), counts)
            seen += np.bincount(np.unique(of * COUNTERS + names % COUNTERS) % COUNTERS, minlength=COUNTERS)
            rows_seen += int((counts > 0).sum())
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"counter": np.append(used, -1), "n": np.append(seen[used], rows_seen)})

    totals = docs.select("text").mapInPandas(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    found = totals.toPandas()
    shares = np.zeros(COUNTERS)
    used = found["counter"] >= 0
    shares[found["counter"][used]] = found["n"][used]
    return shares / max(1, int(found["n"][~used].sum()))


def shingle_weights(names: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Inverse document frequency.  It is the same for all shingles in at most
    ``RARE`` of the documents, and for all in at least ``COMMON`` of them, which
    weigh half as much."""
    return np.log(1.02 / np.clip(shares[names % COUNTERS], RARE, COMMON)).astype(np.float32)


def _gamma_quantiles(n: int) -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution at n evenly spread places."""
    x = np.concatenate([np.geomspace(1e-5, 1, 50_000), np.linspace(1, 30, 200_000)[1:]])
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + x) * np.exp(-x), x)


_GAMMA = _gamma_quantiles(1 << 16).astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)


def draw_samples(names: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """``SAMPLES`` consistent weighted draws for each text that has shingles."""
    of = np.repeat(np.arange(len(counts), dtype=np.int64), counts)
    new = np.ones(len(names), dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (of[1:] != of[:-1])
    begins = np.flatnonzero(new)
    names, of = names[begins], of[begins]
    log_weight = np.log(np.diff(np.append(begins, len(new))) * shingle_weights(names, shares)).astype(np.float32)
    sizes = np.bincount(of, minlength=len(counts))
    sizes = sizes[sizes > 0]
    firsts = np.cumsum(sizes) - sizes
    out = np.zeros((len(sizes), SAMPLES), dtype=np.uint64)
    if not len(names):
        return out
    wide = names.astype(np.uint64)
    for k in range(SAMPLES):
        random = scramble(wide + np.uint64((k + 1) << 32))
        fields = random.view(np.uint16).reshape(-1, 4)
        r, log_c = _GAMMA[fields[:, 0]], _LOG_GAMMA[fields[:, 1]]
        beta = fields[:, 2] * np.float32(1 / 65536)
        level = np.floor(log_weight / r + beta)
        rank = log_c - r * (level - beta + 1)
        least = np.repeat(np.minimum.reduceat(rank, firsts), sizes)
        hit = np.flatnonzero(rank == least)
        hit = hit[np.unique(of[hit], return_index=True)[1]]
        out[:, k] = scramble(wide[hit] + (level[hit].astype(np.int64).view(np.uint64) << np.uint64(32)))
    return out


def weighted_jaccard(a: np.ndarray, b: np.ndarray, shares: np.ndarray) -> float:
    """Similarity of two sorted shingle lists, repeats counting as often."""
    names, n = np.unique(a, return_counts=True)
    others, m = np.unique(b, return_counts=True)
    both, i, j = np.intersect1d(names, others, assume_unique=True, return_indices=True)
    common = float((np.minimum(n[i], m[j]) * shingle_weights(both, shares)).sum())
    total = float((n * shingle_weights(names, shares)).sum() + (m * shingle_weights(others, shares)).sum())
    return common / (total - common) if total > common else 1.0


def _signatures(docs: DataFrame, shares: np.ndarray) -> DataFrame:
    """Id, digest of the shingles, and draws of each document that has words."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches, SLICE_CHARACTERS):
            names, counts = shingles(rows["text"].tolist())
            lists = np.split(names, np.cumsum(counts)[:-1])
            yield pd.DataFrame(
                {
                    "id": rows["id"][counts > 0],
                    "content": [hashlib.md5(x.tobytes()).digest() for x in lists if len(x)],
                    "draws": list(draw_samples(names, counts, shares).astype(np.uint32).view(np.int32)),
                }
            )

    return docs.mapInPandas(sign, "id long, content binary, draws array<int>")


def _packed_shingles(docs: DataFrame) -> DataFrame:
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches, SLICE_CHARACTERS):
            names, counts = shingles(rows["text"].tolist())
            packed = [x.tobytes() for x in np.split(names, np.cumsum(counts)[:-1])]
            yield pd.DataFrame({"id": rows["id"], "shingles": packed})

    return docs.mapInPandas(pack, "id long, shingles binary")


def _similar(pairs: DataFrame, shares: np.ndarray) -> DataFrame:
    """Whether the two shingle lists of each pair are similar."""

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        read = lambda x: np.frombuffer(x, dtype=np.uint32)
        return pd.Series([weighted_jaccard(read(x), read(y), shares) >= SIMILARITY for x, y in zip(a, b)], dtype=bool)

    return pairs.select("id", "pivot", alike("shingles", "pivot_shingles").alias("alike"))


def _sent_if_small(df: DataFrame, rows: int) -> DataFrame:
    """A table of so many rows, marked for broadcast if they are few."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _with_shingles(pairs: DataFrame, compared: DataFrame) -> DataFrame:
    """Pairs with both shingle lists.  Only lists that a pair needs are moved."""
    pivots = compared.withColumnsRenamed({"id": "pivot", "shingles": "pivot_shingles"}).join(pairs, "pivot", "left_semi")
    return compared.join(pairs, "id").join(pivots, "pivot")


def _materialise(df: DataFrame, rows: int) -> DataFrame:
    """Cut the lineage of a table of about so many rows.  Few rows are first
    dealt to few partitions, so that what follows has as few tasks and files."""
    tasks = max(LEAST_TASKS, rows // TASK_ROWS)
    spark = df.sparkSession
    few = tasks < int(spark.conf.get("spark.sql.shuffle.partitions"))
    done = cut_lineage(df.repartition(tasks) if few else df)
    # A checkpoint keeps the estimated size of its plan.  Over the rounds of a loop
    # with joins the estimates multiply, until planning takes longer than the work.
    return DataFrame(spark._jsparkSession.createDataFrame(done._jdf.toJavaRDD(), done._jdf.schema()), spark)


def similar_pairs(docs: DataFrame) -> DataFrame:
    """Pairs (id, pivot) that connect all near-duplicates found, exact copies
    included.  ``docs`` has the columns id (whole number) and text."""
    docs = docs.where("id IS NOT NULL")
    shares = _frequencies(docs)
    signed = cut_lineage(_signatures(docs, shares))
    # One of the documents with the same shingles stands for all of them.
    first = signed.groupBy("content").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = cut_lineage(signed.select("id", "content").join(first, "content").where("id <> pivot").select("id", "pivot"))
    distinct = signed.join(small_side(copies.select("id")), "id", "left_anti")

    def band_key(band: int) -> Column:
        return F.xxhash64(F.lit(band), *[F.col("draws")[band * BAND_DRAWS + i] for i in range(BAND_DRAWS)])

    keys = F.explode(F.array(*[band_key(b) for b in range(BANDS)])).alias("key")
    unbounded = F.lit(0.0).alias("weight"), F.lit(float("inf")).alias("most")
    groups = cut_lineage(_of_several_classes(distinct.select("id", keys, F.col("id").alias("class_id"), *unbounded)))
    members = small_side(groups.select("id").distinct())
    compared = cut_lineage(_packed_shingles(docs.join(members, "id", "left_semi")))
    draws = cut_lineage(distinct.join(members, "id", "left_semi").select("id", "draws"))

    links, pivots, split, rows = None, 1, False, groups.count()
    while rows:
        chosen = _materialise(_pivots(groups, pivots), rows)
        pairs = _materialise(_pairs_of_classes(groups, chosen), rows)
        likely = _materialise(_likely(pairs, draws), rows)
        n_likely = likely.count()
        groups = groups.join(chosen.select("key", F.col("pivot").alias("id")), ["key", "id"], "left_anti")
        if n_likely:
            compared_pairs = _similar(_with_shingles(_sent_if_small(likely, n_likely), compared), shares)
            alike = _materialise(compared_pairs.where("alike").select("id", "pivot"), n_likely)
            links = alike if links is None else links.unionByName(alike)
            groups = _with_classes(groups, connected_classes(links))
        groups = _materialise(_of_several_classes(groups), rows)
        pivots *= MORE_PIVOTS
        if not split:
            groups, pivots, split = _split_large(groups, compared, shares), 1, True
        rows = groups.count()
    return copies if links is None else copies.unionByName(links)


def _of_several_classes(groups: DataFrame) -> DataFrame:
    """The rows of groups whose documents are not all in one class yet, without
    documents that even the lightest one is too heavy for."""
    classes = groups.groupBy("key").agg(
        F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.min("weight").alias("lightest")
    )
    return groups.join(classes.where("low < high"), "key").where("lightest <= most").select(groups.columns)


def _pivots(groups: DataFrame, n: int) -> DataFrame:
    """Up to n documents of each group with their classes.  Light ones come first:
    they are similar to the most others."""
    slot = F.pmod(F.xxhash64("id"), F.lit(n)).alias("slot")
    least = groups.groupBy("key", slot).agg(F.min(F.struct("weight", "id", "class_id", "most")).alias("least"))
    return least.select("key", F.col("least.id").alias("pivot"), *[F.col(f"least.{c}").alias(f"pivot_{c}") for c in ("class_id", "weight", "most")])


def _pairs_of_classes(groups: DataFrame, chosen: DataFrame) -> DataFrame:
    """Each pivot with the documents of its group that are in other classes and
    not too heavy to be similar."""
    pivots = chosen.withColumnRenamed("key", "of")
    light = (F.col("weight") <= F.col("pivot_most")) & (F.col("pivot_weight") <= F.col("most"))
    pairs = groups.join(pivots, (F.col("key") == F.col("of")) & (F.col("class_id") != F.col("pivot_class_id")) & light)
    return pairs.select(F.greatest("id", "pivot").alias("id"), F.least("id", "pivot").alias("pivot")).distinct()


def _likely(pairs: DataFrame, draws: DataFrame) -> DataFrame:
    """The pairs that agree in enough draws to be similar."""
    pivots = draws.select(F.col("id").alias("pivot"), F.col("draws").alias("pivot_draws"))
    agree = F.size(F.filter(F.zip_with("draws", "pivot_draws", lambda a, b: a == b), lambda same: same))
    return pairs.join(draws, "id").join(pivots, "pivot").where(agree >= LIKELY).select("id", "pivot")


def _with_classes(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Groups with the present class of each document."""
    known = groups.drop("class_id").join(small_side(classes), "id", "left")
    return known.withColumn("class_id", F.coalesce("class_id", "id")).select(groups.columns)


def _by_rarest_shingles(texts: DataFrame, shares: np.ndarray) -> DataFrame:
    """The rarest shingles (row, key) of each row of ``texts`` (row, shingles), up to
    the weight that a similar document may lack: two similar documents have at least
    one of them in common.  With each comes the weight of the whole list and the most
    that a similar document can weigh if it is the rarest one in common: all they
    share then lies from there on.

    How rare a shingle is, is counted among these rows, not estimated.  So the own
    words of a document come before all that it shares with many."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches, SLICE_CHARACTERS, "shingles"):
            lists = [np.unique(np.frombuffer(x, dtype=np.uint32), return_counts=True) for x in rows["shingles"]]
            names = np.concatenate([x for x, _ in lists])
            yield pd.DataFrame(
                {
                    "row": np.repeat(rows["row"].to_numpy(), [len(x) for x, _ in lists]),
                    "key": names.view(np.int32),
                    "part": np.concatenate([n for _, n in lists]) * shingle_weights(names, shares),
                }
            )

    held = F.count(F.lit(1)).over(Window.partitionBy("key")).alias("held")
    counted = texts.select("row", "shingles").mapInPandas(weigh, "row long, key int, part double").select("*", held)
    of_row = Window.partitionBy("row")
    rarer = of_row.orderBy("held", "key").rowsBetween(Window.unboundedPreceding, -1)
    summed = counted.select(
        "row", "key", "held", F.sum("part").over(of_row).alias("weight"), F.coalesce(F.sum("part").over(rarer), F.lit(0.0)).alias("before")
    )
    most = (F.col("weight") - F.col("before")) / COMMON_SHARE * (1 + 1e-6) - F.col("weight")
    rare = F.col("before") <= (1 - SIMILARITY + 1e-6) * F.col("weight")
    return summed.where(rare & (F.col("held") > 1)).select("row", "key", "weight", most.alias("most"))


def _split_large(groups: DataFrame, compared: DataFrame, shares: np.ndarray) -> DataFrame:
    """Groups of more than ``SMALL_GROUP`` documents are dealt anew, by the rarest
    shingles.  What many different documents share is not among these."""
    large = groups.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SMALL_GROUP).select("key")
    large = small_side(large)
    members = small_side(groups.join(large, "key", "left_semi").select("id", "class_id").distinct())
    # Rows that share an id have a list each.
    texts = compared.withColumn("row", F.monotonically_increasing_id()).join(members, "id")
    dealt = _by_rarest_shingles(texts, shares).join(texts.select("row", "id", "class_id"), "row")
    dealt = cut_lineage(dealt.withColumn("key", F.xxhash64(F.lit("shingle"), "key")).select(groups.columns))
    return cut_lineage(groups.join(large, "key", "left_anti").unionByName(_of_several_classes(dealt)))


def connected_classes(links: DataFrame) -> DataFrame:
    """(id, class_id) of every id in ``links`` (id, pivot); a class is named by
    its smallest id.  Each round every node takes the smallest class among its
    neighbours and then the class of that class, so paths halve in length."""
    edges, rows = links.select("id", F.col("pivot").alias("other")), 2 * links.count()
    edges = edges.unionByName(links.select(F.col("pivot").alias("id"), F.col("id").alias("other"))).distinct()
    edges = _materialise(edges, rows)
    classes = _materialise(edges.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("class_id")), rows)
    while True:
        of_other = classes.select(F.col("id").alias("other"), F.col("class_id").alias("offered"))
        offers = edges.join(_sent_if_small(of_other, rows), "other").groupBy("id").agg(F.min("offered").alias("offered"))
        lower = classes.join(_sent_if_small(offers, rows), "id").select("id", "class_id", F.least("class_id", "offered").alias("lower"))
        of_class = classes.select(F.col("id").alias("lower"), F.col("class_id").alias("root"))
        after = lower.join(_sent_if_small(of_class, rows), "lower").select("id", F.least("lower", "root").alias("class_id"), F.col("class_id").alias("was"))
        after = _materialise(after, rows)
        if after.where("class_id <> was").isEmpty():
            return after.select("id", "class_id")
        classes = after.select("id", "class_id")


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the id of its class and the class's size."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    classes = connected_classes(similar_pairs(texts))
    sizes = classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    members = classes.join(sizes, "class_id")
    return (
        texts.select("id")
        .where("id IS NOT NULL")
        .distinct()
        .join(members, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("class_id", "id").alias("class_id"),
            F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        )
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the near-duplicates of a smaller id."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    classes = connected_classes(similar_pairs(texts))
    dropped = cut_lineage(classes.where("id <> class_id").select(F.col("id").alias("_dropped")))
    return docs.join(dropped, docs[f"`{id_col}`"] == F.col("_dropped"), "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_copy_classes(load(spark, data_dir, "documents"))
