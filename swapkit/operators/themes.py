"""Finer themes within groups of short texts.

In each group the most frequent words that are rarer in the other groups are
joined into themes: words that share texts more often than their frequency
explains belong together.  Spark counts
words and pairs of words; what reaches the driver is a table of ``N_WORDS``
squared counts per group, whatever the number of texts.  Each text then goes to
the theme whose words, rare ones counting more, it holds most of.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapkit.functions.columns import safe_div
from swapkit.operators import text as T
from swapkit.sources.store import cut_lineage

#: Words per group that can make up themes.
N_WORDS = 40
#: How many times as often as in the other groups such a word must be used.
MIN_CONTRAST = 2.0


def typical_words(said: DataFrame, totals: DataFrame, group_col: str) -> DataFrame:
    """The ``N_WORDS`` most frequent typical words of each group with their rank,
    from one row per text and word, and the number of texts per group (``_all``)."""
    every = totals.agg(F.sum("_all").alias("_texts"))
    counts = said.groupBy(group_col, "word").count().join(F.broadcast(totals), group_col).crossJoin(F.broadcast(every))
    elsewhere = F.sum("count").over(Window.partitionBy("word")) - F.col("count")
    typical = counts.withColumn("_elsewhere", elsewhere).filter(
        F.col("count") * (F.col("_texts") - F.col("_all")) >= MIN_CONTRAST * F.col("_elsewhere") * F.col("_all")
    )
    by_count = Window.partitionBy(group_col).orderBy(F.desc("count"), "word")
    return typical.select(group_col, "word", F.row_number().over(by_count).alias("word_rank")).filter(F.col("word_rank") <= N_WORDS)


def attraction(together: np.ndarray) -> np.ndarray:
    """How much more often two words share a text than the frequency of both, and
    the number of words in their texts, explain (logarithms; the diagonal of
    ``together`` holds the words' own counts)."""
    own = np.diag(together).astype(float)
    lift = np.log((together + 0.5) / np.outer(own, own))
    np.fill_diagonal(lift, np.nan)
    usual = np.nanmean(lift, axis=0)
    out = lift - usual[:, None] - usual[None, :] + np.nanmean(lift)
    np.fill_diagonal(out, 0)
    return out


def join_words(pull: np.ndarray, n_themes: int) -> list[list[int]]:
    """Word numbers by theme: the two sets of words with the highest mean
    attraction are joined until ``n_themes`` are left."""
    themes = [[i] for i in range(len(pull))]
    while len(themes) > n_themes:
        means = [[pull[np.ix_(a, b)].mean() if i < j else -math.inf for j, b in enumerate(themes)] for i, a in enumerate(themes)]
        i, j = np.unravel_index(np.argmax(means), (len(themes), len(themes)))
        themes[i] += themes.pop(j)
    return themes


def discover_themes(
    texts: DataFrame, id_col: str, group_col: str, text_col: str, n_themes: int = 4, stop_words=()
) -> DataFrame:
    """One row per group and theme, largest first: theme_no, its words (most
    frequent first), n_texts, share_of_group, and ``cohesion``, how many times as
    often two of its words share a text as chance would have it.  Texts without a
    word of any theme are theme 0.  ``id_col`` tells the texts apart."""
    rows = texts.filter(F.col(group_col).isNotNull() & F.col(text_col).isNotNull())
    said = T.words(rows.select(id_col, group_col, text_col), text_col, stop_words=stop_words).drop(text_col).distinct()
    totals = rows.groupBy(group_col).agg(F.count("*").alias("_all"))
    frequent = cut_lineage(typical_words(said, totals, group_col))
    said = cut_lineage(said.join(F.broadcast(frequent), [group_col, "word"]))
    per_text = said.groupBy(id_col, group_col).agg(F.sort_array(F.collect_list("word_rank")).alias("ranks"))
    pairs = (
        per_text.select(group_col, "ranks", F.explode("ranks").alias("a"))
        .select(group_col, "a", F.explode(F.filter("ranks", lambda b: b >= F.col("a"))).alias("b"))
        .groupBy(group_col, "a", "b").count()
    )
    counts: dict[str, np.ndarray] = {}
    for group, a, b, n in pairs.collect():
        table = counts.setdefault(group, np.zeros((N_WORDS, N_WORDS)))
        table[a - 1, b - 1] = table[b - 1, a - 1] = n

    found = []
    for group, table in counts.items():
        used = int((np.diag(table) > 0).sum())
        pull = attraction(table[:used, :used]) if used > 1 else np.zeros((used, used))
        for number, members in enumerate(join_words(pull, n_themes)):
            inside = pull[np.ix_(members, members)].sum() / max(1, len(members) * (len(members) - 1))
            found += [(group, i + 1, number, float(math.exp(inside)), 1 / math.log(2 + table[i, i])) for i in members]
    themes = F.broadcast(
        texts.sparkSession.createDataFrame(found, f"{group_col} string, word_rank int, theme int, cohesion double, weight double")
    )
    votes = said.join(themes, [group_col, "word_rank"]).groupBy(id_col, group_col, "theme").agg(F.sum("weight").alias("weight"))
    chosen = votes.groupBy(id_col, group_col).agg(F.max(F.struct("weight", -F.col("theme"))).alias("_best"))
    sizes = chosen.groupBy(group_col, (-F.col("_best.col2")).alias("theme")).agg(F.count("*").alias("n_texts"))
    named = themes.join(frequent, [group_col, "word_rank"]).groupBy(group_col, "theme").agg(
        F.concat_ws(" ", F.sort_array(F.collect_list(F.struct("word_rank", "word")))["word"]).alias("words"),
        F.first("cohesion").alias("cohesion"),
    )
    listed = named.join(sizes, [group_col, "theme"], "left").na.fill(0, ["n_texts"])
    ordered = listed.groupBy(group_col).agg(
        F.sort_array(F.collect_list(F.struct("n_texts", "words", "cohesion")), asc=False).alias("_themes"), F.sum("n_texts").alias("_n")
    )
    rest = F.array(F.struct((F.col("_all") - F.coalesce("_n", F.lit(0))).alias("n_texts"), F.lit("").alias("words"), F.lit(None).cast("double").alias("cohesion")))
    every = totals.join(ordered, group_col, "left").select(
        group_col, "_all", F.posexplode(F.concat(rest, F.coalesce("_themes", F.array().cast(ordered.schema["_themes"].dataType)))).alias("theme_no", "_t")
    )
    return every.filter("_t.n_texts > 0").select(
        group_col, "theme_no", "_t.words", "_t.n_texts",
        safe_div(F.col("_t.n_texts"), F.col("_all")).alias("share_of_group"), "_t.cohesion",
    )
