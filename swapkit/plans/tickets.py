"""Support-ticket jobs: CSAT missingness, comment vocabulary, mislabel check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapkit.config import DEFAULT, TICKET_STOP_WORDS, Settings
from swapkit.functions.columns import count_if, safe_div, seconds_between
from swapkit.operators import text as T
from swapkit.operators.asof import nearest_event
from swapkit.operators.themes import discover_themes
from swapkit.plans.riders import RIDER_EVENTS_SQL
from swapkit.plans.workspace import Data, Workspace

# Resolution-time buckets: (label, upper bound in hours, inclusive); the rest
# (and unresolved tickets) fall in the last label.
RESOLUTION_BUCKETS = (("fast (<=2h)", 2.0), ("medium (2-24h)", 24.0))
RESOLUTION_REST = "slow (>24h)"


def csat_by_resolution_bucket(spark: SparkSession, data_dir: Data) -> DataFrame:
    """CSAT coverage and mean score by resolution-time bucket, showing that
    scores are missing not at random."""
    t = Workspace.of(spark, data_dir).raw.support_tickets
    h = F.col("resolution_hours")
    bucket = None
    for label, hi in RESOLUTION_BUCKETS:
        bucket = F.when(h <= hi, label) if bucket is None else bucket.when(h <= hi, label)
    bucket = bucket.otherwise(RESOLUTION_REST)
    return (
        t.groupBy(bucket.alias("resolution_bucket"))
        .agg(
            F.count(F.lit(1)).alias("n_tickets"),
            F.count("csat_score").alias("n_with_csat"),
            F.avg("csat_score").alias("avg_csat_among_responders"),
        )
        .withColumn("csat_coverage_rate", safe_div(F.col("n_with_csat"), F.col("n_tickets")))
        .select("resolution_bucket", "n_tickets", "n_with_csat", "csat_coverage_rate", "avg_csat_among_responders")
    )


# Resolution-time marks of the per-category view, in hours.
RESOLUTION_FAST_HOURS = 24.0
RESOLUTION_SLOW_HOURS = 72.0


def ticket_resolution_by_category(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Per ticket category and for all tickets ('ALL'): shares resolved,
    escalated and still open, mean resolution hours, the shares of timed
    tickets resolved within a day and taking over three days, and CSAT
    coverage, to find the categories that stay unresolved longest.  One
    roll-up aggregation; a NULL category stays its own group."""
    t = Workspace.of(spark, data_dir).raw.support_tickets
    h = F.col("resolution_hours")
    status = F.col("resolution_status")
    agg = t.rollup("category").agg(
        F.grouping("category").alias("_g"),
        F.count(F.lit(1)).alias("n_tickets"),
        count_if(status == "resolved").alias("_resolved"),
        count_if(status == "escalated").alias("_escalated"),
        count_if(status == "open").alias("_open"),
        F.count(h).alias("n_with_hours"),
        F.avg(h).alias("avg_resolution_hours"),
        count_if(h <= RESOLUTION_FAST_HOURS).alias("_fast"),
        count_if(h > RESOLUTION_SLOW_HOURS).alias("_slow"),
        F.count("csat_score").alias("_csat_n"),
        F.avg("csat_score").alias("avg_csat"),
    )
    n = F.col("n_tickets")
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("category")).alias("category"),
        "n_tickets",
        safe_div(F.col("_resolved"), n).alias("resolved_share"),
        safe_div(F.col("_escalated"), n).alias("escalated_share"),
        safe_div(F.col("_open"), n).alias("open_share"),
        "n_with_hours",
        "avg_resolution_hours",
        safe_div(F.col("_fast"), F.col("n_with_hours")).alias("within_24h_share"),
        safe_div(F.col("_slow"), F.col("n_with_hours")).alias("over_72h_share"),
        safe_div(F.col("_csat_n"), n).alias("csat_coverage_rate"),
        "avg_csat",
    )


def _commented(w: Workspace) -> DataFrame:
    return w.raw.support_tickets.filter(F.col("rider_comment").isNotNull())


def ticket_top_words(spark: SparkSession, data_dir: Data, k: int = 6) -> DataFrame:
    """The ``k`` most frequent comment words per ticket category."""
    w = Workspace.of(spark, data_dir)
    commented = _commented(w)
    word_rows = T.words(commented.select("category", "rider_comment"), "rider_comment", 3, TICKET_STOP_WORDS)
    top = T.top_words(word_rows, "category", k)
    n_comments = commented.groupBy("category").agg(F.count(F.lit(1)).alias("n_comments"))
    return top.join(n_comments, "category").select(
        "category", F.col("word_rank").cast("int"), "word", "n_occurrences", "n_comments"
    )


# Words that point to a ticket category, chosen from the comment vocabulary.
CATEGORY_KEYWORDS = {
    "billing_dispute": "bill billing overcharged charged refund invoice payment wallet deducted surcharge",
    "low_range": "range kilometres drained dies weak backup percent health",
    "long_wait": "queue waited wait token rush crowd delay line minutes slow",
    "station_unavailable": "closed unavailable offline locked shutter empty",
    "app_issue": "app crash login otp screen update frozen error map booking",
    "battery_damage": "swollen crack smell leaking broken latch casing connector hot",
    "other": "staff toilet water parking signage helmet lights feedback rude",
}


def keyword_table(spark: SparkSession) -> DataFrame:
    rows = [(w, cat) for cat, ws in CATEGORY_KEYWORDS.items() for w in ws.split()]
    return spark.createDataFrame(rows, "word string, kw_category string")


def ticket_keyword_mismatch(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Share of commented tickets whose comment vocabulary points to another
    category more strongly than to their own (a mislabeling check).

    A ticket's keyword hits are counted per category; it is decided when it
    has any hit, and mismatched when some other category has strictly more
    hits than its own.  Per category (and 'ALL'): commented tickets, decided
    tickets, mismatched tickets, mismatch rate among decided tickets and the
    category most often suggested instead.
    """
    w = Workspace.of(spark, data_dir)
    commented = _commented(w).select("ticket_id", "category", "rider_comment")
    word_rows = T.words(commented, "rider_comment", 3)
    votes = T.keyword_votes(word_rows, "ticket_id", keyword_table(spark))
    per_ticket = (
        commented.select("ticket_id", "category")
        .join(votes, "ticket_id", "left")
        .groupBy("ticket_id", "category")
        .agg(
            F.coalesce(F.sum(F.when(F.col("kw_category") == F.col("category"), F.col("hits"))), F.lit(0)).alias("own"),
            F.max_by(
                F.when(F.col("kw_category") != F.col("category"), F.col("kw_category")),
                F.when(F.col("kw_category") != F.col("category"), F.struct(F.col("hits"), F.col("kw_category"))),
            ).alias("best_other"),
            F.coalesce(F.max(F.when(F.col("kw_category") != F.col("category"), F.col("hits"))), F.lit(0)).alias(
                "other_hits"
            ),
        )
        .withColumns(
            {
                "decided": (F.col("own") + F.col("other_hits")) > 0,
                "mismatched": F.col("other_hits") > F.col("own"),
            }
        )
    )
    suggested = (
        per_ticket.filter("mismatched")
        .select(F.explode(F.array("category", F.lit("ALL"))).alias("category"), "best_other")
        .groupBy("category", "best_other")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("category")
        .agg(F.max_by("best_other", F.struct("_n", F.col("best_other"))).alias("top_suggested_category"))
    )
    summary = (
        per_ticket.rollup("category")
        .agg(
            F.count(F.lit(1)).alias("n_commented"),
            F.count_if("decided").cast("long").alias("n_decided"),
            F.count_if("mismatched").cast("long").alias("n_mismatched"),
            F.grouping("category").alias("_g"),
        )
        .withColumn("category", F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("category")))
        .drop("_g")
        .withColumn("mismatch_rate", safe_div(F.col("n_mismatched"), F.col("n_decided")))
    )
    return summary.join(suggested, "category", "left")


def tickets_after_attempts(
    spark: SparkSession, data_dir: Data, within_hours: int = 48, settings: Settings = DEFAULT
) -> DataFrame:
    """How often riders open a ticket after an attempt of each outcome.

    A ticket belongs to its rider's latest attempt before it, if that is at most
    ``within_hours`` old, so no ticket counts twice."""
    w = Workspace.of(spark, data_dir, settings)
    attempts = w.rider_events.select("rider_id", "event_ts_fixed", "event_id", "event_type")
    tickets = w.raw.support_tickets.filter(F.col("rider_id").isNotNull()).select(
        "rider_id", F.col("created_ts").alias("event_ts_fixed")
    )
    owned = nearest_event(tickets, attempts, "rider_id", "event_ts_fixed", within_hours * 3600).filter("nearest IS NOT NULL")
    hours = seconds_between("nearest.event_ts_fixed", "event_ts_fixed") / 3600
    per_attempt = owned.groupBy("nearest.event_type", "nearest.event_id").agg(F.count("*").alias("n"), F.sum(hours).alias("hours"))
    per_type = per_attempt.groupBy("event_type").agg(
        F.sum("n").alias("tickets"), F.count("*").alias("attempts_with_ticket"), F.sum("hours").alias("_hours")
    )
    counted = attempts.groupBy("event_type").agg(F.count("*").alias("attempts")).join(per_type, "event_type", "left")
    return counted.na.fill(0, ["tickets", "attempts_with_ticket"]).select(
        "event_type",
        "attempts",
        "tickets",
        "attempts_with_ticket",
        safe_div(F.col("attempts_with_ticket"), F.col("attempts")).alias("ticket_rate"),
        safe_div(F.col("_hours"), F.col("tickets")).alias("avg_hours_to_ticket"),
    )


def ticket_theme_discovery(spark: SparkSession, data_dir: Data, n_themes: int = 4) -> DataFrame:
    """Finer themes in the comments of each ticket category, as a proposal for a
    more detailed category list."""
    found = discover_themes(
        Workspace.of(spark, data_dir).raw.support_tickets, "ticket_id", "category", "rider_comment", n_themes, TICKET_STOP_WORDS
    )
    return found.withColumnsRenamed({"n_texts": "n_tickets", "share_of_group": "share_of_category"})


# ---------------------------------------------------------------- reference SQL

CSAT_BY_RESOLUTION_BUCKET_SQL = """
SELECT CASE WHEN resolution_hours <= 2 THEN 'fast (<=2h)' WHEN resolution_hours <= 24 THEN 'medium (2-24h)'
            ELSE 'slow (>24h)' END AS resolution_bucket,
       count(*) AS n_tickets, count(csat_score) AS n_with_csat,
       count(csat_score)::DOUBLE / count(*) AS csat_coverage_rate, avg(csat_score) AS avg_csat_among_responders
FROM support_tickets GROUP BY 1
"""

TICKET_TOP_WORDS_SQL = """
WITH t AS (SELECT category, unnest(regexp_extract_all(lower(rider_comment), '[a-z]+')) AS word
           FROM support_tickets WHERE rider_comment IS NOT NULL),
c AS (SELECT category, word, count(*) AS n_occurrences FROM t
      WHERE length(word) > 2 AND word NOT IN ('the','a','an','is','are','was','were','i','my','me','to','of','and',
        'or','in','on','at','for','with','hai','ka','ki','ke','ho','gaya','nahi','bhi','se','bohot','kam','mil',
        'raha','aaj','usual','bina','bataye','than','extra','amount','this','but','sab','since','not')
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY n_occurrences DESC, word) AS word_rank FROM c),
n AS (SELECT category, count(*) AS n_comments FROM support_tickets WHERE rider_comment IS NOT NULL GROUP BY 1)
SELECT category, word_rank::INTEGER AS word_rank, word, n_occurrences, n_comments
FROM r JOIN n USING (category) WHERE word_rank <= 6
"""

TICKET_RESOLUTION_BY_CATEGORY_SQL = """
WITH g AS (
  SELECT category, 0 AS is_all, count(*) AS n, count(*) FILTER (WHERE resolution_status = 'resolved') AS res,
         count(*) FILTER (WHERE resolution_status = 'escalated') AS esc,
         count(*) FILTER (WHERE resolution_status = 'open') AS opn,
         count(resolution_hours) AS nh, avg(resolution_hours) AS ah,
         count(*) FILTER (WHERE resolution_hours <= 24) AS fast, count(*) FILTER (WHERE resolution_hours > 72) AS slow,
         count(csat_score) AS nc, avg(csat_score) AS ac
  FROM support_tickets GROUP BY category
  UNION ALL
  SELECT 'ALL', 1, count(*), count(*) FILTER (WHERE resolution_status = 'resolved'),
         count(*) FILTER (WHERE resolution_status = 'escalated'), count(*) FILTER (WHERE resolution_status = 'open'),
         count(resolution_hours), avg(resolution_hours),
         count(*) FILTER (WHERE resolution_hours <= 24), count(*) FILTER (WHERE resolution_hours > 72),
         count(csat_score), avg(csat_score)
  FROM support_tickets)
SELECT category, n AS n_tickets, res::DOUBLE / n AS resolved_share, esc::DOUBLE / n AS escalated_share,
       opn::DOUBLE / n AS open_share, nh AS n_with_hours, ah AS avg_resolution_hours,
       fast::DOUBLE / nullif(nh, 0) AS within_24h_share, slow::DOUBLE / nullif(nh, 0) AS over_72h_share,
       nc::DOUBLE / n AS csat_coverage_rate, ac AS avg_csat
FROM g
"""

TICKETS_AFTER_ATTEMPTS_SQL = f"""
WITH a AS ({RIDER_EVENTS_SQL}),
t AS (SELECT ticket_id, k.created_ts, arg_max(e, (e.event_ts_fixed, e.event_id)) AS e
      FROM support_tickets k JOIN a e ON e.rider_id = k.rider_id AND e.event_ts_fixed <= k.created_ts
        AND k.created_ts <= e.event_ts_fixed + INTERVAL 48 HOUR
      GROUP BY ALL),
g AS (SELECT e.event_type AS event_type, count(*) AS tickets, count(DISTINCT e.event_id) AS attempts_with_ticket,
             avg(epoch_us(created_ts) - epoch_us(e.event_ts_fixed)) / 3.6e9 AS avg_hours_to_ticket
      FROM t GROUP BY 1)
SELECT event_type, n.attempts, coalesce(tickets, 0) AS tickets, coalesce(attempts_with_ticket, 0) AS attempts_with_ticket,
       coalesce(attempts_with_ticket, 0)::DOUBLE / n.attempts AS ticket_rate, avg_hours_to_ticket
FROM (SELECT event_type, count(*) AS attempts FROM a GROUP BY 1) n LEFT JOIN g USING (event_type)
"""
