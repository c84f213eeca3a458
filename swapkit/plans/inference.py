"""Statistical inference jobs over the cleaned tables.

Every job reduces the data with one or a few distributed aggregations to a
small table (cells, sufficient statistics, ranks) and finishes the test
statistics on that table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapkit.config import DEFAULT, Settings
from swapkit.functions import columns as X
from swapkit.functions.distributions import corr_t_p
from swapkit.functions.multiple import holm
from swapkit.operators import contingency as CT
from swapkit.operators import correlation as CR
from swapkit.operators import kpis as K
from swapkit.operators import regression as R
from swapkit.operators.prefix import prefix_sums
from swapkit.sources.store import cut_lineage
from swapkit.operators.kpis import non_test
from swapkit.plans.cleaning import CLEAN_RIDERS_SQL, CLEAN_SWAP_EVENTS_SQL
from swapkit.plans.network import network_kpis_of
from swapkit.plans.partners import partner_value_subset_cost_of
from swapkit.plans.riders import pilot_swaps_of
from swapkit.plans.workspace import Data, Workspace
from swapkit.operators.clean import ntz

# Pairs of monthly metrics whose co-movement is checked, in report order.
COMOVEMENT_PAIRS = (
    ("completed_swaps", "failure_rate"),
    ("revenue_inr", "failure_rate"),
    ("avg_contribution_margin_per_swap", "failure_rate"),
    ("completed_swaps", "revenue_inr"),
)


def monthly_comovement(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Pearson r and p for fixed pairs of monthly network metrics."""
    kpis = cut_lineage(network_kpis_of(Workspace.of(spark, data_dir)))
    rows = None
    for a, b in COMOVEMENT_PAIRS:
        r = CR.correlation_row(kpis, a, b, spearman=False).select(
            F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), "pearson_r", "pearson_p",
            F.col("n").alias("n_months"),
        )
        rows = r if rows is None else rows.unionByName(r)
    return rows


def partner_discount_margin_correlation(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Pearson correlation of partner discount with mean partner margin."""
    pv = partner_value_subset_cost_of(Workspace.of(spark, data_dir))
    return CR.correlation_row(pv, "discount_pct", "avg_contribution_margin_per_swap", spearman=False).select(
        F.col("n").alias("n_partners"), "pearson_r", "pearson_p"
    )


def _chi_family_events(w: Workspace) -> DataFrame:
    return w.service_events.join(w.raw.riders.select("rider_id", "vehicle_class"), "rider_id", "left").withColumns(
        {"hour_bucket": X.hour_bucket("event_ts_fixed"), "season": X.season("event_ts_fixed")}
    )


def failure_chi_square_by_station(spark: SparkSession, data_dir: Data, group_col: str = "station_id") -> DataFrame:
    """Chi-square independence of failure and ``group_col`` over all cleaned
    events (test stations included), with p and Cramer's V."""
    ev = Workspace.of(spark, data_dir).events
    cells = CT.outcome_cells(ev, [group_col], X.is_failure())
    return CT.chi_square_by_split(cells)


FAMILY_SPLITS = ("hour_bucket", "season", "vehicle_class", "station_id")


def failure_chi_square_family(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Chi-square of failure against four splits from one unpivoted
    aggregation, with Holm adjustment across the four tests."""
    ev = _chi_family_events(Workspace.of(spark, data_dir))
    stats = CT.chi_square_by_split(CT.outcome_cells(ev, FAMILY_SPLITS, X.is_failure()))
    return holm(stats, "p_value", "p_value_holm").select(
        "group_col", "n_levels", "n", "chi2", "dof", "p_value", "p_value_holm", "cramers_v"
    )


def high_risk_segment_relative_risk(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Relative risk of failure for 3-wheelers in summer/monsoon evenings and
    nights versus all other attempts."""
    w = Workspace.of(spark, data_dir)
    ev = w.service_events.join(
        w.raw.riders.filter(F.col("vehicle_class").isNotNull()).select("rider_id", "vehicle_class"), "rider_id", "inner"
    )
    h = F.hour("event_ts_fixed")
    segment = F.coalesce(
        (F.col("vehicle_class") == "3W")
        & F.month("event_ts_fixed").between(3, 9)
        & (h.between(17, 21) | ~h.between(6, 21)),
        F.lit(False),
    )
    return CT.relative_risk(ev, segment, X.is_failure())


def _soh_pairs(w: Workspace) -> DataFrame:
    """Completed non-test swaps joined to the issued battery's current health."""
    bat = w.raw.batteries.filter(F.col("current_soh_pct").isNotNull()).select(
        F.col("battery_id").alias("battery_out_id"), "current_soh_pct"
    )
    events = w.service_events
    return events.filter(X.is_completed()).join(bat, "battery_out_id", "inner")


def soh_range_proxy_correlation(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Battery health vs charge delivered (SOC out - SOC in): Pearson, Spearman."""
    p = _soh_pairs(Workspace.of(spark, data_dir)).filter(
        F.col("soc_in_pct").isNotNull() & F.col("soc_out_pct").isNotNull()
    ).select(F.col("current_soh_pct").alias("x"), (F.col("soc_out_pct") - F.col("soc_in_pct")).alias("y"))
    return CR.correlation_row(p, "x", "y").select("n", "pearson_r", "pearson_p", "spearman_r", "spearman_p")


def soh_km_pairs(w: Workspace, exclude_drift: bool = False) -> DataFrame:
    p = _soh_pairs(w).filter(F.col("km_since_last_swap").between(0, 500))
    if exclude_drift:
        p = p.filter(F.col("is_soc_soh_over_100") == F.lit(False))
    return p.select(F.col("current_soh_pct").alias("x"), F.col("km_since_last_swap").alias("y"))


def soh_km_correlation_of(w: Workspace, exclude_drift: bool = False) -> DataFrame:
    return CR.correlation_row(soh_km_pairs(w, exclude_drift), "x", "y").select(
        "n", "pearson_r", "pearson_p", "spearman_r", "spearman_p"
    )


def soh_km_correlation(spark: SparkSession, data_dir: Data, exclude_drift: bool = False) -> DataFrame:
    """Battery health vs km before the next swap (odometer outliers out)."""
    return soh_km_correlation_of(Workspace.of(spark, data_dir), exclude_drift)


def soh_km_sensitivity(spark: SparkSession, data_dir: Data) -> DataFrame:
    """The health-km correlation with and without sensor-drift rows."""
    w = Workspace.of(spark, data_dir)
    base = soh_km_correlation_of(w, False).select(
        F.lit(1).alias("_k"), *[F.col(c).cast("double").alias(f"b_{c}") for c in ("pearson_r", "spearman_r", "n")]
    )
    filt = soh_km_correlation_of(w, True).select(
        F.lit(1).alias("_k"), *[F.col(c).cast("double").alias(f"f_{c}") for c in ("pearson_r", "spearman_r", "n")]
    )
    both = base.join(filt, "_k")
    return both.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.col(f"b_{m}").alias("base"),
                        F.col(f"f_{m}").alias("filtered"),
                        (F.col(f"f_{m}") - F.col(f"b_{m}")).alias("difference"),
                    )
                    for m in ("pearson_r", "spearman_r", "n")
                ]
            )
        )
    )


def approx_soh_km_spearman(spark: SparkSession, data_dir: Data, n_bins: int = 2000) -> DataFrame:
    """Spearman of battery health vs km with bounded error and no global sort.

    Each variable is cut into ``n_bins`` ranges at approximate quantiles;
    pairs are counted per (x range, y range) cell, each range gets the mean
    rank of its members from the exact cumulative counts over ranges, and the
    coefficient is the weighted correlation of those mean ranks.  Work is one
    pass plus tables of at most n_bins^2 cells.
    """
    w = Workspace.of(spark, data_dir)
    p = soh_km_pairs(w, False)
    probs = [i / n_bins for i in range(1, n_bins)]
    cuts = p.agg(
        F.percentile_approx("x", probs, 10 * n_bins).alias("cx"),
        F.percentile_approx("y", probs, 10 * n_bins).alias("cy"),
    ).first()
    binned = p
    for col, cut, out in (("x", cuts["cx"], "bx"), ("y", cuts["cy"], "by")):
        splits = [float("-inf"), *sorted({float(c) for c in (cut or [])}), float("inf")]
        binned = Bucketizer(splits=splits, inputCol=col, outputCol=out).transform(binned)
    binned = cut_lineage(binned.select(F.col("bx").cast("int"), F.col("by").cast("int")))
    cells = binned.groupBy("bx", "by").agg(F.count(F.lit(1)).alias("w"))

    def mean_ranks(col):
        counts = cells.groupBy(col).agg(F.sum("w").alias("c"))
        ranked = prefix_sums(counts, col, ["c"], n_ranges=4)
        return ranked.select(col, (F.col("cum_c") - F.col("c") + (F.col("c") + 1) / 2.0).alias(f"r_{col}"))

    n = cells.agg(F.sum("w").cast("double")).scalar()
    centre = (n + 1) / 2.0
    ranked = cells.join(mean_ranks("bx"), "bx").join(mean_ranks("by"), "by").select(
        "w", (F.col("r_bx") - centre).alias("dx"), (F.col("r_by") - centre).alias("dy")
    )
    r = ranked.agg(
        (F.sum(F.col("w") * F.col("dx") * F.col("dy"))
         / F.sqrt(F.sum(F.col("w") * F.col("dx") ** 2) * F.sum(F.col("w") * F.col("dy") ** 2))).alias("spearman_r"),
        F.sum("w").cast("long").alias("n"),
    )
    return r.withColumn("spearman_p", corr_t_p(F.col("spearman_r"), F.col("n"))).select("n", "spearman_r", "spearman_p")


STATION_ATTRIBUTES = (
    "slots_2w", "slots_3w", "monthly_rent_inr", "monthly_maintenance_inr", "grid_tariff_inr_kwh", "station_age_days",
)
STATION_OUTCOMES = ("failure_rate", "avg_queue_wait_sec")


def station_attribute_correlations(spark: SparkSession, data_dir: Data,
                                   as_of_date: dt.date = DEFAULT.as_of_date) -> DataFrame:
    """Pearson and Spearman of six station attributes with failure rate and
    queue wait, disagreement flags and Holm per method.

    The station table is unpivoted to (attribute, outcome, x, y) so all 12
    correlations come from grouped aggregates in one plan.
    """
    w = Workspace.of(spark, data_dir)
    act = K.station_activity(w.events)
    st = w.real_stations.withColumn(
        "station_age_days", F.datediff(F.lit(as_of_date), F.col("commissioned_date"))
    ).join(act, "station_id", "inner")
    long = st.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("attribute"), F.lit(o).alias("outcome"),
                        F.col(a).cast("double").alias("x"), F.col(o).cast("double").alias("y"),
                    )
                    for a in STATION_ATTRIBUTES
                    for o in STATION_OUTCOMES
                ]
            )
        ).alias("_p")
    ).select("_p.*").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    keys = ["attribute", "outcome"]
    # Average ranks within each (attribute, outcome) pair: per-pair value counts
    # and running counts; one row per distinct value.
    def ranks(col):
        c = long.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_c"))
        wdw = Window.partitionBy(*keys).orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return c.withColumn(f"r{col}", F.sum("_c").over(wdw) - F.col("_c") + (F.col("_c") + 1) / 2.0).drop("_c")

    ranked = long.join(ranks("x"), [*keys, "x"]).join(ranks("y"), [*keys, "y"])
    stats = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("x", "y").alias("_pr"),
        F.corr("rx", "ry").alias("_sr"),
        F.stddev_pop("x").alias("_sx"),
        F.stddev_pop("y").alias("_sy"),
    )
    ok = (F.col("n") >= 3) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    stats = stats.withColumns({"pearson_r": F.when(ok, F.col("_pr")), "spearman_r": F.when(ok, F.col("_sr"))})
    stats = stats.withColumns(
        {"pearson_p": corr_t_p(F.col("pearson_r"), F.col("n")), "spearman_p": corr_t_p(F.col("spearman_r"), F.col("n"))}
    )
    sig_p, sig_s = F.col("pearson_p") < 0.05, F.col("spearman_p") < 0.05
    stats = stats.withColumns(
        {
            "magnitude_disagreement_flag": F.coalesce(F.abs(F.col("pearson_r") - F.col("spearman_r")) > 0.15, F.lit(False)),
            "significance_disagreement_flag": F.coalesce(sig_p != sig_s, F.lit(False)),
        }
    ).withColumn(
        "disagreement_flag", F.col("magnitude_disagreement_flag") | F.col("significance_disagreement_flag")
    )
    stats = holm(stats, "pearson_p", "pearson_p_holm")
    stats = holm(stats, "spearman_p", "spearman_p_holm")
    return stats.select(
        "attribute", "outcome", "n", "pearson_r", "pearson_p", "spearman_r", "spearman_p",
        "magnitude_disagreement_flag", "significance_disagreement_flag", "disagreement_flag",
        "pearson_p_holm", "spearman_p_holm",
    )


def soh_km_binned_distribution(spark: SparkSession, data_dir: Data, n_bins: int = 10) -> DataFrame:
    """Box statistics of km in equal-width bands of battery health."""
    p = soh_km_pairs(Workspace.of(spark, data_dir), False)
    rng = p.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo = rng.select("lo").scalar()
    hi = rng.select("hi").scalar()
    width = (hi - lo) / n_bins
    raw_bin = F.ceil((F.col("x") - lo) / width)
    b = F.when(width == 0, 1).otherwise(F.least(F.greatest(raw_bin, F.lit(1)), F.lit(n_bins))).cast("int")
    binned = p.withColumn("bin_no", b)
    stats = binned.groupBy("bin_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col("y"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    ).select("bin_no", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    fences = stats.select(
        "bin_no",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    whisk = (
        binned.join(F.broadcast(fences), "bin_no")
        .groupBy("bin_no")
        .agg(
            F.min(F.when(F.col("y") >= F.col("_lo"), F.col("y"))).alias("whisker_low"),
            F.max(F.when(F.col("y") <= F.col("_hi"), F.col("y"))).alias("whisker_high"),
        )
    )
    return stats.join(whisk, "bin_no").select(
        "bin_no",
        (lo + (F.col("bin_no") - 1) * width).alias("bin_low"),
        (lo + F.col("bin_no") * width).alias("bin_high"),
        "n", "q1", "median", "q3", "whisker_low", "whisker_high",
    )


def _did_input(w: Workspace) -> DataFrame:
    return pilot_swaps_of(w).filter(
        F.col("home_city").isNotNull() & F.col("event_ts_fixed").isNotNull() & F.col("amount_charged_inr").isNotNull()
    )


def pricing_pilot_did(spark: SparkSession, data_dir: Data, settings: Settings = DEFAULT) -> DataFrame:
    """Difference-in-differences of revenue per completed swap, pilot cities
    vs others, before vs after the pilot start."""
    sw = _did_input(Workspace.of(spark, data_dir, settings))
    return R.did_terms(
        sw, "amount_charged_inr",
        F.col("home_city").isin(*settings.pilot_cities),
        F.col("event_ts_fixed") >= ntz(settings.pilot_start),
    )


def pricing_pilot_did_per_city(spark: SparkSession, data_dir: Data, settings: Settings = DEFAULT) -> DataFrame:
    """One DiD per pilot city against non-pilot cities only, all from one
    aggregation (each swap is tagged with the scopes it belongs to)."""
    sw = _did_input(Workspace.of(spark, data_dir, settings))
    cities = list(settings.pilot_cities)
    scopes = F.filter(
        F.array(*[F.lit(c) for c in cities]),
        lambda p: (F.col("home_city") == p) | ~F.col("home_city").isin(*cities),
    )
    tagged = sw.withColumn("pilot_city", F.explode(scopes))
    return R.did_terms(
        tagged, "amount_charged_inr",
        F.col("home_city") == F.col("pilot_city"),
        F.col("event_ts_fixed") >= ntz(settings.pilot_start),
        scope_cols=["pilot_city"],
    )


def pricing_pilot_placebo(spark: SparkSession, data_dir: Data, settings: Settings = DEFAULT) -> DataFrame:
    """Placebo DiD on pre-pilot swaps with a fake start date."""
    sw = _did_input(Workspace.of(spark, data_dir, settings)).filter(F.col("event_ts_fixed") < ntz(settings.pilot_start))
    return R.did_terms(
        sw, "amount_charged_inr",
        F.col("home_city").isin(*settings.pilot_cities),
        F.col("event_ts_fixed") >= ntz(settings.placebo_start),
    )


def wave_joint_regression(spark: SparkSession, data_dir: Data) -> DataFrame:
    """OLS of station failure rate on location type, charger generation and
    competitor presence across Wave1/Wave2 stations, with the joint F test."""
    w = Workspace.of(spark, data_dir)
    act = K.station_activity(non_test(w.events))
    st = (
        w.real_stations.filter(F.col("expansion_wave") != "Launch")
        .join(act.select("station_id", "failure_rate"), "station_id", "inner")
        .withColumn("is_contested", F.col("competitor_within_1_5km_since").isNotNull().cast("double"))
    )
    # Levels and fit read one row per station several times.
    st = cut_lineage(st)
    features = []
    design = st
    for cat in ("location_type", "charger_generation"):
        levels = sorted(r[0] for r in st.select(cat).distinct().collect() if r[0] is not None)
        for v in levels[1:]:
            name = f"{cat}={v}"
            design = design.withColumn(name, (F.col(cat) == v).cast("double"))
            features.append(name)
    features.append("is_contested")
    return R.ols_terms(spark, design, "failure_rate", features)


def pricing_rollout_projection(spark: SparkSession, data_dir: Data, settings: Settings = DEFAULT) -> DataFrame:
    """Extra revenue each city outside the pilot would have brought under the
    pilot's prices, with demand as it was.

    What the pilot added to a swap is measured for each vehicle class and hour
    of the day, against the same change in the other cities.  The swaps shrink to
    one row per city, class, hour and phase first; all else works on these rows."""
    swaps = _did_input(Workspace.of(spark, data_dir, settings))
    cells = swaps.groupBy(
        "home_city",
        "vehicle_class",
        F.hour("event_ts_fixed").alias("hour"),
        F.col("home_city").isin(*settings.pilot_cities).alias("is_pilot"),
        (F.col("event_ts_fixed") >= ntz(settings.pilot_start)).alias("is_post"),
    ).agg(F.count("*").alias("n"), F.sum("amount_charged_inr").alias("revenue"))
    alike = Window.partitionBy("vehicle_class", "hour")

    def mean(pilot: bool, post: bool):
        group = (F.col("is_pilot") == pilot) & (F.col("is_post") == post)
        return X.safe_div(*[F.sum(F.when(group, F.col(c))).over(alike) for c in ("revenue", "n")])

    uplift = (mean(True, True) - mean(True, False)) - (mean(False, True) - mean(False, False))
    priced = F.col("uplift").isNotNull()
    rows = cells.withColumn("uplift", uplift).filter(~F.col("is_pilot") & F.col("is_post"))
    return rows.groupBy("home_city").agg(
        F.sum("n").alias("swaps"),
        F.sum("revenue").alias("revenue_inr"),
        F.sum(F.when(priced, 0).otherwise(F.col("n"))).alias("unpriced_swaps"),
        F.sum(F.col("n") * F.col("uplift")).alias("extra_revenue_inr"),
    ).withColumn("extra_per_swap_inr", X.safe_div(F.col("extra_revenue_inr"), F.col("swaps") - F.col("unpriced_swaps")))


# ---------------------------------------------------------------- reference SQL
# Full statements where SQL can state the result; statistic-only statements
# (no p-values: the SQL engine has no distribution functions) otherwise.

SOH_KM_PAIRS_SQL = f"""
SELECT b.current_soh_pct AS x, c.km_since_last_swap AS y, c.is_soc_soh_over_100
FROM ({CLEAN_SWAP_EVENTS_SQL}) c JOIN batteries b ON b.battery_id = c.battery_out_id
WHERE c.event_type = 'swap_completed' AND NOT c.is_test_station AND b.current_soh_pct IS NOT NULL
  AND c.km_since_last_swap BETWEEN 0 AND 500
"""


def _spearman_sql(pairs_sql: str) -> str:
    return f"""
WITH p AS ({pairs_sql}),
r AS (SELECT x, y,
        (2 * rank() OVER (ORDER BY x) + count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
        (2 * rank() OVER (ORDER BY y) + count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
      FROM p)
SELECT count(*) AS n, corr(x, y) AS pearson_r, corr(rx, ry) AS spearman_r FROM r
"""


SOH_KM_CORRELATION_STATS_SQL = _spearman_sql(SOH_KM_PAIRS_SQL)

SOH_KM_SENSITIVITY_SQL = f"""
WITH b AS ({_spearman_sql(SOH_KM_PAIRS_SQL)}),
f AS ({_spearman_sql(SOH_KM_PAIRS_SQL + " AND c.is_soc_soh_over_100 = false")})
SELECT 'pearson_r' AS metric, b.pearson_r AS base, f.pearson_r AS filtered, f.pearson_r - b.pearson_r AS difference FROM b, f
UNION ALL SELECT 'spearman_r', b.spearman_r, f.spearman_r, f.spearman_r - b.spearman_r FROM b, f
UNION ALL SELECT 'n', b.n::DOUBLE, f.n::DOUBLE, f.n::DOUBLE - b.n::DOUBLE FROM b, f
"""

SOH_RANGE_PROXY_CORRELATION_STATS_SQL = _spearman_sql(f"""
SELECT b.current_soh_pct AS x, c.soc_out_pct - c.soc_in_pct AS y
FROM ({CLEAN_SWAP_EVENTS_SQL}) c JOIN batteries b ON b.battery_id = c.battery_out_id
WHERE c.event_type = 'swap_completed' AND NOT c.is_test_station AND b.current_soh_pct IS NOT NULL
  AND c.soc_in_pct IS NOT NULL AND c.soc_out_pct IS NOT NULL
""")

SOH_KM_BINNED_DISTRIBUTION_SQL = f"""
WITH p AS ({SOH_KM_PAIRS_SQL}),
r AS (SELECT min(x) AS lo, (max(x) - min(x)) / 10 AS w FROM p),
b AS (SELECT p.y, r.lo, r.w,
        CASE WHEN r.w = 0 THEN 1 ELSE least(greatest(ceil((p.x - r.lo) / r.w), 1), 10) END::INTEGER AS bin_no
      FROM p, r),
q AS (SELECT bin_no, any_value(lo) AS lo, any_value(w) AS w, count(*) AS n, quantile_cont(y, 0.25) AS q1,
             quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3 FROM b GROUP BY bin_no)
SELECT q.bin_no, q.lo + (q.bin_no - 1) * q.w AS bin_low, q.lo + q.bin_no * q.w AS bin_high, q.n, q.q1, q.median, q.q3,
       min(b.y) FILTER (WHERE b.y >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(b.y) FILTER (WHERE b.y <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
FROM q JOIN b USING (bin_no) GROUP BY ALL
"""

FAILURE_CHI_SQUARE_BY_STATION_STATS_SQL = f"""
WITH c AS (SELECT station_id AS level, count(*) FILTER (WHERE event_type <> 'swap_completed') AS a,
                  count(*) FILTER (WHERE event_type = 'swap_completed') AS b
           FROM ({CLEAN_SWAP_EVENTS_SQL}) e GROUP BY station_id),
t AS (SELECT count(*) AS k, sum(a) AS sa, sum(b) AS sb, sum(a + b) AS n FROM c),
x AS (SELECT sum(power(abs(a - (a + b) * sa / n) - CASE WHEN k = 2 THEN least(0.5, abs(a - (a + b) * sa / n)) ELSE 0 END, 2)
                 / ((a + b) * sa / n)
               + power(abs(b - (a + b) * sb / n) - CASE WHEN k = 2 THEN least(0.5, abs(b - (a + b) * sb / n)) ELSE 0 END, 2)
                 / ((a + b) * sb / n)) AS chi2
      FROM c, t)
SELECT 'station_id' AS group_col, k AS n_levels, n, chi2, k - 1 AS dof, sqrt(chi2 / (n * (least(k, 2) - 1))) AS cramers_v
FROM x, t
"""

HIGH_RISK_SEGMENT_RELATIVE_RISK_STATS_SQL = f"""
WITH e AS (
  SELECT (r.vehicle_class = '3W' AND month(c.event_ts_fixed) BETWEEN 3 AND 9
          AND (hour(c.event_ts_fixed) BETWEEN 17 AND 21 OR NOT hour(c.event_ts_fixed) BETWEEN 6 AND 21)) IS TRUE AS seg,
         c.event_type <> 'swap_completed' AS failed
  FROM ({CLEAN_SWAP_EVENTS_SQL}) c JOIN riders r USING (rider_id)
  WHERE NOT c.is_test_station AND r.vehicle_class IS NOT NULL),
k AS (SELECT count(*) FILTER (WHERE seg AND failed)::DOUBLE AS a, count(*) FILTER (WHERE seg AND NOT failed)::DOUBLE AS b,
             count(*) FILTER (WHERE NOT seg AND failed)::DOUBLE AS c, count(*) FILTER (WHERE NOT seg AND NOT failed)::DOUBLE AS d
      FROM e)
SELECT (a + b)::BIGINT AS n_segment, (c + d)::BIGINT AS n_rest, a / (a + b) AS segment_failure_rate,
       c / (c + d) AS rest_failure_rate, (a / (a + b)) / (c / (c + d)) AS relative_risk,
       exp(ln((a / (a + b)) / (c / (c + d))) - 1.96 * sqrt(1 / a - 1 / (a + b) + 1 / c - 1 / (c + d))) AS rr_ci_low,
       exp(ln((a / (a + b)) / (c / (c + d))) + 1.96 * sqrt(1 / a - 1 / (a + b) + 1 / c - 1 / (c + d))) AS rr_ci_high
FROM k
"""

PRICING_PILOT_DID_STATS_SQL = f"""
WITH s AS (
  SELECT (r.home_city IN ('Bengaluru', 'Pune'))::INT AS g,
         (c.event_ts_fixed >= TIMESTAMP '2024-10-01 00:00:00')::INT AS t, c.amount_charged_inr AS y
  FROM ({CLEAN_SWAP_EVENTS_SQL}) c JOIN ({CLEAN_RIDERS_SQL}) r USING (rider_id)
  WHERE c.event_type = 'swap_completed' AND NOT c.is_test_station AND r.home_city IS NOT NULL
    AND c.event_ts_fixed IS NOT NULL AND c.amount_charged_inr IS NOT NULL),
cell AS (SELECT g, t, count(*) AS n, avg(y) AS m, sum(y * y) - count(*) * avg(y) * avg(y) AS ss FROM s GROUP BY g, t),
w AS (SELECT max(m) FILTER (WHERE g = 0 AND t = 0) AS m00, max(m) FILTER (WHERE g = 0 AND t = 1) AS m01,
             max(m) FILTER (WHERE g = 1 AND t = 0) AS m10, max(m) FILTER (WHERE g = 1 AND t = 1) AS m11,
             max(n) FILTER (WHERE g = 0 AND t = 0) AS n00, max(n) FILTER (WHERE g = 0 AND t = 1) AS n01,
             max(n) FILTER (WHERE g = 1 AND t = 0) AS n10, max(n) FILTER (WHERE g = 1 AND t = 1) AS n11,
             sum(ss) / (sum(n) - 4) AS s2, sum(n) AS n FROM cell)
SELECT 'intercept' AS term, m00 AS coef, sqrt(s2 / n00) AS std_err, n FROM w
UNION ALL SELECT 'is_pilot', m10 - m00, sqrt(s2 * (1.0 / n10 + 1.0 / n00)), n FROM w
UNION ALL SELECT 'is_post', m01 - m00, sqrt(s2 * (1.0 / n01 + 1.0 / n00)), n FROM w
UNION ALL SELECT 'is_pilot:is_post', m11 - m10 - m01 + m00, sqrt(s2 * (1.0 / n00 + 1.0 / n01 + 1.0 / n10 + 1.0 / n11)), n FROM w
"""

PRICING_ROLLOUT_PROJECTION_SQL = f"""
WITH s AS (
  SELECT r.home_city, r.vehicle_class, hour(event_ts_fixed) AS h, amount_charged_inr AS amount,
         r.home_city IN ('Bengaluru', 'Pune') AS pilot, event_ts_fixed >= TIMESTAMP '2024-10-01' AS post
  FROM ({CLEAN_SWAP_EVENTS_SQL}) c JOIN ({CLEAN_RIDERS_SQL}) r USING (rider_id)
  WHERE NOT is_test_station AND event_type = 'swap_completed' AND r.home_city IS NOT NULL
    AND event_ts_fixed IS NOT NULL AND amount_charged_inr IS NOT NULL),
u AS (SELECT vehicle_class, h,
             avg(amount) FILTER (WHERE pilot AND post) - avg(amount) FILTER (WHERE pilot AND NOT post)
             - avg(amount) FILTER (WHERE NOT pilot AND post) + avg(amount) FILTER (WHERE NOT pilot AND NOT post) AS uplift
      FROM s GROUP BY ALL)
SELECT home_city, count(*) AS swaps, sum(amount) AS revenue_inr, count(*) FILTER (WHERE uplift IS NULL) AS unpriced_swaps,
       sum(uplift) AS extra_revenue_inr, avg(uplift) AS extra_per_swap_inr
FROM s JOIN u USING (vehicle_class, h) WHERE NOT pilot AND post GROUP BY home_city
"""
