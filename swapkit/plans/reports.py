"""The regular run behind reports: clean once, then write all report tables or the
register of test results from the cleaned tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapkit.config import DEFAULT, Settings
from swapkit.plans import assets, inference, models, network, partners, riders, stations, tickets
from swapkit.plans.cleaning import write_cleaned
from swapkit.plans.workspace import Workspace
from swapkit.sources import store

log = logging.getLogger(__name__)

#: The tables behind reports; each is written under the name of its job.
REPORTS = (
    network.network_kpis_monthly,
    stations.station_segmentation,
    stations.service_kpis_by_station,
    riders.retention_cohorts,
    riders.retention_activity_30d,
    stations.expansion_wave_targeting,
    partners.fleet_partner_value,
    tickets.csat_by_resolution_bucket,
    tickets.ticket_top_words,
    assets.battery_degradation,
)

#: Results that reports quote: finding, job, its row, effect size, p-value.
FINDINGS = (
    ("growth_failures", inference.monthly_comovement,
     "metric_a = 'completed_swaps' AND metric_b = 'failure_rate'", "pearson_r", "pearson_p"),
    ("high_risk_segment", inference.high_risk_segment_relative_risk, "true", "relative_risk", "p_value"),
    ("station_age", inference.station_attribute_correlations,
     "attribute = 'station_age_days' AND outcome = 'failure_rate'", "pearson_r", "pearson_p_holm"),
    ("battery_range", inference.soh_km_correlation, "true", "pearson_r", "pearson_p"),
    ("pricing_pilot", inference.pricing_pilot_did, "term = 'is_pilot:is_post'", "coef", "p_value"),
    ("pricing_placebo", inference.pricing_pilot_placebo, "term = 'is_pilot:is_post'", "coef", "p_value"),
    ("partner_discount", inference.partner_discount_margin_correlation, "true", "pearson_r", "pearson_p"),
    ("retention_wait", models.retention_logistic_regression, "term = 'first_queue_wait_sec'", "odds_ratio", "p_value_holm"),
    ("activity_3w", models.activity_negative_binomial, "term = 'vehicle_class=3W'", "irr", "p_value_holm"),
    ("wave_equipment", inference.wave_joint_regression, "true", "adj_r_squared", "f_p_value"),
)
FINDINGS_TABLE = "findings_register"
SIGNIFICANT = 0.05


def _cleaned(spark: SparkSession, data_dir: str, root: str, settings: Settings) -> Workspace:
    write_cleaned(spark, data_dir, root, settings=settings)
    return Workspace.from_store(spark, root, settings)


def refresh_report_tables(
    spark: SparkSession, data_dir: str, store_root: str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Clean the raw tables, then write every report table from the cleaned ones;
    rows written per report.  Each table is replaced whole, and only once its new
    version is complete."""
    root = store_root or store.default_store(spark)
    w = _cleaned(spark, data_dir, root, settings)
    rows = []
    for job in REPORTS:
        store.write_table(job(spark, w), root, job.__name__)
        rows.append((job.__name__, store.read_table(spark, root, job.__name__).count()))
        log.info("wrote report %s: %d rows", *rows[-1])
    return spark.createDataFrame(rows, "report string, n_rows long")


def refresh_findings_register(
    spark: SparkSession, data_dir: str, store_root: str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Clean the raw tables, then compute the headline test results from the cleaned
    ones and write them as one table of one row per finding.  A result that a job
    does not give is NULL."""
    root = store_root or store.default_store(spark)
    w = _cleaned(spark, data_dir, root, settings)
    rows = []
    for finding, job, row, effect, p_value in FINDINGS:
        found = job(spark, w).where(row).select(F.col(effect).cast("double"), F.col(p_value).cast("double")).first()
        rows.append((finding, *(found or (None, None))))
        log.info("finding %s: effect %s, p-value %s", *rows[-1])
    table = spark.createDataFrame(rows, "finding string, effect double, p_value double")
    store.write_table(table.withColumn("is_significant", F.col("p_value") < SIGNIFICANT).coalesce(1), root, FINDINGS_TABLE)
    return store.read_table(spark, root, FINDINGS_TABLE)
