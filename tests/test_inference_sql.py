"""Inference jobs against SQL statements of their statistics (and the full
result where SQL can state it); p-values are checked in test_operators."""

import os
import tempfile

import pytest

from swapkit.plans import inference
from tests.frames import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,sql,cols",
    [
        (inference.soh_km_binned_distribution, inference.SOH_KM_BINNED_DISTRIBUTION_SQL, None),
        (inference.soh_km_sensitivity, inference.SOH_KM_SENSITIVITY_SQL, None),
        (inference.soh_km_correlation, inference.SOH_KM_CORRELATION_STATS_SQL, ["n", "pearson_r", "spearman_r"]),
        (inference.soh_range_proxy_correlation, inference.SOH_RANGE_PROXY_CORRELATION_STATS_SQL,
         ["n", "pearson_r", "spearman_r"]),
        (inference.failure_chi_square_by_station, inference.FAILURE_CHI_SQUARE_BY_STATION_STATS_SQL,
         ["group_col", "n_levels", "n", "chi2", "dof", "cramers_v"]),
        (inference.high_risk_segment_relative_risk, inference.HIGH_RISK_SEGMENT_RELATIVE_RISK_STATS_SQL,
         ["n_segment", "n_rest", "segment_failure_rate", "rest_failure_rate", "relative_risk", "rr_ci_low", "rr_ci_high"]),
        (inference.pricing_pilot_did, inference.PRICING_PILOT_DID_STATS_SQL, ["term", "coef", "std_err", "n"]),
    ],
    ids=["binned", "sensitivity", "soh_km", "soh_range", "chi2_station", "relative_risk", "did"],
)
def test_statistics_match_sql(spark, request, folder, job, sql, cols):
    data_dir = request.getfixturevalue(folder)
    df = job(spark, data_dir)
    if cols:
        df = df.select(*cols)
    assert_matches_sql(df, data_dir, sql, rel=1e-6)
