"""Revenue-over-time analyses against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from support import assert_matches_sql
from tillroll import jobs
from tillroll.plans import lines as lines_module
from tillroll.plans import sales

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_enriched_lines_match_reference(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    assert_matches_sql(jobs.build_enriched_sales(spark, path), lines_module.ENRICHED_LINES_SQL, path,
                       "build_enriched_sales")


@pytest.mark.parametrize("folder", FOLDERS)
def test_annual_performance_matches_reference(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    assert_matches_sql(jobs.annual_performance(spark, path), sales.ANNUAL_PERFORMANCE_SQL, path,
                       "annual_performance")
