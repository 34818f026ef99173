"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import os

import pytest

from cartwheel.operators import (categories, cleaning, funnel, hourly, kpis, retention, rfm,
                                 summary)
from cartwheel.plans.common import cleaned_log
from tests.oracle import normalise

OPERATORS = {
    "funnel": funnel.funnel_analysis,
    "kpis": kpis.kpi_totals,
    "by_date": kpis.kpis_by_date,
    "retention": retention.next_day_retention,
    "cohorts": retention.retention_by_cohort,
    "peaks": hourly.peak_hours,
    "top": lambda ev: categories.top_categories(ev, 5),
    "distribution": cleaning.behavior_distribution,
    "segments": lambda ev: rfm.segment_counts(rfm.user_rfm(summary.user_summary(ev))),
}


@pytest.fixture(scope="module")
def ev(spark, data_root):
    return cleaned_log(spark, os.path.join(data_root, "sf0.001"))


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_same_result_for_any_partitioning(ev, name):
    op = OPERATORS[name]
    base = normalise(op(ev).collect())
    for parts in (7, 13):
        assert normalise(op(ev.repartition(parts)).collect()) == base
