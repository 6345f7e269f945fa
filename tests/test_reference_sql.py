"""Each job against its reference SQL in DuckDB, on the regular and the odd data."""

import pytest

from conftest import assert_same_rows, data_dir, duck
from exposure_engine.plans import standard, upkeep
from exposure_engine.plans.reference_sql import BY_QUERY

JOBS = {
    "page_hit_sessions": standard.page_hit_sessions,
    "navigation_id_bounds": standard.navigation_id_bounds,
    "variant_arm_labels": standard.variant_arm_labels,
    "visitor_shopper_keys": standard.visitor_shopper_keys,
    "touched_assignments": standard.touched_assignments,
    "duplicate_assignment_report": upkeep.duplicate_assignment_report,
    "shared_shopper_keys": upkeep.shared_shopper_keys,
    "multi_variant_tracking_report": upkeep.multi_variant_tracking_report,
    "mismatched_touch_report": upkeep.mismatched_touch_report,
    "dedup_assignments": upkeep.dedup_assignments,
    "dedup_page_views": upkeep.dedup_page_views,
    "top_pages_by_sessions": upkeep.top_pages_by_sessions,
    "visitor_device_profile": standard.visitor_device_profile,
    "source_validation": upkeep.source_validation,
    "orphan_reference_counts": upkeep.orphan_reference_counts,
    "late_page_view_report": upkeep.late_page_view_report,
    "quarantine_assignments": upkeep.quarantine_assignments,
    "visitor_identity_components": upkeep.visitor_identity_components,
}


def test_every_reference_has_a_job():
    assert set(BY_QUERY) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sf001(spark, name):
    root = data_dir("sf0.01")
    assert_same_rows(JOBS[name](spark, root), duck(root), BY_QUERY[name])


ODD = ["duplicate_assignment_report", "mismatched_touch_report", "visitor_device_profile", "source_validation",
       "orphan_reference_counts", "late_page_view_report", "quarantine_assignments",
       "visitor_identity_components"]


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_odd(spark, name):
    root = data_dir("odd")
    assert_same_rows(JOBS[name](spark, root), duck(root), BY_QUERY[name])
