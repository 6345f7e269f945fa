"""Reference SQL of lookups, data-quality reports and identity components, for DuckDB over the same tables."""

from __future__ import annotations

PAGE_HIT_SESSIONS = """SELECT DISTINCT session_id FROM page_views
WHERE page_spot_id IN (21, 22, 23, 24, 25) AND session_id IS NOT NULL
  AND time_stamp BETWEEN TIMESTAMP '2025-03-08 00:00:00' AND TIMESTAMP '2025-04-19 00:00:00'"""

NAVIGATION_ID_BOUNDS = """SELECT min_id, max_id, min_id IS NOT NULL AS start_found, max_id IS NOT NULL AS end_found FROM (
  SELECT min(navigation_id) FILTER (WHERE time_stamp BETWEEN TIMESTAMP '2025-03-08 00:00:00' AND TIMESTAMP '2025-03-08 00:02:00') AS min_id,
         min(navigation_id) FILTER (WHERE time_stamp BETWEEN TIMESTAMP '2025-04-19 00:00:00' AND TIMESTAMP '2025-04-19 00:02:00') AS max_id
  FROM page_views)"""

VARIANT_ARM_LABELS = """SELECT feature_value_id, feature_id,
  CASE WHEN rtrim(value, ' ') = '0' AND feature_value_type_id <> 3 THEN 1 ELSE 0 END AS fv_is_control,
  CASE WHEN feature_value_type_id = 3 THEN 1 ELSE 0 END AS fv_is_alt_control,
  CASE WHEN rtrim(value, ' ') = '0' AND feature_value_type_id <> 3 THEN 'C' WHEN feature_value_type_id = 3 THEN 'AC' ELSE 'T' END AS control_test
FROM variants"""

VISITOR_SHOPPER_KEYS = """SELECT visitor_id, max(shopper_key) AS shopper_key, count(DISTINCT shopper_key) AS key_count
FROM shoppers GROUP BY visitor_id"""


TOUCHED_ASSIGNMENTS = """SELECT t.treatment_tracking_id, t.feature_id, min(t.created) AS first_touch, max(t.created) AS last_touch
FROM touches t
WHERE EXISTS (SELECT 1 FROM assignment_variants r JOIN variants v ON v.feature_value_id = r.feature_value_id
              WHERE r.treatment_tracking_id = t.treatment_tracking_id AND v.feature_id = t.feature_id)
GROUP BY t.treatment_tracking_id, t.feature_id"""

DUPLICATE_ASSIGNMENT_REPORT = """SELECT treatment_tracking_id, count(*) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM assignments b WHERE b.treatment_tracking_id = a.treatment_tracking_id)) AS distinct_rows,
  min(recorded_date) AS first_recorded, max(recorded_date) AS last_recorded
FROM assignments a GROUP BY treatment_tracking_id HAVING count(*) > 1"""

SHARED_SHOPPER_KEYS = """SELECT shopper_key, count(DISTINCT visitor_id) AS visitor_count, min(visitor_id) AS min_visitor_id,
  max(visitor_id) AS max_visitor_id
FROM shoppers WHERE shopper_key IS NOT NULL GROUP BY shopper_key HAVING count(DISTINCT visitor_id) > 1"""

MULTI_VARIANT_TRACKING_REPORT = """SELECT r.treatment_tracking_id, v.feature_id, count(DISTINCT r.feature_value_id) AS variant_count,
  min(r.feature_value_id) AS min_variant, max(r.feature_value_id) AS max_variant
FROM assignment_variants r JOIN variants v ON v.feature_value_id = r.feature_value_id
GROUP BY r.treatment_tracking_id, v.feature_id HAVING count(DISTINCT r.feature_value_id) > 1"""

MISMATCHED_TOUCH_REPORT = """SELECT t.feature_id, count(*) AS mismatched_rows, count(DISTINCT t.treatment_tracking_id) AS mismatched_records
FROM touches t
WHERE NOT EXISTS (SELECT 1 FROM assignment_variants r JOIN variants v ON v.feature_value_id = r.feature_value_id
                  WHERE r.treatment_tracking_id = t.treatment_tracking_id AND v.feature_id = t.feature_id)
GROUP BY t.feature_id"""

DEDUP_ASSIGNMENTS = "SELECT DISTINCT * FROM assignments"
DEDUP_PAGE_VIEWS = "SELECT DISTINCT * FROM page_views"

TOP_PAGES_BY_SESSIONS = """SELECT CAST(row_number() OVER (ORDER BY sessions DESC, page_spot_id) AS INTEGER) AS rank, page_spot_id, sessions,
  page_spot_id BETWEEN 21 AND 25 AS is_checkout
FROM (SELECT page_spot_id, count(DISTINCT session_id) AS sessions FROM page_views GROUP BY page_spot_id)
ORDER BY sessions DESC, page_spot_id LIMIT 20"""


VISITOR_DEVICE_PROFILE = """WITH v AS (
  SELECT real_visitor_id, count(*) AS session_count,
    max(CASE WHEN device_type_id = 2 THEN 1 ELSE 0 END) AS m, max(CASE WHEN device_type_id = 3 THEN 1 ELSE 0 END) AS t,
    min(session_id) AS first_session
  FROM sessions WHERE real_visitor_id <> 0 GROUP BY real_visitor_id)
SELECT v.real_visitor_id, v.session_count,
  CASE WHEN m = 1 AND t = 0 THEN 'Mobile' WHEN m = 0 AND t = 1 THEN 'Tablet' WHEN m = 1 AND t = 1 THEN 'Both' ELSE 'None' END AS used_device_type,
  coalesce(s.device_type_id, 0) AS initial_device_type_id, d.device_type AS initial_device_type
FROM v JOIN sessions s ON s.session_id = v.first_session
LEFT JOIN device_types d ON d.device_type_id = coalesce(s.device_type_id, 0)"""


_PROFILE = """SELECT '{t}' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_first,
  count({c}) - count(DISTINCT {c}) AS extra_key_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS extra_exact_rows
FROM {t}"""
_FIRST_COLUMNS = [("assignments", "treatment_tracking_id"), ("assignment_variants", "treatment_tracking_id"),
                  ("touches", "treatment_tracking_id"), ("subsessions", "subsession_id"), ("sessions", "session_id"),
                  ("page_views", "navigation_id"), ("shoppers", "visitor_id"), ("variants", "feature_value_id"),
                  ("experiments", "feature_id"), ("promos", "partner_program_promo_id"), ("channels", "channel_id"),
                  ("device_types", "device_type_id")]
SOURCE_VALIDATION = "\nUNION ALL\n".join(_PROFILE.format(t=t, c=c) for t, c in _FIRST_COLUMNS)

_ORPHANS = """SELECT '{ct}.{cc}' AS child, '{pt}.{pc}' AS parent, count(*) AS orphan_rows, count(DISTINCT x.{cc}) AS orphan_values
FROM {ct} x WHERE x.{cc} IS NOT NULL {cond} AND NOT EXISTS (SELECT 1 FROM {pt} y WHERE y.{pc} = x.{cc})"""
_REFERENCES = [("assignment_variants", "treatment_tracking_id", "assignments", "treatment_tracking_id", ""),
               ("touches", "treatment_tracking_id", "assignments", "treatment_tracking_id", ""),
               ("assignments", "tracking_id", "subsessions", "subsession_id", "AND x.tracking_type_id = 2"),
               ("assignment_variants", "feature_value_id", "variants", "feature_value_id", ""),
               ("variants", "feature_id", "experiments", "feature_id", ""),
               ("touches", "feature_id", "experiments", "feature_id", ""),
               ("subsessions", "session_id", "sessions", "session_id", ""),
               ("page_views", "session_id", "sessions", "session_id", ""),
               ("subsessions", "partner_program_promo_id", "promos", "partner_program_promo_id", ""),
               ("promos", "channel_id", "channels", "channel_id", ""),
               ("sessions", "device_type_id", "device_types", "device_type_id", "")]
ORPHAN_REFERENCE_COUNTS = "\nUNION ALL\n".join(
    _ORPHANS.format(ct=ct, cc=cc, pt=pt, pc=pc, cond=cond) for ct, cc, pt, pc, cond in _REFERENCES
)

LATE_PAGE_VIEW_REPORT = """WITH r AS (
  SELECT time_stamp,
    max(time_stamp) OVER (ORDER BY navigation_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM page_views)
SELECT CAST(time_stamp AS DATE) AS view_date, count(*) AS row_count,
  count(*) FILTER (WHERE prior > time_stamp) AS late_rows,
  CAST(floor(max(CASE WHEN prior > time_stamp THEN (epoch_us(prior) - epoch_us(time_stamp)) / 1e6 END)) AS BIGINT) AS max_lag_seconds
FROM r GROUP BY 1"""

QUARANTINE_ASSIGNMENTS = """WITH versions AS (SELECT DISTINCT * FROM assignments),
rec AS (
  SELECT treatment_tracking_id, count(*) AS n_versions, max(tracking_id) AS tracking_id, max(tracking_type_id) AS tracking_type_id
  FROM versions GROUP BY treatment_tracking_id),
rows_per AS (SELECT treatment_tracking_id, count(*) AS row_count FROM assignments GROUP BY treatment_tracking_id),
classified AS (
  SELECT rec.treatment_tracking_id,
    CASE WHEN n_versions > 1 THEN 'conflicting_repeat'
         WHEN tracking_type_id = 2 AND NOT EXISTS (SELECT 1 FROM subsessions s WHERE s.subsession_id = rec.tracking_id) THEN 'unknown_subsession'
         WHEN NOT EXISTS (SELECT 1 FROM assignment_variants r WHERE r.treatment_tracking_id = rec.treatment_tracking_id) THEN 'no_variant'
         WHEN EXISTS (SELECT 1 FROM assignment_variants r WHERE r.treatment_tracking_id = rec.treatment_tracking_id
                      AND NOT EXISTS (SELECT 1 FROM variants v WHERE v.feature_value_id = r.feature_value_id)) THEN 'unknown_variant'
    END AS reason
  FROM rec)
SELECT c.treatment_tracking_id, c.reason, p.row_count FROM classified c JOIN rows_per p USING (treatment_tracking_id)
WHERE c.reason IS NOT NULL"""

VISITOR_IDENTITY_COMPONENTS = """WITH RECURSIVE
edges AS (SELECT DISTINCT visitor_id, shopper_key FROM shoppers WHERE visitor_id <> 0 AND shopper_key IS NOT NULL),
links AS (SELECT DISTINCT a.visitor_id AS v, b.visitor_id AS w FROM edges a JOIN edges b USING (shopper_key)),
reach(v, w) AS (
  SELECT DISTINCT visitor_id, visitor_id FROM shoppers WHERE visitor_id <> 0
  UNION
  SELECT reach.v, links.w FROM reach JOIN links ON links.v = reach.w),
comp AS (SELECT v AS visitor_id, min(w) AS component_id FROM reach GROUP BY v)
SELECT visitor_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp"""


# Query name -> reference SQL.
BY_QUERY = {
    "page_hit_sessions": PAGE_HIT_SESSIONS,
    "navigation_id_bounds": NAVIGATION_ID_BOUNDS,
    "variant_arm_labels": VARIANT_ARM_LABELS,
    "visitor_shopper_keys": VISITOR_SHOPPER_KEYS,
    "touched_assignments": TOUCHED_ASSIGNMENTS,
    "duplicate_assignment_report": DUPLICATE_ASSIGNMENT_REPORT,
    "shared_shopper_keys": SHARED_SHOPPER_KEYS,
    "multi_variant_tracking_report": MULTI_VARIANT_TRACKING_REPORT,
    "mismatched_touch_report": MISMATCHED_TOUCH_REPORT,
    "dedup_assignments": DEDUP_ASSIGNMENTS,
    "dedup_page_views": DEDUP_PAGE_VIEWS,
    "top_pages_by_sessions": TOP_PAGES_BY_SESSIONS,
    "visitor_device_profile": VISITOR_DEVICE_PROFILE,
    "source_validation": SOURCE_VALIDATION,
    "orphan_reference_counts": ORPHAN_REFERENCE_COUNTS,
    "late_page_view_report": LATE_PAGE_VIEW_REPORT,
    "quarantine_assignments": QUARANTINE_ASSIGNMENTS,
    "visitor_identity_components": VISITOR_IDENTITY_COMPONENTS,
}
