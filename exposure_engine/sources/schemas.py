"""Declared schemas of the tracking logs, the intermediate stages and the published table.

Every source is read against one of these schemas, so that a renamed column or a
changed type fails the job at read time instead of silently producing nulls.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LONG, INT, STR, BOOL, TS, DATE = LongType(), IntegerType(), StringType(), BooleanType(), TimestampNTZType(), DateType()

SOURCE_SCHEMAS: dict[str, StructType] = {
    # one tracking record per row; repeats and late copies occur
    "assignments": _schema(
        ("treatment_tracking_id", LONG),
        ("tracking_id", LONG),
        ("permanent_treatment", INT),
        ("recorded_date", TS),
        ("target_type_id", INT),
        ("tracking_type_id", INT),
    ),
    # the variant(s) a tracking record assigned
    "assignment_variants": _schema(("treatment_tracking_id", LONG), ("feature_value_id", LONG)),
    # the experiment code actually ran for a tracking record; feature_id is the experiment
    "touches": _schema(("treatment_tracking_id", LONG), ("feature_id", LONG), ("created", TS)),
    "subsessions": _schema(("subsession_id", LONG), ("session_id", LONG), ("partner_program_promo_id", LONG)),
    "sessions": _schema(
        ("session_id", LONG),
        ("real_visitor_id", LONG),
        ("device_type_id", LONG),
        ("exclusion_type_id", INT),
        ("is_new", BOOL),
    ),
    # the navigation log
    "page_views": _schema(
        ("navigation_id", LONG), ("time_stamp", TS), ("session_id", LONG), ("page_spot_id", INT)
    ),
    "shoppers": _schema(("visitor_id", LONG), ("shopper_key", LONG)),
    "variants": _schema(
        ("feature_value_id", LONG),
        ("feature_id", LONG),
        ("value", STR),
        ("feature_value_type_id", INT),
        ("description", STR),
    ),
    "experiments": _schema(("feature_id", LONG), ("description", STR)),
    "promos": _schema(
        ("partner_program_promo_id", LONG), ("website_country", STR), ("channel_id", LONG), ("region", STR)
    ),
    "channels": _schema(("channel_id", LONG), ("channel_group", STR), ("channel", STR)),
    "device_types": _schema(("device_type_id", LONG), ("device_type", STR)),
    # the planned traffic of each variant, relative to the experiment's other variants
    "variant_splits": _schema(("feature_value_id", LONG), ("traffic_weight", INT)),
}

# Read only by the jobs that ask for them, so that a data set can do without.
OPTIONAL_TABLES = ("variant_splits",)

# Fact tables grow with the data; dimensions have a fixed, small size.
FACT_TABLES = ("assignments", "assignment_variants", "touches", "subsessions", "sessions", "page_views", "shoppers")
DIMENSION_TABLES = ("variants", "experiments", "promos", "channels", "device_types", "variant_splits")

# One row per subsession exposed to an experiment.
SUBSESSION_STAGE = _schema(
    ("feature_value_id", LONG),
    ("feature_id", LONG),
    ("fv_is_control", INT),
    ("fv_is_alt_control", INT),
    ("subsession_id", LONG),
    ("session_id", LONG),
    ("real_visitor_id", LONG),
    ("fv_date", TS),
    ("fv_count", INT),
    ("device_type_id", LONG),
    ("se_exclusion_type", INT),
)

# The stage as it is stored to be merged with later rows: with the attributes that visitors are
# attributed by, and the set of variants behind fv_count.
STORED_STAGE = StructType(
    [
        *SUBSESSION_STAGE,
        *_schema(
            ("first_recorded", TS), ("first_touch", TS), ("partner_program_promo_id", LONG), ("is_new", BOOL), ("exclusion_type_id", INT),
            ("variants", ArrayType(LONG)),
        ),
    ]
)

# One row per visitor attributed to their first subsession, before later-excluded
# visitors are removed.
VISITOR_STAGE = _schema(
    ("test_type_id", INT),
    ("visitor_id", LONG),
    ("shopper_key", LONG),
    ("is_new", BOOL),
    ("partner_program_promo_id", LONG),
    ("website_country", STR),
    ("channel_group", STR),
    ("channel", STR),
    ("region", STR),
    ("initial_device_type_id", LONG),
    ("used_device_type", STR),
    ("test_id", LONG),
    ("test_sub_id", LONG),
    ("control_test", STR),
    ("is_filtered_out", INT),
    ("first_subsession_id", LONG),
    ("touch_date", TS),
    ("record_update_stamp", TS),
    ("session_exclusion_type", INT),
)

# The published, analysis-ready table: one row per visitor per experiment.
VISITOR_TABLE = _schema(
    ("test_type_id", INT),
    ("visitor_id", LONG),
    ("shopper_key", LONG),
    ("is_new", BOOL),
    ("partner_program_promo_id", LONG),
    ("website_country", STR),
    ("channel_group", STR),
    ("channel", STR),
    ("region", STR),
    ("initial_device_type", STR),
    ("used_device_type", STR),
    ("test_id", LONG),
    ("test_sub_id", LONG),
    ("control_test", STR),
    ("test_name", STR),
    ("test_sub_name", STR),
    ("exposed_to_test", INT),
    ("is_hopper", INT),
    ("first_subsession_id", LONG),
    ("touch_date", TS),
    ("record_update_stamp", TS),
)

# One row per run of the visitor job; a run's row is appended again after every
# stage, and its latest version is its current state.
RUN_AUDIT = _schema(
    ("run_id", LONG),
    ("feature_id", LONG),
    ("startdate", DATE),
    ("enddate", DATE),
    ("fvt", INT),
    ("xday", INT),
    ("pages", STR),
    ("completed", INT),
    ("subsession_cnt", LONG),
    ("after_page_filtering_cnt", LONG),
    ("visitor_count", LONG),
    ("final_count", LONG),
    ("time_subsession", INT),
    ("time_pagespots_filters", INT),
    ("time_visitor_table", INT),
    ("time_table_creation", INT),
)
