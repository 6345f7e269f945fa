"""Scalar columns that classify variants, arms, devices and exclusions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type code of the alternate control arm.
ALT_CONTROL_TYPE = 3
# Variant value that marks the control arm (compared after removing trailing spaces).
CONTROL_VALUE = "0"
# Device type codes counted as mobile and as tablet.
MOBILE_DEVICE = 2
TABLET_DEVICE = 3


def _flag(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def control_flag(value: Column, type_id: Column) -> Column:
    """1 for a control variant: value '0' (trailing spaces ignored) and a known type other than 3.

    A null value or a null type is not control.
    """
    return _flag((F.rtrim(value) == F.lit(CONTROL_VALUE)) & (type_id != F.lit(ALT_CONTROL_TYPE)))


def alt_control_flag(type_id: Column) -> Column:
    """1 for an alternate-control variant (type 3); a null type gives 0."""
    return _flag(type_id == F.lit(ALT_CONTROL_TYPE))


def arm_label(is_control: Column, is_alt_control: Column) -> Column:
    """'C' for control, else 'AC' for alternate control, else 'T' for treatment."""
    return (
        F.when(is_control == 1, F.lit("C"))
        .when(is_alt_control == 1, F.lit("AC"))
        .otherwise(F.lit("T"))
    )


def device_usage(uses_mobile: Column, uses_tablet: Column) -> Column:
    """'Mobile', 'Tablet', 'Both' or the string 'None' from two 0/1 usage flags."""
    return (
        F.when((uses_mobile == 1) & (uses_tablet == 0), F.lit("Mobile"))
        .when((uses_mobile == 0) & (uses_tablet == 1), F.lit("Tablet"))
        .when((uses_mobile == 1) & (uses_tablet == 1), F.lit("Both"))
        .otherwise(F.lit("None"))
    )


def uses_device(device_type_id: Column, code: int) -> Column:
    """1 if the device is the given code; null or any other device gives 0."""
    return _flag(device_type_id == F.lit(code))


def exclusion_flag(exclusion_type_id: Column) -> Column:
    """1 for an excluded (invalid) session, exclusion type above 0; zero, negative or null give 0."""
    return _flag(exclusion_type_id > F.lit(0))


def default_device(device_type_id: Column) -> Column:
    """Unknown (null) device becomes 0 before its name is looked up."""
    return F.coalesce(device_type_id, F.lit(0).cast("long"))


def non_permanent(permanent_treatment: Column) -> Column:
    """Assignments that are not permanent treatments: 0 or null.

    Written as IS NULL OR = 0 so that the predicate reaches the Parquet scan.
    """
    return permanent_treatment.isNull() | (permanent_treatment == F.lit(0))
