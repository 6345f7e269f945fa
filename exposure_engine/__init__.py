"""Exposure analytics for A/B tests on Spark.

From raw assignment, touch, session and page-view logs, build one row per visitor per
experiment: the variant and arm they first met, whether they hopped between variants,
the devices they used and the channel and region they arrived from.
"""

from exposure_engine.spec import ASSIGNED, TOUCHED, ExperimentSpec, parse_run_args

__all__ = ["ASSIGNED", "TOUCHED", "ExperimentSpec", "parse_run_args"]
