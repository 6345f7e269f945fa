"""The visitor job as one lazy plan: subsession stage -> page filter -> rollups -> attribution -> names.

Nothing here runs an action (except the one-row navigation-id probe of the id-bounded
page filter); Catalyst sees the whole job and plans it as one query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.operators import attribution, exposures, pages, visitors
from exposure_engine.sources.tables import Sources
from exposure_engine.spec import ExperimentSpec


@dataclass
class Stages:
    """The intermediate frames of one run, each still lazy."""

    subsessions: DataFrame
    page_filtered: DataFrame
    visitor_stage: DataFrame
    published: DataFrame


def exposure_stage(sources: Sources, spec: ExperimentSpec) -> DataFrame:
    """The subsession stage, with carried columns, before any page filter."""
    return exposures.subsession_stage(sources, spec)


def page_filtered_stage(stage: DataFrame, sources: Sources, spec: ExperimentSpec) -> DataFrame:
    return pages.apply_page_filter(stage, sources.page_views, spec) if spec.pages else stage


def visitor_rollup(stage: DataFrame, sources: Sources, spec: ExperimentSpec) -> DataFrame:
    """Visitor-level rollup with the first subsession's carried columns."""
    keys = exposures.experiment_keys(spec)
    order = visitors.first_order(spec)
    by_session = visitors.session_rollup(stage, keys, order)
    return visitors.visitor_rollup(by_session, keys, sources.shoppers)


def visitor_stage(stage: DataFrame, sources: Sources, spec: ExperimentSpec) -> DataFrame:
    """The nineteen-column visitor stage from a (page-filtered) subsession stage.

    Visitors whose first session is excluded, or whose entry promo, channel or region
    does not resolve, are absent. Visitors excluded by a later session are still here.
    """
    v = visitor_rollup(stage, sources, spec)
    if spec.drop_alt_control:
        v = v.where(F.col("first_fv_is_alt_control") == 0)
    v = attribution.attach_entry(v, sources)
    return attribution.visitor_stage_columns(v, spec)


def published_rows(visitor_stage_df: DataFrame, sources: Sources) -> DataFrame:
    """The 21-column published table from the visitor stage."""
    return attribution.attach_names(visitor_stage_df, sources)


def build_stages(sources: Sources, spec: ExperimentSpec) -> Stages:
    stage = exposure_stage(sources, spec)
    filtered = page_filtered_stage(stage, sources, spec)
    vstage = visitor_stage(filtered, sources, spec)
    return Stages(stage, filtered, vstage, published_rows(vstage, sources))


def visitor_table(sources: Sources, spec: ExperimentSpec) -> DataFrame:
    """The published rows of one run (or of every experiment when spec.feature_id is None)."""
    return build_stages(sources, spec).published
