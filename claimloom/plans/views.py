"""Register warehouse tables and standard reports as temporary views for Spark SQL."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import quality, reports, scd2
from claimloom.sources.warehouse import COMMIT_LISTENERS, Snapshot, Warehouse
from claimloom.tables import (
    ALL_TABLES,
    DIM_DRUG,
    DIM_PROVIDER,
    DQ_RESULTS,
    FCT_CLAIMS,
    Table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class View:
    """A named report and the input tables passed to its definition."""

    name: str
    inputs: tuple[Table, ...]
    definition: Callable[..., DataFrame]


def _top_prescribers_from_current_versions(
    fact: reports.FactInput, dimension: DataFrame
) -> DataFrame:
    return reports.top_prescribers_by_state(fact, scd2.get_current_versions(dimension))


TOP_PRESCRIBERS = View(
    "v_top_10_prescribers_by_state",
    (FCT_CLAIMS, DIM_PROVIDER),
    _top_prescribers_from_current_versions,
)
BRAND_RATIOS = View(
    "v_specialty_brand_ratios", (FCT_CLAIMS, DIM_DRUG), reports.specialty_brand_ratios
)
YOY_DRUG_VOLUME = View(
    "v_yoy_drug_volume", (FCT_CLAIMS, DIM_DRUG), reports.yoy_drug_volume
)
SCORECARD = View("v_dq_pipeline_scorecard", (DQ_RESULTS,), quality.scorecard)

ALL_VIEWS = (TOP_PRESCRIBERS, BRAND_RATIOS, YOY_DRUG_VOLUME, SCORECARD)


@dataclass(frozen=True)
class _ViewRegistration:
    """A session's view with its warehouse root, role and input table state at the last refresh."""

    view: View
    root: str
    role: str | None
    read_together: bool
    shown: list | None = None


_view_registry: WeakKeyDictionary[SparkSession, dict[str, _ViewRegistration]] = (
    WeakKeyDictionary()
)


def register_tables_and_views(warehouse: Warehouse, role: str | None = None) -> None:
    """Register every table and report as a temporary view with the permissions of ``role``."""
    table_views = [View(table.name, (table,), lambda df: df) for table in ALL_TABLES]
    publish_views(warehouse, [*table_views, *ALL_VIEWS], role)


def publish_views(
    warehouse: Warehouse,
    views: Sequence[View],
    role: str | None = None,
    *,
    read_together: bool = False,
) -> None:
    """Register views in the warehouse's session and keep them in sync with its latest commit.

    View definitions are the same for every role; their input tables are read as ``role``. Commits
    from this process refresh the views automatically, while commits from other processes require
    :func:`refresh_views`. A view is dropped if an input table is missing, so a stale view never
    retains a previous role's permissions.

    Set ``read_together`` for queries that combine several standard reports, or the same reports
    before and after a commit, so that they share fact table aggregations. Reading a single report
    is cheaper without it.
    """
    root = warehouse.root.qualified()
    registrations = _view_registry.setdefault(warehouse.spark, {})
    for view in views:
        registrations[view.name] = _ViewRegistration(
            view, root, role, read_together and view in ALL_VIEWS
        )
    COMMIT_LISTENERS.add(_refresh_views_on_commit)
    refresh_views(warehouse)


def refresh_views(warehouse: Warehouse) -> None:
    """Refresh the session's views of this warehouse whose input tables have changed."""
    root = warehouse.root.qualified()
    # Use the qualified root: Spark treats two scans as equal only if their path strings match.
    snapshot = Warehouse(warehouse.spark, root).snapshot()
    registrations = _view_registry.get(warehouse.spark, {})
    read_table = cache(partial(_read_source_table, snapshot))
    for name, entry in list(registrations.items()):
        input_states = [snapshot.state_of(table) for table in entry.view.inputs]
        if entry.root != root or entry.shown == input_states:
            continue
        if all(map(snapshot.has, entry.view.inputs)):
            tables = (
                read_table(table, entry.role, entry.read_together)
                for table in entry.view.inputs
            )
            entry.view.definition(*tables).createOrReplaceTempView(name)
        else:
            warehouse.spark.catalog.dropTempView(name)
        registrations[name] = replace(entry, shown=input_states)


def register_and_read_view(
    warehouse: Warehouse, view: View, role: str | None = None
) -> DataFrame:
    """Register one view with the permissions of ``role`` and return it as a DataFrame."""
    publish_views(warehouse, [view], role)
    return warehouse.spark.table(view.name)


def _read_source_table(
    snapshot: Snapshot, table: Table, role: str | None, split_fact: bool
) -> DataFrame | list[DataFrame]:
    if split_fact and table is FCT_CLAIMS:
        return [part.read_as(table, role) for part in snapshot.split_by_write(table)]
    return snapshot.read_as(table, role)


def _refresh_views_on_commit(warehouse: Warehouse) -> None:
    """Refresh views after a commit. The commit is final, so drop the views if the refresh fails."""
    root = warehouse.root.qualified()
    for session, registrations in list(_view_registry.items()):
        view_names = [
            name for name, entry in list(registrations.items()) if entry.root == root
        ]
        if not view_names or session.sparkContext is not warehouse.spark.sparkContext:
            continue
        try:
            refresh_views(Warehouse(session, root))
        except Exception:
            log.exception(
                "withdrawing the views of %s, which could not follow its commit", root
            )
            for name in view_names:
                del registrations[name]
                session.catalog.dropTempView(name)
