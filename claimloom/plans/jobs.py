"""Scheduler entry points. Each job commits its steps atomically."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import scd2
from claimloom.operators.ingest import WITHDRAWN
from claimloom.plans import checks, facts, load, providers, stage, views
from claimloom.plans.steps import Phase, Step, run_phases, run_within
from claimloom.settings import Settings
from claimloom.sources.landing import LandingFolder
from claimloom.sources.warehouse import Transaction, Warehouse
from claimloom.tables import FCT_CLAIMS, STG_CLAIMS, STG_PRESCRIBERS

INSERT_STEP = "insert provider versions"

# On-demand steps that are not part of any scheduled job.
MAINTENANCE_TASKS: Mapping[str, Step] = {
    "apply-corrections": stage.rebuild_corrected_claims,
    "flatten-providers": providers.rebuild_flat,
    "compact-history": providers.compact_history,
    "repair-history": providers.repair_history,
    "infer-providers": providers.infer_missing,
    "summarise-spend": facts.rebuild_summary,
    "reset-checks": checks.reset_log,
}

# Phases that can run after a load, given its new raw rows. Each option logs three checks. The first
# two process only the new rows; the others refresh every layer from the full raw table.
POST_LOAD_PHASES: Mapping[str, Callable[[Settings, DataFrame], list[Phase]]] = {
    "check": lambda _, new_raw: [_delivery_check_phase(new_raw)],
    "stage": lambda settings, new_raw: [_delivery_staging_phase(settings, new_raw)],
    "load-year": lambda settings, _: _year_load_phases(settings),
    "rebuild": lambda settings, _: [*_star_phases(settings), _check_phase(settings)],
}


def build_warehouse(
    spark: SparkSession,
    settings: Settings,
    landing: LandingFolder,
    role: str | None = None,
) -> Warehouse:
    """Rebuild every layer from a landing folder and publish the views for ``role``."""
    phases = [
        {"load files": partial(load.reload_folder, landing=landing)},
        *_star_phases(settings),
        {**_check_phase(settings), "mask names": providers.mask_names},
    ]
    warehouse = _run_job(spark, settings, phases)
    views.publish_views(warehouse, views.ALL_VIEWS, role)
    return warehouse


def rebuild_star(spark: SparkSession, settings: Settings) -> Warehouse:
    """Rebuild staging, both dimensions and the fact table from the raw table, dropping history."""
    return _run_job(spark, settings, _star_phases(settings))


def refresh(
    spark: SparkSession,
    settings: Settings,
    rules: scd2.MergeRules = scd2.STANDARD_RULES,
) -> Warehouse:
    """Run the scheduled refresh: restage, merge providers (SCD2) and reconcile row counts."""
    return _run_job(spark, settings, refresh_phases(settings, rules))


def load_year(
    spark: SparkSession,
    settings: Settings,
    rules: scd2.MergeRules = scd2.STANDARD_RULES,
) -> Warehouse:
    """Load the raw release into the multi-year fact table, preserving keys and other years."""
    return _run_job(spark, settings, _year_load_phases(settings, rules))


def merge_staged(
    spark: SparkSession,
    settings: Settings,
    rules: scd2.MergeRules = scd2.STANDARD_RULES,
) -> Warehouse:
    """Run the provider SCD2 merge without restaging, so corrections made in staging are applied."""
    return _run_job(spark, settings, _merge_phases(settings.run_date, rules))


def retract_files(
    spark: SparkSession, settings: Settings, files: DataFrame, *, reseed: bool = False
) -> Warehouse:
    """Remove the rows of ``files`` (by ``file_name``) from the raw table and every existing layer.

    Staging and the reporting year's fact partition are rebuilt from the remaining raw rows, whose
    prescribers are merged into the provider history. With ``reseed`` the dimension is rebuilt
    instead, as if the files had never been loaded. Drug keys are preserved. Files that are not in
    the warehouse are ignored.
    """
    snapshot = Warehouse(spark, settings.warehouse).snapshot()
    files = load.get_active_files(snapshot, files)
    if files.isEmpty():
        return snapshot.warehouse
    restage = snapshot.has(STG_PRESCRIBERS)
    delete_steps = {
        f"withdraw from {table.name}": partial(
            load.remove_rows_of, table=table, files=files
        )
        for table in load.FILE_LINEAGE_TABLES
        if not (restage and table is STG_CLAIMS)
    }
    phases = [
        {
            **delete_steps,
            "log files": partial(load.log_status, files=files, status=WITHDRAWN),
        }
    ]
    if restage:
        seed_phases = [
            {"seed providers": partial(providers.seed, run_date=settings.run_date)}
        ]
        phases.append(_staging_phase(settings))
        phases += (
            seed_phases
            if reseed
            else _merge_phases(settings.run_date, scd2.STANDARD_RULES)
        )
    if restage and snapshot.has(FCT_CLAIMS):
        phases += [{"add new drugs": _add_staged_drugs}, _fact_phase(settings)]
    return _run_job(spark, settings, phases)


def get_post_load_hook(name: str, settings: Settings) -> load.PostLoadHook:
    """Return a hook that runs a :data:`POST_LOAD_PHASES` entry after a bulk or streaming load."""
    return lambda tx, new_raw: run_within(tx, POST_LOAD_PHASES[name](settings, new_raw))


def run_maintenance_tasks(
    spark: SparkSession, settings: Settings, names: Sequence[str]
) -> Warehouse:
    """Run the named :data:`MAINTENANCE_TASKS` in the given order."""
    return _run_job(
        spark, settings, [{name: MAINTENANCE_TASKS[name]} for name in names]
    )


def refresh_phases(
    settings: Settings, rules: scd2.MergeRules = scd2.STANDARD_RULES
) -> list[Phase]:
    """Return the phases run by :func:`refresh`."""
    return [
        _staging_phase(settings, one_per_npi=rules.one_current),
        *_merge_phases(settings.run_date, rules),
        {
            "log reconciliation": partial(
                checks.log_reconciliation, at=settings.checked_at
            )
        },
    ]


def _staging_phase(settings: Settings, *, one_per_npi: bool = False) -> Phase:
    quarantine = settings.quarantine
    return {
        "stage prescribers": partial(
            stage.rebuild_prescribers, one_per_npi=one_per_npi, skip_bad_npis=quarantine
        ),
        "stage claims": (
            stage.rebuild_screened_claims if quarantine else stage.rebuild_claims
        ),
    }


def _merge_phases(run_date: date, rules: scd2.MergeRules) -> list[Phase]:
    def expire_versions(tx: Transaction) -> None:
        providers.expire_changed(
            tx, providers.read_staged_providers(tx), run_date, rules
        )

    def insert_versions(tx: Transaction) -> None:
        providers.insert_missing(tx, providers.read_staged_providers(tx), run_date)

    return [
        {"expire provider versions": expire_versions},
        {INSERT_STEP: insert_versions},
    ]


def _year_load_phases(
    settings: Settings, rules: scd2.MergeRules = scd2.STANDARD_RULES
) -> list[Phase]:
    expire_phase, insert_phase = _merge_phases(settings.run_date, rules)
    return [
        _staging_phase(settings, one_per_npi=rules.one_current),
        {**expire_phase, "add new drugs": _add_staged_drugs},
        insert_phase,
        _fact_phase(settings),
        _check_phase(settings),
    ]


def _add_staged_drugs(tx: Transaction) -> None:
    facts.add_new_drugs(tx, tx.read(STG_CLAIMS))


def _fact_phase(settings: Settings) -> Phase:
    return {
        "replace the year": partial(
            facts.replace_year, reporting_year=settings.reporting_year
        )
    }


def _check_phase(settings: Settings) -> Phase:
    return {"log checks": partial(checks.log_all_checks, at=settings.checked_at)}


def _delivery_check_phase(new_raw: DataFrame) -> Phase:
    return {"check the delivery": partial(checks.log_delivery_checks, new_raw=new_raw)}


def _delivery_staging_phase(settings: Settings, new_raw: DataFrame) -> Phase:
    staging_step = partial(
        stage.append_claims, raw=new_raw, quarantine=settings.quarantine
    )
    return {"stage the delivery": staging_step, **_delivery_check_phase(new_raw)}


def _star_phases(settings: Settings) -> list[Phase]:
    return [
        _staging_phase(settings),
        {
            "seed providers": partial(providers.seed, run_date=settings.run_date),
            "key drugs": facts.rebuild_drugs,
        },
        _fact_phase(settings),
    ]


def _run_job(
    spark: SparkSession, settings: Settings, phases: Sequence[Phase]
) -> Warehouse:
    warehouse = Warehouse(spark, settings.warehouse)
    run_phases(warehouse, phases)
    return warehouse
