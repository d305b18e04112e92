"""Tests for warehouse transactions, snapshots and column masking."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimloom.functions.masking import NAME_MASK, MaskingPolicy
from claimloom.plans.providers import mask_names
from claimloom.sources.scratch import materialize
from claimloom.sources.warehouse import TableNotFoundError, Warehouse
from claimloom.tables import DIM_DRUG, DIM_PROVIDER_FLAT, FCT_CLAIMS, RAW_CLAIMS
from tests.support import (
    create_df,
    get_physical_plan,
    create_raw_claims_df,
    make_raw_row,
    collect_sorted_rows,
)


def create_drugs_df(spark, *keys: int):
    return create_df(spark, DIM_DRUG.ddl, [{"drug_key": key} for key in keys])


def create_claims_df(spark, *years: int):
    return create_df(
        spark, FCT_CLAIMS.ddl, [{"npi": 1, "reporting_year": year} for year in years]
    )


def keys(df) -> list[int]:
    return [key for (key,) in collect_sorted_rows(df.select("drug_key"))]


def list_data_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root.path).rglob("*.parquet"))


def test_writes_are_visible_outside_transaction_only_after_commit(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace(DIM_DRUG, create_drugs_df(spark, 1))
        tx.append(DIM_DRUG, create_drugs_df(spark, 2))
        assert keys(tx.read(DIM_DRUG)) == [1, 2]
        with pytest.raises(TableNotFoundError):
            warehouse.read(DIM_DRUG)
    assert keys(Warehouse(spark, warehouse.root.path).read(DIM_DRUG)) == [1, 2]


def test_rollback_deletes_only_files_written_by_transaction(spark, warehouse, tmp_path):
    create_drugs_df(spark, 5).write.parquet(str(tmp_path / "outside"))
    with warehouse.transaction() as tx:
        tx.replace(DIM_DRUG, create_drugs_df(spark, 1))
    files_before = list_data_files(warehouse)
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as tx:
        tx.replace(DIM_DRUG, create_drugs_df(spark, 2))
        tx.attach(DIM_DRUG, str(tmp_path / "outside"))
        raise ZeroDivisionError
    assert keys(warehouse.read(DIM_DRUG)) == [1]
    assert list_data_files(warehouse) == files_before
    assert list((tmp_path / "outside").glob("*.parquet"))


def test_earlier_snapshots_remain_readable(spark, warehouse):
    for key in (1, 2):
        with warehouse.transaction() as tx:
            tx.replace(DIM_DRUG, create_drugs_df(spark, key))
    with warehouse.transaction() as tx:
        tx.drop(DIM_DRUG)
    assert not warehouse.snapshot().has(DIM_DRUG)
    assert keys(warehouse.snapshot(1).read(DIM_DRUG)) == [1]


def test_replace_partitions_preserves_files_in_other_partitions(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace(FCT_CLAIMS, create_claims_df(spark, 2025, 2026, 2026))
    is_prior_year = F.col("reporting_year") == 2025
    prior_year_files = {
        path for path in warehouse.read(FCT_CLAIMS).inputFiles() if "=2025" in path
    }
    with warehouse.transaction() as tx:
        tx.replace_partitions(FCT_CLAIMS, [2026], create_claims_df(spark, 2026))
    fact_df = warehouse.read(FCT_CLAIMS)
    assert collect_sorted_rows(fact_df.select("reporting_year")) == [(2025,), (2026,)]
    assert prior_year_files and prior_year_files < set(fact_df.inputFiles())
    assert "PartitionFilters: [isnotnull(reporting_year" in get_physical_plan(
        fact_df.filter(is_prior_year)
    )


def test_attached_table_requires_rewrite_before_replacing_partitions(
    spark, warehouse, tmp_path
):
    create_claims_df(spark, 2025, 2026).write.parquet(str(tmp_path / "outside"))
    with warehouse.transaction() as tx:
        tx.attach(FCT_CLAIMS, str(tmp_path / "outside"))
        with pytest.raises(ValueError, match="rewrite it first"):
            tx.replace_partitions(FCT_CLAIMS, [2026], create_claims_df(spark))
        tx.rewrite(FCT_CLAIMS)
        tx.replace_partitions(FCT_CLAIMS, [2026], create_claims_df(spark))
    assert collect_sorted_rows(warehouse.read(FCT_CLAIMS).select("reporting_year")) == [
        (2025,)
    ]


def test_snapshot_returns_latest_version_after_each_commit(warehouse):
    for version in range(1, 20):
        with warehouse.transaction() as tx:
            tx.record_progress("runs", version)
        assert (
            warehouse.snapshot().version
            == warehouse.snapshot().progress("runs")
            == version
        )


def test_conflicting_transaction_does_not_overwrite_newer_commit(warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as stale_tx:
        stale_tx.truncate(FCT_CLAIMS)
        with warehouse.transaction() as concurrent_tx:
            concurrent_tx.truncate(DIM_DRUG)
    assert warehouse.snapshot().has(DIM_DRUG) and not warehouse.snapshot().has(
        FCT_CLAIMS
    )


def test_merge_appends_compacts_folders_without_rewriting_base_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("claimloom.sources.warehouse._FOLDERS_PER_MERGE", 2)
    with warehouse.transaction() as tx:
        tx.replace(DIM_DRUG, create_drugs_df(spark, 0))
        base_files = set(tx.read(DIM_DRUG).inputFiles())
        for append_count in range(1, 8):
            tx.append(DIM_DRUG, create_drugs_df(spark, append_count))
            tx.merge_appends()
            files = set(tx.read(DIM_DRUG).inputFiles())
            assert (
                len({Path(path).parent for path in files - base_files})
                == append_count.bit_count()
            )
    assert base_files < files and keys(warehouse.read(DIM_DRUG)) == list(range(8))


def test_masks_apply_by_role_and_persist_after_table_replace(spark, warehouse):
    with warehouse.transaction() as tx:
        mask_names(tx)
    unmasked_rows = [(1, "Quill, Ada"), (2, ""), (3, None)]
    with warehouse.transaction() as tx:
        tx.replace(
            DIM_PROVIDER_FLAT, create_df(spark, DIM_PROVIDER_FLAT.ddl, unmasked_rows)
        )

    def read_names(role):
        return warehouse.read(DIM_PROVIDER_FLAT, role).select("npi", "provider_name")

    for role in NAME_MASK.privileged_roles:
        assert collect_sorted_rows(read_names(role)) == unmasked_rows
    for role in ("analyst_restricted", "data_engineer", "", None):
        assert collect_sorted_rows(read_names(role)) == [
            (npi, NAME_MASK.label) for npi, _ in unmasked_rows
        ]
    assert "ReadSchema: struct<npi:bigint>" in get_physical_plan(read_names(None))


def test_names_are_masked_in_raw_table(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace(RAW_CLAIMS, create_raw_claims_df(spark, make_raw_row()))
        mask_names(tx)
    assert not {"Quill", "Ada"} & set(warehouse.read(RAW_CLAIMS).first())


def test_default_name_mask_applies_until_overridden(spark, warehouse):
    def read_first_name(role):
        return warehouse.read(RAW_CLAIMS, role).first().prscrbr_first_name

    with warehouse.transaction() as tx:
        tx.replace(RAW_CLAIMS, create_raw_claims_df(spark, make_raw_row()))
    assert (read_first_name("DATA_ENGINEER"), read_first_name("auditor")) == (
        "Ada",
        NAME_MASK.label,
    )
    with warehouse.transaction() as tx:
        mask_names(tx, MaskingPolicy(["auditor"], "hidden"))
    assert (read_first_name("DATA_ENGINEER"), read_first_name("auditor")) == (
        "hidden",
        "Ada",
    )


def test_bind_mask_rejects_non_string_columns(warehouse):
    with pytest.raises(
        ValueError, match="no text column npi"
    ), warehouse.transaction() as tx:
        tx.bind_mask(DIM_PROVIDER_FLAT, "npi", NAME_MASK)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_warehouse_accepts_uri_as_root(spark, tmp_path):
    warehouse = Warehouse(spark, f"file:{tmp_path}/with space/")
    with warehouse.transaction() as tx:
        tx.replace(FCT_CLAIMS, create_claims_df(spark, 2026))
    assert warehouse.read(FCT_CLAIMS).count() == 1
