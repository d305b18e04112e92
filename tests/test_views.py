"""Tests that registered views are refreshed on warehouse commits."""

from __future__ import annotations

import pytest

from claimloom.functions.masking import NAME_MASK
from claimloom.plans import views
from claimloom.queries.operations import live_views_across_commit
from claimloom.queries.operations_sql import VIEW_TOTALS_AROUND_YEAR_LOAD
from claimloom.session import clone_session
from claimloom.sources.warehouse import Warehouse
from claimloom.tables import DIM_DRUG, DIM_PROVIDER, DQ_RESULTS, FCT_CLAIMS
from tests.handwritten import make_claim_row, version
from tests.support import (
    assert_matches_sql,
    create_df,
    make_raw_row,
    count_scanned_rows,
    collect_sorted_rows,
    utc,
)


def append_dq_result(warehouse: Warehouse, day: int, status: str) -> None:
    result = {"check_name": "costs", "status": status, "checked_at": utc(2026, 7, day)}
    with warehouse.transaction() as tx:
        tx.append(DQ_RESULTS, create_df(warehouse.spark, DQ_RESULTS.ddl, [result]))


def shown(session, view: views.View, *columns: str) -> list[tuple]:
    return collect_sorted_rows(session.table(view.name).select(*columns))


def test_views_reflect_commit_in_each_session_with_role_based_masking(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append(
            FCT_CLAIMS, create_df(spark, FCT_CLAIMS.ddl, [make_claim_row(year=2024)])
        )
        tx.append(
            DIM_DRUG, create_df(spark, DIM_DRUG.ddl, [(1, "ZORVAX", "ZORVASTATIN")])
        )
        tx.append(DIM_PROVIDER, create_df(spark, DIM_PROVIDER.ddl, [version(1)]))
    append_dq_result(warehouse, 1, "PASS")
    restricted_session = clone_session(spark)
    views.register_tables_and_views(warehouse, "DATA_ENGINEER")
    views.register_tables_and_views(Warehouse(restricted_session, warehouse.root.path))

    writer = Warehouse(spark, f"file:{warehouse.root.path}")
    with writer.transaction() as tx:
        tx.append(
            FCT_CLAIMS,
            create_df(spark, FCT_CLAIMS.ddl, [make_claim_row(cost=2.0, claims=3)]),
        )
    append_dq_result(writer, 2, "FAIL")

    for session, expected_name in (
        (spark, "Quill"),
        (restricted_session, NAME_MASK.label),
    ):
        assert shown(
            session, views.TOP_PRESCRIBERS, "provider_name", "total_spend"
        ) == [(expected_name, 3)]
        assert shown(session, views.BRAND_RATIOS, "brand_claims") == [(4,)]
        assert shown(session, views.YOY_DRUG_VOLUME, "yoy_pct_change") == [
            (None,),
            (200,),
        ]
        assert shown(session, views.SCORECARD, "status") == [("FAIL",)]


def test_commits_from_another_process_are_visible_after_refresh(
    spark, warehouse, monkeypatch
):
    append_dq_result(warehouse, 1, "PASS")
    views.publish_views(warehouse, [views.SCORECARD])
    monkeypatch.setattr("claimloom.sources.warehouse.COMMIT_LISTENERS", set())
    append_dq_result(warehouse, 2, "FAIL")
    assert shown(spark, views.SCORECARD, "status") == [("PASS",)]
    views.refresh_views(warehouse)
    assert shown(spark, views.SCORECARD, "status") == [("FAIL",)]


def test_view_name_resolves_to_last_publishing_warehouse(spark, warehouse, tmp_path):
    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    views.publish_views(other_warehouse, [views.SCORECARD])
    views.publish_views(warehouse, [views.SCORECARD])
    append_dq_result(other_warehouse, 1, "FAIL")
    assert not spark.catalog.tableExists(views.SCORECARD.name)
    append_dq_result(warehouse, 1, "PASS")
    assert shown(spark, views.SCORECARD, "status") == [("PASS",)]


def test_failed_refresh_drops_view_without_rolling_back_commit(spark, warehouse):
    def require_single_row(df):
        (_,) = df.collect()
        return df

    append_dq_result(warehouse, 1, "PASS")
    views.publish_views(
        warehouse, [views.View("only_result", (DQ_RESULTS,), require_single_row)]
    )
    append_dq_result(warehouse, 2, "FAIL")
    assert warehouse.read(DQ_RESULTS).count() == 2 and not spark.catalog.tableExists(
        "only_result"
    )


def test_views_across_commit_scan_each_claim_once_for_spend_and_once_for_volume(
    ask, tmp_path
):
    totals_df = ask(
        live_views_across_commit,
        claim_history=[make_claim_row(year=2024 + i % 2) for i in range(50)],
        raw_claims=[make_raw_row()] * 3,
        provider_versions=[version(1)],
        drug_catalog=[(1, "ZORVAX", "ZORVASTATIN")],
    )
    assert count_scanned_rows(totals_df, FCT_CLAIMS) == 2 * (50 + 3)
    assert_matches_sql(totals_df, VIEW_TOTALS_AROUND_YEAR_LOAD, str(tmp_path))


@pytest.mark.parametrize(
    "change", ["replace a year", "mask a column", "empty the fact"]
)
def test_read_together_option_does_not_change_view_results(
    spark, warehouse, no_broadcast, change
):
    edge_cases = [
        make_claim_row(None),
        make_claim_row(drug=None),
        make_claim_row(drug=9),
        make_claim_row(2, specialty=None, claims=None),
    ]
    claims = [make_claim_row(cost=0.005, year=2024)] * 2 + [
        make_claim_row(2, -1, drug=2, year=2023),
        *edge_cases,
    ]
    providers = [
        version(1),
        version(2),
        version(3, 2, name=None, state=None),
        version(4, None),
    ]
    with warehouse.transaction() as tx:
        tx.append(FCT_CLAIMS, create_df(spark, FCT_CLAIMS.ddl, claims))
        tx.append(FCT_CLAIMS, create_df(spark, FCT_CLAIMS.ddl, claims[1:]))
        tx.append(
            DIM_DRUG,
            create_df(spark, DIM_DRUG.ddl, [(1, "A", "A"), (1, "A", "X"), (2, None)]),
        )
        tx.append(DIM_PROVIDER, create_df(spark, DIM_PROVIDER.ddl, providers))
    read_together_warehouse = Warehouse(clone_session(spark), warehouse.root.path)
    views.publish_views(warehouse, views.ALL_VIEWS)
    views.publish_views(read_together_warehouse, views.ALL_VIEWS, read_together=True)

    with warehouse.transaction() as tx:
        if change == "replace a year":
            tx.replace_partitions(
                FCT_CLAIMS, [2023], create_df(spark, FCT_CLAIMS.ddl, claims[2:3])
            )
        elif change == "mask a column":
            tx.bind_mask(FCT_CLAIMS, "specialty", NAME_MASK)
        else:
            tx.truncate(FCT_CLAIMS)

    for view in (views.TOP_PRESCRIBERS, views.BRAND_RATIOS, views.YOY_DRUG_VOLUME):
        assert shown(read_together_warehouse.spark, view, "*") == shown(
            spark, view, "*"
        )
