"""Test scoring snapshots: initial runs, reruns, failures, restarts and backfills."""

from dataclasses import replace
from datetime import date

import pytest

from aislerank import Settings, Warehouse, jobs
from aislerank.jobs.history import write_month_ends
from aislerank.jobs.membership import Membership
from aislerank.plans.runs import Snapshots
from aislerank.plans.scoring import LEVEL1
from aislerank.sinks.tables import Table
from tests.shops import make_product
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    failing_commit,
    rows,
    run_sql,
)

CURRENT_SETTINGS = Settings()
PREVIOUS_SETTINGS = Settings(run_day=CURRENT_SETTINGS.previous_day, backdated=True)


def test_backfill_is_consistent_after_failure_extension_and_rewrite(
    spark, awkward_shop, output
):
    history = Snapshots(spark, output, LEVEL1, series="history")
    june_settings = Settings(run_day=date(2025, 6, 15), backdated=True)
    with failing_commit("rfm_history_l1", after=1):
        jobs.rfm_history_backfill(
            spark, awkward_shop, june_settings, output, 11, months_per_scan=6
        )
    committed_days = history.days()
    committed_files = set(history.read(committed_days).inputFiles())
    assert len(committed_days) == 6

    jobs.rfm_history_backfill(spark, awkward_shop, june_settings, output, months=11)
    jobs.rfm_history_backfill(spark, awkward_shop, CURRENT_SETTINGS, output)
    write_month_ends(
        Warehouse.open(spark, awkward_shop),
        history,
        CURRENT_SETTINGS,
        [date(2025, 2, 28)],
    )
    assert set(history.read(committed_days).inputFiles()) == committed_files
    assert_matches_sql(history.table.read(), awkward_shop, "rfm_history_backfill")


def test_segment_spells_updates_are_incremental_and_idempotent(
    spark, awkward_shop, output
):
    def run_segment_spells(run_day, months):
        return jobs.segment_spells(
            spark, awkward_shop, Settings(run_day=run_day), output, months
        )

    run_segment_spells(date(2025, 1, 1), 6)
    with pytest.raises(ValueError, match="end at 20241231"):
        run_segment_spells(CURRENT_SETTINGS.run_day, 2)
    run_segment_spells(date(2025, 2, 1), 1)
    for _ in range(2):
        assert_matches_sql(
            run_segment_spells(CURRENT_SETTINGS.run_day, 12),
            awkward_shop,
            "segment_spells",
        )


def test_backfilling_earlier_months_matches_single_run(spark, awkward_shop, output):
    jobs.rfm_history_backfill(spark, awkward_shop, CURRENT_SETTINGS, output, months=6)
    extended_df = jobs.rfm_history_backfill(
        spark, awkward_shop, CURRENT_SETTINGS, output, months=12
    )
    assert_matches_sql(extended_df, awkward_shop, "rfm_history_backfill")


def test_membership_and_change_feed_are_consistent_after_failed_and_repeated_merges(
    spark, awkward_shop, output
):
    with failing_commit("segment_membership", after=1):
        jobs.rfm_snapshot_merge(spark, awkward_shop, CURRENT_SETTINGS, output)
    jobs.rfm_snapshot_merge(spark, awkward_shop, CURRENT_SETTINGS, output)
    assert (
        jobs.rfm_snapshot_merge(spark, awkward_shop, CURRENT_SETTINGS, output).count()
        == 0
    )

    membership = Membership(spark, output)
    assert_matches_sql(
        membership.feed.read().drop("from_version"), awkward_shop, "rfm_snapshot_merge"
    )
    membership_sql = """
        SELECT type_id, details_id, customer_id, rfm_category_id
        FROM (${rfm_snapshot_hier}) WHERE customer_id IS NOT NULL"""
    assert_same_rows(
        membership.table.read().collect(),
        run_sql(awkward_shop, membership_sql).to_pylist(),
    )
