"""Test that reconciliation shuffles each row only a few times and handles all order sizes alike."""

from __future__ import annotations

from orderloom.operators.cleaning import clean
from orderloom.plans.sales import SALES_RULES, SplitTables
from orderloom.quality import reconciliation
from orderloom.quality.queries import reconcile_tables_to_extract
from orderloom.sources.table_set import write_table_set
from tests.support import create_df, collect_sorted_rows, make_sale, task_totals


def test_reconcile_reports_mismatches_without_per_cell_shuffle(spark, tmp_path):
    rows = [make_sale(f"o{i}") for i in range(500)]
    stored_df = clean(create_df(spark, [*rows, make_sale("stale")]), SALES_RULES)
    tables = write_table_set(spark, SplitTables(stored_df), str(tmp_path))
    source_df = clean(
        create_df(spark, [*rows, make_sale("o7", price="11"), make_sale("unstored")]),
        SALES_RULES,
    )
    with task_totals(spark) as metrics:
        changed, stale, missing = collect_sorted_rows(
            reconciliation.reconcile(source_df, tables)
        )
    assert changed == ("o7", 2, 1, 1, 0, "sales_price")
    assert (stale[:5], missing[:5]) == (("stale", 0, 1, 0, 1), ("unstored", 1, 0, 1, 0))
    assert metrics["rows_shuffled"] < 10 * len(rows)
