"""Data-quality checks and the fused, graded check runner."""

from ledgerline.checks import rules
from ledgerline.checks.suite import (
    CheckSuiteFailed,
    RowCheck,
    TableCheck,
    accepted_range_check,
    graded_report,
    not_null_check,
    raise_on_error,
    row_check_report,
    run_row_checks,
    run_table_checks,
    store_violations,
    threshold_holds,
    violations,
)

__all__ = [
    "rules", "CheckSuiteFailed", "RowCheck", "TableCheck", "accepted_range_check", "graded_report",
    "not_null_check", "raise_on_error", "row_check_report", "run_row_checks",
    "store_violations", "threshold_holds", "violations",
]
