"""Check suites: fuse row checks into one scan, grade them, keep offenders.

Row-level checks (``not_null``, ``accepted_range``, expressions, blank
text) are predicates on single rows, so a whole suite over one table is one
aggregate of ``count_if`` columns: one scan, one tiny result. Offending rows
are kept in one extra pass that writes every violation once, partitioned by
check name; a check without offenders writes nothing.

Checks of any other kind (keys, relationships, row counts, table diffs) are
given by their offending rows and a formula that makes a failure number of
them. The number is observed while the rows are written, in one pass.

Grading follows ``warn_if`` / ``error_if`` thresholds such as ``"> 0"`` or
``">100"`` applied to a check's failure number.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.checks.rules import accepted_range_violation, not_null_violation

_OPS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le,
        "=": operator.eq, "==": operator.eq, "!=": operator.ne, "<>": operator.ne}
_THRESHOLD = re.compile(r"^\s*(>=|<=|==|!=|<>|>|<|=)\s*(-?[0-9]+(?:\.[0-9]+)?)\s*$")


class CheckSuiteFailed(RuntimeError):
    """Raised when a graded suite holds a check at severity ``error``."""


@dataclass(frozen=True)
class RowCheck:
    """A check whose offending rows are the rows where ``violation`` is true."""

    name: str
    column: str | None
    violation: Column
    where: Column | str | None = None
    warn_if: str = "> 0"
    error_if: str = "> 0"
    model: str | None = None
    meta: dict = field(default_factory=dict)

    def offends(self) -> Column:
        cond = F.coalesce(self.violation, F.lit(False))
        if self.where is None:
            return cond
        where = F.expr(self.where) if isinstance(self.where, str) else self.where
        return F.coalesce(where, F.lit(False)) & cond


def not_null_check(column: str, model: str | None = None, **kw) -> RowCheck:
    """``not_null_<column>``: rows whose value is NULL."""
    return RowCheck(f"not_null_{column}", column, not_null_violation(column), model=model, **kw)


def accepted_range_check(column: str, min_value=None, max_value=None, inclusive: bool = True,
                         model: str | None = None, **kw) -> RowCheck:
    """``accepted_range_<column>``: rows outside the bounds; NULL passes."""
    return RowCheck(f"accepted_range_{column}", column,
                    accepted_range_violation(column, min_value, max_value, inclusive), model=model, **kw)


def threshold_holds(failures: int, threshold: str) -> bool:
    """Whether ``failures`` satisfies a threshold text such as ``"> 100"``."""
    m = _THRESHOLD.match(threshold)
    if not m:
        raise ValueError(f"cannot read threshold {threshold!r}")
    return _OPS[m.group(1)](failures, float(m.group(2)))


def _threshold_column(failures: Column, threshold: str) -> Column:
    m = _THRESHOLD.match(threshold)
    if not m:
        raise ValueError(f"cannot read threshold {threshold!r}")
    op, value = m.group(1), F.lit(float(m.group(2)))
    return {">": failures > value, ">=": failures >= value, "<": failures < value,
            "<=": failures <= value, "=": failures == value, "==": failures == value,
            "!=": failures != value, "<>": failures != value}[op]


def violations(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Every offending row once per check it breaks, with a ``check_name`` column."""
    names = F.array(*[F.when(c.offends(), F.lit(c.name)) for c in checks])
    tagged = df.withColumn("__checks", F.filter(names, lambda n: n.isNotNull()))
    return (tagged.where(F.size("__checks") > 0)
            .withColumn("check_name", F.explode("__checks")).drop("__checks"))


def row_check_report(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """One row per check with its failure count, from a single aggregate over ``df``.

    Columns: ``model`` (when given), ``check_name``, ``column_name``,
    ``failures`` (BIGINT), ``status`` (``pass`` at 0, else ``fail``).
    """
    if not checks:
        raise ValueError("a check suite needs at least one check")
    totals = df.agg(*[F.count_if(c.offends()).alias(f"__f{i}") for i, c in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(c.model).cast("string").alias("model"),
                              F.lit(c.name).alias("check_name"),
                              F.lit(c.column).cast("string").alias("column_name"),
                              F.col(f"__f{i}").cast("bigint").alias("failures"),
                              F.lit(i).alias("__order"))
                     for i, c in enumerate(checks)])
    report = totals.select(F.explode(rows).alias("r")).select("r.*")
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def store_violations(df: DataFrame, checks: Sequence[RowCheck], path: str) -> None:
    """Write the offending rows of every check to ``path``, partitioned by check name."""
    violations(df, checks).write.mode("overwrite").partitionBy("check_name").parquet(path)


def run_row_checks(df: DataFrame, checks: Sequence[RowCheck], store_path: str | None = None,
                   with_model: bool = False) -> DataFrame:
    """Report of a row-check suite over one table, keeping offenders when asked.

    The report is a DataFrame (ordered as the checks were given). With
    ``store_path`` the offending rows are written first, one pass over the
    table, and the report is then one more aggregate.
    """
    if store_path is not None:
        store_violations(df, checks, store_path)
    report = row_check_report(df, checks).orderBy("__order").drop("__order")
    return report if with_model else report.drop("model")


def graded_report(df: DataFrame, checks: Sequence[RowCheck], store_path: str | None = None) -> DataFrame:
    """Report with ``severity``: ``error`` when ``error_if`` holds, else ``warn``
    when ``warn_if`` holds, else ``pass``."""
    report = row_check_report(df, checks)
    if store_path is not None:
        store_violations(df, checks, store_path)
    sev = None
    for i, c in enumerate(checks):
        grade = (F.when(_threshold_column(F.col("failures"), c.error_if), F.lit("error"))
                 .when(_threshold_column(F.col("failures"), c.warn_if), F.lit("warn"))
                 .otherwise(F.lit("pass")))
        sev = F.when(F.col("__order") == i, grade) if sev is None else sev.when(F.col("__order") == i, grade)
    return (report.withColumn("severity", sev).orderBy("__order")
            .select("check_name", "failures", "severity"))


@dataclass(frozen=True)
class TableCheck:
    """A check of any kind, given by its offending rows.

    ``failures`` is an aggregate over them that gives the failure number; by default
    it counts them. NULL, as from a sum over no rows, is 0.
    """

    name: str
    offenders: DataFrame
    failures: Column = field(default_factory=lambda: F.count(F.lit(1)))
    warn_if: str = "> 0"
    error_if: str = "> 0"

    def severity(self, failures: int) -> str:
        if threshold_holds(failures, self.error_if):
            return "error"
        return "warn" if threshold_holds(failures, self.warn_if) else "pass"


def run_table_checks(checks: Sequence[TableCheck], store_path: str) -> DataFrame:
    """Store each check's offending rows under its name and report ``(check_name, failures, severity)``."""
    rows = []
    for check in checks:
        seen = Observation()
        number = F.coalesce(check.failures, F.lit(0)).cast("bigint").alias("failures")
        (check.offenders.observe(seen, number).write.mode("overwrite")
         .parquet(f"{store_path.rstrip('/')}/{check.name}"))
        failures = seen.get["failures"]
        rows.append(F.struct(F.lit(check.name).alias("check_name"), F.lit(failures).cast("bigint").alias("failures"),
                             F.lit(check.severity(failures)).alias("severity")))
    return checks[0].offenders.sparkSession.range(1).select(F.inline(F.array(*rows)))


def raise_on_error(report: DataFrame, severity_column: str = "severity") -> list:
    """Collect a (small) graded report and raise when any row is ``error``."""
    rows = report.collect()
    bad = [r for r in rows if r[severity_column] in ("error", "fail")]
    if bad:
        names = ", ".join(str(r["check_name"]) for r in bad)
        raise CheckSuiteFailed(f"checks failed: {names}")
    return rows
