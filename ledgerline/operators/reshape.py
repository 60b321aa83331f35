"""Reshaping operators: projection helpers, pivot, unpivot, unions, series."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import ntz_literal


# Pivot comparison operators accepted by :func:`pivot`.
_PIVOT_CMP = {
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<>": lambda c, v: c != v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
}

# Aggregates accepted by :func:`pivot`.
_PIVOT_AGG = {
    "sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count,
}


def quote(name: str) -> str:
    """Backtick-quote a column name for ``F.col`` and SQL text."""
    return "`" + name.replace("`", "``") + "`"


def filtered_columns(df: DataFrame, except_: Sequence[str] = ()) -> list[str]:
    """Column names of ``df`` in order, minus ``except_`` matched case-insensitively."""
    drop = {c.lower() for c in except_}
    return [c for c in df.columns if c.lower() not in drop]


def select_all_except(df: DataFrame, except_: Sequence[str] = (), prefix: str = "",
                      suffix: str = "", relation_alias: str | None = None) -> DataFrame:
    """Project onto every column but ``except_``, optionally renamed.

    Table order is kept; names are matched case-insensitively; each kept
    column becomes ``prefix + name + suffix``. Excluding every column yields
    a DataFrame without columns.
    """
    def ref(c: str) -> Column:
        return F.col(f"{quote(relation_alias)}.{quote(c)}") if relation_alias else F.col(quote(c))

    src = df.alias(relation_alias) if relation_alias else df
    return src.select([ref(c).alias(f"{prefix}{c}{suffix}") for c in filtered_columns(df, except_)])


def blank_strings_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn ``''`` into NULL in every string column (or the named ones), untrimmed."""
    targets = {c.lower() for c in columns} if columns is not None else None
    out = []
    for field in df.schema.fields:
        name = field.name
        is_target = isinstance(field.dataType, T.StringType) and (
            targets is None or name.lower() in targets)
        col = F.col(quote(name))
        out.append(F.nullif(col, F.lit("")).alias(name) if is_target else col)
    return df.select(out)


def unpivot(df: DataFrame, cast_to: str = "string", exclude: Sequence[str] = (),
            remove: Sequence[str] = (), field_name: str = "field_name",
            value_name: str = "value") -> DataFrame:
    """Wide to long: one row per input row and unpivoted column.

    ``exclude`` names the identifier columns that are kept, ``remove`` the
    columns that are dropped; every other column becomes a ``(field_name,
    value_name)`` row with the value cast to ``cast_to``. NULL values keep
    their row. The plan is one scan and an ``Expand``.
    """
    keep = [c for c in df.columns if c.lower() in {e.lower() for e in exclude}]
    dropped = {c.lower() for c in remove} | {c.lower() for c in keep}
    values = [c for c in df.columns if c.lower() not in dropped]
    if not values:
        raise ValueError("unpivot has no columns left to turn into rows")
    cast = df.select([F.col(quote(c)) for c in keep]
                     + [F.col(quote(c)).cast(cast_to).alias(c) for c in values])
    return cast.unpivot([quote(c) for c in keep], [quote(c) for c in values], field_name, value_name)


def pivot(df: DataFrame, group_by: Sequence[str], column: str, values: Sequence,
          agg: str = "sum", cmp: str = "=", prefix: str = "", suffix: str = "",
          then_value=1, else_value=0, quote_identifiers: bool = False,
          distinct: bool = False) -> DataFrame:
    """One output column per value: ``agg(CASE WHEN column cmp v THEN then ELSE else END)``.

    Non-matching rows feed ``else_value`` into the aggregate, so an empty
    cell is ``else_value`` (0 by default), not NULL. Column names are
    ``prefix + value + suffix``, slugified unless ``quote_identifiers``; two
    values with the same name raise. ``values`` come from the caller (for
    example from :func:`ledgerline.operators.ranking.column_values`), never
    from a scan inside this function.
    """
    if cmp not in _PIVOT_CMP:
        raise ValueError(f"unsupported comparison {cmp!r}")
    if agg not in _PIVOT_AGG:
        raise ValueError(f"unsupported aggregate {agg!r}")
    target = F.col(quote(column))
    names, cells = [], []
    for v in values:
        raw_name = f"{prefix}{v}{suffix}"
        name = raw_name if quote_identifiers else _slug_text(raw_name)
        if name.lower() in {n.lower() for n in names}:
            raise ValueError(f"pivot column name {name!r} occurs twice")
        names.append(name)
        cell = F.when(_PIVOT_CMP[cmp](target, F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        fn = _distinct_agg(agg) if distinct else _PIVOT_AGG[agg]
        cells.append(fn(cell).alias(name))
    return df.groupBy([F.col(quote(c)) for c in group_by]).agg(*cells)


def _distinct_agg(agg: str):
    """Aggregate over the distinct cell values; min and max are unaffected."""
    if agg == "count":
        return F.count_distinct
    if agg == "sum":
        return F.sum_distinct
    if agg == "avg":
        return lambda c: F.sum_distinct(c) / F.count_distinct(c)
    return _PIVOT_AGG[agg]


def _slug_text(text: str) -> str:
    """Python twin of :func:`ledgerline.functions.slugify` for column names."""
    s = str(text).lower()
    s = re.sub(r"[ \-]+", "_", s)
    s = re.sub(r"[^a-z0-9_]", "", s)
    return "_" + s if s[:1].isdigit() else s


def group_by_position(df: DataFrame, n: int, *aggs: Column) -> DataFrame:
    """Group by the first ``n`` columns of ``df`` and apply ``aggs``."""
    if n < 1 or n > len(df.columns):
        raise ValueError(f"cannot group by the first {n} of {len(df.columns)} columns")
    return df.groupBy([F.col(quote(c)) for c in df.columns[:n]]).agg(*aggs)


def union_relations(relations: Sequence[tuple[str, DataFrame]],
                    column_override: dict[str, str] | None = None,
                    include: Sequence[str] = (), exclude: Sequence[str] = (),
                    source_column_name: str | None = "_source_relation",
                    where: str | Column | None = None) -> DataFrame:
    """``UNION ALL`` over the superset of columns, aligned by name.

    Names match case-insensitively and appear in first-seen order; each takes
    the type of the first relation that has it unless ``column_override``
    names a type. Columns a relation lacks are NULL. The optional lineage
    column comes first and holds each relation's name. ``where`` filters
    every input before projection. ``include`` and ``exclude`` are exclusive.
    """
    if include and exclude:
        raise ValueError("give either include or exclude, not both")
    if not relations:
        raise ValueError("union_relations needs at least one relation")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for _, df in relations:
        for field in df.schema.fields:
            key = field.name.lower()
            if key in types:
                continue
            if inc and key not in inc:
                continue
            if key in exc:
                continue
            order.append(field.name)
            types[key] = field.dataType
    if not order:
        raise ValueError("union_relations has no columns to select")
    parts = []
    for name, df in relations:
        if where is not None:
            df = df.where(where)
        present = {f.name.lower(): f.name for f in df.schema.fields}
        cols = [F.lit(name).alias(source_column_name)] if source_column_name else []
        for c in order:
            target_type = override.get(c.lower()) or types[c.lower()]
            if c.lower() in present:
                cols.append(F.col(quote(present[c.lower()])).cast(target_type).alias(c))
            else:
                cols.append(F.lit(None).cast(target_type).alias(c))
        parts.append(df.select(cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def generate_series(spark: SparkSession, upper_bound: int,
                    num_partitions: int | None = None) -> DataFrame:
    """Column ``generated_number`` from 1 to ``upper_bound`` inclusive."""
    if upper_bound < 1:
        raise ValueError("generate_series needs an upper bound of at least 1")
    return spark.range(1, upper_bound + 1, numPartitions=num_partitions).select(
        F.col("id").alias("generated_number"))


_SPINE_UNITS = ("day", "week", "month", "quarter", "year", "hour", "minute", "second")


def _unit_number(value: dt.date | dt.datetime | str, datepart: str) -> int:
    """The number of the unit that holds ``value``, counted from year 1; weeks start on Monday."""
    moment = _as_datetime(value)
    days = moment.toordinal() - 1
    seconds = days * 86400 + moment.hour * 3600 + moment.minute * 60 + moment.second
    return {"year": moment.year, "quarter": moment.year * 4 + (moment.month - 1) // 3,
            "month": moment.year * 12 + moment.month, "week": days // 7, "day": days,
            "hour": seconds // 3600, "minute": seconds // 60, "second": seconds}[datepart]


def intervals_between(start: dt.date | dt.datetime, end: dt.date | dt.datetime, datepart: str) -> int:
    """Number of ``datepart`` boundaries crossed from ``start`` to ``end``."""
    datepart = datepart.lower()
    return _unit_number(end, datepart) - _unit_number(start, datepart)


def date_spine(spark: SparkSession, datepart: str, start_date, end_date,
               num_partitions: int | None = None) -> DataFrame:
    """Column ``date_<datepart>``: ``start + i`` units for i in ``[0, N)``.

    N is the number of unit boundaries between the two bounds, so the end is
    excluded. Dates are produced by adding ``i`` units to the start, so
    month ends do not drift. Day-or-coarser spines are DATE, finer ones
    TIMESTAMP_NTZ. N below 1 raises.
    """
    datepart = datepart.lower()
    if datepart not in _SPINE_UNITS:
        raise ValueError(f"unsupported datepart {datepart!r}")
    n = intervals_between(start_date, end_date, datepart)
    if n < 1:
        raise ValueError("date_spine needs an end after the start")
    ids = spark.range(0, n, numPartitions=num_partitions)
    name = f"date_{datepart}"
    if datepart in ("hour", "minute", "second"):
        start = ntz_literal(_as_datetime(start_date))
        unit = datepart.upper()
        return ids.select(F.timestamp_add(unit, F.col("id"), start).cast("timestamp_ntz").alias(name))
    start = F.lit(_as_date(start_date))
    if datepart == "day":
        return ids.select(F.date_add(start, F.col("id").cast("int")).alias(name))
    if datepart == "week":
        return ids.select(F.date_add(start, (F.col("id") * 7).cast("int")).alias(name))
    months = {"month": 1, "quarter": 3, "year": 12}[datepart]
    return ids.select(F.add_months(start, (F.col("id") * months).cast("int")).alias(name))


def carry_forward(df: DataFrame, keys: Sequence[str], day: str, carried: str = "carried") -> DataFrame:
    """Fill the days missing between a key's rows with copies of the row before.

    ``df`` has at most one row per key and ``day`` (a DATE). Every day from a key's first
    row to its last then has one; ``carried`` is true on the added ones.
    """
    following = F.lead(day).over(Window.partitionBy(*[F.col(quote(k)) for k in keys]).orderBy(day))
    days = F.sequence(F.col(day), F.coalesce(F.date_sub(following, 1), F.col(day)))
    return (df.withColumn("__days", days).withColumn("__day", F.explode("__days"))
            .withColumn(carried, F.col("__day") > F.col(day)).withColumn(day, F.col("__day")).drop("__days", "__day"))


def _as_date(v) -> dt.date:
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v)[:10])


def _as_datetime(v) -> dt.datetime:
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return dt.datetime.fromisoformat(str(v))
