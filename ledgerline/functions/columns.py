"""Column expressions that run inside whole-stage codegen.

Every function takes and returns ``pyspark.sql.Column`` objects (or column
names) and is built only from ``pyspark.sql.functions``; none evaluates
Python per row.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Stands in for a NULL field inside a surrogate key, so that a NULL and an
# empty string hash differently.
SURROGATE_NULL_TOKEN = "_surrogate_key_null_"

# Earth radius used by the great-circle distance, in miles, and the factor
# from miles to kilometres.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934

# URL prefixes removed before the host is cut out, in the order they are
# removed.
HOST_SCHEMES = ("android-app://", "http://", "https://")
# URL prefixes removed before the path is cut out.
PATH_SCHEMES = ("http://", "https://")


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(fields: list[ColumnLike], nulls_as_empty: bool = False,
                  null_token: str = SURROGATE_NULL_TOKEN) -> Column:
    """Lower-case hex MD5 of the fields rendered as text and joined with ``-``.

    A NULL field becomes ``null_token`` (or ``''`` when ``nulls_as_empty``),
    so the key is never NULL and a NULL never vanishes from the joined text.
    Keys are portable for strings, integers and dates; doubles render the
    way Spark prints them.
    """
    if not fields:
        raise ValueError("surrogate_key needs at least one field")
    token = F.lit("" if nulls_as_empty else null_token)
    parts = [F.coalesce(_col(f).cast("string"), token) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def safe_add(fields: list[ColumnLike]) -> Column:
    """Sum of the fields with NULL taken as 0; all NULL gives 0."""
    if not fields:
        raise ValueError("safe_add needs at least one field")
    return reduce(lambda a, b: a + b, [F.coalesce(_col(f), F.lit(0)) for f in fields])


def safe_subtract(fields: list[ColumnLike]) -> Column:
    """First field minus the others, each NULL taken as 0."""
    if not fields:
        raise ValueError("safe_subtract needs at least one field")
    return reduce(lambda a, b: a - b, [F.coalesce(_col(f), F.lit(0)) for f in fields])


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Quotient, NULL when either side is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator), _col(denominator))


def width_bucket(value: ColumnLike, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket 1..n closed on the left; 0 below min, n+1 at or above max."""
    return F.width_bucket(_col(value), F.lit(float(min_value)), F.lit(float(max_value)),
                          F.lit(int(num_buckets)))


def degrees_to_radians(degrees: ColumnLike) -> Column:
    """Degrees times pi / 180."""
    return _col(degrees) * F.lit(math.pi) / F.lit(180.0)


def haversine_distance(lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike,
                       unit: str = "mi") -> Column:
    """Great-circle distance on a sphere of radius 3961 miles.

    ``unit`` is ``mi`` or ``km`` (miles times 1.60934). The haversine term is
    clamped to 1 so rounding can never push ``asin`` outside its domain; a
    NULL coordinate gives a NULL distance.
    """
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    p1, p2 = degrees_to_radians(lat1), degrees_to_radians(lat2)
    l1, l2 = degrees_to_radians(lon1), degrees_to_radians(lon2)
    a = (F.pow(F.sin((p2 - p1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2))
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    miles = F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.sqrt(a))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles


def _delete_all(text: Column, needles: tuple[str, ...]) -> Column:
    for needle in needles:
        text = F.replace(text, F.lit(needle), F.lit(""))
    return text


def url_host(url: ColumnLike) -> Column:
    """Host part of a URL by plain text rules.

    Deletes every ``android-app://``, ``http://`` and ``https://``, then cuts
    before the first ``/`` and before the first ``?``. Case, ``www.`` and the
    port are kept; URLs without a scheme work too.
    """
    text = _delete_all(_col(url), HOST_SCHEMES)
    return F.split_part(F.split_part(text, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: ColumnLike) -> Column:
    """Path part of a URL, without the leading slash and without the query.

    After deleting every ``http://`` and ``https://``: the text after the
    first ``/``; failing that, from the first ``?``; failing both, the whole
    text; then cut before the first ``?``. A ``#fragment`` stays.
    """
    text = _delete_all(_col(url), PATH_SCHEMES)
    slash = F.instr(text, "/")
    query = F.instr(text, "?")
    rest = (F.when(slash > 0, F.substring(text, slash + 1, F.lit(1 << 30)))
            .when(query > 0, F.substring(text, query, F.lit(1 << 30)))
            .otherwise(text))
    return F.split_part(rest, F.lit("?"), F.lit(1))


def url_parameter(url: ColumnLike, name: str) -> Column:
    """Value of a query parameter by substring match, NULL when absent or empty.

    The text after the first ``name=`` up to the next ``&`` (or the next
    ``name=``). No percent-decoding; ``id`` also matches ``user_id=``.
    """
    after = F.split_part(_col(url), F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.split_part(after, F.lit("&"), F.lit(1)), F.lit(""))


def slugify(text: ColumnLike) -> Column:
    """Identifier-safe slug: lower case, ``[ -]+`` to ``_``, only ``[a-z0-9_]``.

    A leading digit gets a ``_`` in front; NULL or empty gives ``''``.
    """
    s = F.lower(_col(text))
    s = F.regexp_replace(s, r"[ \-]+", "_")
    s = F.regexp_replace(s, r"[^a-z0-9_]", "")
    s = F.regexp_replace(s, r"^([0-9])", "_$1")
    return F.coalesce(s, F.lit(""))


def blank_to_null(c: ColumnLike) -> Column:
    """NULL for the empty string, the value otherwise; nothing is trimmed."""
    return F.nullif(_col(c), F.lit(""))


def trim_spaces(c: ColumnLike) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.btrim(_col(c), F.lit(" "))


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime, date or ISO text, free of zone shifts.

    ``F.lit(datetime)`` would go through the Python process's local zone;
    casting ISO text keeps the wall-clock value, and the cast is folded into
    a literal, so predicates on it still reach the Parquet scan.
    """
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
