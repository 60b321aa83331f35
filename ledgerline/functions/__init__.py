"""Column-level expressions: keys, NULL-safe arithmetic, URLs, slugs, JSON."""

from ledgerline.functions.columns import (
    blank_to_null,
    degrees_to_radians,
    haversine_distance,
    safe_add,
    safe_divide,
    safe_subtract,
    slugify,
    surrogate_key,
    trim_spaces,
    url_host,
    url_parameter,
    url_path,
    width_bucket,
)
from ledgerline.functions.json_text import parse_json_array, parse_json_object, strip_landing_text

__all__ = [
    "blank_to_null", "degrees_to_radians", "haversine_distance", "safe_add", "safe_divide",
    "safe_subtract", "slugify", "surrogate_key", "trim_spaces", "url_host", "url_parameter",
    "url_path", "width_bucket", "parse_json_array", "parse_json_object", "strip_landing_text",
]
