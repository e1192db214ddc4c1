"""Column-level helpers shared by sources, operators and jobs."""

from wagerlens.functions.jsonshape import (
    body_shape,
    first_market_object,
    is_json,
    is_object,
    json_elements,
    nonempty_object,
)
from wagerlens.functions.numbers import (
    finite,
    json_bool,
    json_double,
    json_int,
    json_long,
    notional,
    ratio,
    size_or_zero,
    strict_number,
)
from wagerlens.functions.timefns import (
    epoch_to_ts,
    hour_start,
    month_start,
    parse_utc,
    utc_date,
    year_start_epoch,
)

__all__ = [
    "body_shape",
    "epoch_to_ts",
    "finite",
    "first_market_object",
    "hour_start",
    "is_json",
    "is_object",
    "json_bool",
    "json_double",
    "json_elements",
    "json_int",
    "json_long",
    "month_start",
    "nonempty_object",
    "notional",
    "parse_utc",
    "ratio",
    "size_or_zero",
    "strict_number",
    "utc_date",
    "year_start_epoch",
]
