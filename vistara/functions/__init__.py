"""Column-level helpers shared by the operators."""

from vistara.functions.columns import (
    as_of_date,
    day_floor,
    like_any,
    month_end,
    parse_zoneless_time,
    window_start,
)

__all__ = ["as_of_date", "day_floor", "like_any", "month_end", "parse_zoneless_time", "window_start"]
