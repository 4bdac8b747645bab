"""Column-level functions: text cleanup, shop-time parsing and exact money arithmetic."""

from tillpoint.functions.money import (
    PRICE_DECIMALS,
    div_round,
    growth_pct,
    line_units,
    money_mean,
    money_ratio_pct,
    price_units,
    round_half_away,
    units_to_money,
)
from tillpoint.functions.text import (
    NULL_TOKENS,
    is_blank,
    normalize_customer_id,
    null_tokens_to_null,
    strip_unicode,
)
from tillpoint.functions.timeparse import (
    days_between,
    month_index,
    ntz_as_utc,
    parse_shop_time,
    parse_shop_time_strict,
    period_label,
)

__all__ = [
    "NULL_TOKENS", "PRICE_DECIMALS", "days_between", "div_round", "growth_pct", "is_blank",
    "line_units", "money_mean", "money_ratio_pct", "month_index", "normalize_customer_id",
    "ntz_as_utc", "null_tokens_to_null", "parse_shop_time", "parse_shop_time_strict",
    "period_label", "price_units", "round_half_away", "strip_unicode", "units_to_money",
]
