"""Column expressions shared by the analyses; all run inside the JVM."""

from grocerlens.functions.columns import (
    calendar_date,
    dollar_label,
    is_item_sale,
    item_key,
    matches_pattern,
    parse_trans_date,
)

__all__ = [
    "calendar_date",
    "dollar_label",
    "is_item_sale",
    "item_key",
    "matches_pattern",
    "parse_trans_date",
]
