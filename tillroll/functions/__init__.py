"""Column functions: sale dates, month labels, money totals, sizes and paths."""

from tillroll.functions.dates import MONTH_LABELS, month_label, sale_date, sale_date_from_layout
from tillroll.functions.money import (
    FINE_POUNDS,
    WHOLE_PENCE,
    merged_money_sums,
    money_parts,
    money_sums,
    rounded_total,
)
from tillroll.functions.sizes import SIZE_UNITS, human_bytes, path_name, path_parent

__all__ = [
    "FINE_POUNDS",
    "MONTH_LABELS",
    "SIZE_UNITS",
    "WHOLE_PENCE",
    "human_bytes",
    "merged_money_sums",
    "money_parts",
    "money_sums",
    "month_label",
    "path_name",
    "path_parent",
    "rounded_total",
    "sale_date",
    "sale_date_from_layout",
]
