"""Column expressions shared by the jobs: text, money, dates and code mappings."""

from .codes import (booking_number, carrier_code, carrier_code_from_key, container_type_rates,
                    container_type_report, currency_code, is_srts, order_number,
                    supplier_contact)
from .dates import (as_date_text, date_from_text, date_text, month_key, parse_day_first,
                    parse_lenient, week_start, with_dates)
from .entities import html_unescape
from .money import money_status, parse_money, with_money
from .text import (clean_body, clean_text, contains_any, is_blank, join_nonblank, norm_key,
                   safe_name, strip_ws)

__all__ = [
    "as_date_text", "booking_number", "carrier_code", "carrier_code_from_key",
    "date_from_text", "date_text", "with_dates", "with_money", "clean_body", "clean_text",
    "container_type_rates", "container_type_report", "contains_any", "currency_code",
    "html_unescape", "is_blank", "is_srts", "join_nonblank", "month_key", "money_status",
    "norm_key", "order_number", "parse_day_first", "parse_lenient", "parse_money",
    "safe_name", "strip_ws", "supplier_contact", "week_start",
]
