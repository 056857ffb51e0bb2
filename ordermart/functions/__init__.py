"""Column expressions: money, code lookups, XML fields, dates and text.

Every function takes and returns ``Column`` objects built from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""

from ordermart.functions.dates import date_parts, month_label, parse_survey_date, yyyymm
from ordermart.functions.money import exact_product, local_amount, local_currency, round_money
from ordermart.functions.recode import recode
from ordermart.functions.text import strip_prefix
from ordermart.functions.xml import first_text, first_texts, nested_first_text, truncated_int

__all__ = [
    "date_parts",
    "month_label",
    "parse_survey_date",
    "yyyymm",
    "exact_product",
    "local_amount",
    "local_currency",
    "round_money",
    "recode",
    "strip_prefix",
    "first_text",
    "first_texts",
    "nested_first_text",
    "truncated_int",
]
