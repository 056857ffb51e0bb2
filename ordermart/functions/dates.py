"""Calendar parts and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def yyyymm(date: Column) -> Column:
    """Year and two-digit month as a string, such as '202209'."""
    return F.date_format(date, "yyyyMM")


def month_label(date: Column) -> Column:
    """English three-letter month, a hyphen and the year, such as 'Sep-2022'."""
    return F.date_format(date, "MMM-yyyy")


def date_parts(date: Column) -> dict:
    """Day, Month and Year of a date, plus both month labels, keyed by column name."""
    return {
        "Day": F.dayofmonth(date),
        "Month": F.month(date),
        "Year": F.year(date),
        "mmmyyyy": month_label(date),
        "yyyymm": yyyymm(date),
    }


def parse_survey_date(text: Column) -> Column:
    """A 'yyyy-MM-dd' date with one optional trailing 'Z'; impossible dates give NULL."""
    return F.try_to_date(F.regexp_replace(text, F.lit("Z$"), F.lit("")), "yyyy-MM-dd")
