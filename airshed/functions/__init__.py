"""Column expressions shared by every query: calendar parts, line validation, report text."""

from airshed.functions.calendar import (
    MONTH_NAMES,
    WEEKDAY_NAMES,
    calendar_year,
    local_date,
    local_time,
    month_name,
    month_name_of,
    week_number,
    weekday_name,
    weekday_name_of,
)
from airshed.functions.lines import reading_fields, weekly_fields
from airshed.functions.report_text import double_text, java_double_text, report_line

__all__ = [
    "MONTH_NAMES",
    "WEEKDAY_NAMES",
    "calendar_year",
    "double_text",
    "java_double_text",
    "local_date",
    "local_time",
    "month_name",
    "month_name_of",
    "reading_fields",
    "report_line",
    "week_number",
    "weekday_name",
    "weekday_name_of",
    "weekly_fields",
]
