"""Readers: the typed archive, raw reading lines and saved weekly-mean text."""

from airshed.sources.archive import archive_readings, load_archive_readings, read_archive
from airshed.sources.landing import (
    LINE_COLUMNS,
    LINES_SCHEMA,
    accepted_readings,
    line_readings,
    malformed_lines,
    read_landing_folder,
    read_reading_lines,
    strict_readings,
    typed_readings,
    validate_lines,
)
from airshed.sources.weekly_text import (
    malformed_weekly_lines,
    parsed_weekly_lines,
    read_weekly_lines,
    read_weekly_text_folder,
    settled_weekly_means,
    validate_weekly_lines,
)

__all__ = [
    "LINES_SCHEMA",
    "LINE_COLUMNS",
    "accepted_readings",
    "archive_readings",
    "line_readings",
    "load_archive_readings",
    "malformed_lines",
    "malformed_weekly_lines",
    "parsed_weekly_lines",
    "read_archive",
    "read_landing_folder",
    "read_reading_lines",
    "read_weekly_lines",
    "read_weekly_text_folder",
    "settled_weekly_means",
    "strict_readings",
    "typed_readings",
    "validate_lines",
    "validate_weekly_lines",
]
