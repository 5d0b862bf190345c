"""Column -> Column helpers: parsing dirty text and cleaning words."""

from batchlens.functions.parsing import (
    DATETIME_PATTERN,
    MONTH_NAMES,
    NUMBER_PATTERN,
    STRICT_INT_PATTERN,
    event_time,
    has_non_space,
    month_name,
    month_name_of,
    month_number,
    strict_int,
    text_before_colon,
    to_int,
    to_number,
)
from batchlens.functions.text import (
    NOT_LETTER_OR_SPACE,
    clean_line,
    code_point_length,
    has_ascii_letter,
    has_visible_text,
    space_pieces,
)

__all__ = [
    "DATETIME_PATTERN",
    "MONTH_NAMES",
    "NOT_LETTER_OR_SPACE",
    "NUMBER_PATTERN",
    "STRICT_INT_PATTERN",
    "clean_line",
    "code_point_length",
    "event_time",
    "has_non_space",
    "has_ascii_letter",
    "has_visible_text",
    "month_name",
    "month_name_of",
    "month_number",
    "space_pieces",
    "strict_int",
    "text_before_colon",
    "to_int",
    "to_number",
]
