"""Column expressions shared by the operators: rounding, calendar parts,
text cleaning, seeded hashing and the Student t distribution."""

from questline.functions.rounding import round_half_even, round_half_up, whole_half_even
from questline.functions.calendar import calendar_parts, date_label, hour_label, is_peak_hour
from questline.functions.text import clean_name, display_label, initial_capital, primary_genre, strip_edges
from questline.functions.hashing import seeded_hash

__all__ = [
    "round_half_even",
    "round_half_up",
    "whole_half_even",
    "calendar_parts",
    "date_label",
    "hour_label",
    "is_peak_hour",
    "clean_name",
    "display_label",
    "initial_capital",
    "primary_genre",
    "strip_edges",
    "seeded_hash",
]
