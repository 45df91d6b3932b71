"""Column expressions shared by the analyses: predicates and report text."""

from roadstats.functions.predicates import contains_text, whole_number, whole_number_above
from roadstats.functions.sets import subsets
from roadstats.functions.text import format_line, printable

__all__ = ["contains_text", "format_line", "printable", "whole_number", "whole_number_above", "subsets"]
