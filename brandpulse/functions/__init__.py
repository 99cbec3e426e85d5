"""Column expressions shared by the operators: exact arithmetic, text, tiers."""

from brandpulse.functions.exact import mean, ratio, unscaled
from brandpulse.functions.text import key_string, title_case

__all__ = ["mean", "ratio", "unscaled", "key_string", "title_case"]
