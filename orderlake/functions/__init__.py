"""Column expressions shared by the jobs: money, text keys and calendar helpers."""

from orderlake.functions.money import cents, cents_sum, mean_cents, zero_money
from orderlake.functions.text import email_key, full_name, name_key
from orderlake.functions.time import micros_between, month_start, whole_seconds_between

__all__ = [
    "cents",
    "cents_sum",
    "mean_cents",
    "zero_money",
    "email_key",
    "full_name",
    "name_key",
    "month_start",
    "whole_seconds_between",
]
