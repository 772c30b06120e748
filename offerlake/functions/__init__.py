"""Column expressions shared by the models, built from Spark's SQL functions."""

from offerlake.functions.instants import (
    cut_to_second,
    hours_between,
    iso_z_text,
    parse_instant,
    utc_day,
    whole_days_between,
)
from offerlake.functions.text import geolocation

__all__ = [
    "cut_to_second",
    "geolocation",
    "hours_between",
    "iso_z_text",
    "parse_instant",
    "utc_day",
    "whole_days_between",
]
