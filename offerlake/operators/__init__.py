"""Generic DataFrame operators the job-offer models are composed from.

Each takes DataFrames and column names and returns a lazy DataFrame, so the
models stay declarative and Catalyst plans the whole chain at once.
"""

from offerlake.operators.grid import day_range, densify, iso_weeks
from offerlake.operators.pick import first_per_key, most_frequent, top_k_per_group

__all__ = [
    "day_range",
    "densify",
    "first_per_key",
    "iso_weeks",
    "most_frequent",
    "top_k_per_group",
]
