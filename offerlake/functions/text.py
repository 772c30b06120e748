"""Text forms of offer fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def geolocation(latitude: Column, longitude: Column) -> Column:
    """``'lat,lon'`` with exactly six decimals each; NULL if either is NULL.

    A fixed number of decimals keeps the text identical across engines,
    unlike the default float rendering (``5.0E-4`` versus ``0.0005``).
    """
    text = F.format_string("%.6f,%.6f", latitude, longitude)
    return F.when(latitude.isNotNull() & longitude.isNotNull(), text)
