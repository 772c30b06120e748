"""Monthly salary bounds from the offer API's free-text salary label.

The label comes in three shapes (amounts in euros, decimal point):

- ``Mensuel de 1900.00 Euros à 2185.00 Euros sur 12 mois``: a monthly range paid over N months;
- ``Annuel de 51600.00 Euros``: a yearly amount;
- ``Horaire de 17.80 Euros``: an hourly rate.

Bounds are returned as a monthly gross over a 12-month year; anything else gives NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the three label shapes, and of the weekly hours in the work-duration label.
MONTHLY = r"^Mensuel de ([0-9]+(?:\.[0-9]+)?) Euros(?: à ([0-9]+(?:\.[0-9]+)?) Euros)?(?: sur ([0-9]+(?:\.[0-9]+)?) mois)?"
YEARLY = r"^Annuel de ([0-9]+(?:\.[0-9]+)?) Euros(?: à ([0-9]+(?:\.[0-9]+)?) Euros)?"
HOURLY = r"^Horaire de ([0-9]+(?:\.[0-9]+)?) Euros(?: à ([0-9]+(?:\.[0-9]+)?) Euros)?"
WEEKLY_HOURS = r"^([0-9]+(?:\.[0-9]+)?)H"
# Legal full-time week in France, used when the work duration gives no hours.
DEFAULT_WEEKLY_HOURS = 35.0
WEEKS_PER_MONTH = 52.0 / 12.0


def _number(label: Column, pattern: str, group: int) -> Column:
    text = F.regexp_extract(label, pattern, group)
    return F.when(text != "", text.cast("double"))


def monthly_salary(label: Column, work_duration: Column) -> Column:
    """Struct ``(low, high)`` of monthly gross salary; ``high`` equals ``low`` for a single amount."""
    months = F.coalesce(_number(label, MONTHLY, 3), F.lit(12.0))
    hours = F.coalesce(_number(work_duration, WEEKLY_HOURS, 1), F.lit(DEFAULT_WEEKLY_HOURS))

    def bound(group: int) -> Column:
        monthly = _number(label, MONTHLY, group) * months / 12.0
        yearly = _number(label, YEARLY, group) / 12.0
        hourly = _number(label, HOURLY, group) * hours * WEEKS_PER_MONTH
        return F.coalesce(monthly, yearly, hourly)

    low = bound(1)
    return F.struct(low.alias("low"), F.coalesce(bound(2), low).alias("high"))
