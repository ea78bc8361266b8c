"""Parse prices, durations and start dates from the Spanish text on course pages.

The whole string must match the expected format. Malformed input returns null instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    find_in_set,
    lit,
    regexp_extract,
    translate,
    when,
)

from aulario.functions.text import WHITE_SPACE, ascii_lower, strip

MONTHS = (
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()

_SPACE = f"[{WHITE_SPACE}]"
_PRICE_PATTERN = rf"\A\${_SPACE}*([0-9]+|[0-9]{{1,3}}(?:\.[0-9]{{3}})++)\z"
_DURATION_PATTERN = rf"\A([0-9]+){_SPACE}*horas?\z"
_DATE_PATTERN = (
    rf"\A([a-z]+){_SPACE}+([0-9]{{1,2}}){_SPACE}+de{_SPACE}+((?:19|2[0-9])[0-9]{{2}})\z"
)


def price_pesos(price: Column | str) -> Column:
    """Parse a price in pesos, e.g. ``$1.250.000`` to 1250000."""
    return translate(regexp_extract(strip(price), _PRICE_PATTERN, 1), ".", "").try_cast(
        "bigint"
    )


def hours(duration: Column | str) -> Column:
    """Parse a duration in hours, e.g. ``40 Horas`` to 40."""
    return regexp_extract(ascii_lower(strip(duration)), _DURATION_PATTERN, 1).try_cast(
        "int"
    )


def starts_on(start_date: Column | str) -> Column:
    """Parse a Spanish date, e.g. ``Mayo 6 de 2025`` to 2025-05-06."""
    normalized = ascii_lower(strip(start_date))
    month, day, year = (
        regexp_extract(normalized, _DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month_number = find_in_set(month, lit(",".join(MONTHS)))
    return when(year != "", concat_ws("-", year, month_number, day)).try_cast("date")
