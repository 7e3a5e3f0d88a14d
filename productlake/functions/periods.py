"""Truncate ``timestamp_ntz`` values to calendar periods.

``date_trunc`` would convert them through the session time zone and shift any that fall in a
daylight-saving gap; these expressions are time zone independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``to_json`` options that preserve microsecond precision for ``timestamp_ntz`` values.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def month_start(column: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(CAST({column} AS date), 'month')")


def hour_start(column: str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.expr(
        f"CAST(CAST({column} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({column}))"
    )
