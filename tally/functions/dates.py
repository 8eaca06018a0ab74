"""Date labels built by slicing text, so any separator between year and month works."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(date_text: Column) -> Column:
    """``YYYY?MM...`` to ``MM/YYYY``: characters 6-7, a slash, then characters 1-4.

    ``2018-01-05 10:00`` and ``2018/01/06`` both give ``01/2018``. The label does not sort
    chronologically; it is a grouping key.
    """
    return F.concat(F.substring(date_text, 6, 2), F.lit("/"), F.substring(date_text, 1, 4))
