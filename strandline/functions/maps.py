"""Maps built from lists of entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_of_last(entries: Column) -> Column:
    """Map of ``struct<key, value>`` entries; a repeated key keeps its last value."""
    last = F.filter(
        entries,
        lambda e, i: (i == F.size(entries) - 1)
        | ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(1))), lambda later: later["key"] == e["key"]),
    )
    return F.map_from_entries(last)
