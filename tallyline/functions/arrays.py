"""Array expressions for per-group lists held in one row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entries_at_top_values(entries: Column | str, value_field: str, n: int) -> Column:
    """Entries whose ``value_field`` reaches the ``n``-th largest distinct value, largest first.

    When the list holds fewer than ``n`` distinct values every entry is kept.  The cut-off is
    found without sorting the entries themselves: distinct values are sorted descending and the
    ``n``-th (or the last) is taken.  Suited to lists already bounded in size; for whole groups
    use :func:`tallyline.operators.ranking.top_n_per_group`, which never gathers a group in a row.
    """
    arr = F.col(entries) if isinstance(entries, str) else entries
    distinct_desc = F.sort_array(F.array_distinct(F.transform(arr, lambda e: e[value_field])), asc=False)
    cutoff = F.array_min(F.slice(distinct_desc, 1, n))
    kept = F.filter(arr, lambda e: e[value_field] >= cutoff)
    return F.array_sort(
        kept,
        lambda a, b: F.when(a[value_field] > b[value_field], -1)
        .when(a[value_field] < b[value_field], 1)
        .otherwise(0),
    )
