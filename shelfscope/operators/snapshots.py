"""Keyed changes to a table snapshot: set columns on matching rows, or remove them.

Both produce a new DataFrame to be written to a new location; the input is never
modified in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_update(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with the columns present in ``changes`` replaced where the keys match.

    ``changes`` holds the keys and the new values, one row per key; a NULL value in
    ``changes`` sets NULL. Rows without a change keep their values; columns keep order.
    """
    keys = list(keys)
    changed = [c for c in changes.columns if c not in keys]
    c = changes.select(*keys, *[F.col(x).alias(f"_new_{x}") for x in changed]).withColumn("_hit", F.lit(True))
    x = df.join(c, keys, "left")
    return x.select(
        *[
            F.when(F.col("_hit"), F.col(f"_new_{name}")).otherwise(F.col(name)).alias(name) if name in changed else F.col(name)
            for name in df.columns
        ]
    )


def keyed_delete(df: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose keys do not appear in ``doomed``."""
    return df.join(doomed.select(*keys).distinct(), list(keys), "left_anti")
