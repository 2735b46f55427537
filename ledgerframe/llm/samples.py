"""Bounded samples of labelled rows, for models that need only so many examples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOTS = 1_000_000


def per_label(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``label`` (all, where there are fewer).

    Rows are chosen by a hash of ``key``, so a rerun chooses the same ones. One row per label
    comes to the driver to set the shares.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count()
              .collect()}
    slot = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_SLOTS))
    chosen = [(F.col(label) == value) & (slot < int(_SLOTS * min(1.0, most / n)))
              for value, n in counts.items()]
    return rows.where(reduce(lambda a, b: a | b, chosen, F.lit(False)))
