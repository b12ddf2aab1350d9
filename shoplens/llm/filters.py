"""Split a large table by a set of keys without shuffling it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A broadcast filter has at most this many rows, however many keys it stands for.
FILTER_ROWS = 1 << 20


def _coarse(key: Column) -> Column:
    return F.pmod(key, F.lit(FILTER_ROWS))


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that may have a key of ``keys`` (its one ``bigint`` column), and rows that surely have none.

    Keys are compared modulo ``FILTER_ROWS``, which bounds the broadcast. With very many keys the
    first part approaches the whole table; joining it with the keys is right all the same.
    """
    wanted = keys.select(_coarse(F.col(keys.columns[0])).alias("__coarse")).distinct()
    same = _coarse(rows[key]) == F.col("__coarse")
    return rows.join(F.broadcast(wanted), same, "left_semi"), rows.join(F.broadcast(wanted), same, "left_anti")
