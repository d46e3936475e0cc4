"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Raise a ValueError naming every required column the frame lacks."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise ValueError(f"{what} lacks column(s): {', '.join(missing)}")


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key, for tables whose rows equal in the key are copies.

    Planned as a partial aggregate on each side of the shuffle, so a key
    repeated many times collapses before it is exchanged.
    """
    return df.dropDuplicates(keys)


def scalar_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row of ``df``.

    The one-row side is broadcast; its size is fixed at one row.
    """
    key = "__scalar_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
        .drop(key)
    )


def fixed_rows(df_counts: DataFrame, labels: list[str], label_col: str, value_col: str) -> DataFrame:
    """Unpivot a one-row frame with one column per label into ``(label, value)`` rows.

    Every label yields a row, so zero counts are never lost.
    """
    args = ", ".join(f"'{lab}', `{lab}`" for lab in labels)
    return df_counts.selectExpr(f"stack({len(labels)}, {args}) AS (`{label_col}`, `{value_col}`)")
