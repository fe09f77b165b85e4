"""Top-k rows per group.

``row_number() <= k`` over a window lets Spark plan a partial
``WindowGroupLimit`` before the shuffle: each task keeps only its own k best
rows per group, so even a group holding a third of all rows ships at most
k rows per task to the final ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int | None, rank: str = "rank") -> DataFrame:
    """Rank rows within each ``by`` group by ``order`` (1 = first) and keep ranks up to ``k``.

    ``k=None`` ranks every row and keeps them all.
    """
    ranked = df.withColumn(rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    if k is None:
        return ranked
    return ranked.filter(F.col(rank) <= k)
