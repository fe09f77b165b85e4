"""Display helpers for post rows: slug, absolute link and a short bar label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ORIGIN = "https://site.example"
LABEL_WIDTH = 30
ELLIPSIS = "…"


def slug(path: Column) -> Column:
    """Path without a leading ``/blog/`` and one trailing ``/``; the path itself if nothing is left."""
    prefix = "/blog/"
    body = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    body = F.when(body.endswith("/"), F.left(body, F.char_length(body) - 1)).otherwise(body)
    return F.coalesce(F.nullif(body, F.lit("")), path)


def short_label(text: Column, width: int = LABEL_WIDTH) -> Column:
    """Text up to ``width`` characters, else its first ``width − 1`` characters and an ellipsis."""
    return F.when(F.char_length(text) <= width, text).otherwise(
        F.concat(F.substring(text, 1, width - 1), F.lit(ELLIPSIS))
    )


def label_posts(df: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Add ``slug``, ``url`` (origin + path) and ``label`` to rows with a ``path``."""
    s = slug(F.col("path"))
    return df.withColumn("slug", s).withColumn("url", F.concat(F.lit(origin), F.col("path"))).withColumn(
        "label", short_label(F.col("slug"))
    )
