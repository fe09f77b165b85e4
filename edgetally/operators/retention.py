"""Which ledger entries may be forgotten without changing any later state of the archive."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.functions.time import utc
from edgetally.operators.replace import window_hours
from edgetally.operators.runs import run_rank


def first_needed(runs: DataFrame, now: _dt.datetime, retention_days: int) -> DataFrame:
    """Per zone, the rank ``needed`` (latest pulled_at, run_id) of the first run that must be remembered.

    A run is open while the upstream still keeps its time: a later pull may revoke it, and what it
    replaced must then return.  So the first run needed is an open one, or one that an open run
    replaces in part.  Windows of applied runs lie on whole hours, so two of them overlap if they
    share an hour; no two runs are ever compared.
    """
    is_open = F.col("pulled_at") > F.lit(utc(now) - _dt.timedelta(days=retention_days))
    applied = runs.filter("applicable")
    at_risk = window_hours(applied.filter(is_open)).distinct()
    hours = applied.filter(~is_open & (F.col("since") < F.col("until"))).select(
        "zone", run_rank().alias("rank"), F.explode(F.sequence("since", F.col("until") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("ts")
    )
    replaced = hours.join(at_risk, ["zone", "ts"], "left_semi").select("zone", "rank")
    ranks = runs.filter(is_open).select("zone", run_rank().alias("rank")).unionByName(replaced)
    return ranks.groupBy("zone").agg(F.min("rank").alias("needed"))


def split_runs(runs: DataFrame, now: _dt.datetime, retention_days: int) -> DataFrame:
    """Add ``kept``: whether the ledger still needs a run.  Zones that need none keep none."""
    needed = first_needed(runs, now, retention_days)
    kept = F.coalesce(run_rank() >= F.col("needed"), F.lit(False))
    return runs.join(needed, "zone", "left").withColumn("kept", kept).drop("needed")
