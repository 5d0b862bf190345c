"""What users do on a site, from events ``(user_id, ts, event_type)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.running import with_running


def purchase_funnel(events: DataFrame, hours: int = 24) -> DataFrame:
    """How many of each day's viewing users go on to click, and then to buy.

    Returns ``(view_date, viewers, clickers, buyers)``, each user counted once
    a day. A click must come later than the view, a purchase later than such a
    click, and both at most ``hours`` after the view. Rows without a user or
    time are ignored; repeated rows change nothing.

    The earliest click after a view, and the earliest purchase after that
    click, decide: if they come too late, so do all others.
    """
    steps = (
        events.filter(F.col("event_type").isin("view", "click", "purchase"))
        .filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("user_id", "ts")
        .agg(*(F.bool_or(F.col("event_type") == kind).alias(kind) for kind in ("view", "click", "purchase")))
    )
    minute = F.unix_date(F.to_date("ts")) * 1440 + F.hour("ts") * 60 + F.minute("ts")
    order = {"keys": ["user_id"], "position": "ts", "block": minute, "after": True}
    steps = with_running(steps, "next_purchase", "min", F.when(F.col("purchase"), F.col("ts")), **order)
    click = F.struct(F.col("ts").alias("clicked"), F.col("next_purchase").alias("bought"))
    steps = with_running(steps, "next_click", "min", F.when(F.col("click"), click), **order)
    limit = F.col("ts") + F.expr(f"INTERVAL '{int(hours)}' HOUR")
    return (
        steps.filter("view")
        .groupBy(F.to_date("ts").alias("view_date"), "user_id")
        .agg(
            F.bool_or(F.col("next_click.clicked") <= limit).alias("clicked"),
            F.bool_or(F.col("next_click.bought") <= limit).alias("bought"),
        )
        .groupBy("view_date")
        .agg(
            F.count(F.lit(1)).alias("viewers"),
            F.count_if("clicked").alias("clickers"),
            F.count_if("bought").alias("buyers"),
        )
    )
