"""Jobs over site events (``events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import events
from batchlens.sources.tables import read_table


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of each day's viewing users, how many click and then buy within 24 hours."""
    return events.purchase_funnel(read_table(spark, tables_dir, "events"))


PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
, views AS (SELECT user_id, ts FROM e WHERE event_type = 'view')
, clicks AS (
  SELECT v.user_id, v.ts AS viewed, c.ts AS clicked FROM views v JOIN e c
    ON c.user_id = v.user_id AND c.event_type = 'click' AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR
), buys AS (
  SELECT c.user_id, c.viewed FROM clicks c JOIN e p
    ON p.user_id = c.user_id AND p.event_type = 'purchase' AND p.ts > c.clicked AND p.ts <= c.viewed + INTERVAL 24 HOUR
)
SELECT view_date, viewers, coalesce(clickers, 0) AS clickers, coalesce(buyers, 0) AS buyers
FROM (SELECT CAST(ts AS DATE) AS view_date, count(DISTINCT user_id) AS viewers FROM views GROUP BY 1)
LEFT JOIN (SELECT CAST(viewed AS DATE) AS view_date, count(DISTINCT user_id) AS clickers FROM clicks GROUP BY 1) USING (view_date)
LEFT JOIN (SELECT CAST(viewed AS DATE) AS view_date, count(DISTINCT user_id) AS buyers FROM buys GROUP BY 1) USING (view_date)
"""
