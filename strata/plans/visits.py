"""Visits of users, and how far each gets from viewing through clicking to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Neighbouring events of a visit lie at most so many hours apart.
GAP_HOURS = 6

# Events of one span of GAP_HOURS are always in one visit, so a user's visits are
# found among spans, of which the calendar allows few, and no task sorts all
# events of a busy user.  A funnel can enter a span at any step: it is followed
# from the first view, from the first click and from the first purchase on.
VISITS_SQL = """
WITH e AS (
  SELECT user_id, ts, event_type, floor(unix_micros(ts::timestamp) / ({hours} * 3600000000L)) AS span
  FROM (SELECT DISTINCT * FROM {events}) WHERE user_id IS NOT NULL AND ts IS NOT NULL),
viewed AS (
  SELECT *, min(CASE WHEN event_type = 'view' THEN ts END) OVER s AS view, min(CASE WHEN event_type = 'click' THEN ts END) OVER s AS click
  FROM e WINDOW s AS (PARTITION BY user_id, span)),
clicked AS (
  SELECT *, min(CASE WHEN event_type = 'click' AND ts > view THEN ts END) OVER (PARTITION BY user_id, span) AS view_click FROM viewed),
spans AS (
  SELECT user_id, span, min(ts) AS first, max(ts) AS last, count(*) AS events,
         min(view) AS view, min(view_click) AS view_click, min(click) AS click,
         min(ts) FILTER (WHERE event_type = 'purchase' AND ts > view_click) AS view_purchase,
         min(ts) FILTER (WHERE event_type = 'purchase' AND ts > click) AS click_purchase,
         min(ts) FILTER (WHERE event_type = 'purchase') AS purchase
  FROM clicked GROUP BY user_id, span),
starts AS (
  SELECT *, coalesce(first > lag(last) OVER (PARTITION BY user_id ORDER BY span) + INTERVAL {hours} HOURS, true) AS is_new FROM spans),
numbered AS (SELECT *, count_if(is_new) OVER (PARTITION BY user_id ORDER BY span) AS visit FROM starts),
from_view AS (SELECT *, min(view) OVER (PARTITION BY user_id, visit) AS first_view FROM numbered),
to_click AS (
  SELECT *, CASE WHEN view = first_view THEN view_click WHEN first > first_view THEN click END AS next_click,
         CASE WHEN view = first_view THEN view_purchase WHEN first > first_view THEN click_purchase END AS next_purchase
  FROM from_view),
from_click AS (SELECT *, min(next_click) OVER (PARTITION BY user_id, visit) AS first_click FROM to_click)
SELECT user_id, min(first) AS visit_start, max(last) AS visit_end, sum(events) AS event_count,
       CASE WHEN min(bought) IS NOT NULL THEN 3 WHEN min(first_click) IS NOT NULL THEN 2 WHEN min(first_view) IS NOT NULL THEN 1 ELSE 0 END AS steps_reached,
       min(bought) AS purchased_at
FROM (SELECT *, CASE WHEN next_click = first_click THEN next_purchase WHEN first > first_click THEN purchase END AS bought FROM from_click)
GROUP BY user_id, visit
"""


def visits_of(events: DataFrame) -> DataFrame:
    """One row per visit: when it was, its events, and how many steps of the funnel it completes.

    Steps are view, click and purchase, each strictly later than the one before.
    Events without a user or a time are left out, and equal rows count once.
    """
    return events.sparkSession.sql(VISITS_SQL.replace("{hours}", str(GAP_HOURS)), events=events)


def visit_funnels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits of all users with their funnels."""
    return visits_of(spark.read.parquet(f"{source_dir.rstrip('/')}/events.parquet"))


# DuckDB statement that finds the same visits event by event.
VISIT_FUNNELS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 6 HOUR, true) AS is_new FROM e),
v AS (SELECT *, sum(is_new::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM s),
a AS (SELECT *, min(ts) FILTER (event_type = 'view') OVER (PARTITION BY user_id, visit) AS t1 FROM v),
b AS (SELECT *, min(ts) FILTER (event_type = 'click' AND ts > t1) OVER (PARTITION BY user_id, visit) AS t2 FROM a),
c AS (SELECT *, min(ts) FILTER (event_type = 'purchase' AND ts > t2) OVER (PARTITION BY user_id, visit) AS t3 FROM b)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS event_count,
       ((min(t1) IS NOT NULL)::INT + (min(t2) IS NOT NULL)::INT + (min(t3) IS NOT NULL)::INT)::INT AS steps_reached, min(t3) AS purchased_at
FROM c GROUP BY user_id, visit
"""
