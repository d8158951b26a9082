"""What some jobs return, stated as SQL for DuckDB over the same tables (registered as views named
after them). The statements share no expression with the Spark code; the tests compare each job's
rows with its statement's rows."""

from __future__ import annotations


def _trimmed(c: str) -> str:
    return f"nullif(trim({c}, ' '), '')"


def _bigint(c: str) -> str:
    t = _trimmed(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS BIGINT) END"


def _date(c: str) -> str:
    t = _trimmed(c)
    return (f"CASE WHEN regexp_full_match({t}, '(?s)[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([T ].*)?') "
            f"THEN try_cast(regexp_extract({t}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1) AS DATE) END")


def _bool(c: str) -> str:
    t = f"lower({_trimmed(c)})"
    return (f"CASE WHEN {t} IN ('true', 't', 'yes', 'y', '1') THEN true "
            f"WHEN {t} IN ('false', 'f', 'no', 'n', '0') THEN false END")


_TYPES = {
    "videos": [("title", "s"), ("channel_id", "s"), ("channel_link", "s"), ("likes", "i"), ("views", "i"),
               ("comments", "i"), ("duration", "s"), ("date", "d"), ("thumb", "s"), ("family_friend", "b"),
               ("extraction_date", "d")],
    "channels": [("channel_id", "s"), ("channel_name", "s"), ("icon", "s"), ("banner", "s"),
                 ("subscriptions", "i"), ("videos", "i"), ("views", "i"), ("date_creation", "d"),
                 ("channel_location", "s"), ("extraction_date", "d")],
}
_CONVERT = {"s": _trimmed, "i": _bigint, "d": _date, "b": _bool}


def _conformed(table: str, landing: str, keep_day: bool = False) -> str:
    cols = ", ".join(f"{_CONVERT[t](c)} AS {c}" for c, t in _TYPES[table])
    return f"SELECT {'day, ' if keep_day else ''}{cols} FROM {landing}"


def _names(table: str) -> str:
    return ", ".join(c for c, _ in _TYPES[table])


CONFORM_VIDEOS_SQL = _conformed("videos", "video_landing")
CONFORM_CHANNELS_SQL = _conformed("channels", "channel_landing")

GOLD_VIDEOS_SQL = (
    f"SELECT DISTINCT * FROM (SELECT {_names('videos')} FROM video_history "
    f"UNION ALL {CONFORM_VIDEOS_SQL})"
)
_GOLD_CHANNEL_ROWS = (
    f"SELECT DISTINCT * FROM (SELECT {_names('channels')} FROM channel_history "
    f"UNION ALL {CONFORM_CHANNELS_SQL})"
)
GOLD_CHANNELS_SQL = (
    f"SELECT *, subscriptions >= 100000 AS silver_play_button, subscriptions >= 1000000 AS gold_play_button, "
    f"subscriptions >= 10000000 AS diamond_play_button FROM ({_GOLD_CHANNEL_ROWS})"
)

_WITH_GOLD = f"WITH gv AS ({GOLD_VIDEOS_SQL}), gc AS ({GOLD_CHANNELS_SQL})"
_VIDEO_ID = (
    "CASE WHEN strpos(thumb, '/vi/') > 0 AND length(thumb) >= strpos(thumb, '/vi/') + 14 "
    "THEN substr(thumb, strpos(thumb, '/vi/') + 4, 11) END"
)
_GV_ID = f", gvi AS (SELECT *, {_VIDEO_ID} AS video_id FROM gv WHERE {_VIDEO_ID} IS NOT NULL)"

CAPTURE_PICK_SQL = """
WITH ranked AS (
  SELECT url, extraction_date, capture_id, kind, fetched_at,
         count(*) OVER (PARTITION BY url, extraction_date) AS attempts,
         row_number() OVER (PARTITION BY url, extraction_date
                            ORDER BY (html IS NOT NULL) DESC, fetched_at DESC, capture_id DESC) AS rn,
         max(CASE WHEN html IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY url, extraction_date) AS usable
  FROM page_captures)
SELECT url, extraction_date, capture_id, kind, fetched_at, attempts FROM ranked WHERE rn = 1 AND usable = 1
"""

LATE_CAPTURES_SQL = """
SELECT capture_id, kind, url, extraction_date, fetched_at,
       CAST(floor(epoch_us(fetched_at) / 60000000.0
                  - (epoch_us(CAST(extraction_date + INTERVAL 1 DAY AS TIMESTAMP)) / 60000000.0)) AS BIGINT)
         AS minutes_late
FROM page_captures
WHERE epoch_us(fetched_at) >= epoch_us(CAST(extraction_date + INTERVAL 1 DAY AS TIMESTAMP))
"""

CAPTURE_ERRORS_DAILY_SQL = """
SELECT extraction_date, kind,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status = 200 THEN 'ok'
            ELSE 'http_' || CAST(status AS VARCHAR) END AS outcome,
       count(*) AS attempts, count(DISTINCT url) AS urls, count(html) AS with_html
FROM page_captures GROUP BY ALL
"""

FETCH_REDUNDANCY_SQL = """
WITH per_url AS (SELECT extraction_date, kind, url, count(*) AS n FROM page_captures GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY extraction_date, kind ORDER BY n DESC, url) AS rn
           FROM per_url)
SELECT extraction_date, kind, CAST(sum(n) AS BIGINT) AS fetches, count(*) AS urls,
       CAST(sum(n) - count(*) AS BIGINT) AS redundant,
       max(CASE WHEN rn = 1 THEN url END) AS top_url, max(CASE WHEN rn = 1 THEN n END) AS top_fetches
FROM ranked GROUP BY extraction_date, kind
"""

FAILED_TASKS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dag_id, task_id, run_date ORDER BY try_number DESC, attempt_id DESC) AS rn,
         count(*) OVER (PARTITION BY dag_id, task_id, run_date) AS tries,
         max(ended_at) OVER (PARTITION BY dag_id, task_id, run_date) AS last_end
  FROM task_attempts)
SELECT run_date, dag_id, task_id, state AS final_state, tries, last_end
FROM ranked WHERE rn = 1 AND state IS DISTINCT FROM 'success'
"""

RESUME_POINTS_SQL = """
WITH chain(pos, dag_id, task_id) AS (VALUES
  (0, 'daily_extract', 'make_day_folder'), (1, 'daily_extract', 'discover_trending'),
  (2, 'daily_extract', 'extract_videos'), (3, 'daily_extract', 'extract_channels'),
  (4, 'bronze_upload', 'land_files'), (5, 'silver_load', 'bootstrap_tables'),
  (6, 'silver_load', 'load_channels'), (7, 'silver_load', 'load_videos'),
  (8, 'gold_publish', 'publish_channels'), (9, 'gold_publish', 'publish_videos')),
days AS (SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date
         FROM task_attempts),
stats AS (SELECT run_date, dag_id, task_id, bool_or(state = 'success') AS ok, count(*) AS n
          FROM task_attempts GROUP BY ALL),
open AS (SELECT d.run_date, c.pos, c.dag_id, c.task_id, coalesce(s.n, 0) AS attempts
         FROM days d CROSS JOIN chain c
         LEFT JOIN stats s ON s.run_date = d.run_date AND s.dag_id = c.dag_id AND s.task_id = c.task_id
         WHERE NOT coalesce(s.ok, false)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY pos) AS rn FROM open)
SELECT run_date, dag_id, task_id, CAST(attempts AS BIGINT) AS attempts FROM ranked WHERE rn = 1
"""

TOP_CHANNELS_DAILY_SQL = _WITH_GOLD + _GV_ID + """,
counts AS (SELECT extraction_date, channel_id, count(DISTINCT video_id) AS videos FROM gvi
           WHERE channel_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY extraction_date ORDER BY videos DESC) AS INTEGER) AS rank
           FROM counts)
SELECT extraction_date, channel_id, videos, rank FROM ranked WHERE rank <= 10
"""

ENGAGEMENT_RATIOS_SQL = _WITH_GOLD + _GV_ID + """,
pv AS (SELECT video_id, channel_id, extraction_date, max(views) AS views, max(likes) AS likes,
              max(comments) AS comments
       FROM gvi WHERE channel_id IS NOT NULL GROUP BY ALL)
SELECT channel_id, extraction_date, count(*) AS videos, CAST(sum(views) AS BIGINT) AS views_sum,
       CAST(sum(coalesce(likes, 0)) AS BIGINT) AS likes_sum,
       CAST(sum(coalesce(comments, 0)) AS BIGINT) AS comments_sum,
       sum(coalesce(likes, 0)) / sum(views) AS like_rate, sum(coalesce(comments, 0)) / sum(views) AS comment_rate
FROM pv WHERE views IS NOT NULL AND views <> 0 GROUP BY ALL
"""

DURATION_DISTRIBUTION_SQL = _WITH_GOLD + _GV_ID + """,
secs AS (SELECT extraction_date, video_id,
                min(CAST(substr(duration, 1, 2) AS INTEGER) * 3600 + CAST(substr(duration, 4, 2) AS INTEGER) * 60
                    + CAST(substr(duration, 7, 2) AS INTEGER)) AS s
         FROM gvi WHERE regexp_full_match(duration, '[0-9][0-9]:[0-9][0-9]:[0-9][0-9]') GROUP BY ALL)
SELECT extraction_date,
       CASE WHEN s < 60 THEN 'under_1m' WHEN s < 240 THEN '1_4m' WHEN s < 600 THEN '4_10m'
            WHEN s < 1200 THEN '10_20m' WHEN s < 3600 THEN '20_60m' ELSE '60m_plus' END AS band,
       count(*) AS videos
FROM secs GROUP BY ALL
"""

FAMILY_SAFE_SHARE_SQL = _WITH_GOLD + _GV_ID + """,
flags AS (SELECT extraction_date, video_id,
                 CASE WHEN bool_or(family_friend IS TRUE) THEN 'safe'
                      WHEN bool_or(family_friend IS FALSE) THEN 'unsafe' ELSE 'unknown' END AS f
          FROM gvi GROUP BY ALL)
SELECT extraction_date, count(*) AS videos, count(*) FILTER (WHERE f = 'safe') AS safe,
       count(*) FILTER (WHERE f = 'unsafe') AS unsafe, count(*) FILTER (WHERE f = 'unknown') AS unknown,
       CASE WHEN count(*) FILTER (WHERE f <> 'unknown') > 0
            THEN count(*) FILTER (WHERE f = 'safe') / count(*) FILTER (WHERE f <> 'unknown') END AS safe_share
FROM flags GROUP BY ALL
"""

LOCATION_SHARE_SQL = _WITH_GOLD + """,
per_loc AS (SELECT extraction_date, channel_location, count(DISTINCT channel_id) AS channels
            FROM gc WHERE channel_id IS NOT NULL GROUP BY ALL),
per_day AS (SELECT extraction_date, count(DISTINCT channel_id) AS n FROM gc WHERE channel_id IS NOT NULL GROUP BY ALL)
SELECT l.extraction_date, l.channel_location, l.channels, l.channels / d.n AS share
FROM per_loc l JOIN per_day d USING (extraction_date)
"""

CHANNEL_AGE_AT_TRENDING_SQL = _WITH_GOLD + """,
c AS (SELECT * FROM gc WHERE channel_id IS NOT NULL),
f AS (SELECT channel_id, min(extraction_date) AS first_seen, min(date_creation) AS created FROM c GROUP BY ALL)
SELECT f.channel_id, f.first_seen, f.created, CAST(f.first_seen - f.created AS INTEGER) AS age_days,
       (SELECT max(subscriptions) FROM c WHERE c.channel_id = f.channel_id AND c.extraction_date = f.first_seen)
         AS subscriptions
FROM f
"""

CHANNEL_DAY_SUMMARY_SQL = _WITH_GOLD + _GV_ID + """,
rows_ AS (SELECT * FROM gvi WHERE channel_id IS NOT NULL),
pv AS (SELECT channel_id, extraction_date, video_id, max(views) AS v FROM rows_ GROUP BY ALL),
agg AS (SELECT channel_id, extraction_date, count(*) AS videos, CAST(sum(coalesce(v, 0)) AS BIGINT) AS total_views,
               max(v) AS max_views FROM pv GROUP BY ALL),
links AS (SELECT channel_id, extraction_date, bool_and(channel_link IS NULL) AS handle_only FROM rows_ GROUP BY ALL)
SELECT a.*, l.handle_only FROM agg a JOIN links l USING (channel_id, extraction_date)
"""

RECAPTURE_CHANGES_SQL = _WITH_GOLD + _GV_ID + """
SELECT video_id, extraction_date, count(*) AS versions, min(views) AS min_views, max(views) AS max_views
FROM gvi GROUP BY ALL HAVING count(*) >= 2
"""

CHANNEL_DAILY_GROWTH_SQL = _WITH_GOLD + """,
d AS (SELECT channel_id, extraction_date, max(subscriptions) AS s FROM gc
      WHERE channel_id IS NOT NULL AND subscriptions IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(extraction_date) OVER w AS prev_date, lag(s) OVER w AS prev_s FROM d
      WINDOW w AS (PARTITION BY channel_id ORDER BY extraction_date))
SELECT channel_id, extraction_date, s AS subscriptions, prev_date, s - prev_s AS delta,
       (s - prev_s) / CAST(extraction_date - prev_date AS DOUBLE) AS daily_rate
FROM l
"""

TIER_CROSSINGS_SQL = _WITH_GOLD + """,
d AS (SELECT channel_id, extraction_date, max(subscriptions) AS s FROM gc
      WHERE channel_id IS NOT NULL AND subscriptions IS NOT NULL GROUP BY ALL),
t AS (SELECT *, CASE WHEN s >= 10000000 THEN 3 WHEN s >= 1000000 THEN 2 WHEN s >= 100000 THEN 1 ELSE 0 END AS tier
      FROM d),
l AS (SELECT *, lag(extraction_date) OVER w AS prev_date, lag(tier) OVER w AS prev_tier FROM t
      WINDOW w AS (PARTITION BY channel_id ORDER BY extraction_date))
SELECT channel_id, extraction_date, prev_date, CAST(prev_tier AS INTEGER) AS from_tier, CAST(tier AS INTEGER) AS to_tier
FROM l WHERE prev_date IS NOT NULL AND prev_tier <> tier
"""

VIDEO_DAILY_DELTAS_SQL = _WITH_GOLD + _GV_ID + """,
d AS (SELECT video_id, extraction_date, max(views) AS views, max(likes) AS likes, max(comments) AS comments
      FROM gvi GROUP BY ALL)
SELECT video_id, extraction_date, views, likes, comments, lag(extraction_date) OVER w AS prev_date,
       views - lag(views) OVER w AS views_delta, likes - lag(likes) OVER w AS likes_delta,
       comments - lag(comments) OVER w AS comments_delta
FROM d WINDOW w AS (PARTITION BY video_id ORDER BY extraction_date)
"""

TRENDING_STREAKS_SQL = _WITH_GOLD + _GV_ID + """,
d AS (SELECT DISTINCT video_id, extraction_date FROM gvi),
g AS (SELECT *, extraction_date - CAST(row_number() OVER (PARTITION BY video_id ORDER BY extraction_date) AS INTEGER)
                  AS grp FROM d)
SELECT video_id, min(extraction_date) AS streak_start, max(extraction_date) AS streak_end,
       CAST(max(extraction_date) - min(extraction_date) + 1 AS INTEGER) AS days
FROM g GROUP BY video_id, grp
"""

FIRST_TRENDING_SQL = _WITH_GOLD + _GV_ID + """,
f AS (SELECT video_id, min(extraction_date) AS first_seen, min(date) AS publish_date FROM gvi GROUP BY ALL)
SELECT f.video_id, f.first_seen, f.publish_date, CAST(f.first_seen - f.publish_date AS INTEGER) AS lag_days,
       (SELECT min(channel_id) FROM gvi WHERE gvi.video_id = f.video_id AND gvi.extraction_date = f.first_seen)
         AS channel_id
FROM f
"""

VIDEO_LATEST_SQL = _WITH_GOLD + _GV_ID + """,
f AS (SELECT video_id, min(extraction_date) AS first_seen, max(extraction_date) AS last_seen,
             count(DISTINCT extraction_date) AS days_seen FROM gvi GROUP BY ALL)
SELECT f.*, (SELECT max(views) FROM gvi WHERE gvi.video_id = f.video_id AND gvi.extraction_date = f.last_seen)
         AS views
FROM f
"""

TITLE_TERMS_SQL = _WITH_GOLD + _GV_ID + r""",
t AS (SELECT extraction_date, video_id,
             unnest(regexp_split_to_array(
               lower(replace(replace(replace(replace(replace(title, '&amp;', '&'), '&quot;', '"'), '&#39;', ''''),
                                     '&lt;', '<'), '&gt;', '>')),
               '[^\p{L}\p{N}]+')) AS term
      FROM gvi WHERE title IS NOT NULL)
SELECT extraction_date, term, count(DISTINCT video_id) AS videos FROM t WHERE length(term) >= 3 GROUP BY ALL
"""

NULL_PROFILE_DAILY_SQL = _WITH_GOLD + """,
v AS (UNPIVOT (SELECT extraction_date, count(*) AS rows_,
                      count(*) - count(title) AS title, count(*) - count(channel_id) AS channel_id,
                      count(*) - count(channel_link) AS channel_link, count(*) - count(likes) AS likes,
                      count(*) - count(views) AS views, count(*) - count(comments) AS comments,
                      count(*) - count(duration) AS duration, count(*) - count(date) AS date,
                      count(*) - count(thumb) AS thumb, count(*) - count(family_friend) AS family_friend
               FROM gv GROUP BY extraction_date)
      ON title, channel_id, channel_link, likes, views, comments, duration, date, thumb, family_friend
      INTO NAME column_name VALUE nulls),
c AS (UNPIVOT (SELECT extraction_date, count(*) AS rows_,
                      count(*) - count(channel_id) AS channel_id, count(*) - count(channel_name) AS channel_name,
                      count(*) - count(icon) AS icon, count(*) - count(banner) AS banner,
                      count(*) - count(subscriptions) AS subscriptions, count(*) - count(videos) AS videos,
                      count(*) - count(views) AS views, count(*) - count(date_creation) AS date_creation,
                      count(*) - count(channel_location) AS channel_location
               FROM gc GROUP BY extraction_date)
      ON channel_id, channel_name, icon, banner, subscriptions, videos, views, date_creation, channel_location
      INTO NAME column_name VALUE nulls)
SELECT 'videos' AS table_name, extraction_date, column_name, rows_ AS rows, nulls, nulls / rows_ AS null_share FROM v
UNION ALL
SELECT 'channels', extraction_date, column_name, rows_, nulls, nulls / rows_ FROM c
"""

VIDEO_CHANNEL_ENRICH_SQL = _WITH_GOLD + """
SELECT gv.*, gc.channel_name, gc.subscriptions, gc.channel_location
FROM gv LEFT JOIN gc ON gv.channel_id = gc.channel_id AND gv.extraction_date = gc.extraction_date
"""

PENDING_DAYS_SQL = f"""
WITH bv AS ({_conformed('videos', 'video_landing', keep_day=True)}),
bc AS ({_conformed('channels', 'channel_landing', keep_day=True)}),
hv AS (SELECT {_names('videos')}, count(*) AS h FROM video_history GROUP BY ALL),
hc AS (SELECT {_names('channels')}, count(*) AS h FROM channel_history GROUP BY ALL),
cv AS (SELECT day, {_names('videos')}, count(*) AS b FROM bv GROUP BY ALL),
cc AS (SELECT day, {_names('channels')}, count(*) AS b FROM bc GROUP BY ALL),
nv AS (SELECT cv.day, cv.b, coalesce(hv.h, 0) AS h FROM cv LEFT JOIN hv ON
       {' AND '.join(f'cv.{c} IS NOT DISTINCT FROM hv.{c}' for c, _ in _TYPES['videos'])}),
nc AS (SELECT cc.day, cc.b, coalesce(hc.h, 0) AS h FROM cc LEFT JOIN hc ON
       {' AND '.join(f'cc.{c} IS NOT DISTINCT FROM hc.{c}' for c, _ in _TYPES['channels'])}),
u AS (SELECT 'videos' AS table_name, * FROM nv UNION ALL SELECT 'channels', * FROM nc)
SELECT table_name, day, CAST(sum(b) AS BIGINT) AS landed_rows, CAST(sum(greatest(b - h, 0)) AS BIGINT) AS new_rows
FROM u GROUP BY ALL HAVING sum(greatest(b - h, 0)) > 0
"""


def _silver_load(table: str, history: str, landing: str) -> str:
    names = _names(table)
    return f"""
WITH b AS ({_conformed(table, landing, keep_day=True)}),
need AS (SELECT {names}, max(n) AS need FROM (SELECT day, {names}, count(*) AS n FROM b GROUP BY ALL) GROUP BY ALL),
have AS (SELECT {names}, count(*) AS have FROM {history} GROUP BY ALL),
extra AS (SELECT need.*, need.need - coalesce(have.have, 0) AS k FROM need LEFT JOIN have ON
          {' AND '.join(f'need.{c} IS NOT DISTINCT FROM have.{c}' for c, _ in _TYPES[table])})
SELECT {names} FROM {history}
UNION ALL
SELECT {names} FROM extra, range(k) WHERE k > 0
"""


SILVER_LOAD_VIDEOS_SQL = _silver_load("videos", "video_history", "video_landing")
SILVER_LOAD_CHANNELS_SQL = _silver_load("channels", "channel_history", "channel_landing")

BRONZE_LANDING_SQL = """
SELECT 'videos' AS table_name, day, count(*) AS rows, 11 AS n_columns FROM video_landing GROUP BY day
UNION ALL
SELECT 'channels', day, count(*), 10 FROM channel_landing GROUP BY day
"""

GOLD_DAY_REFRESH_SQL = f"SELECT * FROM ({GOLD_CHANNELS_SQL}) WHERE extraction_date = DATE '2025-06-01'"

CSV_EXPORT_SQL = (
    "SELECT nullif(title, '') AS title, nullif(channel_id, '') AS channel_id, "
    "nullif(channel_link, '') AS channel_link, likes, views, comments, nullif(duration, '') AS duration, "
    f"date, nullif(thumb, '') AS thumb, family_friend, extraction_date FROM ({GOLD_VIDEOS_SQL})"
)

LANDING_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, day, extraction_date, '{c}' AS column_name, "
    f"{c} AS raw_value FROM {landing} WHERE {_trimmed(c)} IS NOT NULL AND ({_CONVERT[t](c)}) IS NULL"
    for table, landing in (("videos", "video_landing"), ("channels", "channel_landing"))
    for c, t in _TYPES[table] if t != "s"
)

SILVER_BOOTSTRAP_SQL = """
WITH cols(table_name, position, column_name, data_type) AS (VALUES
  ('videos', 1, 'title', 'string'), ('videos', 2, 'channel_id', 'string'), ('videos', 3, 'channel_link', 'string'),
  ('videos', 4, 'likes', 'bigint'), ('videos', 5, 'views', 'bigint'), ('videos', 6, 'comments', 'bigint'),
  ('videos', 7, 'duration', 'string'), ('videos', 8, 'date', 'date'), ('videos', 9, 'thumb', 'string'),
  ('videos', 10, 'family_friend', 'boolean'), ('videos', 11, 'extraction_date', 'date'),
  ('channels', 1, 'channel_id', 'string'), ('channels', 2, 'channel_name', 'string'), ('channels', 3, 'icon', 'string'),
  ('channels', 4, 'banner', 'string'), ('channels', 5, 'subscriptions', 'bigint'), ('channels', 6, 'videos', 'bigint'),
  ('channels', 7, 'views', 'bigint'), ('channels', 8, 'date_creation', 'date'),
  ('channels', 9, 'channel_location', 'string'), ('channels', 10, 'extraction_date', 'date'))
SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type,
       CASE table_name WHEN 'videos' THEN (SELECT count(*) FROM video_history)
                       ELSE (SELECT count(*) FROM channel_history) END AS rows
FROM cols
"""

PAGE_ARCHIVE_SQL = "SELECT capture_id, kind, url, html, status, error, extraction_date, fetched_at FROM page_captures"

CRAWL_WINDOW_SQL = """
SELECT extraction_date, kind, count(*) AS fetches, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 60000000.0 AS window_minutes,
       CASE WHEN max(fetched_at) > min(fetched_at)
            THEN count(*) / ((epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 60000000.0) END
         AS fetches_per_minute,
       count(*) FILTER (WHERE fetched_at >= CAST(extraction_date + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC')
         AS late_fetches
FROM page_captures GROUP BY ALL
"""

SCHEDULE_OVERRUNS_SQL = """
WITH slots(dag_id, start_min, deadline_min) AS (VALUES
  ('daily_extract', 0, 15), ('bronze_upload', 15, 30), ('silver_load', 30, 45), ('gold_publish', 45, 1440)),
runs AS (SELECT run_date, dag_id, count(*) AS attempts, min(started_at) AS first_start, max(ended_at) AS last_end
         FROM task_attempts WHERE started_at IS NOT NULL GROUP BY ALL)
SELECT r.run_date, r.dag_id, r.attempts, r.first_start, r.last_end,
       (epoch_us(r.last_end) - epoch_us(r.first_start)) / 60000000.0 AS minutes,
       (epoch_us(r.first_start) - epoch_us(CAST(r.run_date + INTERVAL 1 DAY AS TIMESTAMP))) / 60000000.0
         - s.start_min AS start_delay_minutes,
       (epoch_us(r.last_end) - epoch_us(CAST(r.run_date + INTERVAL 1 DAY AS TIMESTAMP))) / 60000000.0
         > s.deadline_min AS overran
FROM runs r JOIN slots s USING (dag_id)
"""

ORACLES: dict[str, str] = {
    "crawl_window": CRAWL_WINDOW_SQL,
    "schedule_overruns": SCHEDULE_OVERRUNS_SQL,
    "conform_videos": CONFORM_VIDEOS_SQL,
    "conform_channels": CONFORM_CHANNELS_SQL,
    "gold_videos": GOLD_VIDEOS_SQL,
    "gold_channels": GOLD_CHANNELS_SQL,
    "gold_day_refresh": GOLD_DAY_REFRESH_SQL,
    "csv_export": CSV_EXPORT_SQL,
    "capture_pick": CAPTURE_PICK_SQL,
    "late_captures": LATE_CAPTURES_SQL,
    "capture_errors_daily": CAPTURE_ERRORS_DAILY_SQL,
    "fetch_redundancy": FETCH_REDUNDANCY_SQL,
    "failed_tasks": FAILED_TASKS_SQL,
    "resume_points": RESUME_POINTS_SQL,
    "top_channels_daily": TOP_CHANNELS_DAILY_SQL,
    "engagement_ratios": ENGAGEMENT_RATIOS_SQL,
    "duration_distribution": DURATION_DISTRIBUTION_SQL,
    "family_safe_share": FAMILY_SAFE_SHARE_SQL,
    "location_share": LOCATION_SHARE_SQL,
    "channel_age_at_trending": CHANNEL_AGE_AT_TRENDING_SQL,
    "channel_day_summary": CHANNEL_DAY_SUMMARY_SQL,
    "recapture_changes": RECAPTURE_CHANGES_SQL,
    "channel_daily_growth": CHANNEL_DAILY_GROWTH_SQL,
    "tier_crossings": TIER_CROSSINGS_SQL,
    "video_daily_deltas": VIDEO_DAILY_DELTAS_SQL,
    "trending_streaks": TRENDING_STREAKS_SQL,
    "first_trending": FIRST_TRENDING_SQL,
    "title_terms": TITLE_TERMS_SQL,
    "null_profile_daily": NULL_PROFILE_DAILY_SQL,
    "video_channel_enrich": VIDEO_CHANNEL_ENRICH_SQL,
    "pending_days": PENDING_DAYS_SQL,
    "silver_load_videos": SILVER_LOAD_VIDEOS_SQL,
    "silver_load_channels": SILVER_LOAD_CHANNELS_SQL,
    "bronze_landing": BRONZE_LANDING_SQL,
    "landing_quarantine": LANDING_QUARANTINE_SQL,
    "silver_bootstrap": SILVER_BOOTSTRAP_SQL,
    "page_archive": PAGE_ARCHIVE_SQL,
}
