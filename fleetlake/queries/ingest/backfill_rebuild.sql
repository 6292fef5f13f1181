WITH whole AS (
    SELECT min(dt) AS first_day, max(dt) AS last_day, count(*) AS total,
           count(*) FILTER (device_id IS NOT NULL AND ts IS NOT NULL) AS keyed,
           count(DISTINCT (device_id, ts)) FILTER (device_id IS NOT NULL AND ts IS NOT NULL) AS keys
    FROM bronze_readings
),
readings AS (FROM ${backfilled_readings}),
sessions AS (
    SELECT s.*
    FROM ${timed_sessions} s JOIN whole
      ON batch_date BETWEEN first_day AND last_day AND start_date BETWEEN first_day - 7 AND last_day
    QUALIFY row_number() OVER (
        PARTITION BY session_id
        ORDER BY started_at, ended_at NULLS LAST, device_id NULLS LAST, kind NULLS LAST
    ) = 1
)
SELECT * REPLACE (coalesce(sleep_minutes, 0) AS sleep_minutes)
FROM ${user_day_activity}
WHERE (SELECT 20 * (keyed - keys) <= keyed AND 20 * (total - keyed) <= total FROM whole)
