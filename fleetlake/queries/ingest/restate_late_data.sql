WITH runs AS (
    SELECT ${latest_delivery} - back::INT AS as_of, ${latest_delivery} AS owners_on
    FROM range(2) AS days(back)
),
versions AS (FROM ${user_metrics_by_run} WHERE metric_date < ${latest_delivery}),
was AS (SELECT * EXCLUDE (as_of) FROM versions WHERE as_of < ${latest_delivery}),
changed AS (
    SELECT * EXCLUDE (as_of) FROM versions WHERE as_of = ${latest_delivery}
    EXCEPT FROM was
)
SELECT c.user_id, c.metric_date, if(was.metric_date IS NULL, 'inserted', 'updated') AS change,
       was.steps AS old_steps, was.hr_avg AS old_hr_avg, was.sleep_minutes AS old_sleep_minutes,
       c.steps, c.hr_avg, c.sleep_minutes
FROM changed c
LEFT JOIN was ON was.user_id IS NOT DISTINCT FROM c.user_id AND was.metric_date = c.metric_date
