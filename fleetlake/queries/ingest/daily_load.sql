WITH runs AS (
    SELECT as_of, as_of AS owners_on
    FROM (SELECT ${latest_delivery} - back::INT AS as_of FROM range(3) AS days(back))
    WHERE as_of NOT IN (SELECT batch_date FROM ${quality_gate} WHERE blocked)
)
SELECT * EXCLUDE (as_of), as_of AS published_on
FROM ${user_metrics_by_run}
WHERE as_of - metric_date <= 7
QUALIFY as_of = max(as_of) OVER (PARTITION BY user_id, metric_date)
