SELECT if(event_date < ${latest_delivery} - 90, 'cold', 'hot') AS tier,
       date_trunc('month', event_date)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT event_date) AS day_count
FROM ${silver_readings}
GROUP BY tier, month_start
