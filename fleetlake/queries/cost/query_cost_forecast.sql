WITH costs AS (SELECT *, cost_date - min(cost_date) OVER () AS day FROM ${stream_query_cost}),
history AS (
    SELECT origin, unnest(range((SELECT max(day) + 1 FROM costs))) AS day
    FROM (SELECT DISTINCT origin FROM costs)
),
lines AS (
    SELECT origin, avg(coalesce(estimated_cost, 0)) AS mean_cost, max(day) - avg(day) AS half,
           if(count(*) > 1, regr_slope(coalesce(estimated_cost, 0), day), 0) AS slope_usd
    FROM history LEFT JOIN costs USING (origin, day)
    GROUP BY origin
)
SELECT origin, (SELECT max(cost_date) FROM costs) + ahead::INT AS forecast_date,
       mean_cost + slope_usd * (half + ahead) AS forecast_usd, slope_usd
FROM (SELECT *, unnest(range(1, 31)) AS ahead FROM lines)
