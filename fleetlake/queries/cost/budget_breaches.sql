WITH verdicts AS (
    SELECT cost_date, month_to_date_usd AS spend,
           unnest(['actual_50', 'actual_100', 'forecast_100']) AS rule,
           unnest([spend >= 0.5, spend >= 1,
                   spend / day(cost_date) * day(last_day(cost_date)) >= 1]) AS tripped
    FROM ${month_to_date_cost}
)
SELECT date_trunc('month', cost_date)::DATE AS month_start, rule,
       min(cost_date) FILTER (tripped) AS breach_date,
       arg_min(spend, cost_date) FILTER (tripped) AS spend_usd
FROM verdicts
GROUP BY ALL
