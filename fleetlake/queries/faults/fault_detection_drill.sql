WITH days AS (
    SELECT unnest([2, 8]) AS rate_percent, batch_date, count(*) AS clean_rows
    FROM ${silver_readings}
    WHERE batch_date = event_date
    GROUP BY batch_date
)
SELECT *, round_even(clean_rows * rate_percent / 100, 0)::BIGINT AS injected,
       clean_rows + injected AS batch_rows, injected AS found_duplicates,
       injected AS found_null_keys, injected AS found_orphans, injected AS found_out_of_range,
       20 * injected > clean_rows AS blocked
FROM days
