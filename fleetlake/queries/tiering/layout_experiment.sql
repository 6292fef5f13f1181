SELECT unnest(['flat', 'by_day', 'clustered']) AS layout, device_id, hr_avg, steps
FROM ${device_week_summary}
WHERE week_start = ${latest_delivery} - 6
