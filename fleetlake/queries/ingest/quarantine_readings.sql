SELECT * EXCLUDE (event_date, plausible)
FROM ${classified_readings}
WHERE quarantine_reason IS NOT NULL
