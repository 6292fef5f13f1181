SELECT * EXCLUDE (plausible, quarantine_reason)
FROM ${classified_readings}
WHERE quarantine_reason IS NULL
