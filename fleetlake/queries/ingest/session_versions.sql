-- Each delivery's row per session id, with the first later delivery that replaces it.
WITH winners AS (
    SELECT *
    FROM ${timed_sessions}
    WHERE batch_date - start_date BETWEEN 0 AND 7
    QUALIFY row_number() OVER (
        PARTITION BY session_id, batch_date
        ORDER BY started_at, ended_at NULLS LAST, device_id NULLS LAST, kind NULLS LAST
    ) = 1
)
SELECT *, (
    SELECT min(later.batch_date)
    FROM winners later
    WHERE later.session_id = w.session_id
      AND later.batch_date > w.batch_date
      AND w.start_date >= later.batch_date - 7
) AS replaced_on
FROM winners w
