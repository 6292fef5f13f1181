SELECT workload, run_mode, count(*) AS runs,
       trunc(median((epoch_us(end_time) - epoch_us(start_time)) // 1000))::BIGINT AS median_ms,
       trunc(median(coalesce(total_slot_ms, 0)))::BIGINT AS median_slot_ms
FROM ${finished_queries}
WHERE error_reason IS NULL AND workload IS NOT NULL AND run_mode IS NOT NULL
  AND start_time IS NOT NULL AND end_time IS NOT NULL
GROUP BY workload, run_mode
