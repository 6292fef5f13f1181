WITH due AS (
    SELECT *, (row_number() OVER (PARTITION BY table_name ORDER BY partition_date) + 6) // 7
                  AS chunk_no
    FROM ${latest_capture}
    WHERE dataset = 'silver' AND partition_date < captured_on - 90
)
SELECT table_name, partition_date, chunk_no, min(partition_date) OVER chunk AS chunk_first,
       max(partition_date) OVER chunk AS chunk_last, total_rows
FROM due
WINDOW chunk AS (PARTITION BY table_name, chunk_no)
