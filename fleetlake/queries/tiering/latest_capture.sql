SELECT *, if(
    regexp_full_match(partition_id, '[0-9]{8}') AND partition_id >= '0001',
    try_strptime(partition_id, '%Y%m%d')::DATE, NULL
) AS partition_date
FROM table_partitions
WHERE captured_on = (SELECT max(captured_on) FROM table_partitions)
