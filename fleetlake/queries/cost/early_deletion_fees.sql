WITH offers AS (
    SELECT table_name, size_bytes,
           (epoch_us(TIMESTAMPTZ '2026-06-27 09:00:00+00') - epoch_us(modified_at)) / 864e8 AS age,
           unnest(['nearline', 'coldline', 'archive']) AS storage_class,
           unnest([30, 90, 365]) AS stay, unnest([0.010, 0.004, 0.0012]) AS price
    FROM ${orphan_files}
)
SELECT table_name, storage_class, count(*) AS files, count(*) - count(age) AS unknown_age_files,
       count(*) FILTER (age < stay) AS early_files,
       sum(if(age < stay, size_bytes, 0))::BIGINT AS early_bytes,
       sum(if(age < stay, size_bytes / 2 ** 30 * price * (stay - age) / 30, 0)) AS fee_usd
FROM offers
GROUP BY ALL
