WITH sizes AS (
    SELECT table_name, coalesce(sum(file_size_bytes), 0)::BIGINT AS live_bytes
    FROM ${current_snapshots} LEFT JOIN cold_manifests USING (snapshot_id)
    GROUP BY table_name
),
offers AS (
    SELECT *, unnest(['standard', 'nearline', 'coldline', 'archive']) AS storage_class,
           unnest([0.020, 0.010, 0.004, 0.0012]) AS store_price,
           unnest([0, 0.01, 0.02, 0.05]) AS read_price, unnest(range(4)) AS place
    FROM sizes
)
SELECT table_name, storage_class, live_bytes,
       live_bytes / 2 ** 30 * 40 * (store_price + read_price / 9) AS monthly_usd,
       row_number() OVER (PARTITION BY table_name ORDER BY monthly_usd, place) = 1 AS cheapest
FROM offers
