-- The fewest dependency edges from each table to every table that it leads to, itself included.
WITH RECURSIVE edges AS (
    SELECT DISTINCT unnest(referenced_tables) AS source, destination_table AS target
    FROM query_jobs
    WHERE state = 'DONE' AND error_reason IS NULL AND destination_table IS NOT NULL
),
names AS (SELECT source AS name FROM edges UNION SELECT destination_table FROM query_jobs),
levels(upstream, hops, frontier, seen) AS (
    SELECT name, 0, [name], [name] FROM names WHERE name IS NOT NULL
    UNION ALL
    SELECT upstream, hops + 1, list(DISTINCT target), seen || list(DISTINCT target)
    FROM (SELECT *, unnest(frontier) AS source FROM levels) JOIN edges USING (source)
    WHERE NOT list_contains(seen, target)
    GROUP BY upstream, hops, seen
)
SELECT upstream, unnest(frontier) AS downstream, hops FROM levels
