-- uses: raw_cells
WITH counted AS (
    SELECT table_name, column_name, data_type, cell, count(cell) AS copies, TRY_CAST(cell AS BIGINT) AS number
    FROM raw_cells GROUP BY ALL
)
SELECT table_name, column_name,
       CASE WHEN data_type = 'string' THEN coalesce(sum(strlen(cell) * copies), 0)
            WHEN data_type IN ('int', 'date') THEN 4 * sum(copies)
            ELSE 8 * sum(copies) END::BIGINT AS raw_bytes,
       CASE WHEN data_type = 'string' THEN coalesce(sum(strlen(cell)), 0)
                + sum(copies) * CASE WHEN count(cell) <= 127 THEN 1 WHEN count(cell) <= 32767 THEN 2 ELSE 4 END
            WHEN data_type IN ('int', 'bigint') THEN sum(copies)
                * CASE WHEN min(number) >= -32768 AND max(number) <= 32767 THEN 2
                       WHEN min(number) >= -2147483648 AND max(number) <= 2147483647 THEN 4 ELSE 8 END
            ELSE raw_bytes END::BIGINT AS compact_bytes
FROM counted
GROUP BY table_name, column_name, data_type
