-- uses: cleaned_columns
SELECT column_name, count(*)::INT AS table_count, string_agg(table_name, ',' ORDER BY table_name) AS table_list
FROM (SELECT table_name, unnest(string_split(column_list, ',')) AS column_name FROM cleaned_columns)
GROUP BY column_name
