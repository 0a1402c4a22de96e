WITH cells AS (
    SELECT 'pos_transactions' AS table_name, column_name, cell
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM pos_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pos_lines' AS table_name, column_name, cell
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM pos_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'item_records' AS table_name, column_name, cell
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM item_records)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), frequencies AS (
    SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, NULL, 0 FROM information_schema.columns
    WHERE table_name IN ('pos_transactions', 'pos_lines', 'item_records')
)
SELECT table_name, column_name, CAST(sum(n) AS BIGINT) AS n_rows,
       max(if(cell IS NULL, n, 0)) AS n_nulls, count(cell) AS n_distinct,
       max(if(cell IS NULL, 0, n)) AS top_count
FROM frequencies
GROUP BY ALL
