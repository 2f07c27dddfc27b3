SELECT sheet, basin_id, sector, count(*) AS n_lines, list(line ORDER BY line) AS lines
FROM flux_sheets WHERE line BETWEEN 1 AND 19 AND sector IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
