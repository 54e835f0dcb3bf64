SELECT parsed, ts::DATE AS day, kind, count(*) AS n_lines FROM console_lines GROUP BY ALL
