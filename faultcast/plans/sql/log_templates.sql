SELECT template, count(*) AS n_lines, min(event_id) AS first_event_id
FROM console_lines WHERE line IS NOT NULL GROUP BY template
