WITH checked AS (
    SELECT *, CASE WHEN _corrupt_record IS NOT NULL THEN 'corrupt'
        WHEN event_id IS NULL OR device_id IS NULL OR ts IS NULL THEN 'incomplete' END AS defect
    FROM export_records
), decided AS (
    SELECT ts, coalesce(defect, CASE row_number() OVER (PARTITION BY defect, event_id ORDER BY ts)
        WHEN 1 THEN 'stored' ELSE 'repeat' END) AS outcome
    FROM checked
)
SELECT outcome, CASE WHEN outcome = 'stored' THEN ts::DATE END AS day, count(*) AS n_lines
FROM decided GROUP BY ALL
