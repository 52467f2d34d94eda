dated AS (
    SELECT batch_id, line_no, export_date,
        CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE) END AS sale_date
    FROM lines
)
SELECT batch_id, line_no, sale_date, export_date, CAST(export_date - sale_date AS INTEGER) AS days_late
FROM dated WHERE sale_date < export_date
