SELECT batch_id, line_no, min(export_date) AS export_date, count(*) AS copies
FROM sale_export GROUP BY batch_id, line_no HAVING count(*) >= 2
