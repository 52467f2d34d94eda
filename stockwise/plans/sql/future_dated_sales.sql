nights AS (SELECT batch_id, min(export_date) AS export_date FROM sale_export GROUP BY batch_id)
SELECT s.sale_id, s.part_id, s.batch_id, s.line_no, s.sale_date, n.export_date,
       CAST(s.sale_date - n.export_date AS INTEGER) AS days_ahead
FROM sales s JOIN nights n USING (batch_id)
WHERE s.sale_date > n.export_date
