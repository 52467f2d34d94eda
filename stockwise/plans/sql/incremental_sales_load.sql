SELECT l.batch_id, min(l.export_date) AS export_date,
       count(r.batch_id) FILTER (WHERE r.reason IS NULL) AS lines_written,
       count(r.batch_id) FILTER (WHERE r.reason IS NOT NULL) AS lines_quarantined
FROM lines l LEFT JOIN resolved r ON r.batch_id = l.batch_id AND r.line_no = l.line_no
GROUP BY l.batch_id
