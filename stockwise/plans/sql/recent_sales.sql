SELECT sale_id, batch_id, line_no, part_id, sale_date, quantity, line_total FROM window_sales
