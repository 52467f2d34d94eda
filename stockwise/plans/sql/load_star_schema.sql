SELECT * FROM (VALUES
    ('parts', (SELECT count(*) FROM part_export), (SELECT count(*) FROM parts),
              (SELECT count(*) FROM part_export) - (SELECT count(*) FROM parts)),
    ('sales', (SELECT count(*) FROM sale_export), (SELECT count(*) FROM sales),
              (SELECT count(*) FROM sale_export) - (SELECT count(*) FROM sales))
) v(table_name, rows_read, rows_written, rows_dropped)
