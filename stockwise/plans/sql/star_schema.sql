-- Common CTEs: the analysis date, the conformed parts and sales, and the window.
params AS (
    SELECT max(export_date) AS as_of, max(export_date) - 365 AS cutoff FROM sale_export
),
parts AS (
    SELECT
        line_no AS part_id,
        codigo AS part_code,
        descricao AS description,
        categoria AS category,
        fornecedor AS supplier,
        CASE WHEN regexp_full_match(custo, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(custo AS DECIMAL(12, 2)) END AS unit_cost,
        CASE WHEN regexp_full_match(prazo_entrega, '-?[0-9]+')
             THEN TRY_CAST(prazo_entrega AS INTEGER) END AS lead_time_days,
        coalesce(ativo <> 'N', true) AS active
    FROM part_export
    WHERE codigo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY line_no) = 1
),
lines AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_id) AS file_no FROM sale_export
    QUALIFY row_number() OVER (PARTITION BY batch_id, line_no ORDER BY export_date) = 1
),
parsed AS (
    SELECT
        l.*,
        p.part_id,
        CASE WHEN regexp_full_match(l.data, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(l.data, '%Y-%m-%d') AS DATE) END AS sale_date,
        CASE WHEN regexp_full_match(l.quantidade, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(l.quantidade AS DECIMAL(12, 2)) END AS quantity,
        CASE WHEN regexp_full_match(l.valor_unit, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(l.valor_unit AS DECIMAL(12, 2)) END AS unit_price
    FROM lines l
    JOIN parts p ON l.codigo_peca = p.part_code
),
resolved AS (
    SELECT
        *,
        TRY_CAST(quantity * unit_price AS DECIMAL(12, 2)) AS line_total,
        CASE
            WHEN sale_date IS NULL THEN 'bad_date'
            WHEN quantity IS NULL THEN 'bad_quantity'
            WHEN unit_price IS NULL OR TRY_CAST(quantity * unit_price AS DECIMAL(12, 2)) IS NULL
                THEN 'bad_price'
        END AS reason
    FROM parsed
),
sales AS (
    SELECT
        file_no * 4294967296 + line_no + 2147483648 AS sale_id,
        part_id, sale_date, quantity, unit_price, line_total,
        num_os AS order_ref, batch_id, line_no
    FROM resolved
    WHERE reason IS NULL
),
window_sales AS (
    SELECT s.* FROM sales s, params WHERE s.sale_date >= params.cutoff
),
-- The policy known on the analysis date: from window sales dated up to it.
known_sales AS (SELECT s.* FROM window_sales s, params WHERE s.sale_date <= params.as_of),
known_days AS (
    SELECT CAST(d AS DATE) AS calendar_date
    FROM (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM known_sales), generate_series(lo, hi, INTERVAL 1 DAY) g(d)
),
known_daily AS (SELECT part_id, sale_date, sum(quantity) AS q FROM known_sales GROUP BY ALL),
known_totals AS (SELECT part_id, sum(line_total) AS total_value FROM known_sales GROUP BY part_id),
known_dense AS (
    SELECT t.part_id, d.calendar_date, CAST(coalesce(q, 0) AS DOUBLE) AS q, q IS NOT NULL AS sold
    FROM known_totals t CROSS JOIN known_days d
    LEFT JOIN known_daily k ON k.part_id = t.part_id AND k.sale_date = d.calendar_date
),
known_stats AS (
    SELECT part_id, avg(q) AS mean, coalesce(stddev_samp(q), 0) AS dev FROM known_dense GROUP BY part_id
),
known_policy AS (
    SELECT
        part_id, mean,
        CASE WHEN running * 100 <= t * 80 THEN 'A' WHEN running * 100 <= t * 95 THEN 'B' ELSE 'C' END AS abc_class,
        CASE WHEN coalesce(lead_time_days, 7) >= 0 THEN TRY_CAST(CAST(
            mean * coalesce(lead_time_days, 7) + 1.65 * dev * sqrt(greatest(coalesce(lead_time_days, 7), 0))
            AS VARCHAR) AS DECIMAL(12, 2)) END AS reorder_point
    FROM known_stats
    JOIN (
        SELECT part_id, sum(total_value) OVER () AS t,
               sum(total_value) OVER (ORDER BY total_value DESC, part_id ROWS UNBOUNDED PRECEDING) AS running
        FROM known_totals
    ) USING (part_id)
    LEFT JOIN parts USING (part_id)
)
