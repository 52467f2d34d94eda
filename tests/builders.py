"""Small hand-made tables in the layouts of the legacy exports and the star schema.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

PART_EXPORT_SCHEMA = (
    "line_no bigint, codigo string, descricao string, categoria string, fornecedor string, "
    "custo string, prazo_entrega string, ativo string"
)
SALE_EXPORT_SCHEMA = (
    "batch_id bigint, export_date date, line_no int, codigo_peca string, data string, "
    "quantidade string, valor_unit string, num_os string, descricao string, vendedor string"
)
SALES_SCHEMA = (
    "sale_id bigint, part_id bigint, sale_date date, quantity decimal(12,2), unit_price decimal(12,2), "
    "line_total decimal(12,2), order_ref string, batch_id bigint, line_no int"
)
PARTS_SCHEMA = (
    "part_id bigint, part_code string, description string, category string, supplier string, "
    "unit_cost decimal(12,2), lead_time_days int, active boolean"
)


def part_export(spark, rows):
    """rows: (line_no, codigo, descricao, categoria, fornecedor, custo, prazo_entrega, ativo)."""
    return spark.createDataFrame(rows, PART_EXPORT_SCHEMA)


def sale_export(spark, rows):
    """rows: (batch_id, export_date, line_no, codigo_peca, data, quantidade, valor_unit, num_os)."""
    full = [tuple(r) + (None, None) if len(r) == 8 else tuple(r) for r in rows]
    full = [(r[0], _d(r[1]),) + tuple(r[2:]) for r in full]
    return spark.createDataFrame(full, SALE_EXPORT_SCHEMA)


def sales(spark, rows):
    """rows: (part_id, sale_date, quantity, unit_price); line totals rounded per line."""
    out = []
    for i, (part_id, day, q, p) in enumerate(rows, start=1):
        q, p = Decimal(str(q)), Decimal(str(p))
        total = (q * p).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        out.append((i, part_id, _d(day), q, p, total, None, 1, i))
    return spark.createDataFrame(out, SALES_SCHEMA)


def parts(spark, leads: dict[int, int | None], costs: dict[int, str] | None = None):
    costs = costs or {}
    rows = [
        (pid, f"P{pid}", f"Peça {pid}", "Cat", "Forn", Decimal(costs[pid]) if pid in costs else None, lead, True)
        for pid, lead in leads.items()
    ]
    return spark.createDataFrame(rows, PARTS_SCHEMA)


def _d(v):
    return dt.date.fromisoformat(v) if isinstance(v, str) else v
