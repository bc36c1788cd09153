"""Small hand-built exports for unit tests (all names and values made up)."""

from __future__ import annotations

from datetime import datetime

from salescope.sources import schemas

# seq, deal, created, manager, contact, stage, source, campaign, product, paid, trial,
# demo, sla hours, spend text
WORKED_EXAMPLE = [
    (1, 1, "2024-01-05", "M1", "c1", "New Lead", "S1", "A", None, 1000.0, False, False, 2, "100"),
    (2, 1, "2024-01-05", "M1", "c1", "Payment Done", "S1", "A", "Web", 1000.0, False, False, 2, "300"),
    (3, 1, "2024-01-05", "M1", "c1", None, "S1", "A", "Web", 1000.0, False, False, 2, None),
    (4, 2, "2024-01-20", "M2", "c1", "Payment Done", "S1", "A", "UX", 3000.0, False, False, 4, "200"),
    (5, 2, "2024-01-20", "M2", "c1", "Payment Done", "S1", "A", "UX", 3000.0, False, False, 4, "400"),
    (6, 3, "2024-01-25", "M2", "c2", "Lost", "S2", "B", None, 50.0, False, False, None, "500"),
    (7, 4, "2024-02-02", "M1", "c3", "Payment Done", "S2", "B", "Web", 9.0, False, False, 1, "80"),
    (8, 5, "2024-02-10", "M1", "c4", "Payment Done", "S2", "B", "Web", 200.0, True, False, 3, "120"),
    (9, 6, "2024-02-11", None, "c5", None, "S3", None, None, None, False, False, None, None),
    (10, 7, "2024-02-15", "M2", "c6", "Payment Done", "S3", None, "Web", 500.0, False, False, 6, None),
    (11, 8, "2024-02-20", "M2", "c7", "Qualified", "S1", "A", "UX", 0.0, False, True, 2, "60"),
]


def sla_text(hours):
    if hours is None:
        return None
    return f"0 days {int(hours):02d}:00:00"


def raw_deal_rows(spark, rows=WORKED_EXAMPLE, modified=None):
    """Raw export rows in the declared schema from compact tuples."""
    out = []
    for i, (seq, deal, created, manager, contact, stage, source, campaign, product, paid,
            trial, demo, sla_h, spend) in enumerate(rows):
        created_ts = datetime.fromisoformat(created) if created else None
        mod = modified[i] if modified else created_ts
        out.append((seq, deal, created_ts, mod, None, manager, contact, stage, source,
                    campaign, product, None, paid, None, trial, demo, paid is not None,
                    None, sla_text(sla_h), created[:7] if created else None, spend,
                    None, None))
    return spark.createDataFrame(out, schemas.DEAL_ROWS)


def raw_calls(spark, rows):
    """rows: (call_id, call_start text, manager, call_type, duration_s, deal_id)."""
    return spark.createDataFrame(rows, schemas.CALLS)


def raw_geo(spark, rows):
    return spark.createDataFrame(rows, schemas.GEO)
