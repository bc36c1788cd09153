"""Exports under their original headings, with nanosecond times (all values made up)."""

import pandas as pd

from salescope.plans.originals import import_original_exports


def test_original_files_load_in_file_order(spark, tmp_path):
    stages = ["New Lead", "Lost", "Payment Done", None]
    time = pd.Timestamp("2024-03-05 10:20:30.123456789")
    pd.DataFrame({
        "Id": [1, 1, 1, 2], "Created Time": [time] * 3 + [pd.NaT], "Closing Date": [pd.NaT, time, time, pd.NaT],
        "Deal Owner Name": [None, "Ann", "Bea", None], "Contact Name": "c1", "Stage": stages,
        "Source": "Organic", "Campaign": None, "Product": "A1", "Education Type": "Group",
        "Initial Amount Paid": [0.0, 500.0, 900.0, None], "Offer Total Amount": 1000.0,
        "is_trial": False, "is_demo_payment": False, "has_payment": True, "closing_type": None,
        "SLA": [pd.Timedelta(hours=1, minutes=30), pd.NaT, pd.NaT, pd.NaT], "_month": "2024-03",
        "Spend": ["12.5", "n/a", None, ""], "Impressions": "10", "Clicks": "1",
    }).to_parquet(tmp_path / "deals.parquet")
    pd.DataFrame({"Id": [7], "Call Start Time": [time], "Call Owner Name": ["Ann"], "Call Type": ["Inbound"],
                  "Call Duration (in seconds)": [30]}).to_parquet(tmp_path / "calls.parquet")
    pd.DataFrame({"City": ["Bonn"], "country_iso2": ["DE"], "lat": [50.7], "lng": [7.1], "deal_count": [4],
                  "success_count": [1], "Created Month": ["2024-03"], "Deutsch_Level_Clean": ["B1"],
                  "Source_top": ["Organic"], "avg_amount": [900.0]}).to_parquet(tmp_path / "geo.parquet")
    deals = import_original_exports(spark, *(str(tmp_path / f"{name}.parquet") for name in ("deals", "calls", "geo")))
    first, second = deals.orderBy("deal_id").collect()
    assert (first.stage, first.manager, first.amount_paid, first.sla_hours) == ("Payment Done", "Ann", 900.0, 1.5)
    assert first.created_time == time.floor("us").to_pydatetime()
    assert first.is_won
    assert (second.stage, second.created_time, second.sla_hours) == (None, None, None)
    root = deals.inputFiles()[0].split("/curated_rows")[0]
    call = spark.read.parquet(f"{root}/curated_calls").first()
    assert (call.call_id, str(call.call_start), call.duration_s) == (7, "2024-03-05 10:20:30", 30.0)
    assert spark.read.parquet(f"{root}/curated_geo").first().revenue == 900.0
