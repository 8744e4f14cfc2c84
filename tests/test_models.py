"""Held-out quality of the learned scores."""

from __future__ import annotations

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from quotaline.operators import models as ml
from quotaline.operators.cleansing import active_deals, ingest_activity
from quotaline.sources.tables import Tables

import rows as R
from rows import money


def test_win_model_learns_a_planted_signal(spark):
    rng = random.Random(3)
    deals = []
    for i in range(600):
        value = rng.uniform(1000, 100000)
        # Made-up rule for the test: small deals are mostly won, large ones mostly lost.
        won = (value < 50000) != (rng.random() < 0.1)
        deals.append({"deal_id": i, "account_id": f"A{i % 40}", "booking_value": money(round(value, 2)),
                      "booking_status": "Closed Won" if won else "Closed Lost"})
    deals += [{"deal_id": 1000 + i, "booking_status": "Open", "booking_value": money(v)}
              for i, v in enumerate((2000, 90000))]
    d = R.deals(spark, deals)
    a = ingest_activity(R.activity(spark, [{"account_id": "A1"}]))
    acc = R.accounts(spark, [{"account_id": f"A{i}"} for i in range(40)])
    quality = ml.evaluate_win_model(d, a, acc)
    assert quality["auc"] > 0.8
    assert quality["log_loss"] < quality["base_log_loss"]
    scored = {r["deal_id"]: r["win_probability"]
              for r in ml.deal_win_probability(d, a, acc).collect()}
    assert set(scored) == {1000, 1001}
    assert scored[1000] > 0.5 > scored[1001]


def test_win_model_is_no_worse_than_the_base_rate(spark, sf_root):
    t = Tables(spark, sf_root)
    quality = ml.evaluate_win_model(active_deals(t.deals), ingest_activity(t.rep_activity),
                                    t.accounts)
    assert quality["rows"] > 100
    assert quality["log_loss"] <= quality["base_log_loss"] + 0.02


def test_features_ignore_what_happened_after_a_deal_was_created(spark):
    day = date(2024, 3, 10)
    deals = R.deals(spark, [{"deal_id": i, "account_id": "A1", "rep_id": "R1", "created_date": d}
                            for i, d in enumerate((day - timedelta(5), day, day, day + timedelta(1), None))])
    met = [{"activity_id": i, "account_id": "A1", "rep_id": f"R{i % 2}", "activity_type": "meeting",
            "activity_date": day + timedelta(shift)} for i, shift in enumerate((-9, -3, -1, 0, 4))]
    accounts = R.accounts(spark, [{"account_id": "A1"}])

    def features(n):
        rows = ml.deal_features(deals, ingest_activity(R.activity(spark, met[:n])), accounts).collect()
        return {r["deal_id"]: (r["account_meetings"], r["account_reps"], r["rep_prior_deals"]) for r in rows}

    assert features(5) == {0: (1, 1, 0), 1: (3, 2, 1), 2: (3, 2, 1), 3: (4, 2, 3), 4: (0, 0, 0)}
    assert features(3)[1] == features(5)[1]


def test_forecast_learns_next_month_from_activity(spark):
    rng = random.Random(5)
    acts, deals = [], []
    start = date(2023, 1, 1)
    for rep in range(12):
        for m in range(24):
            month = date(start.year + (start.month - 1 + m) // 12, (start.month - 1 + m) % 12 + 1, 5)
            calls = rng.randint(10, 100)
            acts.append({"rep_id": f"R{rep}", "activity_date": month, "week_start_date": month,
                         "calls_made": calls, "activity_id": rep * 100 + m})
            nxt = date(month.year + month.month // 12, month.month % 12 + 1, 5)
            # Made-up rule for the test: next month's bookings follow this month's calls.
            deals.append({"rep_id": f"R{rep}", "booking_date": nxt, "deal_id": rep * 100 + m,
                          "booking_value": money(1000 * calls + rng.uniform(-500, 500))})
    d = R.deals(spark, deals)
    a = ingest_activity(R.activity(spark, acts))
    q = R.quota(spark, [{"rep_id": "R0", "monthly_quota": money(1)}])
    quality = ml.evaluate_forecast(d, a, q, cutoff_month=2024 * 12 + 6)
    assert quality["rows"] > 50
    assert quality["r2"] > 0.9
    assert quality["mae"] < quality["mean_predictor_mae"]


def test_forecast_scores_every_rep_month(spark, sf_root):
    t = Tables(spark, sf_root)
    out = ml.next_month_bookings_forecast(active_deals(t.deals), ingest_activity(t.rep_activity),
                                          t.quota, t.forecasts)
    counts = out.agg(F.count(F.lit(1)).alias("n"), F.count("ml_forecast").alias("scored"),
                     F.max("forecast_month").alias("last")).first()
    assert counts["n"] == counts["scored"] > 0
    assert counts["last"] >= date(2025, 1, 31) - timedelta(days=0)
