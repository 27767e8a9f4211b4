"""Ordering, top-k and window operators, and the order of report rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from adlens.operators import windows
from adlens.plans import insights, reports

from .frames import D, master_rows


def test_order_mixed_directions_nulls_last(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), ("c", 3), (None, 3)], "k string, v int")
    got = [tuple(r) for r in windows.order(df, ("v", "desc"), "k").collect()]
    assert got == [("c", 3), (None, 3), ("a", 1), ("b", None)]


def test_top_and_bottom_k_with_ties(spark):
    df = spark.createDataFrame([("a", 2.0), ("b", 2.0), ("c", None), ("d", 1.0)], "k string, v double")
    assert [r["k"] for r in windows.top_k(df, "v", 3, "k").collect()] == ["a", "b", "d"]
    assert [r["k"] for r in windows.bottom_k(df, "v", 3, "k").collect()] == ["d", "a", "b"]


def test_running_total_range_frame(spark):
    df = spark.createDataFrame(
        [("x", 3.0, Decimal("1.00")), ("x", 3.0, Decimal("2.00")), ("x", 5.0, Decimal("4.00")),
         ("x", None, Decimal("8.00")), (None, 1.0, Decimal("16.00")), ("x", 1.0, None)],
        "g string, o double, v decimal(10,2)",
    )
    out = windows.running_total(df, "v", "g", "o", "rt")
    got = sorted((r["g"] or "", r["o"] if r["o"] is not None else -1, float(r["rt"])) for r in out.collect())
    assert got == sorted([("x", 3.0, 7.0), ("x", 3.0, 7.0), ("x", 5.0, 4.0), ("x", -1, 15.0), ("", 1.0, 16.0),
                          ("x", 1.0, 7.0)])
    assert out.count() == df.count()


def test_share_of_group_and_best_and_worst(spark):
    df = spark.createDataFrame(
        [("N", "a", Decimal("1")), ("N", "b", Decimal("2")), ("S", "a", Decimal("0")), ("S", "b", None)],
        "r string, c string, v decimal(10,2)",
    )
    got = {(r["r"], r["c"]): r["s"] for r in df.select("r", "c", windows.share_of_group("v", "r").alias("s")).collect()}
    assert got == {("N", "a"): Decimal("33.3"), ("N", "b"): Decimal("66.7"), ("S", "a"): None, ("S", "b"): None}
    means = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("c", 1.0), ("d", None)], "k string, m double")
    row = windows.best_and_worst(means, "k", "m").first()
    assert (row["best"], row["worst"]) == ("a", "c")


def test_reports_present_rows_in_their_order(spark):
    m = master_rows(
        spark,
        [
            {"campaign_id": "A", "channel": "Email", "roas": 2.0, "underperforming_flags": 2, "budget_usd": 100},
            {"campaign_id": "B", "channel": "Display", "roas": 0.5, "underperforming_flags": 3, "budget_usd": 50},
            {"campaign_id": "C", "channel": "Referral", "roas": 1.0, "underperforming_flags": 2,
             "start_date": D(2022, 12, 1), "budget_usd": 1000},
            {"campaign_id": "D", "channel": "Email", "roas": None, "underperforming_flags": 2, "budget_usd": 200},
        ],
    )
    assert [r["campaign_id"] for r in reports.underperformer_actions(m).collect()] == ["B", "C", "A", "D"]
    assert [r["campaign_id"] for r in reports.budget_utilization(m).collect()] == ["B", "A", "D", "C"]
    assert [r["month"] for r in reports.monthly_trend(m).collect()] == ["2022-12", "2023-01"]
    assert [r["campaign_id"] for r in insights.worst_underperformers(m).collect()] == ["B", "C", "A", "D"]
    assert [r["campaign_type"] for r in reports.type_channel_roas_matrix(m).collect()] == ["Awareness"]
    # Every channel pools to ROAS 2.0 here, so the channel name breaks the tie.
    ranking = [r["channel"] for r in reports.channel_ranking(m).collect()]
    assert ranking == ["Display", "Email", "Referral"]
    boards = insights.channel_leaderboards(insights.channel_comparison(m)).filter(F.col("metric") == "roas")
    assert [r["position"] for r in boards.collect()] == [1, 2, 3]
