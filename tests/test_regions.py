from decimal import Decimal

from storelens.operators.geo import region_hotspots


def test_boards_by_revenue_and_by_orders(spark):
    districts = spark.createDataFrame([(13, "Dhaka", True, ["Uttara", "Mirpur"]), (5, "Bogra", False, [])],
                                      "code int, name string, is_capital boolean, areas array<string>")
    orders = [("uttara sector 4", "BD-13", 100), ("Uttara", "13", 50), ("Sherpur", "05", 70), (" sherpur", "05", 1), ("Sherpur", "BD-05", 5), ("Sherpur", "5", 5),
              (None, None, 999), ("Bogra", "05", 70), (None, "BD-13", 75)]
    df = spark.createDataFrame([(c, s, Decimal(t)) for c, s, t in orders], "city string, state string, order_total decimal(18,2)")
    rows = sorted((r.board, r.rank, r.region_label, int(r.revenue), r.orders) for r in region_hotspots(df, districts, top=3).collect())
    assert rows == [
        ("orders", 1, "Sherpur, Bogra", 80, 3), ("orders", 2, "Uttara", 150, 2), ("orders", 3, "Bogra", 70, 1),
        ("revenue", 1, "Uttara", 150, 2), ("revenue", 2, "Sherpur, Bogra", 80, 3), ("revenue", 3, "Dhaka City", 75, 1),
    ]
