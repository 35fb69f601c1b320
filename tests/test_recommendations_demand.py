"""Recommendations and demand forecasts against what happened afterwards."""

import datetime as dt
from oracle import data_dir

from retailscope import jobs
from retailscope.operators import demand


def test_demand_beats_the_same_month_of_last_year(spark):
    sales = jobs.sales(spark, data_dir("sf0.1"))
    rows = sales.where("order_date IS NOT NULL AND product IS NOT NULL").selectExpr(
        "product", "date_format(order_date, 'yyyy-MM') AS month", "quantity").groupBy("product", "month").sum("quantity").collect()
    sold = {(r[0], r[1]): r[2] or 0 for r in rows}
    found = [r for r in demand.product_demand_forecast(sales).collect()]
    assert {r.as_of for r in found} == {"2025-12", "2025-09"} and min(r.units for r in found) >= 0
    test = [r for r in found if r.as_of == "2025-09"]
    assert {r.month for r in test} == {"2025-10", "2025-11", "2025-12"}
    error = sum(abs(r.units - sold.get((r.product, r.month), 0)) for r in test)
    repeated = sum(abs(sold.get((r.product, "2024" + r.month[4:]), 0) - sold.get((r.product, r.month), 0)) for r in test)
    print("error", error, "repeating last year", repeated)
    assert error <= 0.95 * repeated
