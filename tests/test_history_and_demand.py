"""Line history, linked accounts, prices per measure and demand, worked out by hand (all rows are made up)."""

import datetime as dt
import shutil
from decimal import Decimal as D

import pytest

from salesops.plans import accounts, catalog, demand, upkeep
from salesops.session import DEFAULT_CONF, new_run_id, output_root
from salesops.streaming import demand as demand_stream
from tests.oracle import assert_same, duck
from tests.small_tables import ts, write_tables


def test_versions_of_a_line(spark):
    def change(number, line, day, price, gone=False):
        values = (None, None, None) if gone else (1, price, 50)
        return number, line, 1, *values, gone, ts(f"2025-01-{day:02}")

    log = [change(1, 1, 2, D("31.00")), change(2, 1, 2, D("32.00")),  # the larger id counts
           change(3, 1, 5, D("32.00")),                               # alters nothing
           change(5, 1, 7, None, gone=True), change(6, 1, 9, D("32.00")), change(7, 99, 3, None, gone=True)]
    folder = write_tables(spark, line_changes=[*log, log[0]])
    found = upkeep.order_line_history(spark, folder)
    assert [(r.version, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.unit_price)
            for r in found.where("line_id = 1").orderBy("version").collect()] == [
        (1, None, 2, D("30.00")), (2, 2, 7, D("32.00")), (3, 9, None, D("32.00"))]
    assert found.where("line_id = 99").count() == 0
    assert spark.table("order_line_history").count() == found.count()


def test_open_versions_are_the_current_lines(spark, sf001):
    from salesops.plans.common import inputs
    order_lines, line_changes = inputs(spark, sf001, "order_lines", "line_changes")
    current = upkeep.lines_after(order_lines, upkeep.last_changes(line_changes))
    still = upkeep.line_versions(order_lines, line_changes).where("valid_to is null").select(*current.columns)
    assert still.exceptAll(current).count() == 0 and current.exceptAll(still).count() == 0


def test_a_long_chain_is_one_account(spark):
    # buyer i shares a phone with i + 1 if i is even, and a name and address if i is odd
    chain = [(i, f"N{(i + 1) // 2}", "X", "Y", "Z", f"+{i // 2 + 5_000_000}") for i in range(2, 60)]
    alone = [(70, None, "X", "Y", "Z", "12 34 56"), (71, None, "X", "Y", "Z", "123456"), (72, " ", "X", "Y", "Z", None)]
    orders = [(1, None, "A", 2, D("5.00")), (2, None, "B", 59, D("7.50")), (3, None, "C", 59, None), (4, None, "D", None, D("1.00"))]
    folder = write_tables(spark, buyers=chain[::-1] + alone, purchase_orders=orders)
    found = {r.buyer_id: tuple(r)[1:] for r in accounts.linked_buyer_accounts(spark, folder).collect()}
    assert {found[i] for i in range(2, 60)} == {(2, 58, D("12.50"))}
    assert [found[i] for i in (70, 71, 72)] == [(i, 1, D("0.00")) for i in (70, 71, 72)]


def test_prices_per_measure(spark):
    packages = ["12 - 250 g pkgs.", " 3 KG", "1 oz jar", "500 ml", "36 boxes", "0 g", "2 - 0 kg", "5 gallons", "1234567 g", None]
    goods = [(i, "Tea" if i else "tea ", 1, D("6.00"), text, False) for i, text in enumerate(packages)]
    found = {r.product_id: tuple(r)[2:] for r in catalog.goods_price_per_measure(spark, write_tables(spark, goods=goods)).collect()}
    assert found == {0: ("kg", D("2.00"), D("2.00")), 1: ("kg", D("2.00"), D("2.00")), 2: ("kg", D("211.64"), D("2.00")),
                     3: ("litre", D("12.00"), D("12.00"))}


def test_forecast_ignores_later_orders_and_beats_last_year(spark, sf001):
    result = demand.product_demand_forecast(spark, sf001)
    assert result.where("forecast_units < 0 or isnan(forecast_units)").count() == 0
    errors = demand.forecast_errors(result.where("actual_units is not null")).first()
    assert errors.forecast_units_error <= errors.year_before_error
    units = spark.createDataFrame([(1, dt.date(2024, 9, 1), 24), (1, dt.date(2023, 10, 1), 12), (1, dt.date(2024, 10, 1), 900)],
                                  "product_id long, month date, units long")
    goods = spark.createDataFrame([(1,), (2,)], "product_id long")
    found = {(r.product_id, r.month.month): (r.forecast_units, r.year_before) for r in demand.forecast(goods, units, "2024-10-01").collect()}
    assert found == {(1, 10): (3.0, 12), (1, 11): (3.0, 0), (1, 12): (3.0, 0), (2, 10): (0.0, 0), (2, 11): (0.0, 0), (2, 12): (0.0, 0)}


@pytest.fixture
def state_on_disk(spark):
    names = [name for name in DEFAULT_CONF if "stateStore" in name]
    assert names
    for name in names:
        spark.conf.set(name, DEFAULT_CONF[name])
    yield
    for name in names:
        spark.conf.unset(name)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_streamed_demand_matches_reference(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(demand_stream.stream_daily_demand(spark, folder), duck(folder), demand_stream.STREAM_DAILY_DEMAND_SQL)


def test_streamed_demand_survives_a_restart(spark, state_on_disk):
    at = ts("2025-03-01 10:00:00")
    first = [(1, 1, 1, None, 5, at), (2, None, 1, None, None, at), (3, 1, None, None, 5, at), (4, 1, 2, None, None, at)]
    later = [first[0], (5, 1, 1, None, 2, ts("2025-03-01 00:00:00")), (6, 1, 1, None, 3, ts("2024-01-01 00:00:00"))]
    folder = write_tables(spark, line_requests=first)
    sink = f"{output_root(spark)}/demand-test/{new_run_id()}"

    def run():
        return sorted(map(tuple, demand_stream.run_daily_demand(spark, folder, sink + "/figures", sink + "/checkpoint").collect()))

    day = at.date()
    assert run() == [(1, day, 2, 5), (2, day, 1, 0)]
    shutil.copytree(write_tables(spark, line_requests=later) + "/line_requests.parquet", folder + "/line_requests_2.parquet")
    assert run() == run() == [(1, dt.date(2024, 1, 1), 1, 3), (1, day, 3, 7), (2, day, 1, 0)]
