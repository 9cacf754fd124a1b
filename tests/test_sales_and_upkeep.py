"""Hand-worked results of the sales reports and the upkeep jobs, with NULLs, ties and repeated rows."""

from decimal import Decimal as D

import pytest

from salesops import model
from salesops.plans import orders, refresh, sales, upkeep
from tests.small_tables import GOODS, LINES, ORDERS, PROVIDERS, ts, write_tables


@pytest.fixture(scope="module")
def small(spark):
    return write_tables(spark, order_lines=LINES + LINES[:3], providers=[
        *PROVIDERS, (4, "Dust", None, None, " USA", None, None)])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_pairs_count_orders_once_and_rank_by_ids_on_ties(spark, small):
    got = {(r.country, r.pair_rank): (r.product_a, r.product_b, r.order_count)
           for r in sales.buyer_basket_pairs_top(spark, small).collect()}
    assert got[("france", 1)] == (1, 3, 1) and len(got) == 11
    assert [got[("usa", n)][:2] for n in range(1, 6)] == [(1, 2), (1, 3), (1, 4), (1, 5), (2, 3)]


def test_premium_lines_per_provider(spark, small):
    # 9 lines: places 8 and 9 by price are premium, the two lines at 30.00.
    assert rows(sales.premium_sales_by_provider(spark, small)) == [
        (1, 5, 1, D("20.00"), D("1500.00")), (2, 2, 0, D("0.00"), D("0.00")), (3, 2, 1, D("50.00"), D("30.00"))]


def test_words_count_once_per_product(spark):
    goods = [(1, "Iced  Tea\ttea", 1, D("10.00"), None, False), (2, " TEA", 1, D("40.00"), None, False),
             (9, "Unsold", 1, D("1.00"), None, False)]
    assert rows(sales.product_word_sales(spark, write_tables(spark, goods=goods))) == [
        ("iced", 1, D("170.00")), ("tea", 2, D("1690.00")), ("unsold", 1, D("0.00"))]


def test_outline_lists_null_cities_first_and_sums_children(spark, small):
    listed = sorted(map(tuple, sales.provider_sales_outline(spark, small).collect()))
    assert listed == [
        (1, "germany", "----", "", 0, D("45.00")), (2, "--", "berlin", "", 1, D("45.00")),
        (3, "--", "----", "Core", 2, D("45.00")), (4, "usa", "----", "", 0, D("1755.00")),
        (5, "--", None, "", 1, D("0.00")), (6, "--", "----", "Dust", 2, D("0.00")),
        (7, "--", "austin", "", 1, D("1755.00")), (8, "--", "----", "Acme", 2, D("1690.00")),
        (9, "--", "----", "Bolt", 2, D("65.00"))]


def test_invoices(spark, small):
    got = {r.order_id: r for r in sales.order_invoices(spark, small).collect()}
    assert got[1].address == "Phone: , City: Paris, Country: France" and got[1].amount_text == "1500 Euro"
    assert [tuple(line) for line in got[1].lines] == [("Ale", 50, "100.0%")]
    assert [line.percent for line in got[3].lines] == ["25.00%", "12.50%", "37.50%", "12.50%", "12.50%"]
    assert (got[5].name, got[5].amount_text, got[5].lines) == ("Ana Ruiz", " Euro", [])


def test_invoice_percentages_that_are_negative_small_or_undefined(spark):
    lines = [(1, 1, 1, None, -20), (2, 1, 1, None, 21), (3, 1, 1, None, None), (4, 2, 1, None, 1), (5, 2, 1, None, -1),
             (6, 3, 1, None, 1), (7, 3, 1, None, 15), (8, 3, 99, None, 15)]
    got = {r.order_id: [line.percent for line in r.lines]
           for r in sales.order_invoices(spark, write_tables(spark, order_lines=lines)).collect()}
    assert got[1] == ["-2000%", " 2100%", None]
    assert got[2] == [None, None] and got[3] == [" 6.25%", "93.75%"]


def test_line_changes_touch_only_altered_orders(spark):
    log = [(1, 1, 1, 2, D("30.00"), 50, False, ts("2025-01-01")),    # alters nothing
           (2, 4, 4, 1, D("10.00"), 2, False, ts("2025-01-01")),     # moves from order 3 to 4
           (3, 3, 2, None, None, None, True, ts("2025-01-03")),      # deleted after change 4
           (4, 3, 2, 3, D("99.00"), 5, False, ts("2025-01-02")),
           (5, 99, 5, None, None, None, True, ts("2025-01-01")),     # never was
           (6, 50, 77, 1, D("1.00"), 1, False, ts("2025-01-01")),    # unknown order
           (7, 9, 4, 1, D("20.00"), 6, False, ts("2025-01-01")),
           (8, 9, 4, 1, None, 5, False, ts("2025-01-01"))]           # same time, larger id
    folder = write_tables(spark, line_changes=log + log[:2], order_lines=LINES + LINES[:3])
    assert rows(upkeep.apply_line_changes(spark, folder)) == [
        (2, 1, D("100.00"), D("50.00")), (3, 4, D("100.00"), D("80.00")), (4, 2, D("100.00"), D("20.00"))]
    last = upkeep.last_changes(spark.read.parquet(f"{folder}/line_changes.parquet"))
    after = upkeep.lines_after(spark.read.parquet(f"{folder}/order_lines.parquet"), last)
    assert upkeep.touched_orders(after, last).count() == 0


def test_repeated_buyers_keep_the_house_buyer(spark):
    # Made-up people: trailing spaces do not count, case does, and no phone means no match.
    people = [(-3, "Ana", "Ruiz", None, None, "9"), (1, "Ana ", "Ruiz", None, None, "9"), (2, "Ana", "Ruiz ", None, None, "9 "),
              (3, "ana", "Ruiz", None, None, "9"), (4, "Di", "Fox", None, None, None), (5, "Di", "Fox", None, None, None),
              (6, "Di", "Fox", None, None, " "), (7, "Di", "Fox", None, None, " ")]
    assert rows(upkeep.merge_duplicate_buyers(spark, write_tables(spark, buyers=people))) == [(-3, 1, 0), (2, 1, 1)]


def test_price_in_force(spark):
    prices = [(1, 1, D("12.00"), ts("2025-01-01 10:00:00")), (2, 1, D("13.00"), ts("2025-01-01 10:00:00")),
              (3, 1, D("0.00"), ts("2025-01-01 11:00:00")), (4, 1, D("20.00"), ts("2025-02-01 00:00:00"))]
    asked = [(1, 1, 1, D("10.00"), 1, ts("2025-01-01 09:59:59")), (2, 1, 1, None, 1, ts("2025-01-01 10:00:00")),
             (3, 1, 1, D("10.00"), 1, ts("2025-01-31 23:00:00")), (4, 1, 1, D("21.00"), 1, ts("2025-02-01 00:30:00")),
             (5, 1, 99, D("1.00"), 1, ts("2025-02-01 00:30:00")), (6, 1, None, D("1.00"), 1, ts("2025-02-01 00:30:00"))]
    folder = write_tables(spark, price_changes=prices, line_requests=asked + asked[:1])
    got = {r.request_id: (r.list_price, r.difference) for r in upkeep.line_request_price_check(spark, folder).collect()}
    assert got == {1: (D("10.00"), D("0.00")), 2: (D("13.00"), None), 3: (D("13.00"), D("-3.00")),
                   4: (D("20.00"), D("1.00")), 5: (None, None), 6: (None, None)}


def test_refreshed_views_equal_a_rebuild(spark):
    folder = write_tables(spark)
    refresh.order_detail_refresh(spark, folder)

    def replace(name, changed):
        spark.createDataFrame(changed, model.schema(name)).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    # One line deleted, one altered, one moved to another order, one added; a product and an order renamed.
    replace("order_lines", [*LINES[1:6], (7, 4, 4, D("15.00"), 1), (8, 3, 5, D("31.00"), 1), LINES[8],
                            (10, 5, 3, D("5.00"), 2)])
    replace("goods", [(1, "Green tea", *GOODS[0][2:]), *GOODS[1:]])
    replace("purchase_orders", [*ORDERS[:1], (2, ORDERS[1][1], "B2", *ORDERS[1][3:]), *ORDERS[2:]])
    refreshed = refresh.order_detail_refresh(spark, folder)
    assert rows(refreshed) == rows(orders.order_summary(spark, folder))
    assert rows(spark.table("order_line_detail_current")) == rows(orders.order_line_detail(spark, folder))
    assert 1 not in {r.order_id for r in refreshed.collect()}


def test_empty_tables(spark):
    folder = write_tables(spark, buyers=[], providers=[], goods=[], purchase_orders=[], order_lines=[])
    jobs = [sales.buyer_basket_pairs_top, sales.premium_sales_by_provider, sales.product_word_sales,
            sales.provider_sales_outline, sales.order_invoices, upkeep.apply_line_changes, upkeep.merge_duplicate_buyers,
            upkeep.line_request_price_check, refresh.order_detail_refresh]
    assert [job(spark, folder).count() for job in jobs] == [0] * len(jobs)
