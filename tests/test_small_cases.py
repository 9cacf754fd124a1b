"""Hand-worked results on small tables: NULLs, ties, childless parents and boundaries."""

import glob
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesops.plans import catalog, changes, customers, geography, orders
from tests.small_tables import ts, write_tables


@pytest.fixture(scope="module")
def small(spark):
    return write_tables(spark)


def by_key(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect()}


def test_spend_tiers(spark, small):
    got = by_key(customers.buyer_spend_tiers(spark, small), "buyer_id", "tier")
    assert got == {2: 1, 3: 1, 1: 2, 4: 3}


def test_buyer_totals_null_without_orders(spark, small):
    got = by_key(customers.buyer_total_amount(spark, small), "buyer_id", "total")
    assert got == {1: D("100.00"), 2: D("1500.00"), 3: D("200.00"), 4: None}


def test_order_counts_and_dense_rank(spark, small):
    got = by_key(customers.buyer_order_counts_ranked(spark, small), "buyer_id", "order_count", "order_rank")
    assert got == {1: (2, 1), 2: (1, 2), 3: (2, 1), 4: (0, 3)}


def test_july_buyers_use_the_order_buyer(spark, small):
    assert sorted(r.buyer_id for r in customers.buyers_with_july_orders(spark, small).collect()) == [1, 2, 3]


def test_average_label_null_total_is_below(spark, small):
    got = by_key(orders.order_total_vs_average(spark, small), "order_id", "label")
    assert got == {1: "Above Average", 2: "Below Average", 3: "Below Average", 4: "Below Average",
                   5: "Below Average"}


def test_greater_than_all(spark, small):
    got = catalog.products_above_provider_average(spark, small, "germany", 3)
    assert [r.product_id for r in got.collect()] == [5]
    none = catalog.products_above_provider_average(spark, small, "germany", 99)
    assert sorted(r.product_id for r in none.collect()) == [4, 5]


def test_labels_by_case_and_by_union(spark, small):
    labelled = orders.line_value_labels(spark, small).collect()
    assert len(labelled) == 9 and [r.line_id for r in labelled if r.label == "VIP"] == [1]
    assert orders.line_value_labels_merged(spark, small).count() == 6


def test_except_and_ties(spark, small):
    assert [r.order_id for r in orders.july_orders_except_country(spark, small).collect()] == [3]
    assert sorted(r.order_id for r in orders.top_orders_with_ties(spark, small, k=2).collect()) == [1, 2, 3, 4]


def test_highest_price_order_and_spread(spark, small):
    assert by_key(orders.product_highest_price_order(spark, small), "product_id", "order_id", "max_unit_price")[1] \
        == (4, D("20.00"))
    assert sorted(r.provider_id for r in catalog.providers_narrow_price_spread(spark, small).collect()) == [1, 2]


def test_summary_lists_and_three_entries(spark, small):
    got = orders.orders_with_three_products(spark, small).collect()
    assert [(r.order_id, r.product_list) for r in got] == [(3, "1,2,3,4,5")]


def test_trees(spark, small):
    assert geography.geography_order_nodes(spark, small).count() == 10
    assert geography.provider_geography_tree(spark, small).count() == 7
    outline = geography.geography_outline(spark, small).orderBy("position").collect()
    assert [r.position for r in outline] == list(range(1, 11))
    assert outline[0].country_col == "france" and outline[0].city_col == "----"


def test_contact_channel(spark, small):
    got = by_key(catalog.provider_contact_channel(spark, small), "provider_id", "contact_info", "contact_type")
    assert got == {1: ("555-1", "Phone"), 2: ("556-2", "Fax"), 3: (None, "Phone")}


def test_word_replace(spark, small):
    got = by_key(catalog.package_word_replace(spark, small), "product_id", "new_package", "first_replaced")
    assert got[4] == ("2 túi x 3 túi", "2 túi x 3 bags")
    assert got[3] == ("1 kg bag", "1 kg bag")


def test_calendar_names(spark, small):
    assert [r.order_id for r in orders.sunday_august_orders(spark, small).collect()] == [2]
    assert [r.order_id for r in orders.orders_in_month_tokens(spark, small, "June; July").collect()] == [4]
    text = sorted(r.order_id for r in orders.orders_matching_month_text(spark, small, "June; July").collect())
    assert text == [1, 3, 4, 5]


def test_directory_sentence(spark, small):
    got = by_key(catalog.provider_directory_by_country(spark, small), "country_key", "directory")
    assert got["usa"] == "Companies in usa are: Acme(ID:1) ; Bolt(ID:2) ; "


# --- changes ---------------------------------------------------------------------------------------

def test_scale_quantities(spark, small):
    got = by_key(changes.scale_quantities_by_country(spark, small, "USA", 2), "line_id", "new_quantity")
    assert got == {4: 1, 5: 0, 6: 1, 7: 0, 8: 0, 9: 2}
    with pytest.raises(ValueError):
        changes.scale_quantities_by_country(spark, small, "USA", 0)


def test_reprice(spark):
    folder = write_tables(spark, price_changes=[(1, 1, D("35.00"), ts("2025-01-01 10:00:00")),
                                                (2, 1, D("-1.00"), ts("2025-01-01 11:00:00")),
                                                (3, 99, D("5.00"), ts("2025-01-01 11:00:00"))])
    got = by_key(changes.reprice_and_recompute(spark, folder), "order_id", "new_total")
    assert got == {2: D("225.00"), 3: D("150.00"), 4: D("175.00")}


def _deletes(spark, *rows):
    return write_tables(spark, delete_requests=[(i + 1, *r, ts("2025-01-01 00:00:00")) for i, r in enumerate(rows)])


def test_delete_buyer_moves_orders(spark):
    folder = _deletes(spark, (3, None, None), (1, None, None))
    got = by_key(changes.delete_buyers_reassign(spark, folder), "order_id", "old_buyer_id", "new_buyer_id")
    assert got == {3: (3, 1), 4: (3, 1)}


def test_delete_line_removes_its_order(spark):
    folder = _deletes(spark, (None, None, 2))
    assert sorted(r.line_id for r in changes.delete_lines_whole_order(spark, folder).collect()) == [2, 3]


def test_delete_order_cascades(spark):
    folder = _deletes(spark, (None, 3, None))
    assert by_key(changes.delete_orders_cascade(spark, folder), "order_id", "lines_removed") == {3: 5}


def test_guarded_delete(spark):
    folder = _deletes(spark, (None, 1, None), (None, 2, None), (None, 42, None))
    got = by_key(changes.delete_orders_guarded(spark, folder), "order_id", "status", "reason")
    assert got == {1: ("deleted", None), 2: ("refused", "protected buyer"), 42: ("ignored", None)}


def test_line_limit(spark):
    at = ts("2025-02-01 00:00:00")
    folder = write_tables(spark, line_requests=[(1, 3, 1, D("1.00"), 1, at), (2, 4, 2, D("1.00"), 1, at)])
    got = by_key(changes.apply_line_requests_capped(spark, folder), "request_id", "status", "line_id")
    assert got == {1: ("rejected", None), 2: ("accepted", 10)}


def test_phone_rules(spark):
    at = ts("2025-03-01 00:00:00")
    folder = write_tables(spark, phone_changes=[(1, 1, "5-AB", at), (2, 2, None, at), (3, 3, "555-9", at)])
    got = by_key(changes.apply_phone_changes(spark, folder), "change_id", "reason")
    assert got == {1: "letters in phone", 2: "null phone", 3: None}


def test_product_rules(spark):
    at = ts("2025-03-01 00:00:00")
    folder = write_tables(spark, product_requests=[(1, "Jam", 100, D("3.00"), "1 jar", None, at),
                                                   (2, "Jam", 1, D("3.00"), "  ", None, at),
                                                   (3, "Jam", 1, D("3.00"), None, None, at)])
    got = by_key(changes.apply_product_requests(spark, folder), "request_id", "reason", "product_id")
    assert got == {1: ("unknown provider", None), 2: ("empty package", None), 3: (None, 6)}


def test_buyer_rules(spark):
    at = ts("2025-03-01 00:00:00")
    folder = write_tables(spark, buyer_requests=[(1, "Ed", "Ng", None, "UK", "777", at),
                                                 (2, "Ana", "Ruiz", "Rome", "Italy", "111-1", at),
                                                 (3, "Fi", "Oz", "Oslo", "Norway", "888", at)])
    got = by_key(changes.apply_buyer_requests(spark, folder), "request_id", "reason", "buyer_id")
    assert got == {1: ("missing field", None), 2: ("duplicate", None), 3: (None, 5)}


def test_abort_mode_writes_nothing(spark):
    at = ts("2025-03-01 00:00:00")
    folder = write_tables(spark, phone_changes=[(1, 1, "5-AB", at), (2, 3, "555-9", at)])
    out = spark.conf.get("spark.salesops.output.dir")
    before = set(glob.glob(f"{out}/apply_phone_changes/*"))
    with pytest.raises(changes.ChangeRejected):
        changes.apply_phone_changes(spark, folder, on_violation="abort")
    assert set(glob.glob(f"{out}/apply_phone_changes/*")) == before
    clean = write_tables(spark, phone_changes=[(2, 3, "555-9", at)])
    assert [r.status for r in changes.apply_phone_changes(spark, clean, on_violation="abort").collect()] == ["accepted"]


def test_abort_mode_for_prices_and_buyer_deletes(spark):
    at = ts("2025-03-01 00:00:00")
    bad_price = write_tables(spark, price_changes=[(1, 1, D("0.00"), at)])
    with pytest.raises(changes.ChangeRejected):
        changes.reprice_and_recompute(spark, bad_price, on_violation="abort")
    fallback = _deletes(spark, (1, None, None))
    with pytest.raises(changes.ChangeRejected):
        changes.delete_buyers_reassign(spark, fallback, on_violation="abort")
    assert changes.delete_buyers_reassign(spark, fallback).count() == 0


def test_cascade_leaves_no_orphans(spark):
    from salesops.sources.tables import load_tables
    folder = _deletes(spark, (None, 3, None), (None, 2, None))
    t = load_tables(spark, folder, ["providers", "goods", "buyers", "purchase_orders", "order_lines", "delete_requests"])
    removed, new_orders, new_lines = changes.delete_orders(t["purchase_orders"], t["order_lines"], t["delete_requests"])
    assert by_key(removed, "order_id", "lines_removed") == {2: 2, 3: 5}
    violations = changes.key_violations(t["providers"], t["goods"], t["buyers"], new_orders, new_lines)
    assert violations.filter(F.col("relation") == "order_lines.order_id").count() == 0
    moved, new_buyers, reassigned, _ = changes.delete_buyers(t["buyers"], new_orders, spark.createDataFrame(
        [(9, 3, None, None, ts("2025-01-01 00:00:00"))], "request_id bigint, buyer_id bigint, order_id bigint, "
        "line_id bigint, requested_at timestamp_ntz"))
    assert changes.key_violations(t["providers"], t["goods"], new_buyers, reassigned, new_lines) \
        .filter(F.col("relation") == "purchase_orders.buyer_id").count() == 0


def test_stored_totals_that_differ_from_the_lines(spark):
    from tests.small_tables import LINES, ORDERS
    placed = [*ORDERS[:2], (*ORDERS[2][:4], D("90.00")), *ORDERS[3:]]
    sold = [*LINES[:8], LINES[3], (9, 4, 1, None, 5)]  # line 4 was loaded twice, line 9 has no price
    found = orders.order_total_reconciliation(spark, write_tables(spark, purchase_orders=placed, order_lines=sold))
    assert by_key(found, "order_id", "stored_total", "line_total", "difference") == {
        3: (D("90.00"), D("100.00"), D("-10.00")), 4: (D("100.00"), D("0.00"), D("100.00")), 5: (None, D("0.00"), None)}


def test_triage_of_deletion_requests(spark):
    at = ts("2025-01-01 00:00:00")
    targets = [(1, None, None), (2, None, None), (99, None, None), (None, 2, None), (None, 1, None), (None, None, 9),
               (None, None, 77), (None, None, None), (1, 1, None)]
    asked = [(i, *target, at) for i, target in enumerate(targets)]
    found = changes.delete_requests_triage(spark, write_tables(spark, delete_requests=[*asked, asked[0]]))
    assert sorted(map(tuple, found.select("request_id", "kind", "target_id", "status").collect())) == [
        (0, "buyer", 1, "protected"), (1, "buyer", 2, "ready"), (2, "buyer", 99, "unknown"), (3, "order", 2, "protected"),
        (4, "order", 1, "ready"), (5, "line", 9, "ready"), (6, "line", 77, "unknown"), (7, "malformed", None, "malformed"),
        (8, "malformed", None, "malformed")]
