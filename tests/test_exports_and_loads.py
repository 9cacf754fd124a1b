"""XML document, curated load, approximate sketches and incremental refresh, against exact versions."""

import glob
import math
import tempfile
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from salesops.plans import orders
from salesops.plans.curation import load_curated
from salesops.plans.exports import export_buyers_xml
from salesops.sources.tables import SchemaMismatch, read_table
from tests.small_tables import write_tables


def _document(path):
    return "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{path}/part-*")))


def test_xml_document_is_well_formed_and_ordered(spark, odd_dir):
    buyers = read_table(spark, odd_dir, "buyers")
    path = tempfile.mkdtemp(prefix="xml-") + "/doc"
    export_buyers_xml(buyers, path)
    root = ET.fromstring(_document(path).encode("utf-8"))
    assert root.tag == "MyCustomers"
    ids = [int(e.get("Id")) for e in root]
    assert ids == sorted(ids) and len(ids) == buyers.count()
    names = {r.buyer_id: (r.first_name + " " + r.last_name if r.first_name is not None and r.last_name is not None
                          else None) for r in buyers.collect()}
    assert all(e.get("Name") == names[int(e.get("Id"))] for e in root)


def test_xml_escapes_attribute_text(spark):
    # Made-up buyer whose name holds every character that needs escaping.
    folder = write_tables(spark, buyers=[(1, 'A&B "C"', "<D>", None, None, None), (2, "E", None, None, None, None)])
    path = tempfile.mkdtemp(prefix="xml-") + "/doc"
    elements = export_buyers_xml(read_table(spark, folder, "buyers"), path)
    got = {r.buyer_id: r.element for r in elements.collect()}
    assert got == {1: '<Customer Id="1" Name="A&amp;B &quot;C&quot; &lt;D&gt;"/>', 2: '<Customer Id="2"/>'}
    assert [e.get("Name") for e in ET.fromstring(_document(path))] == ['A&B "C" <D>', None]


def test_schema_mismatch_fails_before_writing(spark):
    folder = write_tables(spark, skip=("providers",))
    spark.createDataFrame([(1, "x")], "provider_id int, company_name string").write.parquet(f"{folder}/providers.parquet")
    target = tempfile.mkdtemp(prefix="curated-")
    with pytest.raises(SchemaMismatch):
        load_curated(spark, folder, target)
    assert glob.glob(f"{target}/*") == []


def test_approx_distinct_close_to_exact(spark, sf001):
    buyers, po, lines = (read_table(spark, sf001, t) for t in ("buyers", "purchase_orders", "order_lines"))
    est = {r.country: r.products_estimate for r in orders.approx_products_by_country(buyers, po, lines).collect()}
    located = lines.filter(F.col("product_id").isNotNull()).join(po, "order_id").join(
        buyers.select("buyer_id", F.lower(F.trim("country")).alias("country")), "buyer_id", "left")
    exact = {r.country: r.n for r in located.groupBy("country").agg(F.count_distinct("product_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert est[key] == n if n < 100 else abs(est[key] - n) <= 0.05 * n


def test_percentiles_land_near_their_rank(spark, sf001):
    po = read_table(spark, sf001, "purchase_orders")
    values = sorted(r[0] for r in po.select("total_amount").dropna().collect())
    n = len(values)
    for row in orders.approx_percentiles(po).collect():
        target = math.ceil(row.p * n)
        positions = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert any(abs(pos - target) <= 0.01 * n for pos in positions)


def test_refresh_job_reuses_its_views_and_is_idempotent(spark, sf001):
    from salesops.plans.refresh import order_detail_refresh
    first = sorted(order_detail_refresh(spark, sf001).collect())
    second = sorted(order_detail_refresh(spark, sf001).collect())
    assert first == second
    assert sorted(spark.table("order_summary_current").collect()) == second
