"""Exports of the model to other formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.functions.text import full_name, xml_attr
from salesops.plans.common import inputs
from salesops.session import new_run_id, output_root
from salesops.sources.xml import empty_element, write_document


def buyer_elements(buyers: DataFrame) -> DataFrame:
    """One ``<Customer Id=".." Name=".."/>`` element per buyer; Name is left out when a name part is NULL."""
    element = empty_element("Customer", [("Id", F.col("buyer_id").cast("string")),
                                         ("Name", xml_attr(full_name()))])
    return buyers.select("buyer_id", element.alias("element"))


def export_buyers_xml(buyers: DataFrame, path: str) -> DataFrame:
    """Write all buyers as one ``MyCustomers`` document at ``path``; returns the elements."""
    elements = buyer_elements(buyers)
    write_document(elements, "buyer_id", "element", "MyCustomers", path)
    return elements


def buyer_xml_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all buyers as one XML document of Customer elements under a MyCustomers root."""
    (buyers,) = inputs(spark, data_dir, "buyers")
    path = f"{output_root(spark)}/buyer_xml_export/{new_run_id()}"
    export_buyers_xml(buyers, path)
    return buyer_elements(buyers)


BUYER_XML_EXPORT_SQL = """
SELECT buyer_id, '<Customer Id="' || CAST(buyer_id AS VARCHAR) || '"' ||
       COALESCE(' Name="' || replace(replace(replace(replace(first_name || ' ' || last_name, '&', '&amp;'), '<', '&lt;'),
                                             '>', '&gt;'), '"', '&quot;') || '"', '') || '/>' AS element
FROM buyers
"""
