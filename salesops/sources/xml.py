"""XML output: one element per row, and documents written by executors in key order.

The document is written as ordered part files: the root's opening tag sorts
before every element and its closing tag after, the rows are range-partitioned
and sorted on the key, and part files are numbered in partition order, so the
concatenation of the parts in name order is the document. No task or driver
holds the whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_document(elements: DataFrame, key: str, element: str, root_tag: str, path: str,
                   parts: int | None = None) -> str:
    """Write ``<root_tag>`` + the ``element`` strings in ascending ``key`` + ``</root_tag>`` as UTF-8 text."""
    spark = elements.sparkSession
    body = elements.select(F.lit(1).alias("_section"), F.col(key).cast("bigint").alias("_key"),
                           F.col(element).alias("value"))
    edge = spark.createDataFrame([(0, None, f"<{root_tag}>"), (2, None, f"</{root_tag}>")],
                                 "_section int, _key bigint, value string")
    rows = edge.unionByName(body)
    order = [F.col("_section").asc(), F.col("_key").asc_nulls_first()]
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    doc = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    doc.select("value").write.mode("errorifexists").option("encoding", "UTF-8").text(path)
    return path


def empty_element(tag: str, attributes: list[tuple[str, Column]]) -> Column:
    """``<tag a="v" .../>``; an attribute whose value is NULL is left out. Values must already be escaped."""
    parts = [F.lit(f"<{tag}")]
    for name, value in attributes:
        parts.append(F.coalesce(F.concat(F.lit(f' {name}="'), value, F.lit('"')), F.lit("")))
    parts.append(F.lit("/>"))
    return F.concat(*parts)
