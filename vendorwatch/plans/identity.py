"""Supplier identities: vendor codes that share names, over any number of steps.

Every row links a vendor code to a name. Codes joined by any chain of such
links are one supplier. Only codes take part in the search for connected
groups: each code is linked to the smallest code of every name it carries,
which joins the same codes with one link a row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorwatch.functions import strip_whitespace
from vendorwatch.operators import connected_components
from vendorwatch.sources.sinks import stage


def plain_name(name: str) -> Column:
    """A name in upper case without white space and punctuation, so that spellings of one name agree.

    A name of nothing else stays as it is, trimmed.
    """
    letters = F.regexp_replace(F.upper(name), r"(?U)[\s\p{P}]+", "")
    return F.when(letters != "", letters).otherwise(strip_whitespace(name))


def supplier_groups(links: DataFrame, scratch: str) -> DataFrame:
    """One row per code of ``links`` (vendor_code, name): its group's smallest
    code in binary order, and how many codes and names the group holds.

    Links with a null on either side are left out.
    """
    links = stage(links.dropna().distinct(), os.path.join(scratch, "links"))
    least = links.groupBy("name").agg(F.min("vendor_code").alias("b"))
    edges = links.join(least, "name").select(F.col("vendor_code").alias("a"), "b").distinct()
    found = connected_components(edges, scratch).withColumnRenamed("node", "vendor_code")
    groups = links.join(found, "vendor_code").groupBy("component").agg(
        F.min("vendor_code").alias("group_code"),
        F.count_distinct("vendor_code").alias("codes"),
        F.count_distinct("name").alias("names"),
    )
    return found.join(groups, "component").select("vendor_code", "group_code", "codes", "names")


def vendor_identity_groups(history: DataFrame, scratch: str) -> DataFrame:
    """Groups of vendor codes by the names stored with them, compared exactly but for surrounding white space."""
    return supplier_groups(history.select("vendor_code", strip_whitespace("vendor").alias("name")), scratch)


def vendor_identity_groups_by_name(history: DataFrame, feed: DataFrame, scratch: str) -> DataFrame:
    """Groups of vendor codes across both inspection systems, spellings of a name counting as one."""
    named = history.select("vendor_code", plain_name("vendor").alias("name")).unionByName(
        feed.select(F.col("supplier_number").alias("vendor_code"), plain_name("supplier_name").alias("name"))
    )
    return supplier_groups(named, scratch)
