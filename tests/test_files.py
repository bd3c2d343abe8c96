"""File export, ingest and listing round trips; landing sources; HTML and XML extraction."""

import os
import zlib

from pyspark.sql import functions as F

from cellar.operators.html import extract_html_fields
from cellar.sources.documents import read_xml_docs
from cellar.sources.integrate import integrate_sources

BLOBS = [("/a/_SUCCESS", b""), ("/a/.hidden", b"\x00\x01"), ("/a/b/报告 1.txt", "ü".encode() * 700),
         ("/c", bytes(range(256)))]


def test_integrate_keeps_every_column_and_origin(spark):
    a = spark.createDataFrame([("x", 1)], "s string, n long")
    b = spark.createDataFrame([(2, True)], "n long, flag boolean")
    out = integrate_sources({"first": a, "second": b})
    assert out.columns == ["origin", "s", "n", "flag"]
    assert {tuple(r) for r in out.collect()} == {("first", "x", 1, None), ("second", None, 2, True)}


def test_html_titles_and_links(spark):
    pages = spark.createDataFrame([
        (1, "<html><TITLE lang=en>  Hello &amp; bye </TITLE><a href='/x'>x</a><A class=k HREF=\"y.html\">"),
        (2, "<p>no title</p><a name=top>"),
        (3, None)], "page_id long, html string")
    got = {r["page_id"]: (r["title"], r["links"], r["n_links"]) for r in extract_html_fields(pages).collect()}
    assert got == {1: ("Hello &amp; bye", ["/x", "y.html"], 2), 2: (None, [], 0), 3: (None, [], 0)}


def test_xml_records_read_back(spark, tmp_dir):
    rows = spark.createDataFrame([("s1", "Ann", "cs"), ("s2", "Bo <b>", None)], "_id string, name string, d string")
    path = tmp_dir + "/xml"
    (rows.select("_id", "name", F.when(F.col("d").isNotNull(), F.struct(F.col("d").alias("name"))).alias("dept"))
     .write.format("xml").option("rowTag", "student").option("rootTag", "students").save(path))
    back = read_xml_docs(spark, path, "student", "_id string, name string, dept struct<name: string>")
    assert {(r["_id"], r["name"], r["dept"]["name"] if r["dept"] else None) for r in back.collect()} == {
        ("s1", "Ann", "cs"), ("s2", "Bo <b>", None)}
