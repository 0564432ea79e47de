"""Merging, cleaning, publishing, auditing and scoring sales lines, and CSV records that span lines."""

from __future__ import annotations

import csv
import random
import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from salesmetrics.operators import audit, projections
from salesmetrics.schema import SALES_COLUMNS, SALES_SCHEMA
from salesmetrics.sources import append, cleaning, csv_records, merge, star_schema
from salesmetrics.sources.tables import read_sales, read_table


def lines(spark, *rows):
    """Sales lines from dicts; what they leave out is NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in SALES_COLUMNS) for r in rows], SALES_SCHEMA)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def plainly_cleaned(rows, names):
    normal = lambda text: " ".join(text.split()).lower()
    listed = {c: {} for c in names}
    for column, values in names.items():
        for value in sorted(values, reverse=True):
            listed[column][normal(value)] = value
    out = []
    for row in rows:
        row = row.asDict()
        text = (row["date"] or "").strip()
        row["date"] = None
        for shape, form in ((r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d\d/\d\d/\d{4}", "%d/%m/%Y")):
            if re.fullmatch(shape, text):
                try:
                    row["date"] = datetime.strptime(text, form).date()
                except ValueError:
                    pass
        for column, known in listed.items():
            if row[column] is not None:
                row[column] = known.get(normal(row[column]), row[column])
        out.append(tuple(row[c] for c in SALES_COLUMNS))
    return Counter(r for r in out if r[0] is None) + Counter({r for r in out if r[0] is not None})


def test_cleaning_equals_a_plain_loop(spark, odd_dir, scratch):
    sales, catalog, cities = (read_table(spark, odd_dir, t) for t in ("sales_data", "product_catalog", "city_regions"))
    cleaned = cleaning.clean_sales(sales, catalog, cities, f"{scratch}/clean")
    names = {
        "product_name": [r.product_name for r in catalog.collect()],
        "brand": [b for r in catalog.collect() for b in r.brands],
        "city": [r.city for r in cities.collect()],
    }
    want = plainly_cleaned(sales.collect(), names)
    assert Counter(tuple(r) for r in cleaned.collect()) == want
    report = {r.repair: r.lines for r in spark.read.parquet(f"{scratch}/clean/repairs").collect()}
    assert report["repeated lines"] == sales.count() - sum(want.values()) > 0
    assert report["date"] > 0 and report["city"] > 0


def test_star_schema_joins_back_to_every_line(spark, odd_dir, scratch):
    sales = read_sales(spark, odd_dir)
    counts = {r.name: r.row_count for r in star_schema.publish_star_schema(sales, f"{scratch}/star").collect()}
    tables = {n: star_schema.read_star_table(spark, f"{scratch}/star", n) for n in star_schema.TABLES}
    assert counts == {n: t.count() for n, t in tables.items()} and counts["fact_sales"] == sales.count()
    facts = tables["fact_sales"].join(tables["dim_product"], "product_key").join(tables["dim_place"], "place_key")
    assert same_rows(facts.select(SALES_COLUMNS), sales.select(SALES_COLUMNS))
    dated = tables["fact_sales"].join(tables["dim_date"].select("date_key", F.col("date").alias("day")), "date_key")
    assert dated.count() == projections.parse_dates(sales).where("parsed_date is not null").count()
    assert dated.where("day <> to_date(trim(date))").count() == 0
    days = tables["dim_date"].agg(F.min("date").alias("a"), F.max("date").alias("b")).first()
    assert counts["dim_date"] == (days.b - days.a).days + 1


def test_star_schema_of_an_empty_table(spark, scratch):
    counts = star_schema.publish_star_schema(lines(spark), f"{scratch}/star").collect()
    assert [r.row_count for r in counts] == [0, 0, 0, 0]


def test_audit_writes_what_it_counts(spark, odd_dir, scratch):
    sales, catalog, cities = (read_table(spark, odd_dir, t) for t in ("sales_data", "product_catalog", "city_regions"))
    nan = lines(spark, {"revenue": float("nan"), "selling_price": 1.0, "quantity": 1, "cost": 1.0, "profit": 0.0, "profit_margin_pct": 0.0})
    found = audit.audit_sales_rules(sales.unionByName(nan), catalog, cities, f"{scratch}/broken").collect()
    written = {r.rule: r["count"] for r in spark.read.parquet(f"{scratch}/broken").groupBy("rule").count().collect()}
    assert written == {r.rule: r.violations for r in found if r.violations}
    broken = spark.read.parquet(f"{scratch}/broken").where("isnan(revenue)").select("rule").collect()
    assert sorted(r.rule for r in broken) == ["profit", "profit_margin_pct", "revenue"]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_that_span_lines_and_blocks(spark, scratch, end):
    rng = random.Random(8)
    parts = ["a", "\n", "\r\n", '"', '""', ",", "\\", "\\\"", " é ", "N/A", "x" * 90]
    rows = [["".join(rng.choice(parts) for _ in range(rng.randrange(1, 7))), str(i)] for i in range(400)]
    rows[200][0] = "one\nvery\nlong\nfield" * 100  # longer than several blocks
    for name, part in (("a", rows[:300]), ("b", rows[300:]), ("c", [])):
        with open(f"{scratch}/{name}.csv", "w", newline="") as out:
            csv.writer(out, lineterminator=end).writerows([["text", "number"], *part])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        found = csv_records.csv_records(spark, f"{scratch}/*.csv").where("not first")
        parsed = found.select(F.from_csv("record", "text string, number int", {"escape": '"', "multiLine": "true"}).alias("r")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.r.number, r.r.text) for r in parsed) == [(int(n), text) for text, n in rows]
