"""Properties of the jobs: resumable bronze, refresh replay, streams, XML, components, sketches."""

import math
import os
import xml.etree.ElementTree as ET
from collections import defaultdict

from pyspark.sql import functions as F

from ordermart.plans import approx, bronze, refresh, silver
from ordermart.plans.lines import open_lines
from ordermart.rules import LINE_KEY, SURVEY_COLUMNS
from ordermart.sources.extract import read_source, table_path
from ordermart.streaming import landing as streams
from tests.conftest import data_root

KEYED = LINE_KEY + ["batch_id", "extract_seq", "Status", "OrderQty", "LineTotal"]


def _rows(df, cols=KEYED):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_bronze_in_steps_equals_all_at_once(spark, small_dir, scratch):
    landing = table_path(small_dir, "order_extract")
    runs = sorted(r.batch_id for r in read_source(spark, small_dir, "order_extract").select("batch_id").distinct().collect())
    stepped, whole = f"{scratch}/stepped", f"{scratch}/whole"
    bronze.ingest(spark, landing, stepped, upto_batch=runs[len(runs) // 3], block_size=7)
    bronze.ingest(spark, landing, stepped, upto_batch=runs[2 * len(runs) // 3], block_size=7)
    bronze.ingest(spark, landing, stepped, block_size=7)
    assert bronze.ingest(spark, landing, stepped, block_size=7) == []
    bronze.ingest(spark, landing, whole)
    assert _rows(bronze.read_bronze(spark, stepped)) == _rows(bronze.read_bronze(spark, whole))
    assert _rows(bronze.read_bronze(spark, whole)) == _rows(open_lines(spark, small_dir))


def test_refresh_rerun_changes_nothing(spark, small_dir, scratch):
    landing = table_path(small_dir, "order_extract")
    tables = refresh.refresh(spark, landing, scratch)
    first = {r.table_name: r.row_count for r in refresh.table_counts(spark, tables).collect()}
    refresh.refresh(spark, landing, scratch)
    second = {r.table_name: r.row_count for r in refresh.table_counts(spark, tables).collect()}
    assert first == second
    assert first["bronze"] == first["silver_b2c"] + first["silver_b2b"]
    assert first["b2c.Fact_SalesB2C"] == first["silver_b2c"]
    checks = refresh.integrity(spark, {s: {n.split(".")[1]: p for n, p in tables.items() if n.startswith(s.lower() + ".")}
                                       for s in ("B2C", "B2B")}).collect()
    assert len(checks) == 12 and all(r.unmatched == 0 for r in checks)


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _first_text(root, name, parent=None):
    parents = {c: p for p in root.iter() for c in p}
    for el in root.iter():
        if _local(el.tag) == name and el.text:
            if parent is None or (el in parents and _local(parents[el].tag) == parent):
                return el.text
    return None


def test_xml_fields_match_element_tree(spark, small_dir):
    phones = silver.run_contact_phones(spark, small_dir)
    survey = silver.run_demographics_fields(spark, small_dir)
    docs = open_lines(spark, small_dir).select(*LINE_KEY, "AdditionalContactInfo", "Demographics")
    joined = docs.join(phones, LINE_KEY).join(survey, LINE_KEY).collect()
    assert joined
    for r in joined:
        contact = ET.fromstring(r.AdditionalContactInfo) if r.AdditionalContactInfo else None
        assert r.TelephoneNumber == (_first_text(contact, "number", "telephoneNumber") if contact is not None else None)
        assert r.MobileNumber == (_first_text(contact, "number", "mobile") if contact is not None else None)
        demo = ET.fromstring(r.Demographics) if r.Demographics else None
        for name in ("MaritalStatus", "Gender", "Education", "Occupation", "YearlyIncome", "CommuteDistance"):
            assert r[name] == (_first_text(demo, name) if demo is not None else None), name
        text = _first_text(demo, "TotalChildren") if demo is not None else None
        try:
            want = int(float(text)) if text is not None else None
        except ValueError:
            want = None
        assert r.TotalChildren == want
    assert set(SURVEY_COLUMNS) <= set(survey.columns)


def test_approximations_within_bounds(spark, medium_dir):
    lines = open_lines(spark, medium_dir)
    from ordermart.plans.lines import with_segment
    from ordermart.functions.dates import yyyymm

    exact = {(r.segment, r.yyyymm): r.n for r in with_segment(lines).groupBy(
        "segment", yyyymm(F.col("OrderDate")).alias("yyyymm")).agg(F.countDistinct("CustomerID").alias("n")).collect()}
    est = {(r.segment, r.yyyymm): r.customers for r in approx.approx_distinct_customers_by_month(lines).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    units = {r.ProductID: r.u for r in lines.groupBy("ProductID").agg(F.sum("OrderQty").alias("u")).collect()}
    total = sum(units.values())
    heavy = {r.ProductID: r.units for r in approx.approx_top_products_by_units(lines).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(heavy)
    assert all(units[p] >= 0.009 * total and abs(heavy[p] - units[p]) <= 0.001 * total for p in heavy)

    from ordermart.plans.reports import order_headers

    orders = order_headers(lines, ["TotalDue", "Group"]).collect()
    values = defaultdict(list)
    for o in orders:
        values[o.Group].append(float(round(o.TotalDue, 2)))
    for r in approx.approx_order_value_quantiles(lines).collect():
        ordered = sorted(values[r.Group])
        n = len(ordered)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert any(abs(k - target) <= 0.01 * n for k in ranks), (r.Group, q)


def test_flagship_plan_has_no_python_and_prunes(spark, small_dir):
    from ordermart.plans.reports import run_revenue_by_month_group

    plan = run_revenue_by_month_group(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "Demographics" not in plan


def test_data_root_is_set():
    assert os.path.isdir(os.path.join(data_root(), "sf0.001"))
