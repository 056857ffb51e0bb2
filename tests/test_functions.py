"""Edge cases of the column functions and operators on small rows built here."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from ordermart.functions.dates import date_parts, parse_survey_date
from ordermart.functions.money import exact_product, exact_quotient, local_amount, local_currency, round_money
from ordermart.functions.recode import recode
from ordermart.functions.text import strip_prefix
from ordermart.functions.xml import first_text, first_texts, nested_first_text, truncated_int
from ordermart.operators.columns import drop_columns, fill_defaults
from ordermart.operators.merge import DuplicateSourceKeys, insert_missing, upsert, upsert_latest
from ordermart.operators.ranking import equal_groups, global_rank
from ordermart.operators.segment import segment_of
from ordermart.rules import NULL_DEFAULTS, STATUS_LABELS, UNKNOWN
from ordermart.sources.tables import SchemaMismatch, overwrite, read_table


def values(df, col="v"):
    return [r[col] for r in df.collect()]


def test_contact_numbers(spark):
    docs = [
        # Made-up contact documents for the test.
        "<c xmlns:t='urn:t'><t:telephoneNumber><t:number>555-1</t:number></t:telephoneNumber>"
        "<t:telephoneNumber><t:number>second</t:number></t:telephoneNumber></c>",
        "<c xmlns:t='urn:t'><note><t:mobile><t:number>777-2</t:number></t:mobile></note></c>",
        "<c xmlns:t='urn:t'><t:pager><t:number>decoy</t:number></t:pager></c>",
        None,
        "",
    ]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, d string").orderBy("i")
    out = df.select(
        nested_first_text(F.col("d"), "telephoneNumber", "number").alias("t"),
        nested_first_text(F.col("d"), "mobile", "number").alias("m"),
    ).collect()
    assert [r.t for r in out] == ["555-1", None, None, None, None]
    assert [r.m for r in out] == [None, "777-2", None, None, None]


def test_survey_text_first_non_empty_untrimmed(spark):
    df = spark.createDataFrame([(0, "<a><b/><b>2</b></a>"), (1, "<a><b> 1 </b></a>"), (2, "<a/>")], "i int, d string")
    assert values(df.orderBy("i").select(first_text(F.col("d"), "b").alias("v"))) == ["2", " 1 ", None]


def test_fields_read_together_are_those_read_one_by_one(spark):
    inner = ["", "<b/><b>2</b>", "<b> 1 </b><c/>", "<b x='1'>3</b><c>R&amp;D &#233;</c>", "<n:b>4</n:b><B>no</B>", "<d><b>5</b></d><c>6</c>",
             "<d/><c>7</c>tail", "<b>a<!-- x -->z</b>", "<b><![CDATA[<c>]]></b>", "<!-- <b>no</b> --><b>8</b>", "<b>1 > 0</b>", "<b>x<![CDATA[y]]></b>", "<d x='/>'><b>1</b></d>", "<d><e/><c>9</c></d>",
             "\n  <b>10</b>\n  <c>\n</c>\n", "<b></b><b></b>", "<b>NULL</b><c>null</c>"]
    docs = [head + f"<a xmlns:n='urn:n' xmlns='urn:a'>{text}</a>" for text in inner for head in ("", "<?xml version='1.0'?>\n")]
    df = spark.createDataFrame([(d,) for d in [*docs, "<a/>", "", None]], "d string")
    doc, names = F.col("d"), ["b", "c"]
    for row in df.select("d", F.array(*first_texts(doc, names).values()), F.array(*[first_text(doc, n) for n in names])).collect():
        assert row[1] == row[2], row[0]


@pytest.mark.parametrize("text", ["<a><b>", "<a><b>1</b>", "<a><b>1</c></a>", "<a><b>1</b></a><a/>", "text"])
def test_malformed_document_fails(spark, text):
    df = spark.createDataFrame([(text,)], "d string")
    for value in (first_text(F.col("d"), "b"), first_texts(F.col("d"), ["b"])["b"]):
        with pytest.raises(Exception):
            df.select(value).collect()


def test_truncated_int(spark):
    df = spark.createDataFrame([(0, "12.7"), (1, "-12.7"), (2, "abc"), (3, None)], "i int, s string")
    assert values(df.orderBy("i").select(truncated_int(F.col("s")).alias("v"))) == [12, -12, None, None]


def test_strip_prefix(spark):
    df = spark.createDataFrame([(0, "SO007"), (1, "SOSO1"), (2, "XSO1"), (3, "so1"), (4, None)], "i int, s string")
    assert values(df.orderBy("i").select(strip_prefix(F.col("s"), "SO").alias("v"))) == ["007", "SO1", "XSO1", "so1", None]


def test_survey_dates(spark):
    import datetime as dt

    df = spark.createDataFrame([(0, "2020-02-03Z"), (1, "2020-02-03"), (2, "2020-02-30Z")], "i int, s string")
    got = values(df.orderBy("i").select(parse_survey_date(F.col("s")).alias("v")))
    assert got == [dt.date(2020, 2, 3), dt.date(2020, 2, 3), None]


def test_date_labels(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2020, 9, 3),), (dt.date(2020, 9, 5),)], "d date")
    rows = df.select(*[v.alias(k) for k, v in date_parts(F.col("d")).items()]).collect()
    assert {(r.mmmyyyy, r.yyyymm) for r in rows} == {("Sep-2020", "202009")}


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(0, Decimal("1.005")), (1, Decimal("-0.125")), (2, Decimal("0.025"))],
                               "i int, a decimal(19,4)")
    assert values(df.orderBy("i").select(round_money(F.col("a")).alias("v"))) == [
        Decimal("1.01"), Decimal("-0.13"), Decimal("0.03")]


def test_products_and_quotients_are_exact_for_all_declared_amounts(spark):
    pairs = [("0.005", "1"), ("-0.005", "1"), ("10", "3"), ("-10", "3"), ("0.05", "0.1"), ("0.333333", "0.15"),
             ("123456789012345678901234.565", "7.0001"), ("999999999999999.9999", "999999999999999.9999"), ("0", "2"), (None, "2")]
    rows = [(i, a and Decimal(a), Decimal(r)) for i, (a, r) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, a decimal(38,6), r decimal(19,4)").withColumn("cents", round_money(F.col("a")))
    got = df.select("a", "r", "cents", round_money(exact_product(F.col("a"), F.col("r"))).alias("product"),
                    exact_quotient(F.col("cents"), F.col("r")).alias("quotient")).collect()
    with localcontext(prec=100):
        for a, r, cents, product, quotient in got:
            wanted = [None, None] if a is None else [v.quantize(Decimal("0.01"), ROUND_HALF_UP) for v in (a * r, cents / r)]
            assert [product, quotient] == wanted


def test_local_amounts(spark):
    rows = [(0, Decimal("10"), None, None), (1, Decimal("10"), "USD", Decimal("2")),
            (2, Decimal("10"), "EUR", Decimal("2")), (3, Decimal("10"), "EUR", None),
            (4, Decimal("1.004"), "EUR", Decimal("100"))]
    df = spark.createDataFrame(rows, "i int, a decimal(19,4), c string, r decimal(19,4)").orderBy("i")
    cur = local_currency(F.col("c"))
    got = values(df.select(round_money(local_amount(F.col("a"), cur, F.col("r"))).alias("v")))
    assert got == [Decimal("10.00"), Decimal("10.00"), Decimal("20.00"), None, Decimal("100.40")]


def test_recode_unknown_and_null(spark):
    df = spark.createDataFrame([(0, 9), (1, None), (2, 5)], "i int, s int").orderBy("i")
    assert values(df.select(recode(F.col("s"), STATUS_LABELS, UNKNOWN).alias("v"))) == ["Unknown", "Unknown", "Shipped"]


def test_segment_of(spark):
    df = spark.createDataFrame([(0, "IN"), (1, "SC"), (2, "in"), (3, None), (4, " IN")], "i int, p string")
    assert values(df.orderBy("i").select(segment_of(F.col("p")).alias("v"))) == ["B2C", "B2B", "B2B", "B2B", "B2B"]


def test_fill_defaults_and_drop(spark):
    df = spark.createDataFrame([(None, None, None, "")], "Size string, Weight decimal(8,2), MiddleName string, Color string")
    filled = drop_columns(fill_defaults(df, NULL_DEFAULTS), ["NotAColumn"]).first()
    assert (filled.Size, filled.Weight, filled.MiddleName, filled.Color) == ("0", Decimal("0.00"), "", "")


def test_upsert_replaces_whole_rows(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    assert sorted(upsert(target, source, ["k"]).collect()) == sorted(
        spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, v string").collect())


def test_upsert_rejects_repeated_keys_without_order(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string")
    with pytest.raises(DuplicateSourceKeys):
        upsert(target, source, ["k"])


def test_upsert_latest_is_order_independent(spark):
    a = spark.createDataFrame([(1, 5, "new"), (2, 1, "old")], "k int, ver int, v string")
    b = spark.createDataFrame([(1, 3, "older"), (2, 4, "newer")], "k int, ver int, v string")
    assert sorted(upsert_latest(a, b, ["k"], ["ver"]).collect()) == sorted(upsert_latest(b, a, ["k"], ["ver"]).collect())


def test_insert_missing_null_safe(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "again")], "k int, v string")
    assert [tuple(r) for r in insert_missing(target, source, ["k"]).collect()] == [(3, "c")]
    assert len(insert_missing(target, source, ["k"], null_safe=False).collect()) == 2


def test_overwrite_checks_schema(spark, scratch):
    path = f"{scratch}/t"
    overwrite(spark.createDataFrame([(1,)], "a int"), path)
    with pytest.raises(SchemaMismatch):
        overwrite(spark.createDataFrame([(2, 3)], "a int, b int"), path)
    assert [r.a for r in read_table(spark, path).collect()] == [1]
    overwrite(spark.createDataFrame([(2, 3)], "a int, b int"), path, replace_schema=True)
    assert read_table(spark, path).columns == ["a", "b"]


def test_global_rank_and_equal_groups(spark):
    n = 23
    df = spark.createDataFrame([(i, (i * 7) % 5) for i in range(n)], "id int, v int")
    ranked = global_rank(df, [F.col("v").desc(), F.col("id").asc()], "r", partitions=4)
    scored = ranked.withColumn("g", equal_groups(F.col("r"), F.lit(n), 5)).collect()
    expected = sorted(range(n), key=lambda i: (-((i * 7) % 5), i))
    assert [r.id for r in sorted(scored, key=lambda r: r.r)] == expected
    sizes = [sum(1 for r in scored if r.g == g) for g in range(1, 6)]
    assert sizes == [5, 5, 5, 4, 4]
