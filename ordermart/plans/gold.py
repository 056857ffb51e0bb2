"""Gold: one star schema per segment, loaded insert-only.

Each table is described by a :class:`TableSpec` (its typed columns, its key
and how rows are derived from the segment), and one function loads any of
them: create the typed table if absent, keep one row per key, and append only
keys the table lacks.  A dimension member takes its attributes from its first
line by (time of the order, SalesOrderID, SalesOrderDetailID), chosen with a partial
aggregate so a very large customer costs no more than a small one.  Members
never change once loaded; NULL keys are matched as values so reloading
inserts nothing twice.  Where a segment still has its customers' documents
unread, they are read once per customer, after its first line was chosen.

The two tables with a row per order line, the fact and its order details, are
partitioned by block of orders: a load looks for its keys only in the blocks
it has lines of.

A segment may also hold the versions of several extract runs at once
(``by_run``).  Each row then comes from the earliest run that has its key, as
if the runs had been loaded one after the other.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ordermart.functions.dates import date_parts
from ordermart.operators.columns import fill_defaults
from ordermart.operators.merge import insert_missing
from ordermart.operators.versions import first_per_key
from ordermart.plans.bronze import BLOCK, DEFAULT_BLOCK_SIZE, block_of
from ordermart.plans.silver import CONTACT, PHONE_COLUMNS, SURVEY, contact_fields, survey_fields
from ordermart.rules import (
    B2B, B2C, FIRST_SILVER_LINE_ORDER, LINE_KEY, NULL_DEFAULTS, ORDER_TIME, SURVEY_COLUMNS, SURVEY_DATE_FIELDS,
)
from ordermart.sources.tables import append, conform, ensure_table, read_partitions, read_table


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    keys: list
    rows: Callable[[DataFrame, list], DataFrame]

    @property
    def per_line(self) -> bool:
        return self.keys == LINE_KEY

    def build(self, segment: DataFrame, by_run: bool = False) -> DataFrame:
        order = ["batch_id"] * by_run + FIRST_SILVER_LINE_ORDER
        return conform(self.rows(segment, order), self.schema)


def _first_members(keys: list, make_columns):
    """Rows builder: one row per key from its first line, with the columns ``make_columns()`` derives."""

    def rows(segment: DataFrame, order: list) -> DataFrame:
        source_columns = make_columns()
        prepared = segment.select(
            *keys, *[c for c in order if c not in keys], *[expr.alias(name) for name, expr in source_columns.items()]
        )
        return first_per_key(prepared, keys, order, list(source_columns))

    return rows


def _documents_of(names: list) -> dict:
    """The documents that hold some of the columns, each with these columns."""
    fields = {CONTACT: [n for n in names if n in PHONE_COLUMNS], SURVEY: [n for n in names if n in SURVEY_COLUMNS]}
    return {document: held for document, held in fields.items() if held}


def _first_customers(schema: StructType):
    """Rows builder: one row per customer from its first line, with the fields of that line's documents."""
    key, *names = schema.fieldNames()

    def rows(segment: DataFrame, order: list) -> DataFrame:
        unread = {document: held for document, held in _documents_of(names).items() if document in segment.columns}
        fields = [name for held in unread.values() for name in held]
        first = first_per_key(segment, [key], order, [*[n for n in names if n not in fields], *unread])
        if CONTACT in unread:
            first = fill_defaults(first.withColumns(contact_fields(F.col(CONTACT))), {n: NULL_DEFAULTS[n] for n in PHONE_COLUMNS})
        if SURVEY in unread:
            first = first.withColumns(survey_fields(F.col(SURVEY), unread[SURVEY]))
        return first.select(key, *[
            F.date_format(n, "yyyy-MM-dd").alias(n) if n in SURVEY_DATE_FIELDS else F.col(n) for n in names])

    return rows


def _lines(make_columns):
    """Rows builder: one row per order line; a segment of several runs is reduced to each line's first version."""

    def rows(segment: DataFrame, order: list) -> DataFrame:
        columns = make_columns()
        if order == FIRST_SILVER_LINE_ORDER:
            return segment.select(*LINE_KEY, *[expr.alias(name) for name, expr in columns.items()])
        versions = segment.select(*LINE_KEY, "batch_id", *[expr.alias(f"_{name}") for name, expr in columns.items()])
        first = first_per_key(versions, LINE_KEY, ["batch_id"], [f"_{name}" for name in columns])
        return first.select(*LINE_KEY, *[F.col(f"_{name}").alias(name) for name in columns])

    return rows


ORDER_DETAIL = TableSpec(
    "Dim_SalesOrderDetail",
    _schema(("SalesOrderID", LongType()), ("SalesOrderDetailID", LongType()), ("OrderQty", IntegerType()),
            ("UnitPrice", DoubleType()), ("UnitPriceDiscount", DoubleType()), ("LineTotal", DoubleType())),
    LINE_KEY,
    _lines(lambda: {c: F.col(c) for c in ["OrderQty", "UnitPrice", "UnitPriceDiscount", "LineTotal"]}),
)

STATUS = TableSpec(
    "Dim_Status",
    _schema(("StatusID", IntegerType()), ("StatusDescription", StringType())),
    ["StatusID"],
    lambda seg, order: seg.select(F.col("Status").alias("StatusID"), "StatusDescription").distinct(),
)

PRODUCT_COLUMNS = ["ProductName", "ProductNumber", "Color", "Size", "Weight", "SizeUnitMeasureCode",
                   "WeightUnitMeasureCode", "ListPrice"]
PRODUCT = TableSpec(
    "Dim_Product",
    _schema(("ProductID", LongType()), ("ProductName", StringType()), ("ProductNumber", StringType()),
            ("Color", StringType()), ("Size", StringType()), ("Weight", DoubleType()),
            ("SizeUnitMeasureCode", StringType()), ("WeightUnitMeasureCode", StringType()),
            ("ListPrice", DoubleType())),
    ["ProductID"],
    _first_members(["ProductID"], lambda: {c: F.col(c) for c in PRODUCT_COLUMNS}),
)

CUSTOMER_B2C_SCHEMA = _schema(
    ("CustomerID", LongType()), ("AccountNumber", StringType()), ("FirstName", StringType()),
    ("MiddleName", StringType()), ("LastName", StringType()), ("TotalPurchaseYTD", DoubleType()),
    ("DateFirstPurchase", StringType()), ("BirthDate", StringType()), ("MaritalStatus", StringType()),
    ("Gender", StringType()), ("TotalChildren", IntegerType()), ("NumberChildrenAtHome", IntegerType()),
    ("Education", StringType()), ("Occupation", StringType()), ("HomeOwnerFlag", IntegerType()),
    ("NumberCarsOwned", IntegerType()), ("CommuteDistance", StringType()),
    ("EmailPromotionDescription", StringType()),
)
CUSTOMER_B2C = TableSpec(
    "Dim_Customer",
    CUSTOMER_B2C_SCHEMA,
    ["CustomerID"],
    _first_customers(CUSTOMER_B2C_SCHEMA),
)

CUSTOMER_B2B_SCHEMA = _schema(
    ("CustomerID", LongType()), ("AccountNumber", StringType()), ("StoreName", StringType()),
    ("PersonTypeDescription", StringType()), ("Title", StringType()), ("FirstName", StringType()),
    ("MiddleName", StringType()), ("LastName", StringType()), ("Suffix", StringType()),
    ("TotalPurchaseYTD", DoubleType()), ("EmailPromotionDescription", StringType()),
    ("TelephoneNumber", StringType()), ("MobileNumber", StringType()),
)
CUSTOMER_B2B = TableSpec(
    "Dim_Customer",
    CUSTOMER_B2B_SCHEMA,
    ["CustomerID"],
    _first_customers(CUSTOMER_B2B_SCHEMA),
)

TERRITORY = TableSpec(
    "Dim_Territory",
    _schema(("TerritoryID", LongType()), ("CountryRegionCode", StringType()), ("Group", StringType()),
            ("LocalCurrency", StringType())),
    ["TerritoryID"],
    _first_members(["TerritoryID"], lambda: {c: F.col(c) for c in ["CountryRegionCode", "Group", "LocalCurrency"]}),
)

DATE = TableSpec(
    "Dim_Date",
    _schema(("OrderDate", DateType()), ("Day", IntegerType()), ("Month", IntegerType()), ("Year", IntegerType()),
            ("mmmyyyy", StringType()), ("yyyymm", StringType())),
    ["OrderDate"],
    lambda seg, order: seg.select("OrderDate").distinct().withColumns(date_parts(F.col("OrderDate"))),
)

FACT_SCHEMA = _schema(
    ("SalesOrderID", LongType()), ("SalesOrderDetailID", LongType()), ("OrderDate", DateType()),
    ("StatusID", IntegerType()), ("ProductID", LongType()), ("CustomerID", LongType()),
    ("TerritoryID", LongType()), ("SubTotal", DoubleType()), ("TaxAmt", DoubleType()),
    ("Freight", DoubleType()), ("TotalDue", DoubleType()), ("TotalDueLocalCurrency", DoubleType()),
)


_fact_rows = _lines(lambda: {
    "StatusID" if c == "Status" else c: F.col(c)
    for c in ["OrderDate", "Status", "ProductID", "CustomerID", "TerritoryID", "SubTotal", "TaxAmt", "Freight", "TotalDue",
              "TotalDueLocalCurrency"]
})

FACT_B2C = TableSpec("Fact_SalesB2C", FACT_SCHEMA, LINE_KEY, _fact_rows)
FACT_B2B = TableSpec("Fact_SalesB2B", FACT_SCHEMA, LINE_KEY, _fact_rows)

# Dimensions first, the fact last, so every fact row finds its members.
MARTS = {
    B2C: [ORDER_DETAIL, STATUS, PRODUCT, CUSTOMER_B2C, TERRITORY, DATE, FACT_B2C],
    B2B: [ORDER_DETAIL, STATUS, PRODUCT, CUSTOMER_B2B, TERRITORY, DATE, FACT_B2B],
}

# The key each fact column refers to in each dimension.
FACT_REFERENCES = {
    "Dim_SalesOrderDetail": (LINE_KEY, LINE_KEY),
    "Dim_Status": (["StatusID"], ["StatusID"]),
    "Dim_Product": (["ProductID"], ["ProductID"]),
    "Dim_Customer": (["CustomerID"], ["CustomerID"]),
    "Dim_Territory": (["TerritoryID"], ["TerritoryID"]),
    "Dim_Date": (["OrderDate"], ["OrderDate"]),
}


def read_mart_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A stored table with the columns its specification declares."""
    return read_table(spark, path).select(*spec.schema.fieldNames())


def load_table(spark: SparkSession, segment: DataFrame, mart_root: str, spec: TableSpec, by_run: bool = False,
               block_size: int = DEFAULT_BLOCK_SIZE) -> str:
    """Create the table if absent and append the members whose key it lacks; returns its path."""
    path = f"{mart_root}/{spec.name}"
    new = ensure_table(spark, path, spec.schema)
    rows = spec.build(segment, by_run)
    if not spec.per_line:
        append(rows if new else insert_missing(read_mart_table(spark, path, spec), rows, spec.keys), path)
        return path
    rows = rows.withColumn(BLOCK, block_of(block_size))
    if BLOCK in read_table(spark, path).columns:  # it has rows
        blocks = [row[0] for row in segment.select(block_of(block_size)).distinct().collect()]
        rows = insert_missing(read_partitions(spark, path, BLOCK, blocks), rows, spec.keys)
    append(rows, path, [BLOCK])
    return path


@contextmanager
def held_for(lines: DataFrame, specs: list) -> Iterator[DataFrame]:
    """What the tables need of enriched lines, persisted (memory, spilling to disk) until they are built."""
    used = {f.name for spec in specs for f in spec.schema} | {"Status", "PersonType", ORDER_TIME, "batch_id", *LINE_KEY}
    used |= set(_documents_of(list(used)))
    held = lines.select(*[name for name in lines.columns if name in used]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield held
    finally:
        held.unpersist()


def load_mart(spark: SparkSession, segment: DataFrame, mart_root: str, specs: list, only: list = None, by_run: bool = False,
              block_size: int = DEFAULT_BLOCK_SIZE) -> dict:
    """Load a mart's tables from one read of its segment; returns {table name: path}.

    What the tables need of the segment is held for the seven loads and released
    afterwards; a lost executor's blocks are recomputed from the table.
    """
    specs = [spec for spec in specs if only is None or spec.name in only]
    with held_for(segment, specs) as lines:
        return {spec.name: load_table(spark, lines, mart_root, spec, by_run, block_size) for spec in specs}
