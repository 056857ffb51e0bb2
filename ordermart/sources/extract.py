"""The landed order-line extract and the reference tables, with declared schemas.

Landed files are read with a declared schema, never an inferred one, after
:func:`check_landed_schema` has compared the two: Spark itself would fill a
column that a file lacks with NULLs and ignore one that is new.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY4 = DecimalType(19, 4)
FOOTERS_AT_ONCE = 16


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCT_FIELDS = [
    ("ProductID", LongType()),
    ("ProductName", StringType()),
    ("ProductNumber", StringType()),
    ("MakeFlag", BooleanType()),
    ("FinishedGoodsFlag", BooleanType()),
    ("Color", StringType()),
    ("Size", StringType()),
    ("Weight", DecimalType(8, 2)),
    ("SizeUnitMeasureCode", StringType()),
    ("WeightUnitMeasureCode", StringType()),
    ("ListPrice", MONEY4),
    ("SellStartDate", TimestampNTZType()),
    ("SellEndDate", TimestampNTZType()),
    ("DiscontinuedDate", TimestampNTZType()),
]

EXTRACT_SCHEMA = _schema(
    ("SalesOrderID", LongType()),
    ("SalesOrderDetailID", LongType()),
    ("RevisionNumber", IntegerType()),
    ("OrderDate", TimestampNTZType()),
    ("DueDate", TimestampNTZType()),
    ("ShipDate", TimestampNTZType()),
    ("Status", IntegerType()),
    ("OnlineOrderFlag", BooleanType()),
    ("SalesOrderNumber", StringType()),
    ("PurchaseOrderNumber", StringType()),
    ("AccountNumber", StringType()),
    ("CustomerID", LongType()),
    ("TerritoryID", LongType()),
    ("CreditCardApprovalCode", StringType()),
    ("Comment", StringType()),
    ("SubTotal", MONEY4),
    ("TaxAmt", MONEY4),
    ("Freight", MONEY4),
    ("TotalDue", MONEY4),
    ("CarrierTrackingNumber", StringType()),
    ("OrderQty", IntegerType()),
    ("UnitPrice", MONEY4),
    ("UnitPriceDiscount", MONEY4),
    ("LineTotal", DecimalType(38, 6)),
    *PRODUCT_FIELDS,
    ("CurrencyRateID", LongType()),
    ("CurrencyRateDate", TimestampNTZType()),
    ("FromCurrencyCode", StringType()),
    ("ToCurrencyCode", StringType()),
    ("AverageRate", MONEY4),
    ("EndOfDayRate", MONEY4),
    ("PersonID", LongType()),
    ("BusinessEntityID", LongType()),
    ("PersonType", StringType()),
    ("NameStyle", BooleanType()),
    ("Title", StringType()),
    ("FirstName", StringType()),
    ("MiddleName", StringType()),
    ("LastName", StringType()),
    ("Suffix", StringType()),
    ("EmailPromotion", IntegerType()),
    ("StoreName", StringType()),
    ("CountryRegionCode", StringType()),
    ("Group", StringType()),
    ("AdditionalContactInfo", StringType()),
    ("Demographics", StringType()),
    ("batch_id", LongType()),
    ("ExtractedAt", TimestampNTZType()),
    ("extract_seq", LongType()),
)

PRODUCTS_SCHEMA = _schema(*PRODUCT_FIELDS)

TERRITORIES_SCHEMA = _schema(
    ("TerritoryID", LongType()),
    ("Name", StringType()),
    ("CountryRegionCode", StringType()),
    ("Group", StringType()),
    ("CurrencyCode", StringType()),
)

CURRENCY_RATES_SCHEMA = _schema(
    ("CurrencyRateID", LongType()),
    ("CurrencyRateDate", TimestampNTZType()),
    ("FromCurrencyCode", StringType()),
    ("ToCurrencyCode", StringType()),
    ("AverageRate", MONEY4),
    ("EndOfDayRate", MONEY4),
)

SCHEMAS = {
    "order_extract": EXTRACT_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "territories": TERRITORIES_SCHEMA,
    "currency_rates": CURRENCY_RATES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of a source table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


class LandedSchemaMismatch(ValueError):
    """Raised when landed files lack a declared column, have another one, or give one another type."""


def landed_files(spark: SparkSession, path: str) -> list:
    """The landed files, from a listing alone."""
    return sorted(spark.read.schema(EXTRACT_SCHEMA).parquet(path).inputFiles())


def check_landed_schema(spark: SparkSession, files: list, expected: StructType = EXTRACT_SCHEMA) -> None:
    """Compare the columns and types of every landed file with the declared ones; only footers are read.

    Each file is looked at by itself: together, one file would hide what another lacks.
    """
    wanted = {f.name: f.dataType.simpleString() for f in expected}

    def differing(file: str) -> dict:
        found = {f.name: f.dataType.simpleString() for f in spark.read.parquet(file).schema}
        return {n: (wanted.get(n), found.get(n)) for n in sorted(wanted.keys() | found.keys()) if wanted.get(n) != found.get(n)}

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for file, columns in zip(files, pool.map(differing, files), strict=True):
            if columns:
                raise LandedSchemaMismatch(f"{file} has columns that differ, as (declared, landed): {columns}")


def read_extract(spark: SparkSession, *paths: str) -> DataFrame:
    """Read landed extract files (single files or folders of runs) with the declared schema."""
    return spark.read.schema(EXTRACT_SCHEMA).parquet(*paths)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the source tables kept in ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
