"""Silver layer: flatten, enrich and split the current lines.

* :func:`flatten` strips order-number prefixes, drops times from dates and
  extracts the contact and survey XML fields.
* :func:`enrich` decodes codes, fills defaults, converts to local currency,
  rounds money and drops columns neither segment uses.
* :func:`split` sends each line to exactly one segment with its own columns.

XML is parsed once per order where its lines lie together, not once per line.
Lines read from a stored table are parsed one by one instead: moving them
together would cost more than the parsing it saves.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import parse_survey_date
from ordermart.functions.money import local_amount, local_currency, round_money
from ordermart.functions.recode import recode
from ordermart.functions.text import strip_prefix
from ordermart.functions.xml import first_texts, nested_first_text, truncated_int
from ordermart.operators.columns import drop_columns, fill_defaults
from ordermart.operators.segment import is_consumer
from ordermart.operators.versions import last_per_key
from ordermart.plans.bronze import BLOCK, DEFAULT_BLOCK_SIZE, block_of
from ordermart.plans.lines import open_lines, read_extract_table
from ordermart.rules import (
    B2B,
    B2C,
    DATE_COLUMNS,
    DEFAULT_COMPANY,
    DROP_B2B,
    DROP_B2C,
    DROP_COMMON,
    LINE_KEY,
    NULL_DEFAULTS,
    ORDER_TIME,
    OTHER_PERSON_TYPE,
    PERSON_TYPE_CODES,
    PERSON_TYPE_LABELS,
    ROUNDED_MONEY,
    STATUS_LABELS,
    SURVEY_COLUMNS,
    SURVEY_DATE_FIELDS,
    SURVEY_INT_FIELDS,
    UNKNOWN,
    VERSION_ORDER,
    email_promotion_labels,
)
from ordermart.session import new_run_dir
from ordermart.sources.tables import (
    SchemaMismatch, overwrite, overwrite_partitions, read_partitions, read_table, refuse_other_schema, replace_partitions,
)

CONTACT = "AdditionalContactInfo"
SURVEY = "Demographics"
PHONE_COLUMNS = ["TelephoneNumber", "MobileNumber"]


def contact_fields(doc) -> dict:
    """Telephone and mobile numbers of a contact document."""
    return {
        "TelephoneNumber": nested_first_text(doc, "telephoneNumber", "number"),
        "MobileNumber": nested_first_text(doc, "mobile", "number"),
    }


def survey_fields(doc, names: list = SURVEY_COLUMNS) -> dict:
    """The thirteen survey fields of a Demographics document, or some of them, typed."""
    fields = {}
    for name, text in first_texts(doc, names).items():
        if name in SURVEY_INT_FIELDS:
            fields[name] = truncated_int(text)
        elif name in SURVEY_DATE_FIELDS:
            fields[name] = parse_survey_date(text)
        else:
            fields[name] = text
    return fields


def with_document_fields(df: DataFrame, contact: bool = True, survey: bool = True, group: str = LINE_KEY[0]) -> DataFrame:
    """Add the contact and/or survey fields, parsing the documents that rows of a ``group`` share once.

    Documents repeat on all lines of an order, the default group.  Its first row
    with a pair of documents is parsed, and the others take the fields from it.
    Rows that lie together by group stay where they are, and no document
    travels by itself.  Without a group each row's documents are parsed, and no
    row moves at all.
    """
    docs = ([CONTACT] if contact else []) + ([SURVEY] if survey else [])
    read = {d: f"_{d}" if group else d for d in docs}
    fields = (contact_fields(F.col(read[CONTACT])) if contact else {}) | (survey_fields(F.col(read[SURVEY])) if survey else {})
    if not group:
        return df.select("*", *[value.alias(name) for name, value in fields.items()])
    alike = Window.partitionBy(group, *docs).orderBy(group)
    # Only documents that are there are parsed: for all rows but the first they are NULL.
    first = df.withColumn("_place", F.row_number().over(alike)).select(
        *df.columns, *[F.when(F.col("_place") == 1, F.col(d)).alias(name) for d, name in read.items()])
    parsed = first.select(*df.columns, F.struct(*[value.alias(name) for name, value in fields.items()]).alias("_fields"))
    shared = parsed.withColumn("_fields", F.first("_fields").over(alike.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return shared.select(*df.columns, *[F.col("_fields")[name].alias(name) for name in fields])


def flatten(bronze: DataFrame, documents: bool = True, group: str = LINE_KEY[0]) -> DataFrame:
    """Flattened silver rows: every bronze column plus the fifteen XML fields.

    Order numbers lose their one leading 'SO' / 'PO', the four timestamps
    become calendar dates, and both XML columns are kept.  The order's time is
    kept beside its date, to tell which of a day's orders came first.  Without ``documents`` the XML fields are
    left out; ``group`` says which rows lie together (see :func:`with_document_fields`).
    """
    cleaned = bronze.withColumns(
        {
            "SalesOrderNumber": strip_prefix(F.col("SalesOrderNumber"), "SO"),
            "PurchaseOrderNumber": strip_prefix(F.col("PurchaseOrderNumber"), "PO"),
            ORDER_TIME: F.col("OrderDate"),
            **{c: F.to_date(F.col(c)) for c in DATE_COLUMNS},
        }
    )
    return with_document_fields(cleaned, group=group) if documents else cleaned


def email_promotion_label(code, company: str = DEFAULT_COMPANY):
    return recode(code, email_promotion_labels(company), UNKNOWN)


def person_type_code(raw):
    return recode(raw, PERSON_TYPE_CODES, OTHER_PERSON_TYPE)


def person_type_label(code):
    return recode(code, PERSON_TYPE_LABELS, UNKNOWN)


def with_local_amounts(df: DataFrame) -> DataFrame:
    """Add LocalCurrency and the unrounded local order and line totals."""
    currency = local_currency(F.col("ToCurrencyCode"))
    return df.withColumns(
        {
            "LocalCurrency": currency,
            "TotalDueLocalCurrency": local_amount(F.col("TotalDue"), currency, F.col("AverageRate")),
            "LineTotalLocalCurrency": local_amount(F.col("LineTotal"), currency, F.col("AverageRate")),
        }
    )


def round_amounts(df: DataFrame, columns=ROUNDED_MONEY) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: round_money(F.col(c)) for c in present})


def enrich(flat: DataFrame, company: str = DEFAULT_COMPANY, keep: list = ()) -> DataFrame:
    """Enriched silver rows from flattened silver rows.

    Labels for status, person type and e-mail promotion; NULL defaults; the
    person type encoded in place as 1-7; local-currency amounts from exact
    values; the ten money columns rounded to cents; the common drop list removed,
    but for the columns to ``keep``.
    """
    coded = fill_defaults(flat, NULL_DEFAULTS).withColumns(
        {
            "StatusDescription": recode(F.col("Status"), STATUS_LABELS, UNKNOWN),
            "PersonType": person_type_code(F.col("PersonType")),
            "EmailPromotionDescription": email_promotion_label(F.col("EmailPromotion"), company),
        }
    )
    coded = coded.withColumn("PersonTypeDescription", person_type_label(F.col("PersonType")))
    return drop_columns(round_amounts(with_local_amounts(coded)), [name for name in DROP_COMMON if name not in keep])


def enrich_unread(lines: DataFrame, company: str = DEFAULT_COMPANY) -> DataFrame:
    """Enriched rows of raw lines that keep both documents as they are instead of their fields."""
    return enrich(flatten(lines, documents=False), company, keep=[CONTACT, SURVEY])


def split(enriched: DataFrame) -> dict:
    """The consumer and business segments, each with its own column set.

    Encoded person type 2 is a consumer; every other code is business.
    """
    consumer = F.col("PersonType") == F.lit(PERSON_TYPE_CODES["IN"])
    return {
        B2C: drop_columns(enriched.where(consumer), DROP_B2C),
        B2B: drop_columns(enriched.where(~consumer), DROP_B2B),
    }


def silver_paths(root: str) -> dict:
    return {"flat": f"{root}/silver_flat", B2C: f"{root}/silver_b2c", B2B: f"{root}/silver_b2b"}


def write_silver(spark: SparkSession, bronze: DataFrame, root: str, company: str = DEFAULT_COMPANY, blocks: list = None) -> dict:
    """Renew the silver tables under ``root`` from bronze rows; returns their paths.

    With ``blocks``, only these blocks of orders are read and replaced.  The
    flattened table may change its schema, which renews it in full; the segment
    tables keep theirs and refuse rows with other columns.  The enriched rows
    feed both segment writes, so they are read back from the flattened table
    rather than recomputed.
    """
    paths = silver_paths(root)
    bronze = bronze if BLOCK in bronze.columns else bronze.withColumn(BLOCK, block_of(DEFAULT_BLOCK_SIZE))
    flat = flatten(bronze)
    try:
        refuse_other_schema(flat, paths["flat"], [BLOCK])
    except SchemaMismatch:
        blocks = None
    if blocks is None:
        overwrite(flat, paths["flat"], replace_schema=True, partition_by=[BLOCK])
    else:
        # Bronze never loses a line, so every one of these blocks has rows.
        renewed = bronze.where(F.col(BLOCK).isin(blocks))
        overwrite_partitions(flatten(renewed, group=None), paths["flat"], [BLOCK])
    stored = read_table(spark, paths["flat"]) if blocks is None else read_partitions(spark, paths["flat"], BLOCK, blocks)
    for name, rows in split(enrich(stored, company)).items():
        refuse_other_schema(rows, paths[name], [BLOCK])
        if blocks is None:
            overwrite(rows, paths[name], partition_by=[BLOCK])
        else:
            replace_partitions(rows, paths[name], BLOCK, blocks)
    return paths


# --- queries ------------------------------------------------------------------------

LINE_VERSION_COLUMNS = [
    "SalesOrderID", "SalesOrderDetailID", "batch_id", "extract_seq", "ExtractedAt",
    "RevisionNumber", "Status", "OrderQty", "LineTotal",
]


def run_latest_line_versions(spark, source_dir):
    """The latest delivered version of every line, whole and unchanged."""
    return open_lines(spark, source_dir).select(*LINE_VERSION_COLUMNS)


FLAT_COLUMNS = LINE_KEY + [
    "SalesOrderNumber", "PurchaseOrderNumber", *DATE_COLUMNS, *PHONE_COLUMNS, *SURVEY_COLUMNS,
]


def run_silver_flatten(spark, source_dir):
    """Flatten the current lines into a fresh silver table and read it back."""
    path = new_run_dir(spark, "silver_flatten") + "/silver_flat"
    overwrite(flatten(open_lines(spark, source_dir)), path, replace_schema=True)
    return read_table(spark, path).select(*FLAT_COLUMNS)


ENRICHED_COLUMNS = LINE_KEY + [
    "StatusDescription", "PersonType", "PersonTypeDescription", "LocalCurrency", *ROUNDED_MONEY[:8],
    "TotalDueLocalCurrency", "LineTotalLocalCurrency", "Color", "Size", "Weight", "SizeUnitMeasureCode",
    "WeightUnitMeasureCode", "MiddleName", *PHONE_COLUMNS,
]


def run_silver_enrich(spark, source_dir):
    """Enriched silver lines (phones from the contact XML)."""
    lines = open_lines(spark, source_dir)
    flat = with_document_fields(lines, contact=True, survey=False)
    return enrich(flat).select(*ENRICHED_COLUMNS)


def run_silver_split(spark, source_dir):
    """Write all silver tables and report each line's segment from the written segment tables."""
    root = new_run_dir(spark, "silver_split")
    paths = write_silver(spark, open_lines(spark, source_dir), root)
    parts = [read_table(spark, paths[s]).select(*LINE_KEY, F.lit(s).alias("segment")) for s in (B2C, B2B)]
    return parts[0].unionByName(parts[1])


def run_contact_phones(spark, source_dir):
    lines = open_lines(spark, source_dir).select(*LINE_KEY, CONTACT)
    return with_document_fields(lines, contact=True, survey=False).select(*LINE_KEY, *PHONE_COLUMNS)


def run_demographics_fields(spark, source_dir):
    lines = open_lines(spark, source_dir).select(*LINE_KEY, SURVEY)
    return with_document_fields(lines, contact=False, survey=True).select(*LINE_KEY, *SURVEY_COLUMNS)


def run_order_number_prefixes(spark, source_dir):
    return open_lines(spark, source_dir).select(
        *LINE_KEY,
        strip_prefix(F.col("SalesOrderNumber"), "SO").alias("SalesOrderNumber"),
        strip_prefix(F.col("PurchaseOrderNumber"), "PO").alias("PurchaseOrderNumber"),
    )


def email_promotion_labels_per_customer(extract: DataFrame, company: str = DEFAULT_COMPANY) -> DataFrame:
    """Each customer's e-mail promotion code, from its latest row, with its label."""
    latest = last_per_key(extract, ["CustomerID"], VERSION_ORDER, ["EmailPromotion"])
    return latest.withColumn("EmailPromotionDescription", email_promotion_label(F.col("EmailPromotion"), company))


def run_email_promotion_labels(spark, source_dir, company: str = DEFAULT_COMPANY):
    return email_promotion_labels_per_customer(read_extract_table(spark, source_dir), company)


def person_type_codes(extract: DataFrame) -> DataFrame:
    """Each customer's raw person type, from its latest row, encoded, labelled and segmented."""
    latest = last_per_key(extract, ["CustomerID"], VERSION_ORDER, ["PersonType"])
    code = person_type_code(F.col("PersonType"))
    return latest.select(
        "CustomerID",
        F.col("PersonType").alias("RawPersonType"),
        code.alias("PersonTypeCode"),
        person_type_label(code).alias("PersonTypeDescription"),
        F.when(is_consumer(F.col("PersonType")), F.lit(B2C)).otherwise(F.lit(B2B)).alias("segment"),
    )


def run_person_type_codes(spark, source_dir):
    return person_type_codes(read_extract_table(spark, source_dir))


def run_local_currency_amounts(spark, source_dir):
    converted = with_local_amounts(open_lines(spark, source_dir))
    return round_amounts(converted, ["TotalDue", "LineTotal", "TotalDueLocalCurrency", "LineTotalLocalCurrency"]).select(
        *LINE_KEY, "LocalCurrency", "TotalDue", "LineTotal", "TotalDueLocalCurrency", "LineTotalLocalCurrency"
    )


NULL_DEFAULT_COLUMNS = ["Color", "Size", "Weight", "SizeUnitMeasureCode", "WeightUnitMeasureCode", "MiddleName"]


def run_null_defaults(spark, source_dir):
    lines = open_lines(spark, source_dir).select(*LINE_KEY, *NULL_DEFAULT_COLUMNS)
    return fill_defaults(lines, NULL_DEFAULTS)
