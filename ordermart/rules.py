"""Business rules of the sales mart, kept as data apart from the operators."""

# Order status codes and their labels; any other code, NULL included, is UNKNOWN.
STATUS_LABELS = {
    1: "In process",
    2: "Approved",
    3: "Backordered",
    4: "Rejected",
    5: "Shipped",
    6: "Cancelled",
}
UNKNOWN = "Unknown"

# Two-letter person types and their integer codes; anything else, NULL included, is 7.
PERSON_TYPE_CODES = {"SC": 1, "IN": 2, "SP": 3, "EM": 4, "VC": 5, "GC": 6}
OTHER_PERSON_TYPE = 7

# Labels of the integer person-type codes.
PERSON_TYPE_LABELS = {
    1: "Store contact",
    2: "Individual customer",
    3: "Sales person",
    4: "Employee",
    5: "Vendor contact",
    6: "General contact",
    7: "Unknown",
}

# The raw person type that marks a consumer line (exact, case-sensitive).
CONSUMER_PERSON_TYPE = "IN"
B2C = "B2C"
B2B = "B2B"

DEFAULT_COMPANY = "Example Cycles"


def email_promotion_labels(company: str = DEFAULT_COMPANY) -> dict:
    """Labels of the e-mail promotion codes 0, 1 and 2 for the given company."""
    wishes = f"Contact does wish to receive e-mail promotions from {company}"
    return {
        0: "Contact does not wish to receive e-mail promotions",
        1: wishes,
        2: wishes + " and selected partners",
    }


# The currency amounts are kept in when no conversion applies.
BASE_CURRENCY = "USD"

# Defaults for NULL attributes.
NULL_DEFAULTS = {
    "Color": "N/A",
    "SizeUnitMeasureCode": "N/A",
    "WeightUnitMeasureCode": "N/A",
    "TelephoneNumber": "N/A",
    "MobileNumber": "N/A",
    "Size": "0",
    "Weight": 0,
    "MiddleName": "",
}

# Survey fields of the Demographics XML that are read as integers; the others are text.
SURVEY_INT_FIELDS = [
    "TotalPurchaseYTD",
    "TotalChildren",
    "NumberChildrenAtHome",
    "HomeOwnerFlag",
    "NumberCarsOwned",
]
SURVEY_DATE_FIELDS = ["DateFirstPurchase", "BirthDate"]

# Survey columns in the order the flattened silver table lists them.
SURVEY_COLUMNS = [
    "TotalPurchaseYTD",
    "DateFirstPurchase",
    "BirthDate",
    "MaritalStatus",
    "YearlyIncome",
    "Gender",
    "TotalChildren",
    "NumberChildrenAtHome",
    "Education",
    "Occupation",
    "HomeOwnerFlag",
    "NumberCarsOwned",
    "CommuteDistance",
]

# Money columns rounded to cents once local amounts are computed.
ROUNDED_MONEY = [
    "SubTotal",
    "TaxAmt",
    "Freight",
    "TotalDue",
    "UnitPrice",
    "UnitPriceDiscount",
    "LineTotal",
    "ListPrice",
    "TotalDueLocalCurrency",
    "LineTotalLocalCurrency",
]

# Timestamps reduced to calendar dates in silver.
DATE_COLUMNS = ["OrderDate", "DueDate", "ShipDate", "CurrencyRateDate"]

# Columns enrichment drops from both segments.
DROP_COMMON = [
    "DueDate",
    "ShipDate",
    "RevisionNumber",
    "SalesOrderNumber",
    "CreditCardApprovalCode",
    "Comment",
    "MakeFlag",
    "FinishedGoodsFlag",
    "SellStartDate",
    "SellEndDate",
    "DiscontinuedDate",
    "CurrencyRateID",
    "CurrencyRateDate",
    "FromCurrencyCode",
    "ToCurrencyCode",
    "AverageRate",
    "PersonID",
    "AdditionalContactInfo",
    "Demographics",
]

# Columns dropped from the consumer segment.
DROP_B2C = [
    "OnlineOrderFlag",
    "PurchaseOrderNumber",
    "CarrierTrackingNumber",
    "BusinessEntityID",
    "Suffix",
    "Title",
    "NameStyle",
]

# Columns dropped from the business segment: flags and the survey fields but TotalPurchaseYTD.
DROP_B2B = ["OnlineOrderFlag", "BusinessEntityID", "NameStyle"] + [
    c for c in SURVEY_COLUMNS if c != "TotalPurchaseYTD"
]

LINE_KEY = ["SalesOrderID", "SalesOrderDetailID"]
# Order of versions of a line: the later run wins, then the later landing position.
VERSION_ORDER = ["batch_id", "extract_seq"]
# Order that picks a dimension member's first line.
FIRST_LINE_ORDER = ["OrderDate", "SalesOrderID", "SalesOrderDetailID"]
# Silver keeps the order's date in OrderDate and its full time here.
ORDER_TIME = "OrderTime"
FIRST_SILVER_LINE_ORDER = [ORDER_TIME, "SalesOrderID", "SalesOrderDetailID"]
