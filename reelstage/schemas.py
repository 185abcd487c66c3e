"""Schemas for the input feeds and staging tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

TEXT = StringType()
INT = IntegerType()
COUNT = LongType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
PRICE = DecimalType(8, 3)
MONEY = DecimalType(38, 3)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable ``columns``."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def string_schema(column_names: list[str]) -> StructType:
    """Build an all-string schema for raw CSV data."""
    return schema(**dict.fromkeys(column_names, TEXT))


def varchar_to_string(table_schema: StructType) -> StructType:
    """Replace ``varchar(n)`` with the string type that DataFrames use to represent it."""
    return schema(
        **{
            f.name: TEXT if isinstance(f.dataType, VarcharType) else f.dataType
            for f in table_schema
        }
    )


# The purchase table as declared in a catalog or database. Input columns map to it by position.
PURCHASE_TABLE = schema(
    invoice_number=VarcharType(10),
    stock_code=VarcharType(20),
    detail=VarcharType(1000),
    quantity=INT,
    invoice_date=TIME,
    unit_price=PRICE,
    customer_id=INT,
    country=VarcharType(20),
)
PURCHASES = varchar_to_string(PURCHASE_TABLE)
PURCHASE_COLUMNS = PURCHASES.names
# The only required header name in a purchase file.
CUSTOMER_HEADER = "CustomerID"
RAW_PURCHASES = string_schema(PURCHASE_COLUMNS)
PURCHASE_EXPORT = schema(customer_id=INT, quantity=INT, unit_price=PRICE)

RAW_REVIEWS = string_schema(["id_review", "cid", "review_str"])
REVIEW_LABELS = schema(cid=TEXT, id_review=TEXT, positive_review=INT)

RAW_LOGS = string_schema(["id_review", "log"])
LOG_FIELDS = schema(
    log_date=DATE, device=TEXT, location=TEXT, os=TEXT, ip=TEXT, phone_number=TEXT
)
STAGED_LOGS = schema(string_schema(["id_review"]), LOG_FIELDS)

# A feed contains the raw columns plus the name and arrival time of each row's source file.
DELIVERY_METADATA = schema(source_file=TEXT, arrived_at=TIME)
REVIEW_FEED = schema(RAW_REVIEWS, DELIVERY_METADATA)
LOG_FEED = schema(RAW_LOGS, DELIVERY_METADATA)
PURCHASE_FEED = schema(RAW_PURCHASES, DELIVERY_METADATA)

GROUND_TRUTH_LABELS = schema(id_review=TEXT, label=INT)
FILE_LINES = schema(source_file=TEXT, line_no=COUNT, line_text=TEXT)
