"""Schema definitions for the operational source tables and the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Number of decimal places for monetary amounts, unless a job overrides the money scale.
DEFAULT_MONEY_SCALE = 2


def price_type(scale: int) -> DecimalType:
    """Return the unit price type. Above a scale of 11, Spark would round quantity * price."""
    if not 0 <= scale <= 11:
        raise ValueError(f"the money scale must be from 0 to 11, not {scale}")
    return DecimalType(16 + scale, scale)


def money_type(scale: int) -> DecimalType:
    """Return the decimal type for monetary totals."""
    return DecimalType(38, scale)


PRICE = price_type(DEFAULT_MONEY_SCALE)
MONEY = money_type(DEFAULT_MONEY_SCALE)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return the schema with the given columns appended."""
    return StructType([*schema, *schema_of(**columns)])


def override_column_types(schema: StructType, **columns: DataType) -> StructType:
    """Return the schema with the given column types replaced, ignoring unknown columns."""
    return schema_of(
        **{field.name: columns.get(field.name, field.dataType) for field in schema}
    )


def source_schema(name: str, money_scale: int = DEFAULT_MONEY_SCALE) -> StructType:
    """Return a source table's schema with `money_scale` decimal places for amounts."""
    return override_column_types(
        SOURCE_SCHEMAS[name], usd_amount=price_type(money_scale)
    )


def fact_schema(money_scale: int = DEFAULT_MONEY_SCALE) -> StructType:
    """Return the order fact schema with `money_scale` decimal places for amounts."""
    return override_column_types(
        FACT_ORDER, total_order_usd_amount=money_type(money_scale)
    )


def _change_log_schema(**columns: DataType) -> StructType:
    return schema_of(
        change_id=BIGINT, **columns, changed_at=TIMESTAMP, entered_at=TIMESTAMP
    )


SOURCE_SCHEMAS = {
    "customers": schema_of(id=BIGINT, name=STRING, entered_at=TIMESTAMP),
    "products": schema_of(
        id=BIGINT, name=STRING, category=STRING, entered_at=TIMESTAMP
    ),
    "order_headers": schema_of(
        order_number=STRING, customer_id=BIGINT, order_date=DATE, entered_at=TIMESTAMP
    ),
    "order_lines": schema_of(
        order_number=STRING,
        product_id=BIGINT,
        quantity=INT,
        usd_amount=PRICE,
        entered_at=TIMESTAMP,
    ),
    "invoices": schema_of(
        invoice_number=STRING,
        order_number=STRING,
        invoice_date=DATE,
        entered_at=TIMESTAMP,
    ),
    "payments": schema_of(
        payment_number=STRING,
        invoice_number=STRING,
        payment_date=DATE,
        entered_at=TIMESTAMP,
    ),
    "invoice_amounts": schema_of(
        posting_id=BIGINT, invoice_number=STRING, usd_amount=PRICE
    ),
    "payment_amounts": schema_of(
        posting_id=BIGINT, payment_number=STRING, usd_amount=PRICE
    ),
    "order_changes": _change_log_schema(
        order_number=STRING, op=STRING, customer_id=BIGINT, order_date=DATE
    ),
    "customer_changes": _change_log_schema(
        customer_id=BIGINT, name=STRING, segment=STRING, city=STRING, merged_into=BIGINT
    ),
    "product_changes": _change_log_schema(
        product_id=BIGINT, name=STRING, category=STRING, list_price=PRICE
    ),
    "reviews": schema_of(
        row_id=BIGINT,
        id=BIGINT,
        product_id=BIGINT,
        rating=INT,
        text=STRING,
        meta=schema_of(lang=STRING, source=STRING),
        tags=ArrayType(STRING),
        posted_at=TIMESTAMP,
    ),
    "review_lines": schema_of(line_id=BIGINT, received_at=TIMESTAMP, raw=STRING),
    "review_files": schema_of(
        file_id=BIGINT, file_name=STRING, received_at=TIMESTAMP, content=STRING
    ),
}

DIM_CUSTOMER = schema_of(id=BIGINT, name=STRING)

DIM_PRODUCT = schema_of(id=BIGINT, name=STRING, category=STRING, load_no=INT)

DIM_DATE = schema_of(
    id=INT, date=DATE, month=INT, quarter_of_year=INT, year=INT, is_weekend=BOOLEAN
)

FACT_ORDER = schema_of(
    order_date_id=INT,
    invoice_date_id=INT,
    payment_date_id=INT,
    customer_id=BIGINT,
    order_number=STRING,
    invoice_number=STRING,
    payment_number=STRING,
    total_order_quantity=BIGINT,
    total_order_usd_amount=MONEY,
    order_to_invoice_lag_days=INT,
    invoice_to_payment_lag_days=INT,
)

RUN_LOG = schema_of(
    run_date=DATE,
    new_orders=BIGINT,
    closed_orders=BIGINT,
    open_orders=BIGINT,
    fact_rows=BIGINT,
)
