"""Schemas of the input tables, the cleaned tables and the four reports."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
DATE = DateType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by nullable `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


RAW_CUSTOMERS = build_schema(
    customer_id=STRING, name=STRING, email=STRING, region=STRING, signup_date=STRING
)
RAW_ORDERS = build_schema(
    order_id=STRING,
    customer_id=STRING,
    product=STRING,
    amount=DOUBLE,
    order_date=STRING,
    status=STRING,
)
RAW_PRODUCTS = build_schema(
    product_id=STRING, product_name=STRING, category=STRING, unit_price=DOUBLE
)

DELIVERY_METADATA = build_schema(delivery_id=LONG, received_at=TIMESTAMP_NTZ)
ORDER_FEED = build_schema(DELIVERY_METADATA, RAW_ORDERS)
CUSTOMER_FEED = build_schema(DELIVERY_METADATA, RAW_CUSTOMERS)
CSV_UPLOADS = build_schema(
    upload_id=LONG, received_at=TIMESTAMP_NTZ, dataset=STRING, content=STRING
)
UPLOAD_REJECTIONS = build_schema(
    upload_id=LONG,
    received_at=TIMESTAMP_NTZ,
    dataset=STRING,
    reason=STRING,
    record_no=LONG,
    record=STRING,
)

CUSTOMER_VERSIONS = build_schema(
    customer_id=STRING, name=STRING, email=STRING, region=STRING, signup_date=DATE
)
CLEAN_CUSTOMERS = build_schema(CUSTOMER_VERSIONS, is_valid_email=BOOLEAN)
CLEAN_ORDERS = build_schema(
    order_id=STRING,
    customer_id=STRING,
    product=STRING,
    amount=DOUBLE,
    order_date=DATE,
    status=STRING,
    order_year_month=STRING,
)

TABLE_SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "raw_products": RAW_PRODUCTS,
    "order_feed": ORDER_FEED,
    "customer_feed": CUSTOMER_FEED,
    "csv_uploads": CSV_UPLOADS,
}

# Required schema of a CSV file, keyed by its target dataset.
DATASET_SCHEMAS = {
    "customers": RAW_CUSTOMERS,
    "orders": RAW_ORDERS,
    "products": RAW_PRODUCTS,
}

# The first column of each report is its key.
REPORT_SCHEMAS = {
    "monthly_revenue": build_schema(order_year_month=STRING, total_revenue=DOUBLE),
    "top_customers": build_schema(
        customer_id=STRING,
        name=STRING,
        region=STRING,
        total_spend=DOUBLE,
        last_order_date=DATE,
        churned=BOOLEAN,
    ),
    "category_performance": build_schema(
        category=STRING, total_revenue=DOUBLE, avg_order_value=DOUBLE, order_count=LONG
    ),
    "regional_analysis": build_schema(
        region=STRING,
        customer_count=LONG,
        order_count=LONG,
        total_revenue=DOUBLE,
        avg_revenue_per_customer=DOUBLE,
    ),
}
