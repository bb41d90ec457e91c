"""Schemas for the inputs, the bronze table and the star schema.

Non-nullable fields are *required*: tables reject writes that contain nulls in them.
"""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)


def schema(
    base: StructType | None = None, required: Collection[str] = (), **columns: DataType
) -> StructType:
    """Build a schema from the fields of ``base`` followed by ``columns`` in the order given."""
    new_fields = [
        StructField(name, dtype, nullable=name not in required)
        for name, dtype in columns.items()
    ]
    return StructType([*(base or []), *new_fields])


def totals_schema(key_schema: StructType, **measures: DataType) -> StructType:
    """Build an aggregate schema: key columns, measures, and a ``shares`` array breaking them down by bronze month."""
    return schema(
        key_schema, **measures, shares=ArrayType(schema(load_month=STRING, **measures))
    )


# The trip record, with the publisher's column names and the types that every source schema is conformed to.
TRIP = schema(
    VendorID=INT,
    tpep_pickup_datetime=TIMESTAMP,
    tpep_dropoff_datetime=TIMESTAMP,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    RatecodeID=DOUBLE,
    store_and_fwd_flag=STRING,
    PULocationID=INT,
    DOLocationID=INT,
    payment_type=INT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
)
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The trip record plus ingestion metadata: load time, source file and ingestion month.
BRONZE = schema(
    TRIP,
    ingestion_timestamp=TIMESTAMP,
    source_file=STRING,
    ingestion_month=STRING,
    required=["ingestion_timestamp"],
)
LOAD_COLUMNS = BRONZE.names[len(TRIP) :]

# Reference data and control inputs.
ZONE_LOOKUP = schema(
    LocationID=INT,
    Borough=STRING,
    Zone=STRING,
    service_zone=STRING,
    required=["LocationID"],
)
ZONE_VERSIONS = schema(ZONE_LOOKUP, merged_into=INT, edition_date=DATE, entry_id=BIGINT)
CODE_MAPPINGS = schema(
    entry_id=BIGINT, code_set=STRING, code=INT, label=STRING, valid_from=DATE
)
QUALITY_THRESHOLDS = schema(
    rule_id=BIGINT, metric=STRING, min_value=DOUBLE, max_value=DOUBLE, severity=STRING
)
RUN_REQUESTS = schema(
    request_id=BIGINT, received_at=TIMESTAMP, layer=STRING, body=STRING
)

# The star schema as exposed to consumers. The three code dimensions are defined in :mod:`flagfall.codes`.
DIM_LOCATION = schema(
    location_id=INT,
    borough=STRING,
    zone=STRING,
    service_zone=STRING,
    required=["location_id"],
)

LOCATION_HISTORY = schema(
    DIM_LOCATION, merged_into=INT, version=INT, valid_from=DATE, valid_to=DATE
)

DIM_DATE = schema(
    date_id=INT,
    full_date=DATE,
    year=INT,
    month=INT,
    month_name=STRING,
    day=INT,
    day_of_week=INT,
    day_name=STRING,
    week_of_year=INT,
    quarter=INT,
    is_weekend=BOOLEAN,
    required=["date_id", "full_date"],
)

FACT = schema(
    trip_id=STRING,
    vendor_id=INT,
    pickup_date_id=INT,
    dropoff_date_id=INT,
    pickup_location_id=INT,
    dropoff_location_id=INT,
    payment_type_id=INT,
    rate_code_id=INT,
    store_and_fwd_flag=STRING,
    pickup_timestamp=TIMESTAMP,
    dropoff_timestamp=TIMESTAMP,
    trip_duration_minutes=FLOAT,
    passenger_count=INT,
    trip_distance=FLOAT,
    fare_amount=MONEY,
    extra=MONEY,
    mta_tax=MONEY,
    tip_amount=MONEY,
    tolls_amount=MONEY,
    improvement_surcharge=MONEY,
    congestion_surcharge=MONEY,
    airport_fee=MONEY,
    total_amount=MONEY,
    ingestion_month=STRING,
    required=["trip_id"],
)
FACT_VALUES = [name for name in FACT.names if name != "trip_id"]
AMOUNTS = [field.name for field in FACT if field.dataType == MONEY]
CHARGES = [name for name in AMOUNTS if name != "total_amount"]
ROUTE = ["pickup_location_id", "dropoff_location_id"]

# Source trips have no primary key. These columns are stable across duplicates, corrections and refunds of a trip.
TRIP_IDENTITY = ["vendor_id", "pickup_timestamp", "dropoff_timestamp", *ROUTE]
