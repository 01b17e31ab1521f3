"""Explicit schemas for the landing and formatted tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()
INSTANT = TimestampType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``fields``, all nullable."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Property attributes of a listing. These are the only columns that the jobs propagate.
LISTING_VALUES = record(
    district=TEXT,
    neighborhood=TEXT,
    municipality=TEXT,
    bathrooms=INT,
    distance=TEXT,
    exterior=BOOLEAN,
    floor=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    price=DOUBLE,
    price_by_area=DOUBLE,
    property_type=TEXT,
    rooms=INT,
    size=DOUBLE,
    status=TEXT,
)
LISTING_COLUMNS = LISTING_VALUES.fieldNames()

LISTING_FILE = record(
    LISTING_VALUES, property_code=LONG, landed_at=LOCAL_TIME, address=TEXT
)
LISTINGS = record(LISTING_FILE, folder=TEXT)

INCIDENT_REPORT = record(
    incident_code=TEXT,
    incident_desc=TEXT,
    district_code=TEXT,
    district=TEXT,
    neighborhood_code=TEXT,
    neighborhood=TEXT,
    year=INT,
    month=INT,
    month_name=TEXT,
    n_incidents=LONG,
)
INCIDENT_TEXT = record(**dict.fromkeys(INCIDENT_REPORT.fieldNames(), TEXT))
INCIDENTS = record(INCIDENT_TEXT, file_name=TEXT, landed_at=LOCAL_TIME)
INCIDENT_LINES = record(file_name=TEXT, line_no=LONG, line=TEXT)

INCOME_DOCS = record(
    _id=LONG,
    neigh_name=TEXT,
    district_name=TEXT,
    info=ArrayType(record(year=INT, pop=LONG, rfd=DOUBLE)),
)
INCOME_LINES = record(file_name=TEXT, line_no=LONG, exported_at=LOCAL_TIME, line=TEXT)
INCOME_ENTRY = record(
    neigh_name=TEXT, district_name=TEXT, year=INT, population=LONG, rfd=DOUBLE
)

# An income document as exported by the document store. The trailing space in the name key is intentional.
INCOME_NAME_KEY = "neigh_name "
INCOME_EXPORT = record(
    **{INCOME_NAME_KEY: TEXT},
    district_name=TEXT,
    info=ArrayType(record(year=INT, pop=LONG, RFD=DOUBLE)),
)

INCOME_LOOKUP = record(_id=TEXT, neighborhood=TEXT, neighborhood_reconciled=TEXT)
RENT_LOOKUP = record(_id=TEXT, ne=TEXT, ne_re=TEXT)

RECONCILED_LISTINGS = record(
    district=TEXT,
    id_neighborhood=TEXT,
    neighborhood=TEXT,
    city=TEXT,
    bathrooms=INT,
    distance=TEXT,
    exterior=BOOLEAN,
    floor=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    price=DOUBLE,
    price_by_area=DOUBLE,
    property_type=TEXT,
    rooms=INT,
    size=DOUBLE,
    status=TEXT,
    year=INT,
    month=INT,
)
FORMATTED_LISTINGS = record(RECONCILED_LISTINGS, incidents=LONG)
FORMATTED_INCOME = record(
    neighborhood=TEXT,
    id_neighborhood=TEXT,
    district=TEXT,
    year=INT,
    population=LONG,
    rfd=DOUBLE,
)


def with_field_types(schema: StructType, **type_overrides: DataType) -> StructType:
    """Return ``schema`` with the types of the named fields replaced, preserving field order."""
    return record(
        **{
            field.name: type_overrides.get(field.name, field.dataType)
            for field in schema
        }
    )


MODEL_DATASET = record(
    with_field_types(FORMATTED_LISTINGS, exterior=INT, floor=DOUBLE),
    population=LONG,
    rfd=DOUBLE,
)
