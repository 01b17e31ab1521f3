"""Test data builders. All places, prices and reports are synthetic."""

import csv
import json
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentatlas import schemas
from rentatlas.frames import create_small_dataframe


def make_arrow_table(schema: StructType, records) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    tuples = [
        tuple(map(row.get, schema.fieldNames())) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_small_dataframe(spark, tuples, schema)


def inject_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails when a row is evaluated, simulating an interrupted job."""
    return df.repartition(2).where(
        F.assert_true(F.spark_partition_id() < 0, "stopped by the test").isNull()
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily set Spark session configs, resetting them to their defaults on exit."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def make_listing(**overrides) -> dict:
    return {
        "property_code": 1,
        "folder": "2020_08_06_portal",
        "landed_at": datetime(2020, 8, 6, 3),
        "district": "Harbour",
        "neighborhood": "Alder",
        "municipality": "Northam",
        "bathrooms": 1,
        "distance": "1200",
        "exterior": True,
        "floor": "1",
        "latitude": 36.0,
        "longitude": -41.0,
        "price": 1000.0,
        "price_by_area": 20.0,
        "property_type": "flat",
        "rooms": 2,
        "size": 50.0,
        "status": "good",
        "address": None,
    } | overrides


def report(**overrides) -> dict:
    return {
        "incident_code": "1",
        "incident_desc": "Noise",
        "district_code": "01",
        "district": "Harbour",
        "neighborhood_code": "7",
        "neighborhood": "alder",
        "year": "2020",
        "month": "8",
        "month_name": "August",
        "n_incidents": "1",
        "file_name": "reports.csv",
        "landed_at": datetime(2020, 9, 6),
    } | overrides


def make_income_doc(
    doc_id: int, name: str | None, *entries, district: str = "Harbour"
) -> dict:
    info = [entry and dict(zip(("year", "pop", "rfd"), entry)) for entry in entries]
    return {"_id": doc_id, "neigh_name": name, "district_name": district, "info": info}


def make_dataset_row(**overrides) -> dict:
    """Build a row of the modelling dataset."""
    extra_fields = {
        "id_neighborhood": "A",
        "city": "Northam",
        "year": 2020,
        "month": 8,
        "incidents": 3,
    }
    return (
        make_listing(exterior=1, floor=3.0, population=5000, rfd=100.0, **extra_fields)
        | overrides
    )


def make_formatted_row(**overrides) -> dict:
    return make_dataset_row(exterior=True, floor="1") | overrides


RENT_LOOKUP = (("A", "Alder", "Alder"), ("B", "Birch", "Birch"))
INCOME_LOOKUP = (("A", "alder", "Alder"), ("B", "birch", "Birch"))


def landing(
    spark,
    listings=(),
    incidents=(),
    income_docs=(),
    rent_lookup=RENT_LOOKUP,
    income_lookup=INCOME_LOOKUP,
):
    listings_df = frame(spark, schemas.LISTINGS, listings)
    return SimpleNamespace(
        listings=listings_df,
        listings_in=lambda folder_filter: listings_df.where(
            folder_filter(F.col("folder"))
        ),
        incidents=frame(spark, schemas.INCIDENTS, incidents),
        income_docs=frame(spark, schemas.INCOME_DOCS, income_docs),
        rent_lookup=frame(spark, schemas.RENT_LOOKUP, rent_lookup),
        income_lookup=frame(spark, schemas.INCOME_LOOKUP, income_lookup),
    )


def formatted(spark, listings=(), income=()):
    return SimpleNamespace(
        listings=frame(spark, schemas.FORMATTED_LISTINGS, listings),
        income=frame(spark, schemas.FORMATTED_INCOME, income),
    )


def write_listings_parquet(path: Path, *listings: dict) -> None:
    """Write listings to a Parquet file using the portal's source schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    table = make_arrow_table(schemas.LISTING_FILE, listings)
    pq.write_table(
        table.rename_columns(
            {"price_by_area": "priceByArea", "property_type": "propertyType"}
        ),
        path,
    )


def write_reports_csv(path: Path, *reports: dict) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, schemas.INCIDENT_TEXT.fieldNames(), extrasaction="ignore"
        )
        writer.writeheader()
        writer.writerows(reports)


def write_json_lines(path: Path, *documents: dict) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(json.dumps(document) + "\n" for document in documents), encoding="utf-8"
    )


def write_lookups(root: Path) -> None:
    for name, schema, rows in (
        ("rent_lookup", schemas.RENT_LOOKUP, RENT_LOOKUP),
        ("income_lookup", schemas.INCOME_LOOKUP, INCOME_LOOKUP),
    ):
        write_json_lines(
            root / name / "all.json",
            *(dict(zip(schema.fieldNames(), row)) for row in rows)
        )
