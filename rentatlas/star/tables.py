"""Star schema table names, column types, keys and length limits, matching the dashboard database."""

from dataclasses import replace

from rentatlas.formatted.summary import FACT_MEANS
from rentatlas.operators.constraints import ForeignKey, TableSpec
from rentatlas.schemas import DOUBLE, INT, LONG, TEXT, record

YEARS = TableSpec("years", record(year_id=INT), primary_key=("year_id",))
_YEAR_FK = ForeignKey("year_id", YEARS, reason="no_year")

TABLETIME = TableSpec(
    "tabletime",
    record(yearmonth=TEXT, month_numb=INT, month_name=TEXT, year_id=INT),
    primary_key=("yearmonth",),
    foreign_keys=(_YEAR_FK,),
    max_lengths={"yearmonth": 10, "month_name": 30},
)
_MONTH_FK = ForeignKey("yearmonth", TABLETIME, reason="no_month")

_PLACE_COLUMNS = record(
    neighborhood_id=TEXT, neighborhood_name=TEXT, district_name=TEXT, city=TEXT
)
PLACE = TableSpec(
    "place",
    _PLACE_COLUMNS,
    primary_key=("neighborhood_id",),
    max_lengths=dict.fromkeys(_PLACE_COLUMNS.fieldNames(), 100),
)
_PLACE_FK = ForeignKey("neighborhood_id", PLACE, reason="no_place")

INCOME = TableSpec(
    "income",
    record(year_id=INT, neighborhood_id=TEXT, rfd=DOUBLE),
    foreign_keys=(_YEAR_FK, _PLACE_FK),
)

PRICE_INCIDENTS = TableSpec(
    "price_incidents",
    record(
        year_id=INT,
        yearmonth=TEXT,
        neighborhood_id=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        price=DOUBLE,
        incidents=DOUBLE,
    ),
    foreign_keys=(_YEAR_FK, _MONTH_FK, _PLACE_FK),
)

# The stored fact table also keeps the sums and counts behind its means, so incremental loads can be merged into it.
MERGEABLE_PRICES = replace(
    PRICE_INCIDENTS,
    schema=record(PRICE_INCIDENTS.schema, FACT_MEANS.schema, listings=LONG),
)

# Foreign keys only reference tables in earlier groups, so the tables within a group can load in parallel.
LOAD_ORDER = ((YEARS, PLACE), (TABLETIME,), (INCOME, PRICE_INCIDENTS))
STAR_TABLES = tuple(spec for group in LOAD_ORDER for spec in group)

REJECTS_SCHEMA = record(
    record(table_name=TEXT, reason=TEXT, year_id=INT, yearmonth=TEXT), _PLACE_COLUMNS
)
