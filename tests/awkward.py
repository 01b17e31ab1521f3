"""Synthetic landing zone for tests, with deliberately corrupted, duplicated and skewed rows."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from rentatlas import schemas
from tests.builders import make_arrow_table, make_income_doc

# U+FF5E sorts before U+1F3E0 by code point, but after it in UTF-16.
_NAMES = [
    "Alder",
    "alder",
    " Alder",
    "Birch",
    "Birhc",
    "Café",
    "Café",
    "d'Elm",
    "Long",
    "Old",
    "Fir",
    "",
    None,
]
_DISTRICTS = ["Harbour", "Hill", "～", "\U0001f3e0", "", "x" * 101, None]
_FLOORS = [
    "1",
    "2",
    "7",
    "-1",
    "-2",
    "0",
    "bj",
    "en",
    "st",
    "ss",
    "2.5",
    "-0.5",
    " 3",
    "3.",
    "",
    None,
]
_FOLDERS = [
    "2019_12_05_portal",
    "2020_01_02_portal",
    "2020_1_30_retry",
    "2020_02_30_manual",
    "2020_08_06_portal",
    "2020_8_export",
    "2020_12_31_a b+c%d",
    "2020_13_01_manual",
    "2021_00_15_manual",
    "2021_01_07_portal",
    "2021_02_04_portal",
    "2021_03_14_portal",
    "2021_08_05_portal",
    "tmp_upload",
    "_2020_01_02_hidden",
    "20200_1_2_x",
]
_LOOKUP = [
    ("NB138009", "Alder", "Alder"),
    ("NB138009", "Alder", "Alder"),
    ("NB138009", "alder", "The Alder"),
    ("B", "Birch", "dElm"),
    ("B", "Old", None),
    ("C", "Café", "Café"),
    ("C", "Old", "Café"),
    ("E", "d'Elm", "d'Elm"),
    ("L", "Long", "L" * 300),
    ("N", None, "Nowhere"),
    ("U", "Unused", "Unused"),
]
_CSV_LINES = [
    "1,Noise,01,Harbour,7,Alder,2020,08,August,3",
    '"2","Litter, ""bulky""","01","","7"," Alder","2020","8","August"," 4 "',
    '3,5" pipe,01,Harbour,7,,2021,1.9,January,n/a',
    '4,Leak,01,Harbour,7,Birch,2021,2,February,"7',
    '5,"Leak, rep',
    "6;Leak;01;Harbour;7;Birch;2021;2;February;1",
    "7,Leak,01,Harbour,7,Birch,2021,2,February,1,checked",
    "8,Leak,01,Harbour,7,Birch,2021,2,February,1,",
    ",".join(schemas.INCIDENT_TEXT.fieldNames()),
    ",,,,,,,,,",
    "",
]


def write_edge_case_landing(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    listings = [_random_listing(rng) for _ in range(500)]
    listings += [
        listings[0] | {"neighborhood": "Alder", "folder": "2020_08_06_portal"}
    ] * 250
    reports = [_random_report(rng) for _ in range(900)]
    documents = [_random_income_doc(rng, doc_id) for doc_id in range(30)]
    tables = {
        "listings": (schemas.LISTINGS, listings + rng.sample(listings, 40)),
        "incidents": (schemas.INCIDENTS, reports + rng.sample(reports, 40)),
        "income_docs": (
            schemas.INCOME_DOCS,
            [*documents, {"_id": 99, "neigh_name": "Alder"}],
        ),
        "rent_lookup": (
            schemas.RENT_LOOKUP,
            _make_lookup_rows(schemas.RENT_LOOKUP, [*_LOOKUP, ("Z", "", "Blank")]),
        ),
        "income_lookup": (
            schemas.INCOME_LOOKUP,
            _make_lookup_rows(
                schemas.INCOME_LOOKUP, [*_LOOKUP, ("F", "Unused", "Fir")]
            ),
        ),
        "incident_lines": (
            schemas.INCIDENT_LINES,
            _make_line_rows(rng, lambda: rng.choice(_CSV_LINES)),
        ),
        "income_lines": (
            schemas.INCOME_LINES,
            _make_line_rows(rng, lambda: _random_income_line(rng)),
        ),
    }
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")


def _maybe_corrupt(rng: random.Random, value, *edge_cases):
    return value if rng.random() < 0.9 else rng.choice([None, *edge_cases])


def _random_timestamp(rng: random.Random) -> datetime:
    boundaries = [
        datetime(2020, 7, 1),
        datetime(2021, 1, 1),
        datetime(2021, 7, 1),
        datetime(2021, 3, 14, 2, 30),
    ]
    return rng.choice(boundaries) + rng.choice(
        [timedelta(0), timedelta(microseconds=-1), timedelta(days=-200)]
    )


def _random_listing(rng: random.Random) -> dict:
    size = float(rng.randrange(30, 130, 5))
    price_by_area = rng.randrange(100, 250) / 10
    return {
        "property_code": rng.choice([-5, rng.randrange(150), rng.randrange(150)]),
        "folder": rng.choice(_FOLDERS),
        "landed_at": _random_timestamp(rng),
        "district": rng.choice(_DISTRICTS),
        "neighborhood": rng.choice(_NAMES),
        "municipality": _maybe_corrupt(rng, "Northam", "Southam", ""),
        "bathrooms": _maybe_corrupt(rng, rng.randrange(3), 9),
        "distance": _maybe_corrupt(
            rng,
            str(rng.randrange(5000)),
            "far",
            " 850 ",
            "640.7",
            "1e3",
            "1234567890",
            "7\n",
            "+3",
        ),
        "exterior": rng.choice([True, False, None]),
        "floor": rng.choice(_FLOORS),
        "latitude": _maybe_corrupt(rng, 36 + rng.randrange(12) / 200, 0.0, -0.0),
        "longitude": _maybe_corrupt(rng, -41 - rng.randrange(12) / 200, 0.0, -0.0),
        "price": _maybe_corrupt(rng, size * price_by_area, 0.0),
        "price_by_area": _maybe_corrupt(rng, price_by_area, 0.0),
        "property_type": _maybe_corrupt(rng, "flat", "studio", "__unknown"),
        "rooms": rng.randrange(5),
        "size": _maybe_corrupt(rng, size, 0.0),
        "status": rng.choice(["good", "renew", None]),
        "address": _maybe_corrupt(rng, f"{rng.randrange(3)} Quay Lane"),
    }


def _random_report(rng: random.Random) -> dict:
    return {
        "incident_code": _maybe_corrupt(rng, rng.choice("12345"), ""),
        "incident_desc": rng.choice(
            ["Noise", 'Litter, marked "urgent"  ', "two\nlines", "back\\slash", None]
        ),
        "district_code": _maybe_corrupt(rng, "01", ""),
        "district": "Harbour",
        "neighborhood_code": "7",
        "neighborhood": rng.choice(_NAMES),
        "year": _maybe_corrupt(
            rng,
            rng.choice(["2019", "2020", "2020", "2021", "2021"]),
            "20-21",
            "2020.9",
            "999999999",
        ),
        "month": _maybe_corrupt(
            rng,
            rng.choice(["0", "1", "01", "2", "3", "8", "08", "12", "13"]),
            "?",
            " 8 ",
            "-1",
        ),
        "month_name": _maybe_corrupt(rng, "Month", "month"),
        "n_incidents": _maybe_corrupt(
            rng, str(rng.randrange(9)), "n/a", "3.0", " 4 ", "-1", "", "999999999"
        ),
        "file_name": "reports.csv",
        "landed_at": _random_timestamp(rng),
    }


def _random_income_doc(rng: random.Random, doc_id: int) -> dict:
    def make_entry(year):
        return (
            year,
            _maybe_corrupt(rng, rng.randrange(1000, 9000), 0),
            _maybe_corrupt(rng, rng.randrange(500, 2000) / 10, 0.0),
        )

    years = rng.choices([2015, 2016, 2016, 2017, 2017, 2020, None], k=rng.randrange(6))
    entries = [_maybe_corrupt(rng, make_entry(year)) for year in years]
    return make_income_doc(
        doc_id,
        _NAMES[doc_id % len(_NAMES)],
        *entries,
        district=rng.choice(["Harbour", None]),
    )


def _random_income_line(rng: random.Random) -> str:
    def make_entry():
        year = _maybe_corrupt(rng, rng.choice([2016, 2017]), "2016", 2016.5)
        return {
            "year": year,
            "pop": _maybe_corrupt(rng, rng.randrange(9000)),
            "RFD": _maybe_corrupt(rng, 71, 83.9, "83.9", "NaN"),
        }

    document = {
        _maybe_corrupt(rng, "neigh_name ") or "neigh_name": rng.choice(_NAMES),
        "district_name": rng.choice(["Harbour", None]),
        "info": _maybe_corrupt(
            rng,
            [_maybe_corrupt(rng, make_entry(), 3) for _ in range(rng.randrange(3))],
            {},
        ),
    }
    line = json.dumps(document, ensure_ascii=rng.random() < 0.5)
    return (
        _maybe_corrupt(
            rng,
            line,
            line[:-3],
            line + "x",
            line + line,
            f"[{line}]",
            "null",
            " ",
            "{}",
        )
        or ""
    )


def _make_lookup_rows(schema, rows) -> list[dict]:
    return [dict(zip(schema.fieldNames(), row)) for row in rows]


def _make_line_rows(rng: random.Random, make_line) -> list[dict]:
    export_times = {f"file_{i}": _random_timestamp(rng) for i in range(4)}
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "exported_at": exported_at,
            "line": make_line(),
        }
        for file_name, exported_at in export_times.items()
        for line_no in range(1, 60)
    ]
