"""Tests for the file readers and line parsers. All malformed lines are synthetic test data."""

import csv
import gzip
import itertools
import os
import re
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rentatlas import schemas
from rentatlas.sources.incident_lines import ingest_incident_lines, parse_incident_lines
from rentatlas.sources.incidents import read_incident_files, cast_reports
from rentatlas.sources.income_lines import ingest_income_lines, parse_income_lines
from rentatlas.sources.listings import (
    ListingTree,
    ingest_listing_tree,
    read_listing_tree,
    find_undated_folders,
)
from rentatlas.sources.text_files import read_numbered_lines
from rentatlas.storage.table import StoredTable
from tests.builders import (
    frame,
    write_json_lines,
    write_listings_parquet,
    write_reports_csv,
    make_listing,
    report,
    settings,
)
from tests.compare import collect_sorted_rows


def make_numbered_lines(spark, schema, lines):
    rows = [
        {"file_name": "f", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]
    return frame(spark, schema, rows)


class TestListingTree:
    @pytest.mark.parametrize("scheme", ["", "file:", "file://"])
    def test_reads_each_file_once_with_its_top_level_folder(
        self, spark, tmp_path, scheme
    ):
        root = tmp_path / "2019_01_not a date" / "listings"
        folder_by_path = {
            "2020_01_02_x/part.parquet": "2020_01_02_x",
            "2021_11_30_x/listings/2000_01_01_y/part.parquet": "2021_11_30_x",
            "2021_9_a b+c%41/part.parquet": "2021_9_a b+c%41",
            "folder=2020_8_a%3Ab/part.parquet": "2020_8_a:b",
            "2022_01_loose.parquet": "2022_01_loose.parquet",
        }
        for code, path in enumerate(folder_by_path):
            write_listings_parquet(root / path, make_listing(property_code=code))
        (root / "2020_01_02_x" / "notes.txt").write_text("not Parquet")
        listings_df = read_listing_tree(spark, f"{scheme}{root}/")
        assert collect_sorted_rows(listings_df, "property_code", "folder") == list(
            enumerate(folder_by_path.values())
        )

    def test_excludes_and_reports_undated_folders(self, spark, tmp_path):
        write_listings_parquet(
            tmp_path / "tree/2020_08_06_portal/a.parquet",
            make_listing(),
            make_listing(),
        )
        write_listings_parquet(
            tmp_path / "tree/2020_13_manual/a.parquet", make_listing(price_by_area=None)
        )
        write_listings_parquet(
            tmp_path / "tree/tmp_upload/a.parquet", *[make_listing()] * 3
        )
        dated_df = ingest_listing_tree(spark, f"{tmp_path}/tree", f"{tmp_path}/report")
        expected = [
            (2020, 8, 20.0, "flat"),
            (2020, 8, 20.0, "flat"),
            (2020, 13, None, "flat"),
        ]
        assert (
            collect_sorted_rows(
                dated_df, "year", "month", "price_by_area", "property_type"
            )
            == expected
        )
        report_schema = schemas.record(folder=schemas.TEXT, listings=schemas.LONG)
        assert collect_sorted_rows(
            StoredTable(spark, f"{tmp_path}/report", report_schema).read()
        ) == [("tmp_upload", 3)]

    def test_reads_underscore_prefixed_folders_and_reports_skipped_files(
        self, spark, tmp_path
    ):
        included = [
            "2020_8_a/_retry/a.parquet",
            "2020_8_a/_retry/x/_[2]/a.parquet",
            "_retry/a.parquet",
            "_k=v/a.parquet",
        ]
        skipped = {
            "2020_8_a/_b.parquet": "hidden_name",
            "2020_8_a/_temporary/0/_retry/a.parquet": "unfinished",
            "2020_8_a/a.csv": "other_format",
        }
        for code, path in enumerate([*included, *skipped, "2020_8_a/_SUCCESS"]):
            write_listings_parquet(tmp_path / path, make_listing(property_code=code))
        tree = ListingTree(spark, str(tmp_path))
        assert collect_sorted_rows(tree.read(), "property_code", "folder") == list(
            enumerate(path.split("/")[0] for path in included)
        )
        assert dict(collect_sorted_rows(tree.skipped_files())) == skipped

    def test_handles_schema_drift_in_columns_and_integer_widths(self, spark, tmp_path):
        write_listings_parquet(tmp_path / "2020_08_06_portal/a.parquet", make_listing())
        pq.write_table(
            pa.table({"rooms": [3, 2**40], "extra": ["x", "y"]}),
            tmp_path / "2020_08_06_portal/b.parquet",
        )
        listings_df = read_listing_tree(spark, str(tmp_path))
        assert listings_df.schema.simpleString() == schemas.LISTINGS.simpleString()
        assert collect_sorted_rows(listings_df, "rooms", "price") == [
            (None, None),
            (2, 1000.0),
            (3, None),
        ]

    def test_folder_filter_prunes_other_folders(self, spark, tmp_path):
        for folder in ("2020_08_06_portal", "2020_09_03_portal", "tmp_upload"):
            write_listings_parquet(tmp_path / folder / "a.parquet", make_listing())
        (tmp_path / "2020_09_03_portal/a.parquet").write_text(
            "made up for the test: not Parquet"
        )
        tree = ListingTree(spark, str(tmp_path))
        assert collect_sorted_rows(find_undated_folders(tree.read)) == [
            ("tmp_upload", 1)
        ]
        assert collect_sorted_rows(
            tree.read(lambda folder: folder.startswith("2020_08")), "price"
        ) == [(1000.0,)]


def test_reads_incident_columns_by_position_and_casts_types(spark, tmp_path):
    description = 'Litter, marked "urgent"  '
    write_reports_csv(
        tmp_path / "a.csv",
        report(incident_desc=description, month="08", n_incidents=" 4 "),
    )
    write_reports_csv(
        tmp_path / "late/b.csv",
        report(neighborhood="", year="20-21", n_incidents="n/a"),
    )
    reports_df = cast_reports(read_incident_files(spark, str(tmp_path)))
    assert collect_sorted_rows(
        reports_df, "incident_desc", "neighborhood", "year", "month", "n_incidents"
    ) == [
        (description, "alder", 2020, 8, 4),
        ("Noise", None, None, 8, None),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [
        "" if number % 7 == 0 else f"línea {number}" * (number % 90)
        for number in range(1, 400)
    ]
    (tmp_path / "split.csv").write_text("\r\n".join(lines) + "\r\n", encoding="utf-8")
    (tmp_path / "whole.csv.gz").write_bytes(gzip.compress(b"first\nlast"))
    (tmp_path / "empty.csv").touch()
    modified_at = datetime(2021, 11, 7, 9, 30)
    os.utime(
        tmp_path / "whole.csv.gz", (0, modified_at.replace(tzinfo=UTC).timestamp())
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        lines_df = read_numbered_lines(spark, str(tmp_path))
    assert collect_sorted_rows(
        lines_df.where("file_name LIKE '%.csv'"), "line_no", "line"
    ) == list(enumerate(lines, start=1))
    gzip_rows = collect_sorted_rows(
        lines_df.where("file_name LIKE '%.gz'"), "line_no", "line", "modified_at"
    )
    assert gzip_rows == [(1, "first", modified_at), (2, "last", modified_at)]


class TestIncidentLines:
    def test_parsing_matches_csv_module_for_short_quote_and_comma_combinations(
        self, spark
    ):
        """Lines with text after a closing quote are excluded because there is no standard way to parse them."""
        field_pattern = r'(?:"(?:[^"]|"")*+"?|(?!")[^,]*)'
        fragments = (
            "".join(chars)
            for length in range(7)
            for chars in itertools.product('a," ', repeat=length)
        )
        lines = [
            line
            for fragment in fragments
            for line in (
                f"{fragment},c,d,e,f,2020,8,m,1",
                f"a,b,c,d,e,f,2020,8,{fragment}",
            )
        ]
        lines = [
            line
            for line in lines
            if re.fullmatch(f"{field_pattern}(?:,{field_pattern})*", line)
        ]
        parsed_rows = parse_incident_lines(
            make_numbered_lines(spark, schemas.INCIDENT_LINES, ["header", *lines])
        ).collect()
        assert len(parsed_rows) == len(lines)
        for row in parsed_rows:
            fields = [text or None for text in next(csv.reader([row.line]))]
            assert (row.outcome == "field_count") == (len(fields) != 10), row.line
            if row.outcome == "ok":
                assert [row.incident_code, row.incident_desc, row.month_name] == [
                    fields[0],
                    fields[1],
                    fields[8],
                ]

    def test_parses_long_lines_without_truncation(self, spark):
        text = 'say ""hi"", ' * 50_000
        lines_df = make_numbered_lines(
            spark,
            schemas.INCIDENT_LINES,
            ["header", f'1,"{text}",c,d,e,f,2020,8,m,1', '"",' * 30_000],
        )
        assert collect_sorted_rows(
            parsed_df := parse_incident_lines(lines_df), "outcome"
        ) == [("field_count",), ("ok",)]
        assert parsed_df.where("outcome = 'ok'").first().incident_desc == text.replace(
            '""', '"'
        )

    def test_quarantines_invalid_lines_verbatim_without_affecting_valid_lines(
        self, spark, tmp_path
    ):
        valid_line = "1,Noise,01,Harbour,7,alder,2020,08,August,3"
        header = ",".join(schemas.INCIDENT_TEXT.fieldNames())
        lines_df = make_numbered_lines(
            spark,
            schemas.INCIDENT_LINES,
            [header, '2,"Noise, rep', valid_line, "", header, valid_line],
        )
        store = ingest_incident_lines(lines_df, str(tmp_path))
        assert collect_sorted_rows(
            store.typed(), "line_no", "month", "n_incidents"
        ) == [(3, 8, 3), (6, 8, 3)]
        assert collect_sorted_rows(store.quarantined()) == [
            ("f", 2, "field_count", '2,"Noise, rep'),
            ("f", 5, "no_period", header),
        ]


class TestIncomeLines:
    def test_requires_single_json_object_matching_schema(self, spark):
        malformed = [
            '{"info": []} x',
            "{}{}",
            "{},{}",
            "[{}]",
            "null",
            " ",
            "{'info': []}",
            '{"info": {"year": 2016}}',
            '{"info": [3]}',
            '{"info": [{"year": 2016.0}]}',
            '{"info": [{"pop": "5"}]}',
            '{"info": [{"RFD": "71"}]}',
            '{"info": [{"RFD": NaN}]}',
            '{"info": [{"RFD": "NaN"}]}',
            '{"info":[{"year":2017}]},{"_end_of_line":true}]} junk',
            '{"info":[{"year":2017}]},{"_line_hash":""}]} junk',
            '{}],"items":[{},{"info":[{"year":2017}]}',
        ]
        empty = [
            "{}",
            ' {"info": null} ',
            '{"info": [], "extra": {"a": [1]}}',
            '{"INFO": 3}',
        ]
        parsed_df = parse_income_lines(
            make_numbered_lines(spark, schemas.INCOME_LINES, [*malformed, *empty, ""])
        )
        expected = dict.fromkeys(malformed, "malformed") | dict.fromkeys(
            empty, "no_entries"
        )
        assert dict(collect_sorted_rows(parsed_df, "line", "outcome")) == expected

    def test_numbers_entries_and_quarantines_malformed_lines(self, spark, tmp_path):
        lines = [
            '{"neigh_name ": "Caf\\u00e9 ", "info": [{"year": 2017, "pop": 5, "RFD": 71}, {"year": 2017}]}',
            '{"neigh_name": "Alder", "info": [null]}',
            '{"neigh_name ": "Ald',
        ]
        store = ingest_income_lines(
            make_numbered_lines(spark, schemas.INCOME_LINES, lines), str(tmp_path)
        )
        assert collect_sorted_rows(
            store.typed(),
            "line_no",
            "entry_no",
            "neigh_name",
            "year",
            "population",
            "rfd",
        ) == [
            (1, 1, "Café ", 2017, 5, 71.0),
            (1, 2, "Café ", 2017, None, None),
            (2, 1, None, None, None, None),
        ]
        assert collect_sorted_rows(
            store.quarantined(), "line_no", "outcome", "line"
        ) == [(3, "malformed", lines[2])]
