import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from rentatlas.concurrency import parallel_map, session_setting
from rentatlas.operators.constraints import ForeignKey, TableSpec
from rentatlas.schemas import DOUBLE, INT, TEXT, record
from rentatlas.storage import database as database_module
from rentatlas.storage import files
from rentatlas.storage.compaction import compact, list_files_by_partition
from rentatlas.storage.database import URL_SETTING, Database
from rentatlas.storage.scratch import materialize, scratch_folder, get_shared_root
from rentatlas.storage.table import StoredTable
from tests.builders import inject_failure, frame
from tests.compare import collect_sorted_rows

SCHEMA = record(name=TEXT, month=INT)


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return StoredTable(
            spark, str(tmp_path / "a table"), SCHEMA, partition_by=("month",)
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda *values: frame(spark, SCHEMA, values)

    def test_missing_table_raises_on_read_but_not_on_read_or_empty(self, table):
        assert table.read_or_empty().collect() == []
        with pytest.raises(FileNotFoundError):
            table.read()

    def test_empty_write_creates_table(self, table, rows):
        table.write(rows())
        assert table.exists() and table.read().collect() == []

    def test_partitioned_write_avoids_sort(self, spark, table, rows, monkeypatch):
        original_write = DataFrameWriter.parquet
        plans = []

        def write_and_explain_insert(writer, path):
            original_write(writer, path)
            spark.read.parquet(path).createOrReplaceTempView("written")
            plans.append(
                spark.sql(
                    "EXPLAIN INSERT INTO written SELECT string(id), int(id) FROM range(9)"
                ).first()[0]
            )

        monkeypatch.setattr(DataFrameWriter, "parquet", write_and_explain_insert)
        values = [(name, month) for name in "ab" for month in range(60)]
        table.write(rows(*values).coalesce(1))
        assert (
            "InsertIntoHadoopFsRelationCommand" in plans[0] and "Sort [" not in plans[0]
        )
        assert sorted(collect_sorted_rows(table.read())) == values

    def test_overwrite_requires_explicit_flag(self, table, rows):
        table.write(rows(("old", 1)))
        with pytest.raises(FileExistsError):
            table.write(rows(("new", 2)))
        snapshot_df = table.read()
        table.write(rows(("new", 2)), overwrite=True)
        assert (
            collect_sorted_rows(snapshot_df),
            collect_sorted_rows(table.read()),
        ) == ([("old", 1)], [("new", 2)])

    def test_write_rejects_folder_with_unrelated_files(self, table, rows):
        Path(table.path).mkdir()
        Path(table.path, "notes.txt").write_text("keep me")
        with pytest.raises(FileExistsError):
            table.write(rows(("new", 1)), overwrite=True)

    def test_failed_append_leaves_table_unchanged_and_retry_is_idempotent(
        self, table, rows
    ):
        table.write(rows(("old", 1)))
        with pytest.raises((PySparkException, Py4JJavaError)):
            table.append(inject_failure(rows(("new", 1))), "load")
        assert not table.has("load") and collect_sorted_rows(table.read()) == [
            ("old", 1)
        ]
        for _ in range(2):
            table.append(rows(("new", 1)), "load")
        assert collect_sorted_rows(table.read()) == [("new", 1), ("old", 1)]

    def test_ignores_data_files_without_success_marker(self, table, rows):
        table.write(rows(("old", 1)))
        writer = rows(("half", 1)).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.partitionBy("month").parquet(
            f"{table.path}/table_version=000002-full-run"
        )
        assert not table.has("run") and collect_sorted_rows(table.read()) == [
            ("old", 1)
        ]

    def test_replace_partitions_preserves_files_in_other_partitions(self, table, rows):
        table.write(rows(("a", 1), ("b", 2), ("c", 3)))
        untouched_files = {
            file for file in table.read().inputFiles() if "month=3" in file
        }
        table.append(rows(("d", 1), ("e", 2)), "load")
        table.replace_partitions(rows(("f", 1), ("g", 4)), "fix")
        table.append(rows(("h", 1)), "later")
        assert [name for name, _ in collect_sorted_rows(table.read())] == list("bcefgh")
        assert untouched_files <= set(table.read().inputFiles())
        assert collect_sorted_rows(table.written_as("load")) == [("d", 1), ("e", 2)]

    def test_expiring_superseded_files_preserves_rows_and_labels(self, table, rows):
        table.append(rows(("a", 1)), "load")
        table.write(rows(("b", 1), ("c", 2)), overwrite=True)
        table.replace_partitions(rows(("d", 2)), "fix")
        for folder in table.superseded_folders():
            for file in Path(folder).rglob("*.parquet"):
                file.unlink()
        table.append(rows(("a", 1)), "load")
        assert collect_sorted_rows(table.read()) == [("b", 1), ("d", 2)]
        assert len(list(Path(table.path).rglob("*.parquet"))) == len(
            table.read().inputFiles()
        )

    def test_rejects_files_missing_schema_column(self, table, rows, tmp_path):
        table.write(rows(("a", 1)))
        extended_table = replace(
            table,
            path=str(shutil.copytree(table.path, tmp_path / "copy")),
            schema=record(SCHEMA, n=INT),
        )
        with pytest.raises(ValueError, match="lacks the columns n"):
            extended_table.read()
        with pytest.raises(ValueError, match="differ in n"):
            extended_table.append(rows(("b", 1)).selectExpr("*", "1 AS n"), "load")

    def test_resolves_long_history_without_scanning_version_folders(
        self, table, rows, monkeypatch
    ):
        for version in range(1, 301):
            (
                folder := Path(
                    table.path, f"table_version={version:06d}-append-{version}"
                )
            ).mkdir(parents=True)
            (folder / "_SUCCESS").touch()
        table.append(rows(("a", 1)), "first")
        calls, original_resolve = [], files._resolve
        monkeypatch.setattr(
            files,
            "_resolve",
            lambda *args: calls.append(args) or original_resolve(*args),
        )
        table.append(rows(("b", 1)), "second")
        assert (
            len(table.current_folders()) == 302 and table.has("17") and len(calls) < 15
        )

    def test_tolerates_truncated_manifest(self, table, rows):
        table.write(rows(("a", 1), ("b", 2)))
        table.replace_partitions(rows(("c", 1)), "fix")
        Path(table.path, "_manifest.json").write_text('{"last_number": 2, "lab')
        assert collect_sorted_rows(table.read()) == [("b", 2), ("c", 1)] and table.has(
            "fix"
        )

    def test_compaction_merges_small_files_and_preserves_rows_and_labels(
        self, table, rows, monkeypatch
    ):
        for label, batch in {
            "one": [("a", 1), ("b", 2)],
            "two": [("a", 1)],
            "three": [("c", 1)],
        }.items():
            table.append(rows(*batch), label)
        expected_rows = collect_sorted_rows(table.read())
        untouched_files = list_files_by_partition(table)["/month=2"]
        with monkeypatch.context() as patch, pytest.raises(
            (PySparkException, Py4JJavaError)
        ):
            original_scan = StoredTable.scan
            patch.setattr(
                StoredTable, "scan", lambda *args: inject_failure(original_scan(*args))
            )
            compact(table)
        table.remove_superseded()
        assert collect_sorted_rows(table.read()) == expected_rows

        compact(table)
        table.remove_superseded()
        table.append(rows(("a", 1)), "two")
        assert (
            collect_sorted_rows(table.read()) == expected_rows
            and list_files_by_partition(table)["/month=2"] == untouched_files
        )
        assert (
            len(list(Path(table.path).rglob("*.parquet"))) == 2
            and table.superseded_folders() == []
        )

    def test_compacts_large_partition_to_target_file_size(self, spark, table):
        table.write(
            spark.range(0, 6_000, 1, 12).selectExpr(
                "md5(string(id)) AS name", "1 AS month"
            )
        )
        target_bytes = (
            sum(file.size for file in list_files_by_partition(table)["/month=1"]) // 3
            + 1
        )
        for _ in range(2):
            compact(table, target_bytes)
        assert [file.size for file in list_files_by_partition(table)["/month=1"]] == [
            pytest.approx(target_bytes, rel=0.15)
        ] * 3
        assert table.history().last_number == 2

    def test_superseded_files_from_previous_run_are_listed_but_not_removed(
        self, table, rows, tmp_path
    ):
        table.write(rows(("old", 1)))
        existing_table = replace(
            table, path=str(shutil.copytree(table.path, tmp_path / "copy"))
        )
        for name in ("newer", "newest"):
            existing_table.write(rows((name, 1)), overwrite=True)
        existing_table.remove_superseded()
        assert existing_table.superseded_folders() == [
            f"{existing_table.path}/table_version=000001-full/month=1"
        ]
        assert len(list(Path(existing_table.path).glob("table_version=*"))) == 2

    def test_rejects_path_traversal_in_label(self, table, rows):
        with pytest.raises(ValueError):
            table.append(rows(), "../elsewhere")


class TestScratch:
    def test_writes_intermediate_files_to_configured_folder(self, spark):
        root = Path(get_shared_root(spark).removeprefix("file:"))
        assert Path(scratch_folder(spark, "test").removeprefix("file:")).parent == root
        assert all(
            str(root) in file
            for file in materialize(spark.range(3), "test").inputFiles()
        )

    def test_cluster_requires_shared_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_parallel_map_preserves_order_and_inherits_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("test.owner", "caller")
    results = parallel_map(
        spark, lambda item: (item, context.getLocalProperty("test.owner")), range(6)
    )
    assert results == [(item, "caller") for item in range(6)]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda item: 1 / item, range(3))


def test_session_setting_is_restored_after_last_overlapping_context_exits(spark):
    first, second = (session_setting(spark, "test.setting", "held") for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("test.setting") == "held"
    assert spark.conf.get("test.setting", None) is None


class TestDatabase:
    PARENT = TableSpec(
        "parent",
        record(code=TEXT, name=TEXT),
        ("code",),
        max_lengths={"code": 5, "name": 8},
    )
    CHILD = TableSpec(
        "child",
        record(code=TEXT, amount=DOUBLE),
        foreign_keys=(ForeignKey("code", PARENT, "orphan"),),
    )
    PARENTS = [("a", None), ("b", "d'Ç "), ("c", "\U0001f3e0" * 8), ("d", "")]
    CHILDREN = [(None, None), ("a", 1.5), ("a", 1.5)]

    @pytest.fixture
    def database(self, spark):
        return Database.embedded(spark)

    def load(self, spark, parents, children):
        tables = ((self.PARENT, parents), (self.CHILD, children))
        return [(spec, frame(spark, spec.schema, rows)) for spec, rows in tables]

    def assert_loaded(self, database):
        assert collect_sorted_rows(database.read(self.PARENT)) == self.PARENTS
        assert collect_sorted_rows(database.read(self.CHILD)) == self.CHILDREN

    def test_replace_is_idempotent_and_preserves_values(self, spark, database):
        for _ in range(2):
            database.replace(self.load(spark, self.PARENTS, self.CHILDREN))
        self.assert_loaded(database)
        assert collect_sorted_rows(database.row_counts([self.PARENT, self.CHILD])) == [
            ("child", 3),
            ("parent", 4),
        ]

    @pytest.mark.parametrize(
        "parents, children",
        [([("a", "x")], [("z", 1.0)]), ([("a", "x"), ("a", "y")], [])],
        ids=["orphan", "duplicate"],
    )
    def test_key_constraint_violation_rolls_back_load(
        self, spark, database, parents, children
    ):
        database.replace(self.load(spark, self.PARENTS, self.CHILDREN))
        with pytest.raises(Py4JJavaError, match="IntegrityConstraintViolation"):
            database.replace(self.load(spark, parents, children))
        self.assert_loaded(database)
        database.replace(self.load(spark, [], []))
        assert collect_sorted_rows(database.row_counts([self.PARENT, self.CHILD])) == [
            ("child", 0),
            ("parent", 0),
        ]

    def test_deduplicates_rows_staged_twice_by_task_retry(
        self, spark, database, monkeypatch
    ):
        original_checkpointed = database_module.checkpointed

        def checkpoint_and_duplicate(df):
            df = original_checkpointed(df)
            return df.union(df)

        monkeypatch.setattr(database_module, "checkpointed", checkpoint_and_duplicate)
        database.replace(self.load(spark, self.PARENTS, self.CHILDREN))
        self.assert_loaded(database)

    def test_add_missing_preserves_existing_rows(self, spark, database):
        for rows in ([("a", "first")], [("a", "second"), ("b", "new")]):
            database.add_missing(
                [(self.PARENT, frame(spark, self.PARENT.schema, rows))]
            )
        assert collect_sorted_rows(database.read(self.PARENT)) == [
            ("a", "first"),
            ("b", "new"),
        ]

    def test_concurrent_writers_use_separate_staging_tables(self, spark, database):
        with database._staged(
            [(self.PARENT, frame(spark, self.PARENT.schema, [("a", "slow")]))]
        ) as session:
            database.add_missing(
                [(self.PARENT, frame(spark, self.PARENT.schema, [("b", "quick")]))]
            )
            session.execute(session.insert_from_staging(self.PARENT))
        assert collect_sorted_rows(database.read(self.PARENT)) == [
            ("a", "slow"),
            ("b", "quick"),
        ]

    def test_repr_omits_credentials(self, spark):
        # Dummy password for this test.
        assert "made-up" not in repr(
            Database(
                spark, "jdbc:example://host?password=made-up", {"password": "made-up"}
            )
        )

    def test_reads_url_from_session_config_and_credentials_from_environment(
        self, monkeypatch
    ):
        # Dummy credentials for this test.
        monkeypatch.setenv("RENTATLAS_JDBC_USER", "someone")
        monkeypatch.setenv("RENTATLAS_JDBC_PASSWORD", "made-up")
        database = Database.of_session(
            SimpleNamespace(conf={URL_SETTING: "jdbc:example://host"})
        )
        assert database.url == "jdbc:example://host"
        assert database.properties == {"user": "someone", "password": "made-up"}

    def test_cluster_requires_jdbc_url(self):
        with pytest.raises(ValueError, match=URL_SETTING):
            Database.of_session(
                SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="yarn"))
            )
