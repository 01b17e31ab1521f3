"""Recurring job that incrementally loads newly landed files into the formatted tables and the star schema.

Each refresh first records its input files in a manifest, then labels every write with its refresh number. The next
run therefore resumes an interrupted refresh with exactly the same files before processing any newer ones.
"""

import logging
from collections import defaultdict
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.concurrency import run_concurrently
from rentatlas.formatted import incremental
from rentatlas.formatted.reconcile import INCIDENT_GROUP_KEY, ListingFormatter
from rentatlas.formatted.summary import summarise
from rentatlas.formatted.zone import FormattedZone
from rentatlas.frames import create_small_dataframe
from rentatlas.plans.format_job import skipped_files_table, skipped_folders_table
from rentatlas.plans.kpi_job import store_star
from rentatlas.schemas import INT, LONG, TEXT, record
from rentatlas.sources.incidents import read_incident_files, preaggregate_reports
from rentatlas.sources.landing import LandingWithOverrides, LandingFiles
from rentatlas.sources.listings import (
    ListingTree,
    get_skip_reason,
    find_undated_folders,
)
from rentatlas.star.build import StarSchema, union_rejects
from rentatlas.star.zone import StarZone
from rentatlas.storage import files
from rentatlas.storage.table import StoredTable, require_writable

logger = logging.getLogger(__name__)

# Feed files are immutable once landed. Collection files may be re-exported.
_FEEDS = ("listings", "incidents")
_COLLECTIONS = ("income", "income_lookup", "rent_lookup")

_PROCESSED_FILES_SCHEMA = record(source=TEXT, file=TEXT, edition=LONG, reason=TEXT)
_REPORT_TOTALS_SCHEMA = record(
    **dict.fromkeys(INCIDENT_GROUP_KEY, TEXT), n_incidents=TEXT
)


class IncrementalRefresh:
    """Incrementally updates a formatted zone and a star schema to match a full rebuild from all landed data.

    The first refresh is a full load and requires ``overwrite`` if the tables exist. After that, only this job
    may load listings into the formatted table, because it does not track files ingested by other jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: LandingFiles | str,
        formatted: str,
        star: str,
        *,
        overwrite: bool = False,
    ):
        self.spark, self._overwrite = spark, overwrite
        self.landing = (
            LandingFiles(spark, landing) if isinstance(landing, str) else landing
        )
        self.formatted = FormattedZone(spark, formatted)
        self.star = StarZone(spark, star)
        self.taken = StoredTable(
            spark,
            f"{formatted}/taken_files",
            record(_PROCESSED_FILES_SCHEMA, refresh_no=INT),
        )
        self.skipped_files = skipped_files_table(spark, formatted)
        self._undated = skipped_folders_table(spark, formatted)
        self._report_sums = StoredTable(
            spark, f"{formatted}/report_sums", _REPORT_TOTALS_SCHEMA
        )

    def run(self, *, incidents_first: bool = True) -> None:
        """Process any files that have landed since the last refresh.

        Feed order does not affect the result, but processing incidents first means new listings are written only once.
        """
        last_refresh_no = len(self.taken.history().sources)
        if not last_refresh_no:
            output_tables = [
                self.formatted.listings_table,
                self.formatted.income_table,
                *self.star.tables.values(),
            ]
            require_writable(output_tables, overwrite=self._overwrite, label=None)
        elif not self.star.rejects.has(_label(last_refresh_no)):
            self._apply(last_refresh_no, incidents_first)
        new_files_df = self._landed().join(
            self.taken.read_or_empty(), ["source", "file", "edition"], "left_anti"
        )
        if not last_refresh_no or not new_files_df.isEmpty():
            self.taken.append(
                new_files_df.withColumn(
                    "refresh_no", F.lit(last_refresh_no + 1)
                ).coalesce(1),
                _label(last_refresh_no + 1),
            )
            self._apply(last_refresh_no + 1, incidents_first)

    def _landed(self) -> DataFrame:
        rows = []
        for source in (*_FEEDS, *_COLLECTIONS):
            for file in files.list_files_recursive(
                self.spark, f"{self.landing.root}/{source}"
            ):
                skip_reason = get_skip_reason(
                    file.path, ".parquet" if source == "listings" else ""
                )
                if skip_reason != "marker":
                    rows.append(
                        (
                            source,
                            file.path,
                            0 if source in _FEEDS else file.modified,
                            skip_reason,
                        )
                    )
        return create_small_dataframe(self.spark, rows, _PROCESSED_FILES_SCHEMA)

    def _apply(self, refresh_no: int, incidents_first: bool) -> None:
        label = _label(refresh_no)
        manifest_df = self.taken.read()
        new_paths = defaultdict(list)
        incident_paths = defaultdict(list)
        is_needed = F.col("reason").isNull() & (
            (F.col("refresh_no") == refresh_no) | (F.col("source") == "incidents")
        )
        for row in manifest_df.where(is_needed).collect():
            if row.refresh_no == refresh_no:
                new_paths[row.source].append(row.file)
            if row.source == "incidents":
                incident_paths[_label(row.refresh_no)].append(row.file)
        logger.info(
            "%s: %s",
            label,
            ", ".join(
                f"{len(paths)} files of {source}" for source, paths in new_paths.items()
            ),
        )
        listing_tree = ListingTree(
            self.spark, f"{self.landing.root}/listings", only=new_paths["listings"]
        )
        landing = self.formatted.repaired(
            LandingWithOverrides(self.landing, incidents=self._summed(incident_paths))
        )
        table = self.formatted.listings_table
        formatter = ListingFormatter.of(landing)

        def add_listings() -> None:
            if refresh_no == 1:
                incremental.rebuild(
                    table, formatter, listing_tree.read(), overwrite=True, label=label
                )
            elif new_paths["listings"]:
                incremental.add_listings(table, formatter, listing_tree.read(), label)

        def restate_listings() -> None:
            if refresh_no > 1 and (
                new_paths["income_lookup"] or new_paths["rent_lookup"]
            ):
                loaded_df = incremental.loaded_listings(table)
                incremental.rebuild(
                    table,
                    formatter,
                    loaded_df,
                    overwrite=True,
                    label=f"{label}-restated",
                )
            elif refresh_no > 1 and new_paths["incidents"]:
                late_reports_df = self._report_sums.written_as(label)
                incremental.restate_months(
                    table,
                    landing,
                    late_reports_df,
                    f"{label}-restated",
                    formatter,
                    fresh_load=label,
                )

        def update_listings() -> None:
            for step in (
                (restate_listings, add_listings)
                if incidents_first
                else (add_listings, restate_listings)
            ):
                step()

        def update_income() -> None:
            if refresh_no == 1 or new_paths["income"] or new_paths["income_lookup"]:
                self.formatted.income_table.write(
                    self.formatted.revised_income(landing), overwrite=True, label=label
                )

        run_concurrently(
            self.spark,
            update_listings,
            update_income,
            lambda: self._report_skips(refresh_no, listing_tree, manifest_df),
        )
        refresh_star(self.formatted, self.star, label)

    def _summed(self, paths_by_refresh: dict[str, list[str]]) -> DataFrame:
        """Return incident totals for the given refreshes, reading source files only where no totals are stored."""
        stored_labels = self._report_sums.history().labels
        for label, paths in paths_by_refresh.items():
            if label not in stored_labels:
                self._report_sums.append(
                    preaggregate_reports(self._reports(paths), INCIDENT_GROUP_KEY),
                    label,
                )
        return self._report_sums.written_as(*paths_by_refresh)

    def _reports(self, paths: list[str]) -> DataFrame:
        escaped_paths = [
            files.escape_glob(f"{self.landing.root}/incidents/{path}") for path in paths
        ]
        return read_incident_files(
            self.spark, escaped_paths, **self.landing.csv_options
        )

    def _report_skips(
        self, refresh_no: int, listing_tree: ListingTree, manifest_df: DataFrame
    ) -> None:
        skipped_df = manifest_df.dropna(subset="reason").withColumn(
            "file", F.concat_ws("/", "source", "file")
        )
        self.skipped_files.write(skipped_df, overwrite=True, label=_label(refresh_no))
        undated_df = find_undated_folders(listing_tree.read)
        if refresh_no > 1:
            undated_df = (
                undated_df.union(self._undated.read())
                .groupBy("folder")
                .agg(F.sum("listings").alias("listings"))
            )
        self._undated.write(undated_df, overwrite=True, label=_label(refresh_no))


def refresh_star(
    formatted: FormattedZone, star: StarZone, label: str | None = None
) -> None:
    """Refresh all star schema tables, writing the rejects last. Only unprocessed formatted files are read.

    The star zone caches a summary of each monthly partition directory of the formatted table. These directories are
    immutable, so a summary is valid for as long as its directory is current, regardless of which job wrote it.
    """
    table = formatted.listings_table
    history = formatted.listings_table.history()
    partition_rows = [
        (version_dir + month_dir,)
        for version_dir in history.current
        for month_dir in history.partitions(version_dir)
    ]
    current_partitions_df = create_small_dataframe(
        star.spark, partition_rows, record(folder=TEXT)
    )

    def summarise_partitions(partition_paths: list[str]) -> DataFrame:
        versioned_table = replace(
            table, schema=record(table.schema, table_version=TEXT)
        )
        listings_df = versioned_table.scan(
            [f"{table.path}/{path}" for path in partition_paths]
        )
        partition_path = F.format_string(
            "table_version=%s/year=%d/month=%d", "table_version", "year", "month"
        )
        return (
            summarise(listings_df, "table_version")
            .withColumn("folder", partition_path)
            .drop("table_version")
        )

    summary_table = StoredTable(
        star.spark, f"{star.root}/summary", summarise_partitions([]).schema.toNullable()
    )
    existing_summary_df = summary_table.read_or_empty()
    new_partitions = [
        row.folder
        for row in current_partitions_df.join(
            existing_summary_df, "folder", "left_anti"
        ).collect()
    ]
    options = {"overwrite": True, "label": label}
    summary_table.write(
        existing_summary_df.join(
            current_partitions_df, "folder", "left_semi"
        ).unionByName(summarise_partitions(new_partitions)),
        **options,
    )
    check_results = store_star(
        StarSchema(summary_table.read(), formatted.income), star, **options
    )
    star.rejects.write(union_rejects(check_results), **options)


def _label(refresh_no: int) -> str:
    return f"refresh-{refresh_no}"
