"""Compact the small files that incremental loads leave in a partitioned table."""

import math
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import functions as F

from rentatlas.frames import create_small_dataframe
from rentatlas.operators.joins import SideTable
from rentatlas.schemas import INT, TEXT, record
from rentatlas.storage.files import FileInfo
from rentatlas.storage.table import StoredTable
from rentatlas.storage.versions import list_data_files

DEFAULT_FILE_BYTES = 256 * 1024 * 1024


def list_files_by_partition(table: StoredTable) -> dict[str, list[FileInfo]]:
    """Return the table's active data files, keyed by partition path such as ``/year=2021/month=6``."""
    active_versions = table.history().current
    files_by_partition = defaultdict(list)
    for file in list_data_files(table.spark, table.path) if active_versions else ():
        folder, *segments, _ = file.path.split("/")
        partition = "".join(f"/{segment}" for segment in segments)
        if folder in active_versions and partition in (
            active_versions[folder] or [partition]
        ):
            files_by_partition[partition].append(file)
    return dict(files_by_partition)


def compact(table: StoredTable, file_bytes: int = DEFAULT_FILE_BYTES) -> None:
    """Atomically rewrite partitions that have too many files, targeting ``file_bytes`` per output file.

    The partition columns must be integers. The table's rows and committed labels are preserved.
    """
    target_file_counts, folders = {}, set()
    for partition, data_files in list_files_by_partition(table).items():
        target_count = math.ceil(sum(file.size for file in data_files) / file_bytes)
        # Compacted data takes less space, so allow a margin to avoid rewriting the same partition repeatedly.
        if len(data_files) > 1.5 * target_count:
            target_file_counts[partition] = target_count
            folders |= {
                f"{table.path}/{file.path.rpartition('/')[0]}" for file in data_files
            }
    if not target_file_counts:
        return

    task_ranges = zip(
        target_file_counts,
        accumulate(target_file_counts.values(), initial=0),
        target_file_counts.values(),
    )
    task_lookup = SideTable(
        create_small_dataframe(
            table.spark, task_ranges, record(_partition=TEXT, _first=INT, _files=INT)
        ),
        is_stored=True,
    )
    partition = F.concat(
        *(
            F.concat(F.lit(f"/{name}="), F.col(name).cast("string"))
            for name in table.partition_by
        )
    )
    # Salt by row position: it is stable across task retries and, unlike a content hash, spreads out duplicate rows.
    salt = F.xxhash64(F.monotonically_increasing_id())
    salted_df = table.scan(sorted(folders)).withColumns(
        {"_partition": partition, "_place": salt}
    )
    task_id = F.coalesce(F.col("_first") + F.pmod("_place", "_files"), F.lit(0)).cast(
        "int"
    )
    repartitioned_df = task_lookup.join_to(
        salted_df, ["_partition"], "left"
    ).repartitionById(sum(target_file_counts.values()), task_id)
    table.replace_partitions(
        repartitioned_df, f"compaction-{table.history().last_number + 1}"
    )
