"""Compact a table's small files without changing its rows."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    expr,
    input_file_name,
    lit,
    map_from_arrays,
    regexp_extract,
)

from pegledger.storage.scratch import materialize, temporary_steps
from pegledger.storage.table import NULL_PARTITION, Table, partition_of, get_write_id

ROWS_PER_FILE = 1_000_000


def file_counts(table: Table) -> DataFrame:
    """Count non-empty `files` and `rows` per partition, keyed by its value as a string."""
    return (
        table.read()
        .select(_partition(table).alias("partition"), input_file_name().alias("file"))
        .groupBy("partition")
        .agg(count_distinct("file").alias("files"), F.count("*").alias("rows"))
    )


@temporary_steps()
def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Compact partitions that have more files than needed and return their partition values.

    Other partitions are not rewritten, nor are earlier writes whose files are already full. Row
    order is preserved, so existing clustering still allows row group skipping. Each task writes
    one file, regardless of partition size.
    """
    base = table.published()
    if len(table.read().inputFiles()) <= len(set(map(partition_of, base.folders))):
        return []

    def read_with_metadata(folders: list[str]) -> DataFrame:
        return table.read_folders(folders, base.schema).select(
            "*",
            _partition(table).alias("_partition"),
            col("_metadata.file_path").alias("_file"),
            col("_metadata.row_index").alias("_row"),
        )

    files_df = materialize(
        _select_files_to_compact(read_with_metadata(base.folders), rows_per_file)
    )
    # Collects at most one row per table folder.
    plan = files_df.select("_partition", "write", "needed").distinct().collect()
    if not plan:
        return []
    target_file_counts = {partition: count for partition, _, count in sorted(plan)}
    selected_writes = {(partition, write_id) for partition, write_id, _ in plan}
    folders_to_compact = [
        f for f in base.folders if (partition_of(f), get_write_id(f)) in selected_writes
    ]

    *task_offsets, num_tasks = accumulate(target_file_counts.values(), initial=0)
    task_offset = map_from_arrays(lit(list(target_file_counts)), lit(task_offsets))[
        col("_partition")
    ]
    compacted_df = (
        read_with_metadata(folders_to_compact)
        .join(files_df.select("_file", "_offset"), "_file")
        .withColumn("_row", col("_offset") + col("_row"))
        .withColumn(
            "_task", (task_offset + expr(f"_row div {rows_per_file}")).cast("int")
        )
        .drop("_partition", "_file", "_offset")
        .repartitionById(num_tasks, "_task")
        .sortWithinPartitions(*filter(None, [base.partition_by, "_row"]))
        .select(*base.schema.names)
    )
    unchanged_folders = [
        folder for folder in base.folders if folder not in folders_to_compact
    ]
    table.publish(
        base,
        unchanged_folders + table.stage(compacted_df),
        base.schema,
        base.properties,
    )
    return list(target_file_counts)


def _select_files_to_compact(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Return the files to rewrite, each with its offset into its partition's rewritten rows."""
    partition_window = Window.partitionBy("_partition")
    write_window = Window.partitionBy("_partition", "write")
    row_count = F.sum("count")
    file_count = F.count("*")
    fill_ratio = row_count.over(write_window) / rows_per_file
    return (
        df.groupBy("_partition", "_file")
        .count()
        .withColumn("write", regexp_extract("_file", r".*/(write=[^/]+)/", 1))
        .withColumn(
            "is_full",
            (fill_ratio >= 1) & (file_count.over(write_window) <= ceil(fill_ratio)),
        )
        .filter("NOT is_full")
        .withColumns(
            {
                "files": file_count.over(partition_window),
                "needed": ceil(row_count.over(partition_window) / rows_per_file),
                "_offset": row_count.over(partition_window.orderBy("_file"))
                - col("count"),
            }
        )
        .filter("files > needed")
    )


def _partition(table: Table) -> Column:
    column = table.partition_by
    return (
        coalesce(col(column).cast("string"), lit(NULL_PARTITION)) if column else lit("")
    )
