"""On-disk storage for a tokenized corpus: a single stream of token ids, ordered by `doc_id`.

    segments/    a few megabytes of whole documents per row: the packed token ids (see `planes`),
                 their chunk index, and each document's id and length
    parts/       the stream offset at which each write partition's segments start
    format.json  the plane format and the end-of-document id; written last as the commit marker

Parquet is used only as a container, with compression disabled. It lets Spark commit each file
exactly once on any file system, even if executors are lost.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    lit,
    spark_partition_id,
)

from pegledger.llm.arrays import counts_to_offsets, to_list_array
from pegledger.llm.planes import PlaneFormat
from pegledger.llm.runtime import (
    Columns,
    freeing_shuffles,
    select_with_row_key,
    map_partitions,
    iter_text_slices,
)
from pegledger.llm.texts import utf8_values
from pegledger.llm.tokenizing import Encoder, encoder_for
from pegledger.storage.files import Folder

SEGMENT_IDS = 1 << 20

_SEGMENT_SCHEMA = """
    part int, offset long, n_ids long, doc_ids array<long>, lengths array<long>,
    chunk_index array<long>, data binary"""
_PART_SCHEMA = "part int, part_start long, part_ids long"
_HEADER_FILENAME = "format.json"

# Rows are large, so the writer must be able to close a row group after any row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.column.statistics.enabled#data": "false",
}


@dataclass(frozen=True)
class TokenFiles:
    """A tokenized corpus stored at a location accessible to all executors."""

    spark: SparkSession
    location: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str | Path,
        end_id: int,
        plane_format: PlaneFormat = PlaneFormat(),
        segment_ids: int = SEGMENT_IDS,
    ) -> None:
        """Tokenize each text in full, append `end_id`, and write to the location, which must be new.

        A null or empty text yields only `end_id`. Every row is a document: null ids sort last, and
        rows with duplicate ids are ordered by text hash. A very long text spans multiple blocks,
        other columns are ignored, and an empty DataFrame produces a corpus with no tokens.
        """
        tokenizer_json = self.spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text("utf-8")
        )
        sort_keys = (asc_nulls_last("doc_id"), "text_hash")
        sorted_df = (
            select_with_row_key(docs, "text")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )

        def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            encoded = _encode_batches(
                batches, encoder_for(tokenizer_json.value), end_id
            )
            return _pack_segments(
                _group_into_segments(encoded, segment_ids), plane_format
            )

        partitioned_df = sorted_df.select(
            spark_partition_id().alias("part"), "doc_id", "text"
        )
        with freeing_shuffles(self.spark):
            segments = map_partitions(partitioned_df, pack_partition, _SEGMENT_SCHEMA)
            segments.write.options(**_PARQUET_OPTIONS).parquet(
                f"{self.location}/segments"
            )
        part_sizes = (
            self._table("segments", _SEGMENT_SCHEMA)
            .groupBy("part")
            .agg(F.sum("n_ids").alias("ids"))
        )
        start = F.sum("ids").over(Window.orderBy("part")) - col("ids")
        part_index = part_sizes.select(
            "part", start.alias("part_start"), col("ids").alias("part_ids")
        )
        part_index.write.parquet(f"{self.location}/parts")
        header = {"planes": asdict(plane_format), "end_id": end_id}
        Folder(self.spark, self.location).write_text(
            _HEADER_FILENAME, json.dumps(header)
        )

    def documents(self) -> DataFrame:
        """Read each document's `doc_id`, stream offset `start`, and `ids` including `end_id`."""
        plane_format = self._layout()

        def unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for row in _iter_rows(batches):
                ids = plane_format.unpack(
                    row["data"], row["chunk_index"], 0, row["n_ids"]
                )
                lengths = np.array(row["lengths"])
                yield {
                    "doc_id": row["doc_ids"],
                    "start": row["start"] + counts_to_offsets(lengths)[:-1],
                    "ids": to_list_array(ids.view(np.int32), lengths),
                }

        segments = self._segments(self._table("parts", _PART_SCHEMA))
        return map_partitions(
            segments, unpack_documents, "doc_id long, start long, ids array<int>"
        )

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Read the token range [`start`, `stop`) as one row of `start` and `ids` per segment.

        Files of other partitions are skipped, and only the blocks in the range are decompressed.
        """
        plane_format = self._layout()

        def unpack_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for row in _iter_rows(batches):
                local_start = max(start - row["start"], 0)
                local_stop = min(stop - row["start"], row["n_ids"])
                ids = plane_format.unpack(
                    row["data"], row["chunk_index"], local_start, local_stop
                )
                yield {
                    "start": [row["start"] + local_start],
                    "ids": [ids.view(np.int32)],
                }

        part_index = self._table("parts", _PART_SCHEMA).filter(
            f"part_start < {stop:d} AND part_start + part_ids > {start:d}"
        )
        min_part, max_part = part_index.agg(F.min("part"), F.max("part")).first()
        segments = (
            self._segments(part_index)
            .filter(col("part").between(lit(min_part), lit(max_part)))
            .filter(f"greatest(start, {start:d}) < least(start + n_ids, {stop:d})")
        )
        return map_partitions(segments, unpack_range, "start long, ids array<int>")

    def _segments(self, part_index: DataFrame) -> DataFrame:
        """Read the segments and add `start`. The broadcast index has at most one row per write task."""
        segments = self._table("segments", _SEGMENT_SCHEMA).join(
            broadcast(part_index), "part"
        )
        return segments.withColumn("start", col("part_start") + col("offset"))

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}")

    def _layout(self) -> PlaneFormat:
        header = json.loads(
            Folder(self.spark, self.location).read_text(_HEADER_FILENAME)
        )
        return PlaneFormat(**header["planes"])


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, "text"):
        ids, counts = encoder.encode(utf8_values(batch["text"]))
        terminated_ids = to_list_array(
            np.insert(ids, np.cumsum(counts), end_id), counts + 1
        )
        yield batch.drop_columns("text").append_column("ids", terminated_ids)


def _group_into_segments(
    batches: Iterator[pa.RecordBatch], segment_ids: int
) -> Iterator[pa.RecordBatch]:
    """Combine batches into segments of at least `segment_ids` tokens. The last may be smaller."""
    buffer, num_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        num_tokens += len(batch["ids"].flatten())
        if num_tokens >= segment_ids:
            yield pa.concat_batches(buffer)
            buffer, num_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_segments(
    segments: Iterator[pa.RecordBatch], plane_format: PlaneFormat
) -> Iterator[Columns]:
    offset = 0
    for segment in segments:
        ids = segment["ids"].flatten().to_numpy()
        data, chunk_index = plane_format.pack(ids)
        yield {
            "part": segment["part"][:1],
            "offset": [offset],
            "n_ids": [len(ids)],
            "doc_ids": [segment["doc_id"].to_pylist()],
            "lengths": [segment["ids"].value_lengths().to_pylist()],
            "chunk_index": [chunk_index],
            "data": [data],
        }
        offset += len(ids)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
