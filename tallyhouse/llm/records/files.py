"""Read and write a directory of record files and the offset index that locates each document in them."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, count, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    CHUNK_BYTES,
    from_byte_buffer,
    lengths_to_offsets,
    slices_by_size,
)
from tallyhouse.llm.corpus import (
    Batches,
    chunk_batches,
    map_batches,
    prompt_shuffle_cleanup,
    sanitize_text,
)
from tallyhouse.llm.records.encoding import Encoder
from tallyhouse.llm.records.framing import (
    CorruptRecordError,
    encode_record,
    decode_record,
)
from tallyhouse.operators.frames import create_small_df
from tallyhouse.storage.files import Location, join_path
from tallyhouse.storage.scratch import ScratchSpace

_INDEX_DIR = "index"
_LONG_COLUMNS = ("doc_id", "record", "start", "n_tokens", "offset", "length")
_INDEX_ENTRY_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("file", pa.string()),
        *((name, pa.int64()) for name in _LONG_COLUMNS),
    ]
)


def write_records(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    file_bytes: int = 256 * 1024**2,
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, as one record, and return the index (see `read_index`).

    Records are globally sorted by ascending `doc_id`, in file name order. Files roll over once they reach
    `file_bytes`. `folder` must not exist yet, and must be on a file system accessible to both Spark and PyArrow.
    `tokenizer_file` is read on the driver.

    The index is written last and commits the output. Each task attempt writes its own files, so a lost executor
    can leave orphan files, but the index never references them.

    Null or empty text produces only `end_id`. Every row gets a record: null ids sort last, and duplicate ids are
    ordered by text hash. Empty input produces an empty index and no record files. Other columns are not written.
    """
    spark = documents.sparkSession
    location = Location(documents.sparkSession, folder)
    if location.exists():
        raise FileExistsError(folder)
    tokenizer = spark.sparkContext.broadcast(
        {"settings": (Path(tokenizer_file).read_text(encoding="utf-8"), end_id)}
    )
    location.make_folder()

    # The source partition id does not affect file contents, but lets range partitioning split up duplicate rows.
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text"), "origin"
    source_partition = spark_partition_id().alias("origin")
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), source_partition
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_part,
        folder=location.absolute(),
        tokenizer=tokenizer,
        file_bytes=file_bytes,
    )
    with prompt_shuffle_cleanup(spark), ScratchSpace(spark) as scratch:
        entries = scratch.table(
            map_batches(sorted_texts, write_partition, _INDEX_ENTRY_SCHEMA)
        )
        _add_global_offsets(entries).write.parquet(join_path(folder, _INDEX_DIR))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's `file`, byte `offset` and `length`, `doc_id`, `n_tokens` and global position.

    `record` is the zero-based record number, and `start` is the number of tokens in all preceding records.
    """
    return spark.read.parquet(join_path(folder, _INDEX_DIR))


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Permute the index deterministically by `seed`. Record data is not moved; `read_records` preserves the order."""
    return index.orderBy(xxhash64(lit(seed), "record"), "record")


def read_records(index: DataFrame, folder: str, packed: bool = False) -> DataFrame:
    """Read `record`, `start`, `doc_id` and `ids` for the records referenced by `index`, preserving its row order.

    `ids` is an array, or binary little-endian 32-bit integers if `packed` is set. A checksum mismatch fails the
    job with an error that reports the record's file and offset.
    """
    ids_type = pa.binary() if packed else pa.list_(pa.int32())
    schema = pa.schema(
        [
            ("record", pa.int64()),
            ("start", pa.int64()),
            ("doc_id", pa.int64()),
            ("ids", ids_type),
        ]
    )
    read_partition = partial(
        _read_entries,
        folder=Location(index.sparkSession, folder).absolute(),
        packed=packed,
    )
    return map_batches(
        index.select("record", "start", "file", "offset", "length"),
        read_partition,
        schema,
    )


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, path = folder.split(":", 1)
    return FileSystem.from_uri({"file": path, "s3a": f"s3:{path}"}.get(scheme, folder))


def _get_worker_encoder(tokenizer: Broadcast) -> Encoder:
    """Return this Python worker's encoder. Broadcast values persist across tasks, so tasks share it and its cache."""
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(*tokenizer.value["settings"])
    return tokenizer.value["encoder"]


def _write_part(
    batches: Batches, folder: str, tokenizer: Broadcast, file_bytes: int
) -> Iterator[dict]:
    fs, path = _resolve_file_system(folder)
    task = TaskContext.get()
    encoder = _get_worker_encoder(tokenizer)
    chunks = (
        zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
        for batch in chunk_batches(batches)
    )
    documents = enumerate(chain.from_iterable(chunks))
    file_counter = count()
    token_offset = 0
    for first_document in documents:
        file_name = f"part-{task.partitionId():06d}-{next(file_counter):04d}-{task.taskAttemptId()}.records"
        entries, byte_offset = [], 0
        with fs.open_output_stream(
            f"{path}/{file_name}", buffer_size=CHUNK_BYTES
        ) as stream:
            for record, (doc_id, ids) in chain([first_document], documents):
                length = stream.write(encode_record(doc_id, ids))
                entries.append(
                    (
                        task.partitionId(),
                        file_name,
                        doc_id,
                        record,
                        token_offset,
                        len(ids),
                        byte_offset,
                        length,
                    )
                )
                token_offset, byte_offset = (
                    token_offset + len(ids),
                    byte_offset + length,
                )
                if len(entries) * len(_LONG_COLUMNS) * 8 >= CHUNK_BYTES:
                    yield dict(zip(_INDEX_ENTRY_SCHEMA.names, zip(*entries)))
                    entries = []
                if byte_offset >= file_bytes:
                    break
        if entries:
            yield dict(zip(_INDEX_ENTRY_SCHEMA.names, zip(*entries)))


def _add_global_offsets(entries: DataFrame) -> DataFrame:
    """Convert partition-local record and token offsets to global ones. Collects one row per partition."""
    aggregations = F.count("*").alias("records"), F.sum("n_tokens").alias("tokens")
    partition_stats = sorted(entries.groupBy("part").agg(*aggregations).collect())
    record_offsets = accumulate((stats.records for stats in partition_stats), initial=0)
    token_offsets = accumulate((stats.tokens for stats in partition_stats), initial=0)
    rows = zip((stats.part for stats in partition_stats), record_offsets, token_offsets)
    partition_offsets = broadcast(
        create_small_df(
            entries.sparkSession, rows, "part int, records long, tokens long"
        )
    )
    global_offsets = {
        "record": col("record") + col("records"),
        "start": col("start") + col("tokens"),
    }
    return (
        entries.join(partition_offsets, "part")
        .withColumns(global_offsets)
        .select("file", *_LONG_COLUMNS)
    )


def _read_entries(batches: Batches, folder: str, packed: bool) -> Iterator[dict]:
    fs, path = _resolve_file_system(folder)
    for batch in batches:
        for chunk in slices_by_size(
            lengths_to_offsets(batch["length"].to_numpy()), CHUNK_BYTES
        ):
            records = []
            for file_name, entries in groupby(
                batch[chunk].to_pylist(), itemgetter("file")
            ):
                with fs.open_input_file(f"{path}/{file_name}") as file:
                    records += [_read_record(file, entry) for entry in entries]
            doc_ids, sequences = zip(*records)
            values = np.concatenate(sequences).astype("<u4")
            offsets = lengths_to_offsets(list(map(len, sequences)))
            ids = (
                from_byte_buffer(values.view(np.uint8), 4 * offsets)
                if packed
                else pa.ListArray.from_arrays(offsets, values)
            )
            yield {
                "record": batch["record"][chunk],
                "start": batch["start"][chunk],
                "doc_id": doc_ids,
                "ids": ids,
            }


def _read_record(file: pa.NativeFile, entry: dict) -> tuple[int | None, np.ndarray]:
    try:
        return decode_record(file.read_at(entry["length"], entry["offset"]))
    except CorruptRecordError as error:
        error.add_note(f"It is at byte {entry['offset']} of {entry['file']}.")
        raise
