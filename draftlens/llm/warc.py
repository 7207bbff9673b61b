"""WARC I/O: a writer that deduplicates payloads and a reader that splits files across tasks.

Tasks access files through ``pyarrow.fs``, so the folder may be on a shared mount, HDFS, S3 or
Google Cloud Storage.
"""

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from draftlens.llm.frames import valid_text
from draftlens.llm.warc_format import (
    CorruptArchiveError,
    pack_record,
    read_records_in_range,
)
from draftlens.llm.words import iter_text_slices
from draftlens.operators.joins import broadcast_if_small, lookup_join
from draftlens.sources.files import (
    list_names,
    resolve_arrow_path,
    qualify_path,
    write_marker,
)
from draftlens.sources.scratch import checkpoint

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 16 << 20
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new or empty ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record and the rest as revisit records. The id is stored in the extension
    header ``WARC-Page-ID``. Files are written under a temporary name and renamed when complete, so
    readers never see partial output from a failed task.

    Null HTML is written as an empty payload, and payloads are never truncated. The header for a null
    id or URL is omitted, and null ids sort last. Rows tied on the smallest id are all responses, and
    exact duplicate rows share a record id. Other columns are ignored. Empty input produces no archive.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    digest = F.sha2(payload, 256).alias("digest")
    hashed_pages = pages.select(
        "page_id", valid_text("url"), payload.alias("payload"), digest
    )
    sort_key = F.struct(F.isnull("page_id"), "page_id", "url")
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            "digest",
            F.col("first.page_id").alias("first_id"),
            F.col("first.url").alias("first_url"),
        )
    )
    is_revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(
        F.col("page_id")
    )
    records = lookup_join(
        hashed_pages, broadcast_if_small(originals), ["digest"], "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file, folder=qualify_path(spark, folder), date=date
    )
    written_files = records.withColumn("is_revisit", is_revisit).mapInArrow(
        write_partition, "file string"
    )
    write_marker(spark, f"{folder}/_SUCCESS", f"{written_files.count()} files")


def read_warc(
    spark: SparkSession, location: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read records from a ``.warc.gz`` file, or a folder of them, in input splits of ``split_bytes``.

    No index is needed. Each task scans its split for the gzip magic bytes, accepts a member once its
    headers and those of the following members decode, and fully reads every record that starts in
    the split. A corrupt file fails the job with an error that reports the byte offset.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``headers`` (keyed by lowercase name) and ``payload`` (empty for revisit records).
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(location)
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.filter(F.col("length") > 0).select(
        "path", "length", F.explode(starts).alias("start")
    )
    return (
        splits.repartition(max(splits.count(), 1))
        .mapInArrow(
            partial(_read_splits, split_bytes=split_bytes),
            from_arrow_schema(_RECORD_SCHEMA),
        )
        .select(
            "file",
            "offset",
            F.col("headers")["warc-type"].alias("record_type"),
            F.col("headers")["warc-record-id"].alias("record_id"),
            F.col("headers")["warc-refers-to"].alias("refers_to"),
            F.col("headers")["warc-target-uri"].alias("url"),
            "headers",
            "payload",
        )
    )


def page_inventory(records: DataFrame) -> DataFrame:
    """Return the stored payload's size and SHA-256 for each page in an archive from ``write_warc``.

    Revisit records take both from the response they reference, whose ``page_id`` is in ``refers_to``.
    """
    payload_stats = checkpoint(
        records.select(
            F.col("headers")["warc-page-id"].cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            F.coalesce("refers_to", "record_id").alias("response"),
        )
    )
    responses = payload_stats.filter(F.col("record_type") == "response")
    revisits = payload_stats.filter(F.col("record_type") == "revisit").select(
        "page_id", "record_type", "response"
    )
    targets = (
        responses.withColumnRenamed("page_id", "refers_to")
        .drop("record_type")
        .distinct()
    )
    resolved = lookup_join(revisits, targets, ["response"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["payload"])
    )
    pages = chain.from_iterable(rows.to_pylist() for rows in slices)
    if (first_page := next(pages, None)) is None:
        return
    file_system, path = resolve_arrow_path(folder)
    file_system.create_dir(path)
    name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = f"{path}/_{uuid4().hex}.open"
    # An earlier attempt of this task may have committed the file before its executor was lost.
    if not file_system.get_file_info(f"{path}/{name}").is_file:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for page in chain([first_page], pages):
                file.write(_page_record(page, date))
        file_system.move(temp_path, f"{path}/{name}")
    yield pa.record_batch({"file": [name]})


def _page_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None, url: str | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, repr((page_id, url, page['digest']))).urn}>"

    headers = {
        "WARC-Type": "revisit" if page["is_revisit"] else "response",
        "WARC-Record-ID": make_record_id(page["page_id"], page["url"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD % len(page["payload"])
    if not page["is_revisit"]:
        return pack_record(headers, http_head + page["payload"])
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = make_record_id(page["first_id"], page["first_url"])
    headers["WARC-Refers-To-Target-URI"] = page["first_url"]
    return pack_record(headers, http_head)


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        try:
            yield from _read_split(
                split["path"], split["start"], split_bytes, split["length"]
            )
        except CorruptArchiveError as error:
            error.add_note(f"The file is {split['path']}.")
            raise


def _read_split(
    location: str, start: int, split_bytes: int, file_size: int
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_arrow_path(location)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES) as file:
        for record in read_records_in_range(
            file, start, min(start + split_bytes, file_size), file_size
        ):
            values = (location, record.offset, record.headers, record.payload())
            rows.append(dict(zip(_RECORD_SCHEMA.names, values)))
            if (buffered_bytes := buffered_bytes + len(record.block)) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
