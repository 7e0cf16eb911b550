"""Write web pages to WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
task therefore emits every candidate record in its split, along with the offset of its successor.
The valid records are those reachable through this chain from the start of the file. Pointer jumping
finds them in a logarithmic number of steps, first within each split and then across splits.
"""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.llm.corpus import text_or_empty
from goalmouth.llm.prefix_sums import Batches
from goalmouth.llm.warc_format import (
    InvalidRecordError,
    encode_record,
    extract_payload,
    find_candidate_offsets,
    read_record,
)
from goalmouth.operators.joins import lookup_join
from goalmouth.operators.versions import first_per_key
from goalmouth.sources.filesystem import Folder
from goalmouth.sources.scratch import materialize

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_READ_AHEAD_BYTES = 1 << 18

_RECORD_SCHEMA = "path string, offset long, headers map<string, string>, payload binary"
_RECORD_ARROW_TYPE = pa.struct(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    compress: bool = True,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, one file per task.

    Returns the ``path`` and ``length`` of each file. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    record and the others as revisit records. Duplicate rows each get their own record. Null HTML
    becomes an empty payload, a null URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. The page id is stored in the ``Page-ID`` header.

    Each file is written to a temporary path and renamed once complete. A retried task overwrites
    its own output.
    """
    payload = text_or_empty("html").cast("binary")
    pages = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    duplicates = (
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    records = lookup_join(pages, materialize(duplicates.drop("last_id")), ["digest"])

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    folder_uri = Folder(pages.sparkSession, folder).uri
    run_id = uuid.uuid4().hex
    suffix = ".warc.gz" if compress else ".warc"

    def write_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_struct_array())
        if (first_row := next(rows, None)) is None:
            return
        filesystem, root = _resolve_filesystem(folder_uri)
        filesystem.create_dir(root)
        filename = f"{run_id}-{TaskContext.get().partitionId():05d}{suffix}"
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, None, _READ_AHEAD_BYTES
        ) as stream:
            for row in chain([first_row], rows):
                stream.write(
                    encode_record(*_build_page_record(date, **row.as_py()), compress)
                )
            length = stream.tell()
        filesystem.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch(
            {"path": [f"{folder_uri}/{filename}"], "length": [length]}
        )

    return materialize(records.mapInArrow(write_partition, "path string, length long"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of all ``.warc`` and ``.warc.gz`` files."""
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select(F.col("_metadata.file_path").alias("path"), "length")


def read_archives(
    files: DataFrame, split_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read the ``path``, ``offset``, ``headers`` and ``payload`` of each record in ``files``.

    Header names are lowercased. Raises ``InvalidRecordError`` if a record chain breaks before the
    end of its file. If ``strict`` is false, returns the records before the break instead.
    """
    files = materialize(files.filter("length > 0").select("path", "length").distinct())
    num_splits = F.ceil(F.col("length") / split_bytes)
    total, max_splits = (
        n or 0 for n in files.agg(F.sum(num_splits), F.max(num_splits)).first()
    )
    num_tasks = max(
        min(total, files.sparkSession.sparkContext.defaultParallelism), total // 32, 1
    )

    def scan_splits(batches: Batches) -> Batches:
        for split in (split for batch in batches for split in batch.to_pylist()):
            yield _find_candidate_records(split["path"], split["start"], split_bytes)

    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    splits = files.select("path", start_offsets.alias("start")).repartition(num_tasks)
    schema = "path string, offset long, successor long, exit long"
    entry_points = _find_split_entry_points(
        materialize(splits.mapInArrow(scan_splits, schema)), max_splits
    )
    if strict:
        _validate_record_chains(files, entry_points)
    return entry_points.repartition(num_tasks).mapInArrow(_read_chains, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the ``headers``, payload size and SHA-256 digest of each response and revisit record.

    A revisit takes ``payload_bytes`` and ``payload_digest`` from the response it refers to, and has
    that response's headers in ``original``. All three are null if the response is missing.
    """
    record_type = F.col("headers")["warc-type"]
    metadata = materialize(
        records.filter(record_type.isin("response", "revisit")).select(
            "headers",
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
    )
    responses = metadata.filter(record_type == "response")
    originals = responses.withColumn("record_id", F.col("headers")["warc-record-id"])
    originals = first_per_key(originals, ["record_id"], ["payload_digest"])
    revisits = metadata.filter(record_type == "revisit").select(
        "headers", F.col("headers")["warc-refers-to"].alias("record_id")
    )
    revisits = lookup_join(
        revisits, originals.withColumnRenamed("headers", "original"), ["record_id"]
    )
    return responses.unionByName(revisits.drop("record_id"), allowMissingColumns=True)


def _build_page_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    digest: str,
    first_id: int | None,
) -> tuple[dict[str, str], bytes]:
    def make_record_id(page: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{digest}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": str(page_id),
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if first_id in (None, page_id):
        return headers, http_header + payload
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": make_record_id(first_id),
    }
    return headers | revisit_headers, http_header


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def _open_at_offset(uri: str, offset: int, size: int) -> Iterator[io.BufferedReader]:
    """Open a file at ``offset``, buffered so one request fetches ``size`` bytes plus read-ahead."""
    filesystem, path = _resolve_filesystem(uri)
    with io.BufferedReader(
        filesystem.open_input_file(path), size + _READ_AHEAD_BYTES
    ) as stream:
        stream.seek(offset)
        yield stream


def _find_candidate_records(path: str, start: int, size: int) -> pa.RecordBatch:
    """Return the candidate records in a split, with their ``successor`` and ``exit`` offsets.

    ``exit`` is the first offset in a record's chain that is not a candidate in this split.
    """
    compressed = path.endswith(".gz")
    links = []
    with _open_at_offset(path, start, size) as stream:
        for offset in find_candidate_offsets(stream, size, compressed):
            with suppress(InvalidRecordError):
                stream.seek(offset)
                read_record(stream, compressed, keep_block=False)
                links.append((offset, stream.tell()))
    offsets, successors = np.array(links, np.int64).reshape(-1, 2).T

    has_next = np.isin(successors, offsets)
    tail_idx = np.where(
        has_next, np.searchsorted(offsets, successors), np.arange(len(offsets))
    )
    while (tail_idx[tail_idx] != tail_idx).any():
        tail_idx = tail_idx[tail_idx]
    paths = pa.repeat(path, len(offsets))
    return pa.record_batch(
        {
            "path": paths,
            "offset": offsets,
            "successor": successors,
            "exit": successors[tail_idx],
        }
    )


def _find_split_entry_points(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return the entry ``offset`` and ``exit`` of the valid record chain in each split.

    Uses pointer jumping: after ``n`` iterations every hop points 2**n hops ahead, and the first
    2**n hops are marked as reached.
    """
    keys = ["path", "offset"]
    entries = candidates.selectExpr(
        "path", "explode(array(0L, exit)) AS offset"
    ).distinct()
    hops = candidates.join(entries, keys, "left_semi")
    hops = materialize(
        hops.selectExpr(*keys, "exit", "exit AS ahead", "offset = 0 AS reached")
    )
    for _ in range(max(max_splits - 1, 0).bit_length()):
        reachable = hops.filter("reached").selectExpr(
            "path", "ahead AS offset", "true AS arrived"
        )
        next_hops = hops.selectExpr("path", "offset AS ahead", "ahead AS further")
        hops = materialize(
            hops.join(reachable, keys, "left")
            .join(next_hops, ["path", "ahead"], "left")
            .selectExpr(
                *keys,
                "exit",
                "further AS ahead",
                "reached OR arrived IS TRUE AS reached",
            )
        )
    return hops.filter("reached").select(*keys, "exit")


def _validate_record_chains(files: DataFrame, entry_points: DataFrame) -> None:
    ends = files.join(
        entry_points.groupBy("path").agg(F.max("exit").alias("end")), "path", "left"
    )
    if (
        corrupt := ends.fillna({"end": 0})
        .filter("end <> length")
        .orderBy("path")
        .first()
    ):
        raise InvalidRecordError(
            f"{corrupt.path} has no record at byte {corrupt.end} of {corrupt.length}"
        )


def _read_chains(batches: Batches) -> Batches:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        path, records = entry["path"], []
        with _open_at_offset(
            path, entry["offset"], entry["exit"] - entry["offset"]
        ) as stream:
            while (offset := stream.tell()) < entry["exit"]:
                headers, block = read_record(stream, path.endswith(".gz"))
                records.append((path, offset, headers, extract_payload(headers, block)))
        yield pa.RecordBatch.from_struct_array(pa.array(records, _RECORD_ARROW_TYPE))
