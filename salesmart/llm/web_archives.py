"""WARC archives: one record per page, read back by checking the chain of record boundaries.

Every record is compressed by itself, so that it can be read without those before it.  The
start of a record can also stand inside another one, by chance or in a page's text.  Tasks that read parts of an
archive therefore take every such mark for a candidate and note where its record would
end.  Following these links from the start of the file, by pointer jumping, reaches exactly
the true records.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARK, MEMBER = b"WARC/1.1\r\n", b"\x1f\x8b\x08"  # how records and compressed records begin
LINE, BLANK = "\r\n", "\r\n\r\n"
LONGEST_HEADER = 1 << 20
BATCH_BYTES = 16 << 20
CHUNK_BYTES = 1 << 14
BASE32_DIGITS, BASE32_LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every five hexadecimal digits make four letters."""
    digits = F.sha1(payload)
    fours = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*fours), BASE32_DIGITS, BASE32_LETTERS)


def one_line(url: Column) -> Column:
    """The address with its white space and control characters percent-encoded."""
    unfit = r"[\x00-\x20\x7F]"
    encoded = F.transform(
        F.split(url, ""), lambda c: F.when(c.rlike(unfit), F.concat(F.lit("%"), F.lpad(F.hex(F.ascii(c)), 2, "0"))).otherwise(c)
    )
    return F.when(url.rlike(unfit), F.array_join(encoded, "")).otherwise(url)


def write_archives(
    pages: DataFrame,
    path: str,
    date: str,
    least_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Writes one record per row into compressed WARC files under the new folder ``path``, captured at ``date``.

    Of pages with equal content of at least ``least_revisit_bytes``, the one with the smallest
    id is stored in full as a response; the others are revisits that refer to it.  Rows that
    repeat that smallest id are stored in full too.  Null content is empty; pages without an
    id are revisits if a page with an id has the same content.  White space and control
    characters in addresses are percent-encoded, a null address is left out.
    """
    source = pages.select(
        F.col(id_col).cast("string").alias("id"),
        F.col(id_col).alias("order"),
        one_line(F.col(url_col)).alias("url"),
        F.coalesce(html_col, F.lit("")).alias("html"),
        sha1_base32(F.coalesce(html_col, F.lit("")).cast("binary")).alias("digest"),
    )
    shared = source.groupBy("digest").agg(F.min("order").alias("first"), F.count("*").alias("n"))
    shared = shared.where("n > 1 and first is not null").drop("n")
    joined = source.join(shared, "digest", "left")
    size = F.octet_length("html")
    revisits = F.coalesce(~F.col("order").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    revisits = revisits & (size >= least_revisit_bytes)

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), size, F.lit(BLANK))
    block = F.when(revisits, http).otherwise(F.concat(http, "html"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))

    header = [
        F.lit(MARK.decode()),
        field("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("id", F.lit("")), F.lit(">"))),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Refers-To", F.when(revisits, F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">")))),
        field(
            "WARC-Profile",
            F.when(revisits, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(LINE),
    ]
    write_members(joined.select(F.concat(*header, block, F.lit(BLANK)).cast("binary").alias("record")), path)


def write_members(records: DataFrame, path: str) -> None:
    """Writes each record as a gzip member of its own, one file per task.

    A file gets its name once it is complete; readers skip names that begin with an underscore.
    """
    spark = records.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    store.mkdirs(hadoop_path)
    full_path = store.makeQualified(hadoop_path).toString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = FileSystem.from_uri(full_path)
        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        unfinished, written = f"{folder}/_{uuid.uuid4().hex}-{name}", 0
        with system.open_output_stream(unfinished, compression=None) as file:
            for batch in batches:
                for record in batch.column(0):
                    file.write(gzip.compress(record.as_py(), compresslevel=6, mtime=0))
                written += batch.num_rows
        system.move(unfinished, f"{folder}/{name}")
        yield pa.RecordBatch.from_arrays([pa.array([written])], ["written"])

    records.mapInArrow(write, "written long").agg(F.sum("written")).collect()


def _fields(header: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in header.split(b"\r\n"))
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _described(fields: dict[str, str]) -> dict[str, str | None]:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }


def _block(member: bytes) -> bytes:
    """The block of a compressed record."""
    header, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    return rest[: int(_fields(header[len(MARK) :])["content-length"])]


def candidates(file, start: int, size: int) -> Iterator[dict]:
    """Every mark that begins in the given part of a file, with the place where its record would end."""
    file.seek(start)
    data = file.read(size + len(MARK) - 1)
    at = data.find(MARK)
    while at >= 0:
        end = data.find(b"\r\n\r\n", at)
        if end < 0:  # the header may go on beyond this part
            file.seek(start + at)
            header = file.read(LONGEST_HEADER)
            end = header.find(b"\r\n\r\n")
        else:
            header, end = data[at:end], end - at
        fields = _fields(header[len(MARK) : end]) if end >= 0 else {}
        if fields.get("content-length", "").isdigit():
            block = start + at + end + 4
            length = int(fields["content-length"])
            yield {"offset": start + at, "successor": block + length + 4, "block": block, "block_bytes": length, **_described(fields)}
        at = data.find(MARK, at + 1)


def compressed_candidates(file, start: int, size: int) -> Iterator[dict]:
    """Every gzip member that begins in the given part of a file and holds a record; the whole member is its block."""
    file.seek(start)
    data = file.read(size + len(MEMBER) - 1)
    at = data.find(MEMBER)
    while at >= 0:
        stream, text, place = zlib.decompressobj(zlib.MAX_WBITS | 16), b"", at
        try:
            while not stream.eof:
                chunk = data[place : place + CHUNK_BYTES] or file.read_at(CHUNK_BYTES, start + place)
                if not chunk:
                    break
                found = stream.decompress(chunk)
                text += found if len(text) < LONGEST_HEADER else b""
                place += len(chunk)
                if not MARK.startswith(text[: len(MARK)]):
                    break
        except zlib.error:  # the mark stood there by chance
            text = b""
        header, blank, _ = text.partition(b"\r\n\r\n")
        if stream.eof and blank and header.startswith(MARK):
            length = place - len(stream.unused_data) - at
            fields = _fields(header[len(MARK) :])
            yield {"offset": start + at, "successor": start + at + length, "block": start + at, "block_bytes": length, **_described(fields)}
        at = data.find(MEMBER, at + 1)


def reachable(offsets: np.ndarray, successors: np.ndarray, file_bytes: int) -> np.ndarray:
    """Which candidates, sorted by offset, a chain from the start of the file passes.

    In each round the known part of the chain doubles: all that it reaches by the present
    jumps joins it, and every jump becomes two.  A chain that misses the end of the file
    means a damaged archive and raises an error.
    """
    count = len(offsets)
    place = np.searchsorted(offsets, successors)
    found = (place < count) & (offsets[np.minimum(place, count - 1)] == successors)
    jump = np.append(np.where(found, place, count), count)  # the last entry stands for leaving the chain
    passed = np.zeros(count + 1, dtype=bool)
    passed[0] = count > 0 and offsets[0] == 0
    while True:
        reached = jump[np.flatnonzero(passed)]
        if passed[reached].all():
            break
        passed[reached] = True
        jump = jump[jump]
    on_chain = passed[:-1]
    if not on_chain.any() or successors[on_chain].max() != file_bytes:
        raise ValueError("the chain of records breaks off before the end of the archive")
    return on_chain


RECORD = "offset bigint, successor bigint, block bigint, block_bytes bigint, record_id string, record_type string, refers_to string, url string, digest string"


def read_archives(spark: SparkSession, path: str, part_bytes: int = 32 << 20) -> DataFrame:
    """Rows (record_id, record_type, refers_to, url, digest, payload_bytes, payload) of all records under ``path``.

    Archives are read in parts of ``part_bytes``, each by any task.  In files whose names end
    with ``.gz`` every record is a gzip member, other files are uncompressed.  Only the
    offsets of an archive's candidates meet in one task.  A revisit has an empty payload; its
    ``digest`` and ``payload_bytes`` are those that its own headers state for the full one.
    """
    files = spark.read.format("binaryFile").load(path).select("path", F.col("length").alias("file_bytes")).where("file_bytes > 0")
    parts = files.withColumn("start", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("file_bytes") - 1, F.lit(part_bytes).cast("bigint"))))
    tasks = max(1, parts.count())

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                system, name = FileSystem.from_uri(part.path)
                find = compressed_candidates if name.endswith(".gz") else candidates
                with system.open_input_file(name) as file:
                    found = pd.DataFrame(list(find(file, part.start, part_bytes)))
                if len(found):
                    yield found.assign(path=part.path, file_bytes=part.file_bytes)

    def follow(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("offset")
        return found[reachable(found["offset"].to_numpy(), found["successor"].to_numpy(), int(found["file_bytes"].iloc[0]))]

    schema = f"{RECORD}, path string, file_bytes bigint"
    marks = parts.repartition(tasks).mapInPandas(scan, schema)
    records = marks.groupBy("path").applyInPandas(follow, schema)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "refers_to", "url", "digest"]
        for batch in batches:
            file, opened, payloads, sizes, size, first = None, None, [], [], 0, 0
            for row, (name, start, length) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("path", "block", "block_bytes")), strict=True)):
                if name != opened:
                    system, local = FileSystem.from_uri(name)
                    file, opened = system.open_input_file(local), name
                file.seek(start)
                block = _block(file.read(length)) if name.endswith(".gz") else file.read(length)
                header, _, payload = block.partition(b"\r\n\r\n")
                stated = _fields(header).get("content-length", "")
                payloads.append(payload)
                sizes.append(int(stated) if stated.isdigit() else len(payload))
                size += len(block)
                if size > BATCH_BYTES or row == batch.num_rows - 1:
                    own = batch.slice(first, len(payloads))
                    columns = [*(own.column(c) for c in names), pa.array(sizes, pa.int64()), pa.array(payloads, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, [*names, "payload_bytes", "payload"])
                    payloads, sizes, size, first = [], [], 0, row + 1

    near = records.repartition(tasks, "path", F.floor(F.col("offset") / part_bytes)).sortWithinPartitions("path", "offset")
    result = "record_id string, record_type string, refers_to string, url string, digest string, payload_bytes bigint, payload binary"
    return near.mapInArrow(fetch, result)
