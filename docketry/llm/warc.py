"""WARC archives of captured pages, and their capture index merged into global order.

Archives hold one record per page, each in a gzip member of its own. A page whose
payload another capture already holds becomes a ``revisit`` record that refers to
it. Every archive has an index run: its captures sorted by URL key and timestamp.
The runs are merged by key range: each merging task opens all runs, moves to the
start of its range in each and merges them through a loser tree, so it holds one
line of each run at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.merging import first_line_from, merge_sorted
from docketry.llm.shared_files import attempt_name, map_file, open_output
from docketry.llm.workspace import RunFolder

COMPRESSION = 3
# One row for each archive: its files, and some of its index lines, evenly spaced.
RUN = "folder string, run string, captures long, samples array<binary>"
SAMPLES_PER_RUN = 64
# Runs that one task has open at a time; more are merged in several passes.
FAN_IN = 256
# Captures in one part of the merged index.
PART_CAPTURES = 1_000_000
INDEX = "part int, position long, url_key string, captured string, page_id long, folder string, filename string, offset long, length long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url_key string, captured string, part int, position long"


def url_key(url: str | None) -> str:
    """The sort key of a URL: host labels reversed, then port, path and query, lower-cased. No scheme."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
        port = f":{parts.port}" if parts.port and parts.port not in (80, 443) else ""
    except ValueError:  # not a URL; kept as it is, without spaces
        return "".join((url or "").lower().split())
    return "".join(f"{host}{port}){parts.path or '/'}{f'?{parts.query}' if parts.query else ''}".split())


def record(page_id: int, url: str, captured: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit names the record it repeats and has no payload."""
    kind, body = ("response", payload) if refers_to is None else ("revisit", b"")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + body
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {captured}", f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """The WARC headers, HTTP head and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, http, payload


def index_line(url: str, captured: str, page_id: int | None, filename: str, offset: int, length: int) -> bytes:
    """One line of a capture index: URL key, timestamp, and where the record is."""
    stamp = "".join(c for c in captured if c.isdigit())
    return f"{url_key(url)} {stamp} {json.dumps({'page_id': page_id, 'filename': filename, 'offset': offset, 'length': length})}\n".encode()


def run_row(folder: str, name: str, captures: int, samples: list[bytes]) -> pa.RecordBatch:
    columns = [pa.array([folder]), pa.array([name]), pa.array([captures], pa.int64()), pa.array([samples], pa.list_(pa.binary()))]
    return pa.RecordBatch.from_arrays(columns, names=["folder", "run", "captures", "samples"])


def in_utc(moment: F.Column) -> F.Column:
    """The wall time in UTC at a moment, whatever the session's zone."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(moment.cast("timestamp")))


def write_archives(pages: DataFrame, run: RunFolder, captured_col: str | None = None, revisit_from_bytes: int = 0) -> DataFrame:
    """Write all pages as WARC archives with sorted index runs; returns one row per archive.

    ``pages`` has ``page_id``, ``url`` and ``html``. ``captured_col`` names its
    capture time (a timestamp in the session's zone); rows without one are dated
    now. A NULL page is empty and a NULL URL is blank. Of equal payloads of at
    least ``revisit_from_bytes`` bytes, the one with the largest page id is stored
    and the others revisit it; rows that repeat that id are all stored, as are
    equal payloads that have no id at all.
    """
    folder = f"{run.path}/archives"
    captured = F.current_timestamp() if captured_col is None else F.coalesce(F.col(captured_col), F.current_timestamp())
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"),
        F.date_format(in_utc(captured), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"),
    ).withColumn("digest", F.unhex(F.sha1("html")))
    repeated = rows.filter(F.octet_length("html") >= revisit_from_bytes).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    # Usually few payloads repeat, and Spark then sends them to every task instead of moving the pages.
    repeated = run.save(repeated.filter("n > 1").select("digest", "stored"), "repeated-payloads")
    rows = rows.join(repeated, "digest", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        archive, index = attempt_name(f"pages-{part:06d}", ".warc.gz"), attempt_name(f"pages-{part:06d}", ".cdxj")
        lines: list[bytes] = []
        offset = 0
        with open_output(folder, archive) as out:
            for batch in batches:
                for values in zip(*(batch.column(k) for k in ("page_id", "url", "html", "captured", "digest", "stored")), strict=True):
                    page_id, url, html, when, digest, stored = (v.as_py() for v in values)
                    refers_to = None if stored in (None, page_id) else stored
                    member = gzip.compress(record(page_id, url, when, html.encode(), base64.b32encode(digest).decode(), refers_to), COMPRESSION, mtime=0)
                    out.write(member)
                    lines.append(index_line(url, when, page_id, archive, offset, len(member)))
                    offset += len(member)
        if lines:
            lines.sort()
            with open_output(folder, index) as out:
                out.writelines(lines)
            yield run_row(folder, index, len(lines), lines[:: -(-len(lines) // SAMPLES_PER_RUN)])

    return run.save(rows.mapInArrow(write, RUN), "archives-written")


def merge_in_groups(runs: DataFrame, run: RunFolder, level: int) -> DataFrame:
    """Merge each FAN_IN runs into one, so that few enough are left to open at once."""
    groups = runs.withColumn("group", F.expr(f"(row_number() OVER (ORDER BY run) - 1) DIV {FAN_IN}"))
    groups = groups.groupBy("group").agg(F.first("folder").alias("folder"), F.collect_list("run").alias("runs"), F.sum("captures").alias("captures"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.to_pylist():
                name, samples, step = attempt_name(f"merged-{level}", ".cdxj"), [], -(-group["captures"] // SAMPLES_PER_RUN)
                with open_output(group["folder"], name) as out:
                    for k, line in enumerate(merge_sorted([iter(map_lines(group["folder"], r, b"", b"")) for r in group["runs"]])):
                        out.write(line)
                        if k % step == 0:
                            samples.append(line)
                yield run_row(group["folder"], name, group["captures"], samples)

    return run.save(groups.repartition(max(1, groups.count())).mapInArrow(merge, RUN), f"merged-runs-{level}")


def map_lines(folder: str, name: str, start: bytes, end: bytes) -> Iterator[bytes]:
    """The lines of a sorted file from ``start`` up to ``end``; an empty ``end`` is the file's."""
    data = map_file(folder, name)
    at = first_line_from(data, start)
    stop = first_line_from(data, end) if end else len(data)
    while at < stop:
        after = data.find(b"\n", at) + 1
        yield data[at:after]
        at = after


def capture_index(archives: DataFrame, run: RunFolder) -> DataFrame:
    """All captures in order of URL key and timestamp: the history of every URL.

    ``part`` and ``position`` give the global order. Parts are cut between single
    captures, so the history of one URL may span several.
    """
    level = 0
    while archives.count() > FAN_IN:
        level += 1
        archives = merge_in_groups(archives, run, level)
    runs = archives.collect()  # at most FAN_IN rows, each with SAMPLES_PER_RUN lines or a few more
    samples = sorted(bytes(line) for row in runs for line in row.samples)
    parts = max(1, min(len(samples), -(-sum(row.captures for row in runs) // PART_CAPTURES)))
    cuts = [b"", *(samples[len(samples) * k // parts] for k in range(1, parts)), b""]
    files = [(row.folder, row.run) for row in runs]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column(0).to_pylist():
                rows: list[tuple] = []
                merged = merge_sorted([map_lines(folder, name, cuts[part], cuts[part + 1]) for folder, name in files])
                for position, line in enumerate(merged):
                    key, captured, place = line.decode().split(" ", 2)
                    place = json.loads(place)
                    rows.append((part, position, key, captured, place["page_id"], files[0][0], place["filename"], place["offset"], place["length"]))
                    if len(rows) == 10_000:
                        yield arrow_rows(rows, INDEX)
                        rows = []
                yield arrow_rows(rows, INDEX)

    spark = archives.sparkSession
    return run.save(spark.range(parts).repartition(parts).mapInArrow(merge, INDEX), "capture-index")


def arrow_rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields])


def read_records(index: DataFrame) -> DataFrame:
    """The records that a capture index names, read back from their archives.

    A response's ``payload_bytes`` and ``payload_digest`` are computed from its
    payload; a revisit has none, and its headers give them. Each archive is read
    by one task, from front to back.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, data = None, b""
        for batch in batches:
            rows = []
            for at in batch.to_pylist():
                if at["filename"] != name:
                    name, data = at["filename"], map_file(at["folder"], at["filename"])
                fields, http, payload = parse_record(gzip.decompress(data[at["offset"] : at["offset"] + at["length"]]))
                refers_to = None
                if fields["WARC-Type"] == "revisit":
                    size, digest = int(http.rpartition(b"Content-Length: ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    refers_to = int(fields["WARC-Refers-To"].strip("<>").rpartition(":")[2])
                else:
                    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                rows.append((at["page_id"], size, digest, fields["WARC-Type"], refers_to, at["url_key"], at["captured"], at["part"], at["position"]))
            yield arrow_rows(rows, RECORD)

    archives = index.select("filename").distinct().count()
    return index.repartition(max(1, archives), "filename").sortWithinPartitions("filename", "offset").mapInArrow(read, RECORD)
