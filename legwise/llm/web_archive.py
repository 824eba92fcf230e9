"""Web pages as WARC archives with an index that finds every capture of a URL.

Tasks write the pages they hold as compressed records into an archive file each, so
no page is shuffled. A page with the payload of another becomes a revisit record,
which names the page it repeats and leaves the payload out.

The index has two levels. Captures are sorted by their URL with the host reversed,
which puts pages of one site side by side, and written in compressed blocks. Each
index file ends with a directory: the first and last key of every block and its
place. A search picks the index files by their first and last key, finds the blocks
by binary search in their directories, and reads only these and then the records.

Files are written through pyarrow, which knows local and shared folders as well as
object stores and HDFS. A task that runs twice leaves a file that nothing refers to.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.llm.texts import column, stored
from legwise.session import broadcast_if_small

# Shorter payloads are stored each time: a revisit record would not be smaller.
LEAST_SHARED_BYTES = 100
BLOCK_CAPTURES = 1000
BATCH_BYTES = 16 << 20

RECORD_END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = "url_key string, page_id long, file string, place long, size long"
INDEX_FILES = "file string, first_key string, last_key string"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary")


@dataclass(frozen=True)
class WebArchive:
    """A written archive: its folder and its index files with the first and last key of each."""

    root: str
    index: DataFrame


def url_key(url: str | None) -> str:
    """Sort key of a URL: host reversed and in lower case, without scheme, user, port and fragment."""
    host, path = re.fullmatch(r"(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?([^/?#]*)([^#]*).*", url or "", re.S).groups()
    host = re.sub(r":\d*$", "", host.rpartition("@")[2]).lower()
    return f"{','.join(reversed(host.split('.')))}){path or '/'}"


def open_store(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root)


class NewFile:
    """A file with a name of its own in ``folder``, created with the first bytes written to it."""

    def __init__(self, root: str, folder: str, ending: str) -> None:
        self.store, base = open_store(root)
        self.folder, self.name, self.size, self.out = f"{base}/{folder}", f"{uuid.uuid4().hex}{ending}", 0, None

    def append(self, data: bytes) -> int:
        """Write ``data``; returns where it starts."""
        if self.out is None:
            self.store.create_dir(self.folder)
            self.out = self.store.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        self.out.write(data)
        self.size += len(data)
        return self.size - len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


def warc_record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One compressed record; the HTTP header of a revisit still tells the length of the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="".join(map(chr, range(33, 127))).replace("%", ""))
    fields["WARC-Payload-Digest"] = f"sha256:{digest}"
    if refers_to is None:
        block += html
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + RECORD_END, mtime=0)


def batch_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], list(names))


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def write_records(root: str, date: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write pages (page_id, url, html, digest, refers_to) to one archive file; returns their captures."""
    out = NewFile(root, "archive", ".warc.gz")
    for batch in batches:
        captures = []
        for page in rows_of([batch]):
            record = warc_record(*page, date)
            captures.append((url_key(page[1]), page[0], out.name, out.append(record), len(record)))
        if captures:
            yield batch_of(captures, CAPTURES)
    out.close()


def write_index(root: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write sorted captures to one index file: compressed blocks, their directory and its length."""
    out = NewFile(root, "index", ".idx")
    directory, block = [], []

    def end_block() -> None:
        data = zlib.compress("\n".join(json.dumps(capture) for capture in block).encode())
        directory.append((block[0][0], block[-1][0], out.append(data), len(data)))
        block.clear()

    for capture in rows_of(batches):
        block.append(capture)
        if len(block) == BLOCK_CAPTURES:
            end_block()
    if block:
        end_block()
    if directory:
        data = zlib.compress(json.dumps(directory).encode())
        out.append(data + struct.pack(">Q", len(data)))
        yield batch_of([(out.name, directory[0][0], directory[-1][1])], INDEX_FILES)
    out.close()


def write_archive(pages: DataFrame, root: str) -> WebArchive:
    """Write all pages (page_id, url, html) below ``root``, a new folder that all executors share.

    Of pages with equal payloads of LEAST_SHARED_BYTES or more, the one with the
    smallest page_id is stored and the others refer to it. A null html is an
    empty payload. Pages without page_id are stored whole, as are repeated rows
    of the page that others refer to. Other columns are ignored.
    """
    known = pages.select(column(pages, "page_id").cast("long").alias("page_id"), column(pages, "url").alias("url"),
                         F.coalesce(column(pages, "html"), F.lit("")).cast("binary").alias("html"))
    known = known.withColumn("digest", F.sha2("html", 256))
    shared = (known.where((F.octet_length("html") >= LEAST_SHARED_BYTES) & F.col("page_id").isNotNull())
              .groupBy("digest").agg(F.min("page_id").alias("response"), F.max("page_id").alias("last"))
              .where("response < last").select("digest", "response"))
    refers_to = F.when(F.col("page_id") != F.col("response"), F.col("response"))
    marked = (known.join(broadcast_if_small(stored(shared, "shared-payloads")), "digest", "left")
              .select("page_id", "url", "html", "digest", refers_to.alias("refers_to")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = stored(marked.mapInArrow(partial(write_records, root, date), CAPTURES), "captures")
    index = (captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
             .mapInArrow(partial(write_index, root), INDEX_FILES))
    return WebArchive(root, stored(index, "index-files"))


def files_for(index: list[tuple[str, str, str]], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each URL the index files that may hold its key; ``index`` is sorted by first key."""
    last_keys = [last for _, _, last in index]
    for batch in batches:
        found = []
        for url, in rows_of([batch]):
            key = url_key(url)
            at = bisect_left(last_keys, key)
            while at < len(index) and index[at][1] <= key:
                found.append((index[at][0], key))
                at += 1
        if found:
            yield batch_of(found, "file string, url_key string")


def search_index(root: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Captures of the keys asked for, given as (index file, key) in order."""
    store, base = open_store(root)
    for name, asked in groupby(rows_of(batches), key=lambda row: row[0]):
        with store.open_input_file(f"{base}/index/{name}") as file:
            end = file.size() - 8
            size, = struct.unpack(">Q", file.read_at(8, end))
            directory = json.loads(zlib.decompress(file.read_at(size, end - size)))
            last_keys = [last for _, last, _, _ in directory]
            held, captures, keys = -1, [], []
            for _, key in asked:
                at = bisect_left(last_keys, key)
                while at < len(directory) and directory[at][0] <= key:
                    if at != held:
                        data = zlib.decompress(file.read_at(directory[at][3], directory[at][2]))
                        held, captures = at, [json.loads(line) for line in data.split(b"\n")]
                        keys = [capture[0] for capture in captures]
                    found = []
                    for capture in captures[bisect_left(keys, key):]:
                        if capture[0] != key:
                            break
                        found.append(tuple(capture))
                    if found:
                        yield batch_of(found, CAPTURES)
                    at += 1


def parse_record(data: bytes) -> tuple:
    """The RECORDS row of one compressed record."""
    head, _, block = gzip.decompress(data).removesuffix(RECORD_END).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number not in ("", "None") else None

    kind = fields["WARC-Type"]
    if kind == "revisit":
        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha256:"), None
    else:
        length, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, page("WARC-Refers-To"), length, digest, payload


def read_records(root: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records at (file, place, size), given in order, and nothing else of their files."""
    store, base = open_store(root)
    for name, places in groupby(rows_of(batches), key=lambda row: row[0]):
        with store.open_input_file(f"{base}/archive/{name}") as file:
            rows, held = [], 0
            for _, place, size in places:
                rows.append(parse_record(file.read_at(size, place)))
                held += len(rows[-1][-1] or b"") + 200
                if held >= BATCH_BYTES:
                    yield batch_of(rows, RECORDS)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows, RECORDS)


def read_captures(archive: WebArchive, urls: DataFrame) -> DataFrame:
    """Every captured record of the URLs in the first column of ``urls``, with its payload unless it is a revisit.

    URLs that differ only in scheme, port, fragment or the case of the host are
    the same here. A null URL finds pages without one.
    """
    # One row per index file, of which there are as many as shuffle partitions.
    index = sorted((tuple(row) for row in archive.index.collect()), key=lambda row: row[1:])
    asked = urls.mapInArrow(partial(files_for, index), "file string, url_key string").distinct()
    found = (asked.repartitionByRange("file", "url_key").sortWithinPartitions("file", "url_key")
             .mapInArrow(partial(search_index, archive.root), CAPTURES).select("file", "place", "size"))
    return (stored(found, "found-captures").repartitionByRange("file", "place").sortWithinPartitions("file", "place")
            .mapInArrow(partial(read_records, archive.root), RECORDS))
