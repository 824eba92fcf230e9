"""Pages come back from the archive as they were written, and only those asked for."""

import gzip
import hashlib
import tempfile
from pathlib import Path

from legwise.llm import queries
from legwise.llm.web_archive import read_captures, url_key, write_archive

SCHEMA = "page_id long, url string, html string, file string, digest string"
LONG, OTHER = "<p>Ünï\r\n\r\nWARC/1.1</p>" * 9, "<p>x</p>" * 20
PAGES = [(7, "http://a.example.org/x?q=1", LONG), (3, "https://b.example.org/", LONG), (9, None, LONG),
         (4, "http://A.example.org:80/x?q=1#top", OTHER), (5, "nonsense \r\n%é[", ""), (6, "", None),
         (1, "http://a.example.org/x", "short"), (2, "http://a.example.org/y", "short"), (8, "//c.example", OTHER),
         (None, "http://d.example/", OTHER)]


def expected(page_id, html):
    payload = (html or "").encode()
    same = [p for p, _, h in PAGES if h == html and p is not None]
    first = min(same) if len(payload) >= 100 and page_id is not None else page_id
    return (page_id, len(payload), hashlib.sha256(payload).hexdigest(), "response" if first == page_id else "revisit",
            None if first == page_id else first)


def rows_of(df):
    return sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
                   for r in df.collect()), key=str)


def test_round_trip_and_search(spark):
    pages = spark.createDataFrame([(*p, "f", "d") for p in PAGES], SCHEMA).repartition(3)
    root = tempfile.mkdtemp(prefix="web-archive-")
    archive = write_archive(pages, root)
    assert rows_of(read_captures(archive, pages.select("url"))) == sorted((expected(p, h) for p, _, h in PAGES), key=str)

    found = read_captures(archive, spark.createDataFrame([("http://a.example.org/x?q=1",), ("http://no.example/",)],
                                                         "url string")).collect()
    assert {(r["page_id"], r["payload"] and bytes(r["payload"]).decode()) for r in found} == {(7, None), (4, OTHER)}
    # The files are plain WARC: compressed records one after the other.
    text = b"".join(gzip.decompress(f.read_bytes()) for f in Path(root, "archive").iterdir())
    assert text.count(b"WARC-Type: re") == len(PAGES)


def test_empty_table_and_whole_job(spark, data_root):
    none = spark.createDataFrame([], SCHEMA)
    assert read_captures(write_archive(none, tempfile.mkdtemp()), none.select("url")).count() == 0
    data_dir = f"{data_root}/odd"
    pages = [tuple(r) for r in spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "html").collect()]
    got = rows_of(queries.archive_pages(spark, data_dir))
    assert [r[:3] for r in got] == sorted(((p, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest())
                                           for p, h in pages), key=str)


def test_keys_put_sites_side_by_side():
    assert url_key("https://u:p@Www.Example.org:443/A?b#c") == "org,example,www)/A?b"
    assert url_key(None) == url_key("") == ")/"
