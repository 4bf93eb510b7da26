import datetime as dt
import glob

import pytest

from tidemark.llm import warc

# Pages made up for the test; some hold whole archive records as text.
INNER = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAGES = [(1, "http://a", "x" * 200), (2, "http://b", "x" * 200), (3, "http://c\r\nWARC-Type: forged", "short"), (4, "http://d", "short"), (5, None, None),
         (6, "http://e/WARC/1.0/", "begin\r\n" + INNER * 3 + "end"), (7, "http://f", "\r\n" + INNER), (8, "http://g", "\r\nWARC/1.1\r\nContent-Length: 99999\r\n\r\n"),
         (9, "http://h", "\r\nWARC/1.\r\n\r\n\r\n\r\n"), (None, "http://i", "é" * 99), (10, "http://j", "é" * 99), (11, "http://k", "\r\nWARC/1." * 200)]


def pages(spark, rows=PAGES):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def expected():
    first = {}
    for id_, _, html in sorted(PAGES, key=lambda p: (p[0] is None, p[0])):
        first.setdefault(html, id_)
    rows = []
    for id_, _, html in PAGES:
        size = len((html or "").encode())
        again = size >= 100 and first[html] != id_
        rows.append((str(id_) if id_ else None, "revisit" if again else "response", size, None if again else (html or "").encode(), str(first[html]) if again else None))
    return sorted(rows, key=repr)


def read(spark, folder):
    found = warc.read_archives(spark, folder)
    rows = found.select(warc.page_of(found.record_id), "type", "size", "payload", warc.page_of(found.refers_to)).collect()
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("files", [1, 3])
@pytest.mark.parametrize("split", ["128m", "500b"])
def test_archives_give_pages_back_however_they_are_split(spark, tmp_path, files, split):
    folder = str(tmp_path / "archives")
    warc.write_archives(pages(spark).coalesce(1) if files == 1 else pages(spark).repartition(3), folder, written_at=dt.datetime(2025, 1, 1))
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        assert read(spark, folder) == expected()
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def test_compressed_archives_and_repeated_rows(spark, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(pages(spark, PAGES + PAGES[:1]), folder, compression="gzip")
    assert glob.glob(folder + "/*.gz")
    assert read(spark, folder) == sorted(expected() + [("1", "response", 200, b"x" * 200, None)], key=repr)


def test_foreign_archives(spark, tmp_path):
    """Records without HTTP headers, in another order of fields and case, and one that the end of the file cuts off."""
    record = b"WARC/1.1\r\ncontent-length: 4\r\nwarc-type: resource\r\nContent-Type: text/plain\r\n\r\n\xff\x00ab\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(record * 2 + record[:-6])
    (tmp_path / "b.warc").write_bytes(b"not an archive\r\nWARC/1.0\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
    (tmp_path / "c.warc").write_bytes(b"")
    assert [r[1:4] for r in read(spark, str(tmp_path))] == [("resource", 2, b"\xff\x00")] + [("resource", 4, b"\xff\x00ab")] * 2


def test_no_pages(spark, tmp_path):
    warc.write_archives(pages(spark).filter("false"), str(tmp_path / "none"))
    assert read(spark, str(tmp_path / "none")) == []
