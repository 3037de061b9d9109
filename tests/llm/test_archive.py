import hashlib

import pytest
from pyspark.sql import functions as F

from ordermart.llm import archive

SCHEMA = "page_id bigint, url string, html string"


def test_records_come_back_whole(spark, scratch_dir):
    long, short = "é" * 600, "short"
    rows = [(1, "http://a/", long), (5, "http://b/\r\nWARC-Type: x", long), (3, None, long), (2, "http://c/", short),
            (4, "http://d/", short), (6, "http://e/", None), (None, "http://f/", long), (7, "http://\u2028/", "x" * 3000)]
    path = f"{scratch_dir}/archive"
    archive.write_archive(spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit(1)), path, "2024-01-01T00:00:00Z")
    got = {r.page_id: r for r in archive.read_archive(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), 2: ("response", None), 4: ("response", None),
        6: ("response", None), None: ("response", None), 7: ("response", None)}
    for page, url, html in rows:
        body = (html or "").encode()
        r = got[page]
        assert bytes(r.payload) == body and r.payload_bytes == len(body)
        assert r.payload_digest == hashlib.sha1(body).hexdigest()
        header, block = bytes(r.record).split(b"\r\n\r\n", 1)
        size = int(header.split(b"Content-Length: ")[1])
        assert len(block) == size + 4 and block.endswith(b"\r\n\r\n")
        assert r.record_type == "revisit" or block[:size].endswith(body)
    assert got[7].url == "http://\u2028/" and got[3].url is None
    assert spark.read.parquet(f"{path}/payloads").count() == 4


def test_damaged_payload_is_noticed(spark, scratch_dir):
    path = f"{scratch_dir}/archive"
    archive.write_archive(spark.createDataFrame([(1, "u", "text")], SCHEMA), f"{path}/good", "2024-01-01T00:00:00Z")
    # Deliberately corrupted for the test.
    (spark.read.parquet(f"{path}/good/payloads").withColumn("payload", F.lit(b"other"))
     .write.parquet(f"{path}/bad/payloads"))
    spark.read.parquet(f"{path}/good/records").write.parquet(f"{path}/bad/records")
    with pytest.raises(Exception, match="match its digest"):
        archive.read_archive(spark, f"{path}/bad").collect()


def test_empty_table(spark, scratch_dir):
    archive.write_archive(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/a", "2024-01-01T00:00:00Z")
    assert archive.read_archive(spark, f"{scratch_dir}/a").count() == 0
