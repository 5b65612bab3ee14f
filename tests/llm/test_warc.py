import base64
import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from revledger.llm.warc import address, archive_round_trip, read_records, repeated, write_archives

SCHEMA = "page_id long, url string, html string, file string, digest int"
PAGES = [
    (5, "http://a.example/ä b\r\nX: y", "<p>same</p>", "f", 1),
    (3, "http://b.example/", "<p>same</p>", "f", 1),
    (9, None, "<p>same</p>", "f", 1),
    (1, "http://c.example/", None, "f", 1),
    (2, "http://d.example/", "", "f", 1),
    (7, "http://e.example/", "a\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n\U0001f600" * 9000, "f", 1),
    (8, "http://e.example/", "tiny", "f", 1),
    (8, "http://e.example/", "tiny", "f", 1),
    (None, "http://e.example/", "tiny", "f", 1),
]


def expected(least):
    out = []
    for page_id, _, html, *_ in PAGES:
        data = (html or "").encode()
        first = min(i for i, _, h, *_ in PAGES if i is not None and (h or "") == (html or "")) if len(data) >= least else page_id
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((page_id, len(data), digest, "response" if first == page_id else "revisit", None if first == page_id else first))
    return sorted(out, key=str)


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    for least in (0, 5):
        assert sorted((tuple(r) for r in archive_round_trip(pages, least).collect()), key=str) == expected(least)
    assert archive_round_trip(pages.limit(0)).count() == 0


def test_selected_records_have_their_payloads(spark, tmp_path):
    index = write_archives(spark.createDataFrame(PAGES, SCHEMA), f"file://{tmp_path}")
    some = read_records(index.where("page_id in (3, 7, 9)"), f"file://{tmp_path}").collect()
    payloads = {r.page_id: r.payload and bytes(r.payload).decode() for r in some}
    assert payloads == {3: "<p>same</p>", 7: PAGES[5][2], 9: None}
    plain = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path).iterdir())
    assert plain.count(b"WARC-Record-ID") == len(PAGES) and b"\r\nX: y" not in plain


def test_folders_mean_the_same_place_as_in_spark(spark, tmp_path):
    index = write_archives(spark.createDataFrame(PAGES, SCHEMA), str(tmp_path / "plain path"))
    assert read_records(index, f"file:{tmp_path}/plain path").count() == len(PAGES)
    assert {r.file for r in index.collect()} == {p.name for p in (tmp_path / "plain path").iterdir()}
    assert address(spark, "s3a://bucket/a/b") == "s3://bucket/a/b"
    assert address(spark, "/a/b") == address(spark, "file:/a/b") == "file:///a/b"


def test_a_payload_that_very_many_pages_share_is_split_among_tasks(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("digest"), F.expr("repeat(uuid(), 9)").alias("html"))
    rows = rows.union(rows.where("digest <> 'hot'"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = rows.join(repeated(rows, "digest", F.count(F.lit(1)).alias("rows")), "digest", "left")
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
