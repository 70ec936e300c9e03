import gzip
import hashlib
import zlib
from random import Random

import pytest
from forecourt.llm.captures import assemble_captures
from forecourt.llm.tables import SCHEMAS
from forecourt.llm.warc import read_archives, write_archives
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support.compare import group_rows, collect_rows


def build_warc_record(
    kind, name, *concurrent_ids, block=b"", content_type="text/plain"
):
    headers = [
        f"WARC-Type: {kind}",
        *([f"WARC-Record-ID: <{name}>"] if name else []),
        f"content-type: {content_type}",
    ]
    headers += [f"WARC-Concurrent-To: <{record_id}>" for record_id in concurrent_ids]
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def expected_index(pages):
    pages_by_html = group_rows(pages, "html")
    for page in pages:
        payload = (page["html"] or "").encode()
        original_id = max(
            duplicate["page_id"] for duplicate in pages_by_html[page["html"],]
        )
        is_revisit = len(payload) >= 1000 and original_id != page["page_id"]
        yield page | {
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": original_id if is_revisit else None,
        }


def test_files_are_standard_gzip_with_one_member_per_record(spark, tmp_path):
    pages = [(1, "http://a.example/", "small"), (None, None, "x" * (17 << 20))]
    write_archives(
        with_conflicting_columns(
            spark.createDataFrame(pages, SCHEMAS["pages"]).coalesce(1)
        ),
        f"{tmp_path}/out",
    )
    [file] = tmp_path.glob("out/part-*")
    data, members = file.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    assert gzip.decompress(file.read_bytes()) == b"".join(members)
    assert [text.split()[2] for text in members if text] == [
        b"request",
        b"response",
        b"metadata",
    ] * 2
    responses = (
        read_archives(spark, f"{tmp_path}/out")
        .filter("record_type = 'response'")
        .orderBy("position")
    )
    assert [
        row["payload"].decode() for row in collect_rows(responses.select("payload"))
    ] == [html for _, _, html in pages]


def test_large_partition_is_split_into_files_at_capture_boundaries(spark, tmp_path):
    pages = spark.createDataFrame(
        [(page_id, None, "page") for page_id in range(10)], SCHEMAS["pages"]
    ).coalesce(1)
    write_archives(pages, f"{tmp_path}/out", pages_per_file=4)
    files = [gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/part-*")]
    assert sorted(content.count(b"WARC/1.1") for content in files) == [
        2 * 3,
        4 * 3,
        4 * 3,
    ]


def test_captures_are_joined_across_files_regardless_of_reference_direction(
    spark, tmp_path
):
    http_kwargs = {
        "block": b"HTTP/1.1 404 Gone\r\nX-A: 1\r\nx-a: 2,\r\n 3\r\n\r\nbody\r\n\r\n",
        "content_type": "application/http",
    }
    records = [
        build_warc_record("warcinfo", "info"),
        *[
            build_warc_record("response", "r1", **http_kwargs),
            build_warc_record("request", "q1", "r1"),
        ]
        * 2,
        *(
            build_warc_record("metadata", record_id, "lost", "r1")
            for record_id in ("m1", "m2", None)
        ),
        *(
            build_warc_record("response", "r2", "q2"),
            build_warc_record("request", "q2"),
            build_warc_record("metadata", "m3", "q2"),
        ),
        *(
            build_warc_record("revisit", "r3", "r2"),
            build_warc_record("metadata", "m4", "r3", "r2"),
            build_warc_record("request", "q3", "lost"),
        ),
    ]
    Random(1).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::3]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::3])))
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(b"".join(records[2::3])))

    records_df = with_conflicting_columns(
        read_archives(spark, str(tmp_path))
    ).selectExpr("*", "1 AS capture_id", "2 AS record")
    captures = collect_by_id(assemble_captures(records_df), "capture_id")

    def format_record_ids(capture, column):
        locations = [(record["file"], record["position"]) for record in capture[column]]
        assert locations == sorted(locations)
        return " ".join(sorted(record["record_id"][:4] for record in capture[column]))

    assert {
        capture_id: (
            bool(row["response"]),
            format_record_ids(row, "requests"),
            format_record_ids(row, "metadata"),
        )
        for capture_id, row in captures.items()
    } == {
        "<info>": (True, "", ""),
        "<r1>": (True, "<q1>", "<m1> <m2> file"),
        "<r2>": (True, "<q2>", "<m3> <m4>"),
        "<r3>": (True, "", ""),
        "<q3>": (False, "<q3>", ""),
    }
    response = captures["<r1>"]["response"]
    assert (response["status"], response["fields"], response["payload"]) == (
        404,
        [("x-a", "1, 2, 3")],
        b"body\r\n\r\n",
    )


def test_reads_valid_records_preceding_file_corruption(spark, tmp_path):
    valid_record = build_warc_record("resource", "good", block=b"fine")
    # Synthetic files, deliberately corrupted for this test.
    corrupt_files = {
        "cut": valid_record
        + build_warc_record("resource", "cut", block=b"x" * 99)[:-50],
        "noise": valid_record + b"\xff\xfe not a record",
        "huge": valid_record + b"WARC/1.1\r\nContent-Length: 99999999999999\r\n\r\n",
        "cut.gz": gzip.compress(valid_record) + gzip.compress(valid_record)[:30],
        "noise.gz": gzip.compress(valid_record) + b"not gzip",
    }
    for name, content in corrupt_files.items():
        (tmp_path / name).write_bytes(content)
    rows_by_file = group_rows(collect_rows(read_archives(spark, str(tmp_path))), "file")
    assert [[row["record_type"] for row in rows] for rows in rows_by_file.values()] == [
        ["resource", "damaged"]
    ] * len(corrupt_files)
