"""Tests that WARC revisit records resolve to the correct original response. All archive records are synthetic."""

import gzip
import random
from datetime import datetime, timedelta, timezone

from fieldmark.llm.revisits import canonical_url, resolve_revisits
from fieldmark.llm.warc import RECORDS_SCHEMA, parse_warc
from tests.support import as_dicts, as_tuples

START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(record_id, uri, day, **fields):
    date = None if day is None else START_TIME + timedelta(day)
    return {
        "record_id": record_id,
        "target_uri": uri,
        "warc_date": date,
        "url": "clashes",
    } | fields


def response(record_id, uri, day, *headers, **overrides):
    defaults = {
        "record_type": "response",
        "status": 200,
        "headers": headers,
        "payload": str(record_id).encode(),
    }
    return record(record_id, uri, day, **defaults | overrides)


def revisit(record_id, uri, day, *headers, **overrides):
    return record(
        record_id,
        uri,
        day,
        **{"record_type": "revisit", "profile": REVISIT_PROFILE, "headers": headers}
        | overrides,
    )


def test_canonicalizes_urls(frame):
    expected = {
        "<HTTP://User:Pw@Example.ORG.:80?b=2&a=1&#top>": "http://example.org/?a=1&b=2",
        "https://example.org:443/A/b?": "https://example.org/A/b",
        "https://example.org:80//x?to=http://Y": "https://example.org:80//x?to=http://Y",
        "dns:Example.org#x": "dns:Example.org",
        "": "",
        None: None,
    }
    urls_df = frame("url string", [(url,) for url in expected])
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


def test_resolution_handles_validators_headers_ties_and_nulls(frame):
    etag = ("ETag", '"1"')
    weak_etag = ("etag", 'W/"1"')
    last_modified = ("Last-Modified", "Monday")
    stale_headers = [
        ("Content-Type", "text/html"),
        ("Cache-Control", "a"),
        ("cache-control", "b"),
        (None, None),
    ]
    fresh_headers = [
        ("Content-Type", "text/plain"),
        ("CACHE-CONTROL", "c"),
        ("Content-Length", "0"),
        ("Vary", "x"),
    ]
    url_a, url_b = "http://a.org/", "http://b.org/"
    records = [
        *[response("old", url_a, 1, etag, last_modified, *stale_headers)] * 2,
        response("error", url_a, 2, status=500),
        response("cut", url_a, 2, payload=None),
        response("new", url_a, 5, ("ETag", '"2"')),
        response("tie1", url_b, 1, weak_etag),
        response("tie2", url_b, 1, weak_etag, payload=b"x" * 3_000_000),
        response(None, None, None),
        record(None, None, None),
        revisit("other profile", url_a, 3, profile="identical-payload-digest"),
    ]
    cases = [
        (
            revisit("merged", "HTTP://A.org:80#x", 3, etag, *fresh_headers),
            "old",
            "resolved",
        ),
        (
            revisit("weak", url_a, 3, weak_etag, profile=None, status=304),
            "old",
            "resolved",
        ),
        (revisit("by time", url_a, 5, last_modified), "old", "resolved"),
        (
            revisit("tag first", url_a, 3, ("ETag", '"9"'), last_modified),
            "old",
            "validator_mismatch",
        ),
        (revisit("outdated", url_a, 6, etag), "new", "validator_mismatch"),
        (revisit("strong", url_b, 2, etag), "tie2", "validator_mismatch"),
        *[(revisit(None, url_b, 2, headers=None), "tie2", "unverified")] * 2,
        (revisit("early", url_b, 0, etag), None, "no_original"),
        (revisit("no url", None, 9), None, "no_original"),
        (revisit("no date", url_a, None), None, "no_original"),
    ]
    records_df = frame(
        f"{RECORDS_SCHEMA}, url string", records + [row for row, _, _ in cases]
    )
    rows = as_dicts(resolve_revisits(records_df))
    rows_by_id = {row["record_id"]: row for row in rows}
    assert len(rows) == len(cases)
    for row, original_id, outcome in cases:
        actual = rows_by_id[row["record_id"]]
        assert (actual["original_id"], actual["outcome"]) == (
            original_id,
            outcome,
        ), row["record_id"]
        assert (
            (actual["payload"] is None)
            == (actual["headers"] is None)
            == (outcome not in ("resolved", "unverified"))
        )
    merged_headers = [
        tuple(header.values()) for header in rows_by_id["merged"]["headers"]
    ]
    assert merged_headers == [
        last_modified,
        stale_headers[0],
        (None, None),
        etag,
        fresh_headers[1],
        fresh_headers[3],
    ]
    assert (rows_by_id["merged"]["payload"], len(rows_by_id[None]["payload"])) == (
        b"old",
        3_000_000,
    )
    assert resolve_revisits(records_df.limit(0)).isEmpty()


def test_resolution_of_skewed_url_matches_brute_force_search(like_a_cluster, frame):
    rng = random.Random(0)
    urls = ["http://hot.org/"] * 60 + [f"http://site{n}.org/" for n in range(40)]
    captures = {(url, rng.randrange(1000)) for url in urls[55:]}
    revisits = [(f"r{n}", rng.choice(urls), rng.randrange(1000)) for n in range(20_000)]
    records = [response(f"{url}{day}", url, day) for url, day in captures] + [
        revisit(*row) for row in revisits
    ]
    expected = []
    for record_id, url, day in revisits:
        latest_day = max(
            (
                capture_day
                for capture_url, capture_day in captures
                if capture_url == url and capture_day < day
            ),
            default=None,
        )
        expected.append(
            (record_id, None if latest_day is None else f"{url}{latest_day}".encode())
        )
    assert as_tuples(
        resolve_revisits(frame(RECORDS_SCHEMA, records)), "record_id", "payload"
    ) == sorted(expected)


def build_warc_record(record_type, day, block, *fields):
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:{day}>",
        f"WARC-Date: 2024-01-0{day}T00:00:00Z",
    ]
    header_lines += [
        "WARC-Target-URI: http://a.org/",
        *fields,
        f"content-length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def test_resolves_revisits_across_plain_gzipped_and_corrupt_files(frame):
    body = b"\xff\r\n\r\nWARC/1.1\r\nonly looks like a record"
    complete_record = build_warc_record(
        "response", 2, b'HTTP/1.1 200 OK\r\nETag: "1"\r\nLink: a,\r\n b\r\n\r\n' + body
    )
    truncated_record = build_warc_record(
        "response", 3, b"HTTP/1.1 200 OK\r\n\r\npart", "WARC-Truncated: length"
    )
    revisit_record = build_warc_record(
        "revisit",
        4,
        b'HTTP/1.1 304 Not Modified\r\nETag: "1"\r\n\r\n',
        f"WARC-Profile: {REVISIT_PROFILE}",
    )
    files = [
        ("a.warc.gz", gzip.compress(complete_record) + gzip.compress(truncated_record)),
        ("b.warc", revisit_record + complete_record[:-20]),
    ]
    files += [("empty.warc", b""), (None, None)]
    records_df = parse_warc(frame("path string, content binary", files))
    assert as_tuples(records_df, "record_id", "record_type", "status") == [
        ("<urn:2>", "response", 200),
        ("<urn:3>", "response", 200),
        ("<urn:4>", "revisit", 304),
        ("b.warc", "damaged", None),
    ]
    (row,) = as_dicts(resolve_revisits(records_df))
    assert (row["outcome"], row["payload"], row["original_date"]) == (
        "resolved",
        body,
        START_TIME + timedelta(1),
    )
    assert row["headers"] == [
        {"name": "Link", "value": "a, b"},
        {"name": "ETag", "value": '"1"'},
    ]
