"""Web archives: exact round trips, and ZIP directories as the standard library writes them."""

import hashlib
import io
import zipfile

import pytest

from runway.llm import web_archives

# Made-up pages: repeats of long and short texts, repeated rows, nulls, odd urls.
LONG = "<p>café</p>" * 20
PAGES = [
    (7, "http://a.example/ x\n", LONG),
    (3, None, LONG),
    (12, "http://b.example/", LONG),
    (3, None, LONG),
    (4, "http://c.example/", "short"),
    (5, "http://c.example/", "short"),
    (6, "http://c.example/", None),
    (8, "", ""),
    (None, "http://d.example/", "no id " * 30),
    (9, "http://e.example/", "\r\n\r\nWARC/1.1\r\n" * 9000),
]


@pytest.fixture
def pages(spark):
    rows = [(*page, "extra", "r") for page in PAGES]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string, refers_to string")


def _facts(records):
    return sorted(
        (r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload))
        for r in records
        if r.record_id.startswith(web_archives.PAGE)
    )


def test_pages_come_back_from_their_archives(pages, tmp_path):
    packages = web_archives.archive_pages(pages, f"file://{tmp_path}/new")
    rows = web_archives.read_records(web_archives.read_index(packages)).collect()
    want = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        repeat = html == LONG and page_id != 3
        facts = ("revisit", "urn:page:3") if repeat else ("response", None)
        digest = hashlib.sha256(payload).hexdigest()
        want.append((f"urn:page:{page_id}", *facts, len(payload), digest, None if repeat else payload))
    assert _facts(rows) == sorted(fact for fact in want if fact[0] != "urn:page:None")
    assert len(rows) == len(PAGES)
    assert {r.url for r in rows if r.record_id == "urn:page:7"} == {"http://a.example/%20x%0A"}


def test_small_packages_and_chosen_records(pages, tmp_path):
    records = web_archives.refer_to_first(pages.selectExpr("page_id record_id", "url", "cast(html as binary) payload"))
    texts = records.selectExpr("string(record_id) record_id", "url", "payload", "digest", "string(refers_to) refers_to")
    packages = web_archives.write_packages(texts, str(tmp_path), package_bytes=1)
    assert packages.count() == len(PAGES) == len(list(tmp_path.glob("*.zip")))
    index = web_archives.read_index(packages)
    found = web_archives.read_records(index.where("url = 'http://c.example/'")).collect()
    assert sorted(r.record_id for r in found) == ["4", "5", "6"]


def test_no_pages_no_records(pages, tmp_path):
    packages = web_archives.archive_pages(pages.where("page_id < 0"), str(tmp_path))
    assert web_archives.read_records(web_archives.read_index(packages)).count() == 0


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
@pytest.mark.parametrize("comment", [b"", b"PK\5\6 and more"])
def test_members_lie_where_the_directory_says(monkeypatch, limit, comment):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    contents = {"a.txt": b"first", "b/c.txt": b"", "dé.txt": b"third member" * 9}
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        for name, content in contents.items():
            package.writestr(name, content)
        package.comment = comment
    members = web_archives.zip_members(file)
    assert {name: file.getvalue()[at : at + size] for name, (at, size) in members.items()} == contents


def test_unreadable_packages_fail():
    with pytest.raises(ValueError, match="not a ZIP file"):
        web_archives.zip_members(io.BytesIO(b"nothing"))
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("a", b"x" * 99)
    with pytest.raises(ValueError, match="compressed"):
        web_archives.zip_members(file)


def test_a_damaged_payload_fails():
    row = {"record_id": "a", "url": None, "payload": b"text", "digest": hashlib.sha256(b"text").hexdigest(), "refers_to": None}
    record = web_archives.warc_record(row, "2020-01-01T00:00:00Z")
    assert web_archives.read_record(record)["payload"] == b"text"
    with pytest.raises(ValueError, match="digest"):
        web_archives.read_record(record.replace(b"text\r", b"tent\r"))
