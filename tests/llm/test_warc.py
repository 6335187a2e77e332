import io
import random

from topicflow.llm import warc
from topicflow.session import fresh_path

PAGES = "page_id long, url string, html string, digest string"


def test_pages_come_back_whatever_the_split(spark):
    rng = random.Random(11)
    bodies = [None, "", "same", "same", "é" * 100, "same", "x" * 300_000, "WARC/1.1\r\n\r\n", "".join(map(chr, range(1, 500)))]
    bodies += ["".join(rng.choices("abcdef<>\r\n", k=5000)) for _ in range(20)]
    rows = [(i, None if i == 3 else f"http://h/{i}\r\nX: y", body, "x") for i, body in enumerate(bodies)]
    rows.append((None, "http://none", "no id", "x"))
    files = warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(2), fresh_path(spark, "warc"), "page_id", "url", "html")
    firsts = {}
    for i, body in enumerate(bodies):
        firsts.setdefault(body or "", i)
    for split in (1 << 20, 997):
        found = warc.read_archives(files, split_bytes=split).collect()
        assert len(found) == len(rows)
        by_id = {r["id"]: r for r in found}
        assert by_id[None]["record_type"] == "response"
        for i, body in enumerate(bodies):
            row, data, first = by_id[i], (body or "").encode(), firsts[body or ""]
            assert (row["payload_bytes"], row["payload_digest"]) == (len(data), warc.payload_digest(data))
            assert (row["record_type"], row["refers_to"]) == (("response", None) if first == i else ("revisit", first))
            assert row["payload"] == (data if first == i else None)
            assert row["url"] == (None if i == 3 else f"http://h/{i}%0D%0AX: y")


def test_small_payloads_are_all_responses(spark):
    rows = [(1, "u", "ab", "x"), (2, "u", "ab", "x"), (3, "u", "abcd", "x"), (4, "u", "abcd", "x")]
    files = warc.write_archives(spark.createDataFrame(rows, PAGES), fresh_path(spark, "warc"), "page_id", "url", "html", min_revisit_bytes=3)
    assert {r["id"]: r["refers_to"] for r in warc.read_archives(files, with_payload=False).collect()} == {1: None, 2: None, 3: None, 4: 3}


def test_magic_bytes_by_chance_and_damaged_records_are_passed_over():
    good = [warc.record(i, "u", f"page {i}".encode(), None) for i in range(3)]
    damaged = good[1][:40] + b"\x00" * 20 + good[1][60:]  # made up: a record that was overwritten in part
    data = b"junk" + warc.MAGIC + b"junk" + good[0] + damaged + good[2] + good[1][:50]
    for cut in range(1, len(data), 13):
        found = [*warc.records(io.BytesIO(data), 0, cut), *warc.records(io.BytesIO(data), cut, len(data))]
        assert [warc.parse_record(r)["id"] for r in found] == [0, 2]


class Counted(io.BytesIO):
    read_bytes = 0

    def read(self, size=-1):
        data = super().read(size)
        self.read_bytes += len(data)
        return data


def test_an_archive_is_read_about_once():
    rng = random.Random(12)
    data = b"".join(warc.record(i, "u", rng.randbytes(rng.choice([100, 3000, 200_000])), None) for i in range(300))
    for split in (len(data), 1 << 20, 100_000):
        source, found = Counted(data), 0
        for start in range(0, len(data), split):
            found += sum(1 for _ in warc.records(source, start, min(len(data), start + split)))
        assert found == 300 and source.read_bytes <= 2 * len(data) + (1 << 15) * (len(data) // split)


def test_names_of_s3_folders(monkeypatch):
    monkeypatch.setattr(warc, "FileSystem", type("Store", (), {"from_uri": staticmethod(lambda uri: uri)}))
    assert [warc.open_store(u) for u in ("s3a://b/s3a:", "s3n://b", "file:///s3a:/x")] == ["s3://b/s3a:", "s3://b", "file:///s3a:/x"]


def test_empty_table(spark):
    files = warc.write_archives(spark.createDataFrame([], PAGES), fresh_path(spark, "warc"), "page_id", "url", "html")
    assert warc.read_archives(files).collect() == []
