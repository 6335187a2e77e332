import datetime as dt

from topicflow.plans import crawl
from topicflow.sources.tables import SCHEMAS
from topicflow.streaming import jobs
from tests.tables import write_tables
from tests.test_crawl import NO_DATE, TOPIC

H = "http://forum.example.org/food/"


def ts(day, hour=0, minute=0):
    return dt.datetime(2016, 3, day, hour, minute)


PAGES = [
    (1, H + "sujet_1_1.htm", ts(1), ts(1), 200, "text/html", 1, TOPIC),
    (2, H + "sujet_2_1.htm", ts(1), ts(1, 2), 200, "text/html", 1, NO_DATE),
    (3, H + "sujet_1_1.htm#last", ts(2), ts(2), 200, "text/html", 2, TOPIC),
    (4, H + "sujet_3_1.htm", ts(2), ts(6), 404, None, 2, None),
    (5, H + "liste_sujet-1.htm", ts(3), ts(3), 200, "text/html", 3, "<p>list</p>"),
    (6, H + "sujet_4_1.htm", ts(1), ts(5), 200, "text/html", 3, TOPIC),
]

MESSAGES = [
    (1, ts(1, 10, 5), ts(1, 10, 6), "Alimentation et sport", "riz", "Posté le 01/03/2016"),
    (1, ts(1, 10, 5), ts(1, 10, 6), "Alimentation et sport", "riz", "Posté le 01/03/2016"),
    (2, ts(1, 10, 30), ts(1, 13, 0), "mon alimentation", None, "Posté le 01/03/2016"),
    (3, ts(1, 11, 0), ts(1, 11, 1), None, "code", "Posté le 01/03/2016"),
    (4, ts(2, 9, 0), ts(2, 9, 0), "<b>Alimentation</b> bio", "x", "Posté le 02/03/2016"),
]


def arrive(spark, folder, name, rows, batch):
    """Write rows as one more file of the source folder (the stream's next arrival)."""
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_survives_restart(spark, tmp_dir):
    src, out, chk = tmp_dir + "/src", tmp_dir + "/out", tmp_dir + "/chk"
    ordered = sorted(PAGES, key=lambda r: r[3])
    arrive(spark, src, "fetched_pages", ordered[:3], 0)
    jobs.ingest_pages_stream(spark, "", source=src, out_dir=out, checkpoint_dir=chk)
    arrive(spark, src, "fetched_pages", ordered[3:], 1)
    # A second run with the same checkpoint picks up only the new file.
    got = jobs.ingest_pages_stream(spark, "", source=src, out_dir=out, checkpoint_dir=chk)
    d = write_tables(spark, tmp_dir + "/data", fetched_pages=PAGES)
    expected = crawl.extract_topic_items(spark, d)
    cols = ["fetch_id", "link", "fetched_at", "title", "date", "message"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, expected.select(cols).collect()))
    assert sorted(r.fetch_id for r in got.collect()) == [1, 3, 6]


def test_dedup_and_hourly_mentions(spark, tmp_dir):
    src = tmp_dir + "/msgs"
    arrive(spark, src, "incoming_messages", MESSAGES[:3], 0)
    arrive(spark, src, "incoming_messages", MESSAGES[3:], 1)
    dedup = jobs.dedup_messages_stream(spark, "", source=src, max_files_per_trigger=1)
    assert sorted(r.msg_id for r in dedup.collect()) == [1, 2, 3, 4]
    counts = {r.window_start: (r.on_time, r.late, r.keyword) for r in jobs.keyword_mentions_stream(spark, "", source=src).collect()}
    assert counts == {ts(1, 10): (1, 1, 1), ts(1, 11): (1, 0, 0), ts(2, 9): (1, 0, 0)}


def test_fetch_status_counts(spark, tmp_dir):
    src = tmp_dir + "/pages"
    arrive(spark, src, "fetched_pages", PAGES, 0)
    got = {(r.window_start, r.http_status): (r.on_time, r.late) for r in jobs.fetch_status_counts_stream(spark, "", source=src).collect()}
    assert got == {
        (ts(1), 200): (1, 2),
        (ts(2), 200): (1, 0),
        (ts(2), 404): (0, 1),
        (ts(3), 200): (1, 0),
    }


def test_stream_scores_equal_batch_scores(spark, data_root, tmp_dir):
    import os

    from topicflow.plans import training

    folder = os.path.join(data_root, "sf0.001")
    msgs = spark.read.parquet(os.path.join(folder, "incoming_messages.parquet")).orderBy("received_at").collect()
    src, out, chk = tmp_dir + "/src", tmp_dir + "/out", tmp_dir + "/chk"
    half = len(msgs) // 2
    # Copies of one message arrive together, so the cut falls between two msg_ids.
    while 0 < half < len(msgs) and msgs[half].msg_id == msgs[half - 1].msg_id:
        half += 1
    arrive(spark, src, "incoming_messages", [tuple(r) for r in msgs[:half]], 0)
    jobs.score_messages_stream(spark, folder, source=src, out_dir=out, checkpoint_dir=chk)
    arrive(spark, src, "incoming_messages", [tuple(r) for r in msgs[half:]], 1)
    streamed = {r.msg_id: r for r in jobs.score_messages_stream(spark, folder, source=src, out_dir=out, checkpoint_dir=chk).collect()}
    batch = {r.msg_id: r for r in training.score_new_messages(spark, folder).collect()}
    assert set(streamed) == set(batch) and len(streamed) == len({r.msg_id for r in msgs})
    for k, b in batch.items():
        s = streamed[k]
        assert abs(s.p_positive - b.p_positive) < 1e-9 and s.prediction == b.prediction
        assert abs(s.p_negative + s.p_positive - 1) < 1e-9


def test_hourly_counts_survive_restart(spark, tmp_dir):
    src, out, chk = tmp_dir + "/pages", tmp_dir + "/out", tmp_dir + "/chk"
    ordered = sorted(PAGES, key=lambda r: r[3])
    arrive(spark, src, "fetched_pages", ordered[:3], 0)
    jobs.fetch_status_counts_stream(spark, "", source=src, out_dir=out, checkpoint_dir=chk)
    arrive(spark, src, "fetched_pages", ordered[3:], 1)
    again = jobs.fetch_status_counts_stream(spark, "", source=src, out_dir=out, checkpoint_dir=chk)
    got = {(r.window_start, r.http_status): (r.on_time, r.late) for r in again.collect()}
    assert got == {
        (ts(1), 200): (1, 2),
        (ts(2), 200): (1, 0),
        (ts(2), 404): (0, 1),
        (ts(3), 200): (1, 0),
    }


def test_folder_tables_and_old_files_lose_no_message(spark, tmp_dir):
    """Made-up messages in three part files; the last to be read is the oldest by far."""
    import os
    from datetime import datetime

    from topicflow.sources.tables import SCHEMAS
    from topicflow.streaming import jobs

    table = f"{tmp_dir}/incoming_messages.parquet"
    for n, day in enumerate((20, 21, 1)):
        when = datetime(2016, 5, day)
        rows = [(n, when, when, "Alimentation", "text", "x")] * 2
        spark.createDataFrame(rows, SCHEMAS["incoming_messages"]).coalesce(1).write.mode("append").parquet(table)
        new = [f for f in os.listdir(table) if f.endswith(".parquet") and os.path.getmtime(f"{table}/{f}") > 1_000_000_000 + 10]
        for f in new:
            os.utime(f"{table}/{f}", (1_000_000_000 + n, 1_000_000_000 + n))
    stream = jobs.read_stream(spark, tmp_dir, "incoming_messages", max_files_per_trigger=1)
    jobs.run_append(jobs.dedup_messages(stream), f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    assert sorted(r["msg_id"] for r in spark.read.parquet(f"{tmp_dir}/out").collect()) == [0, 1, 2]
    counted = jobs.keyword_mentions_stream(spark, tmp_dir)
    assert counted.agg({"keyword": "sum"}).first()[0] == 3
