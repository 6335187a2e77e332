import datetime as dt
import os
import random
import time

import pytest

from tests.test_labels import area
from tests.test_streaming import MESSAGES, arrive
from topicflow.sources.tables import read_table
from topicflow.streaming import jobs, quality


def test_daily_areas_are_within_the_stated_error(spark):
    rng = random.Random(30)
    scores = {k: round(rng.betavariate(2, 2), 4) for k in range(3000)}
    rows = [(k, m := rng.randrange(3000), dt.datetime(2017, 1, rng.randint(1, 5), 12), rng.random() < scores[m]) for k in range(4000)]
    judged = spark.createDataFrame([*rows, (4000, 1, rows[0][2], None), (4001, -1, rows[0][2], True)], "label_id long, msg_id long, labelled_at timestamp, on_topic boolean")
    bins = quality.binned_judgements(judged, spark.createDataFrame(list(scores.items()), "msg_id long, p_positive double"))
    found = {r.day.day: r for r in quality.daily_areas(bins).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5]
    for day, r in found.items():
        today = [(float(t), scores[m]) for _, m, at, t in rows if at.day == day]
        assert (r.on_topic, r.off_topic) == (sum(t for t, _ in today), sum(1 - t for t, _ in today))
        assert r.auc_day == pytest.approx(area(today), abs=0.002)
        assert r.auc_to_date == pytest.approx(area([(float(t), scores[m]) for _, m, at, t in rows if at.day <= day]), abs=0.002)


def test_batches_and_restarts_do_not_change_the_result(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "sf0.01")
    labels = read_table(spark, folder, "message_labels").orderBy("labelled_at").collect()
    places = {"source": tmp_dir + "/in", "out_dir": tmp_dir + "/bins", "checkpoint_dir": tmp_dir + "/checkpoint"}
    for part in (labels[:9], labels[9:20], labels[20:]):
        arrive(spark, places["source"], "message_labels", part, 0)
        found = quality.monitor_model_quality_stream(spark, folder, **places)
    assert sorted(found.collect()) == sorted(quality.monitor_model_quality_stream(spark, folder).collect())
    assert found.count() > 1


def test_ids_are_forgotten_but_no_message_is_lost(spark, tmp_dir):
    places = {"source": tmp_dir + "/in", "out_dir": tmp_dir + "/out", "checkpoint_dir": tmp_dir + "/checkpoint"}
    for rows in (MESSAGES[:2], MESSAGES[2:3], MESSAGES[3:4], [MESSAGES[4], MESSAGES[0]]):
        arrive(spark, places["source"], "incoming_messages", rows, 0)
        found = jobs.dedup_messages_stream(spark, "", remember="1 second", **places)
        time.sleep(2)
    assert sorted(r.msg_id for r in found.collect()) == [1, 1, 2, 3, 4]
    arrive(spark, tmp_dir + "/all", "incoming_messages", MESSAGES, 0)
    assert sorted(r.msg_id for r in jobs.dedup_messages_stream(spark, "", source=tmp_dir + "/all", remember="30 days").collect()) == [1, 2, 3, 4]
