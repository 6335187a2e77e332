import datetime as dt

from topicflow.sources import topic_xml
from topicflow.operators.normalize import items_to_topics
from topicflow.plans import items as jobs
from topicflow.sources import feeds
from topicflow.sources.tables import SCRAPED_ITEMS
from tests.tables import write_tables

L = "http://forum.example.org/food/t{}.htm"


def item(seq, run, link, title, date, message, minute=0):
    return (seq, run, dt.datetime(2016, 5, 1, 0, minute), link, title, date, message)


ITEMS = [
    item(1, 1, L.format(1), ["Alimentation et sport"], "Posté le 02/03/2016  ", ['Du "riz"', "et ", "du pain"]),
    item(2, 2, L.format(1) + "#last", ["Alimentation et sport"], "Posté le 02/03/2016", ["edited"], 5),
    item(3, 1, L.format(2), [], "Posté le 31/02/2016   ", [], 1),
    item(4, 3, L.format(3), ["a\tb"], "x", ["a\r\nb\tc", "<b>é</b> 😅 & < >"], 2),
    item(5, 2, L.format(2), ["  "], "Posté le 01/01/2016  ", ["  ", ""], 3),
]
SEEDS = [(1, "food", "food", "http://forum.example.org/food/liste_sujet-1.htm", "forum.example.org", 3)]


def test_normalisation(spark):
    df = spark.createDataFrame(ITEMS, SCRAPED_ITEMS)
    got = {r.item_seq: r for r in items_to_topics(df).collect()}
    assert got[1].message == "Du rizet du pain" and got[1].date == "Posté le 02/03/2016" and got[1].id == ""
    assert got[3].title == "" and got[3].message == "" and got[3].date == "Posté le 31/02/2016 "
    assert got[4].message == "a b c<b>é</b> 😅 & < >" and got[4].title == "a b"
    assert got[2].date == "Posté le 02/03/2016" and got[1].category == "foodHealth"


def test_feed_round_trip_is_exact(spark, tmp_dir):
    df = spark.createDataFrame(ITEMS, SCRAPED_ITEMS)
    feeds.write_item_feed(df, tmp_dir + "/feed")
    back = {r.item_seq: (r.link, r.title, r.date, r.message) for r in feeds.read_item_feed(spark, tmp_dir + "/feed").collect()}
    assert back == {r[0]: (r[3], r[4], r[5], r[6]) for r in ITEMS}


def test_validation_rules(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, scraped_items=ITEMS, crawl_seeds=SEEDS)
    got = {r.item_seq: r.violations for r in jobs.validate_item_feed(spark, d).collect()}
    assert got == {
        2: ["date_suffix", "fragment"],
        3: ["empty_title", "empty_message", "bad_date", "date_suffix"],
        4: ["bad_date", "date_suffix"],
        5: ["empty_title", "empty_message"],
    }


def test_merge_keeps_newest_and_is_idempotent(spark, tmp_dir):
    d = write_tables(spark, tmp_dir + "/data", scraped_items=ITEMS)
    table = tmp_dir + "/topics"
    first = {r.link: (r.item_seq, r.versions) for r in jobs.merge_rescraped_items(spark, d, table_dir=table).collect()}
    assert first == {L.format(1): (2, 2), L.format(2): (5, 2), L.format(3): (4, 1)}
    # Running again resumes from the committed runs and leaves the table unchanged.
    again = {r.link: (r.item_seq, r.versions) for r in jobs.merge_rescraped_items(spark, d, table_dir=table).collect()}
    assert again == first


def test_incremental_ids_are_stable(spark, tmp_dir):
    d = write_tables(spark, tmp_dir + "/data", scraped_items=ITEMS)
    table = tmp_dir + "/ids"
    got = {r.link: (r.id, r.first_run) for r in jobs.number_new_topics_incremental(spark, d, table_dir=table).collect()}
    assert got == {L.format(1): (1, 1), L.format(2): (2, 1), L.format(3): (3, 3)}
    assert {r.link: (r.id, r.first_run) for r in jobs.number_new_topics_incremental(spark, d, table_dir=table).collect()} == got


def test_export_and_reload_topic_file(spark, tmp_dir):
    d = write_tables(spark, tmp_dir + "/data", scraped_items=ITEMS)
    rows = {r.id: r for r in jobs.export_topic_file(spark, d, out_dir=tmp_dir + "/xml").collect()}
    assert set(rows) == {"1", "2", "3", "4", "5"}
    assert rows["4"].message == "a b c<b>é</b> 😅 & < >" and rows["1"].category == "foodHealth"


def test_duplicate_opening_posts(spark, tmp_dir):
    rows = ITEMS + [
        item(6, 3, L.format(9), ["x"], "Posté le 01/01/2016  ", ['Du "riz"', "et ", "du pain"]),
        item(7, 3, L.format(8), ["y"], "Posté le 01/01/2016  ", ["  "]),
        item(8, 3, L.format(7), ["y"], "Posté le 01/01/2016  ", ["  "]),
    ]
    d = write_tables(spark, tmp_dir, scraped_items=rows)
    got = sorted((r.link, r.n_links) for r in jobs.duplicate_opening_posts(spark, d).collect())
    # Items 1 and 6 share a message; the blank messages of 7 and 8 do not count.
    assert got == [(L.format(1), 2), (L.format(9), 2)]


def test_merge_resumes_after_a_stop(spark, tmp_dir):
    full = write_tables(spark, tmp_dir + "/full", scraped_items=ITEMS)
    first = write_tables(spark, tmp_dir + "/first", scraped_items=[r for r in ITEMS if r[1] == 1])
    table = tmp_dir + "/topics"
    # The first job stops after run 1; the next one finds run 1 committed and applies the rest.
    jobs.merge_rescraped_items(spark, first, table_dir=table)
    resumed = sorted(map(tuple, jobs.merge_rescraped_items(spark, full, table_dir=table).collect()))
    fresh = sorted(map(tuple, jobs.merge_rescraped_items(spark, full, table_dir=tmp_dir + "/fresh").collect()))
    assert resumed == fresh


def test_null_text_nodes_count_as_empty(spark, tmp_dir):
    rows = [item(9, 1, L.format(9), [None, "  "], "Posté le 01/01/2016  ", [None])]
    d = write_tables(spark, tmp_dir, scraped_items=rows, crawl_seeds=SEEDS)
    got = {r.item_seq: r.violations for r in jobs.validate_item_feed(spark, d).collect()}
    assert got == {9: ["empty_title", "empty_message"]}


def test_feed_reader_modes(spark, tmp_dir):
    import pytest

    # An invented feed whose second item holds a bare "&", which is not well-formed XML.
    with open(f"{tmp_dir}/feed.xml", "w", encoding="utf-8") as f:
        f.write('<?xml version="1.0"?>\n<items>\n<item><item_seq>1</item_seq><link>a</link></item>\n'
                "<item><item_seq>2</item_seq><link>b &</link></item>\n</items>\n")
    with pytest.raises(Exception):
        feeds.read_item_feed(spark, tmp_dir, mode="FAILFAST").collect()
    kept = feeds.read_item_feed(spark, tmp_dir, mode="DROPMALFORMED").collect()
    assert [r.link for r in kept] == ["a"]


def test_category_of_any_valid_root(spark, tmp_dir):
    # Invented documents whose roots differ only in how they are written.
    roots = {
        'a': ('<?xml version="1.0"?>\n<forum category="x &amp; y">', "x & y"), "b": ("<forum\n  name = 'category=\"no\"'\n  category =\n 'é'\n>", "é"),
        "c": ('<forum subcategory="no">', None), "d": ("<forum>", None), "e": ('<forum category="">', ""),
    }
    for name, (root, _) in roots.items():
        with open(f"{tmp_dir}/{name}.xml", "w", encoding="utf-8") as f:
            f.write(f'{root}\n<topic id="1" message="&lt;forum category=&quot;no&quot;>"/>\n</forum>')
    found = {r.file_path[-5]: r.category for r in topic_xml.read_topic_documents(spark, tmp_dir).collect()}
    assert found == {name: category for name, (_, category) in roots.items()}
