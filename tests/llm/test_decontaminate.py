import random

import numpy as np

from tests.llm.rows import documents, odd_texts, sentence
from topicflow.llm import decontaminate, words


def plain_score(item, passage):
    table = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (2 if a == b else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_equals_the_full_table():
    rng = random.Random(7)
    for _ in range(200):
        item, passage = rng.choices(range(1, 5), k=rng.randint(1, 12)), rng.choices(range(5), k=rng.randint(0, 20))
        assert decontaminate.alignment(np.array(item), np.array(passage, int))[0] == plain_score(item, passage)


def edited(rng, item, edits):
    words = item.split()
    for k in rng.sample(range(len(words)), edits):
        words[k] = "changed"
    return " ".join(words)


def test_copies_and_edited_copies_are_found_and_others_left_alone(spark, monkeypatch):
    rng = random.Random(8)
    items = [sentence(rng, n) for n in (30, 40, 25, 3)] + [None, "", "?!"]
    texts = odd_texts() + [sentence(rng, 100) for _ in range(10)]
    clean = len(texts)
    held = [(i, e) for i in range(3) for e in (0, 1, 3)] * 4 + [(3, 0)]
    texts += [f"{sentence(rng, 50)}.\n{edited(rng, items[i], e).title()}! {sentence(rng, 70)}" for i, e in held]
    texts += [" ".join(items[0].split()[:8]) + " " + sentence(rng, 60)]  # a shared phrase is no copy
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (None, "x")], "item_id long, text string")
    for at_once in (10_000_000, 100):  # in one part and in several
        monkeypatch.setattr(decontaminate, "ITEM_CHARS_AT_ONCE", at_once)
        found = decontaminate.find_leaks(documents(spark, texts), benchmark).collect()
        assert sorted((r["id"], r["item_id"]) for r in found) == [(clean + 1 + k, i) for k, (i, _) in enumerate(held)]
        assert all((r["similarity"] == 1) == (held[r["id"] - clean - 1][1] == 0) for r in found)


def every_so_many(item, run, edit):
    """The item with an edit after each ``run`` words: a word added, or the next one replaced or left out."""
    out = []
    for k, word in enumerate(item.split()):
        if edit == "added":
            out += ["changed", word] if k and k % run == 0 else [word]
        elif k % (run + 1) < run:
            out.append(word)
        elif edit == "replaced":
            out.append("changed")
    return " ".join(out)


def test_evenly_spaced_edits_are_found(spark):
    rng = random.Random(10)
    items = [sentence(rng, n) for n in (6, 8, 9, 12, 15, 40, 59)]
    copies = [(i, every_so_many(items[i], run, edit)) for i in range(len(items)) for run, edit in ((3, "added"), (7, "added"), (7, "replaced"), (7, "missing"))]
    copies += [(i, " ".join([*items[i].split()[:4], "changed", *items[i].split()[5:]])) for i in (1, 2)]  # no five words in a row are left
    texts = [f"{sentence(rng, 50)} {copy} {sentence(rng, 50)}" for _, copy in copies]
    found = decontaminate.find_leaks(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r["id"], r["item_id"]) for r in found) == [(k + 1, i) for k, (i, _) in enumerate(copies)]


def test_result_equals_the_alignment_with_whole_documents(spark):
    rng = random.Random(11)
    common = sentence(rng, 25).split()
    items = [" ".join(rng.choices(common, k=n)) for n in [*range(1, 20), 30, 45]]
    texts = []
    for _ in range(300):
        copy = rng.choice(items).split()
        for _ in range(rng.randint(0, 1 + len(copy) // 3)):
            k = rng.randrange(len(copy) + 1)
            copy[k : k + rng.randint(0, 1)] = rng.choices(common, k=rng.randint(0, 1))
        texts.append(" ".join(rng.choices(common, k=rng.randint(0, 30)) + copy + rng.choices(common, k=rng.randint(0, 30))))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    number = {w: k for k, w in enumerate(common, 1)}
    ids = lambda text: np.array([number[w] for w in text.split()], int)
    scores = {(d, i): decontaminate.alignment(ids(item), ids(text))[0] / (2 * len(item.split())) for d, text in enumerate(texts, 1) for i, item in enumerate(items)}
    for least in (0.8, 0.6):
        found = decontaminate.find_leaks(documents(spark, texts), benchmark, least).collect()
        assert {(r["id"], r["item_id"]): r["similarity"] for r in found} == {k: s for k, s in scores.items() if s >= least}


def test_long_texts_are_split_between_words(monkeypatch):
    rng = random.Random(9)
    text = sentence(rng, 400)
    index = decontaminate.BenchmarkIndex([(1, " ".join(text.split()[200:230]))], 0.8)
    whole = index.numbers(text).tolist()
    monkeypatch.setattr(words, "CHARS_AT_ONCE", 50)
    assert index.numbers(text).tolist() == whole


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_leaks(documents(spark, ["a b c"]), benchmark).collect() == []


def test_word_pairs_are_counted_in_every_document(spark, monkeypatch):
    seen, choose = [], decontaminate.BenchmarkIndex.choose_seeds
    monkeypatch.setattr(decontaminate.BenchmarkIndex, "choose_seeds", lambda index, counts: seen.append(counts) or choose(index, counts))
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert len(decontaminate.find_leaks(documents(spark, ["two three four"] * 50), benchmark, 0.9).collect()) == 0
    assert sorted(seen[0].values()) == [50, 50]
