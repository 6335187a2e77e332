import random

from topicflow.llm import chat

TURNS = "conv_id long, turn long, role string, text string, formatted string"


def test_round_trip_with_control_strings_in_texts(spark, monkeypatch):
    monkeypatch.setattr(chat, "BYTES_AT_ONCE", 200)  # so that segments are copied in several steps
    rng = random.Random(10)
    marks = ["<|end|>\n", "<|assistant|>\n", "\\", "<", "|", ">", "é", "🙂", "\n", "<\\|", "|\\>", "word "]
    rows = []  # made-up turns that try to break out of the template
    for conv in range(60):
        for turn in range(rng.randint(1, 6)):
            text = rng.choice([None, "", "".join(rng.choices(marks, k=rng.randint(1, 300)))])
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", None, "a|>\nb", "|", "<"]), text, "x"))
    rows += [(3, None, "assistant", "no turn number", "x"), (None, 1, "user", "no conversation", "x")]
    rng.shuffle(rows)
    chats = chat.format_chats(spark.createDataFrame(rows, TURNS).repartition(3))
    expected = {}
    for conv, _, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        expected.setdefault(conv, []).append((role or "", text or ""))
    found = {r["conv_id"]: r for r in chat.read_chats(chats).collect()}
    assert {c: [tuple(t) for t in r["turns"]] for c, r in found.items()} == expected
    assert {c: r["learnt"] for c, r in found.items()} == {c: [t for role, t in turns if role == "assistant"] for c, turns in expected.items()}
    assert {r["conv_id"]: (r["n_turns"], len(r["formatted"])) for r in chats.collect()} == {c: (len(expected[c]), r["formatted_chars"]) for c, r in found.items()}


def test_conversations_that_span_arrow_batches(spark):
    rows = [(c, t, "assistant", f"{c} {t}", "x") for c in range(5) for t in range(50)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = chat.format_chats(spark.createDataFrame(rows, TURNS)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r["conv_id"]: r["n_turns"] for r in found} == dict.fromkeys(range(5), 50)


def test_empty_table(spark):
    assert chat.read_chats(chat.format_chats(spark.createDataFrame([], TURNS))).collect() == []
