from collections import defaultdict

import pytest

from tests.llm.rows import DOCUMENTS, documents, odd_texts
from topicflow.llm.line_dedup import WHITE_SPACE, apply_bitmaps, line_bitmaps


def lower(s):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)


@pytest.mark.parametrize("keep_first", [False, True])
def test_kept_lines_equal_a_count_in_plain_python(spark, keep_first):
    texts = odd_texts() + [f"Menu \nown {i}\n\tMENU\r\n\nÉtat\n{'menu' if i % 2 else 'état'}" for i in range(6)]
    texts += ["\n".join(f"line {i}" for i in range(300)), "\n".join(f"LINE {i}" for i in range(0, 300, 2)), "line 7\nline 8\nline 299"]
    where = defaultdict(list)
    for d, text in enumerate(texts):
        for at, line in enumerate((text or "").split("\n")):
            where[lower(line.strip(WHITE_SPACE))].append((d, at))
    gone = {place for key, found in where.items() if key and len({d for d, _ in found}) >= 3 for place in found[keep_first:]}
    docs = documents(spark, texts)
    cut = apply_bitmaps(docs, line_bitmaps(docs, min_documents=3, keep_first=keep_first))
    assert cut.columns == docs.columns + ["n_lines", "n_dropped"]
    for row in cut.collect():
        d = row["doc_id"] - 1
        lines = (texts[d] or "").split("\n")
        kept = [line for at, line in enumerate(lines) if (d, at) not in gone]
        assert (row["text"] or "") == "\n".join(kept)
        assert (row["n_lines"], row["n_dropped"]) == (len(lines), len(lines) - len(kept))


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (1, "a"), (2, "a"), (2, "a\nc")], "doc_id long, text string")
    cut = apply_bitmaps(docs, line_bitmaps(docs, min_documents=2))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in cut.collect()) == [(0, "a\nb"), (1, ""), (2, ""), (2, "c")]
    none = spark.createDataFrame([], DOCUMENTS)
    assert apply_bitmaps(none, line_bitmaps(none)).collect() == []
