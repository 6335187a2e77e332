import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_texts, sentence
from topicflow.llm import packing


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed(df, ranks, **options):
    """{id: its ids, put together from its pieces}, {sequence: its length}; checks that pieces and sequences have no gaps."""
    docs, sequences = {}, {}
    for r in packing.pack_documents(df, ranks, **options).collect():
        assert len(r["ids"]) == 4 * r["length"] > 0
        docs.setdefault(r["id"], []).append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in [*docs.values(), *sequences.values()]:
        at = 0
        for part in sorted(parts):
            assert part[0] == at
            at += part[1] if isinstance(part[1], int) else len(part[1])
        assert len(part) == 2 or {p[2] for p in parts} == {at}
    return {k: sum((p[1] for p in sorted(v)), []) for k, v in docs.items()}, {k: sum(p[1] for p in v) for k, v in sequences.items()}


def test_ids_equal_the_tokenizer_and_padding_is_small(spark, ranks, reference):
    rng = random.Random(21)
    texts = odd_texts() + [sentence(rng, int(rng.lognormvariate(4.5, 1))) for _ in range(1500)]
    docs, sequences = packed(documents(spark, texts).repartition(2), ranks)
    assert docs == {n: reference.encode(t or "", add_special_tokens=False).ids + [0] for n, t in enumerate(texts, 1)}
    assert max(sequences.values()) <= 1024
    assert sum(sequences.values()) > 0.95 * 1024 * len(sequences)


def test_long_texts_are_encoded_in_parts(spark, ranks, reference, monkeypatch):
    monkeypatch.setattr(packing, "CHARS_AT_ONCE", 50)
    rng = random.Random(22)
    encoder = packing.load_encoder(ranks)
    for _ in range(300):
        text = "".join(rng.choice([" ", "  ", "\n", " a", "é", "'s", "12", "!", "word", "🙂", "́"]) for _ in range(400))
        assert packing.encode(encoder, text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_control_strings_are_ordinary_text(ranks):
    encoder = packing.load_encoder(ranks)
    text = "a <|endoftext|> b"  # made up to look like the end of a document
    assert 50256 not in packing.encode(encoder, text) and encoder.decode(packing.encode(encoder, text).tolist()) == text


def test_windows_hold_everything_and_are_near_equal():
    rng = random.Random(23)
    for _ in range(200):
        sizes = [rng.randint(1, 100) for _ in range(rng.randint(1, 80))]
        found = packing.fill_windows(sizes, 100)
        assert sorted(k for _, members in found for k in members) == list(range(len(sizes)))
        assert all(total == sum(sizes[k] for k in members) <= 100 for total, members in found)
    found = packing.near_equal_windows([rng.randint(1, 100) for _ in range(2000)], 10)
    assert found[0][0] - found[-1][0] <= 2
    assert packing.fill_windows([], 100) == []


def test_repeated_ids_other_lengths_and_no_rows(spark, ranks):
    df = documents(spark, ["a b c d e f g"] * 3).selectExpr("cast(null as string) as doc_id", "text")
    rows = packing.pack_documents(df, ranks, max_tokens=4, end_id=7).collect()
    assert sorted(r["length"] for r in rows) == [4] * 6 and {r["id"] for r in rows} == {None}
    assert packing.pack_documents(df.where("false"), ranks).collect() == []
