import random

from sentencepiece import SentencePieceProcessor

from tests.llm.rows import DOCUMENTS, documents, odd_texts
from topicflow.llm.pieces import PieceCodec, decode_tokens, encode_texts


def test_ids_equal_the_librarys_own(piece_model):
    codec, library, rng = PieceCodec(piece_model), SentencePieceProcessor(model_file=piece_model), random.Random(6)
    parts = ["a", "b", "t", "h", "e", " ", "  ", "in", "ing", "\n", "é", "=", "1", "。", "er"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(500)]
    texts += ["".join(rng.choices(parts[:5] + parts[7:9], k=3000)), " " * 40 + "x" + " " * 33, "日本語のテキスト" * 100, "=" * 3000]
    texts += [t or "" for t in odd_texts()]
    for text, ids in zip(texts, codec.encode_all(texts)):
        assert ids.tolist() == library.encode(text)
        assert codec.encode(text).tolist() == ids.tolist()


def test_round_trip(spark, piece_model):
    texts = odd_texts() + ["▁x", "a▁ b", "abc▁", " ▁ ", "\u2028 end "]
    tokens = encode_texts(documents(spark, texts), piece_model)
    assert all(r["restored"] and r["n_tokens"] == len(r["token_ids"]) for r in tokens.collect())
    assert {r["id"]: r["text"] for r in decode_tokens(tokens, piece_model).collect()} == {i + 1: t or "" for i, t in enumerate(texts)}
    assert encode_texts(spark.createDataFrame([], DOCUMENTS), piece_model).collect() == []


def test_common_boundaries_are_committed_early(piece_model):
    codec = PieceCodec(piece_model)

    class Endless(str):
        def __len__(self):
            return 10**9

    stream = codec.stream(Endless("abcdefghij" * 5000))
    assert len([next(stream) for _ in range(2000)]) == 2000
