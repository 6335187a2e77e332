"""Small made-up documents for the tests, with the odd rows that every operator must bear."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, id string, at int, kept boolean, path string"


def documents(spark, texts, first_id=1):
    """A documents table with extra columns whose names the operators use inside, too."""
    rows = [(first_id + i, t, "en", f"s{i % 3}", len(t or ""), "x", 1, False, "p") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def sentence(rng, words=40):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


def odd_texts():
    rng = random.Random(5)
    text = sentence(rng, 60)
    return [None, "", " ", "\n", "one", "One  TWO", text, text, text + " more", "é ß 日本 🙂\n\tx", "x" * 70000, "word " * 3000, "a\x00b"]
