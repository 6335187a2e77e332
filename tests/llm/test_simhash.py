import random

import numpy as np
import xxhash

from tests.llm.rows import DOCUMENTS, documents, odd_texts, sentence
from topicflow.llm import simhash


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode()
    for c in b"\t\n\x0b\x0c\r":
        words = words.replace(bytes([c]), b" ")
    words = [w for w in words.split(b" ") if w]
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks, max_bits):
    ids = sorted(marks)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (marks[i] ^ marks[j]).bit_count() <= max_bits and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    texts = odd_texts()
    for _ in range(12):
        base = sentence(rng, 150).split()
        for _ in range(4):
            edited = list(base)
            for k in rng.sample(range(150), rng.choice([0, 1, 1, 3])):
                edited[k] = "edit"
            texts.append(" ".join(edited))
    docs = documents(spark, texts)
    marks = {i + 1: plain_fingerprint(t) for i, t in enumerate(texts)}
    root = plain_groups(marks, 3)
    found = {r["id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.simhash_groups(docs).collect()}
    assert found == {i: (marks[i], root[i]) for i in marks}
    assert len(set(root.values())) < len(set(marks.values())) - 5


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = sentence(random.Random(2), 500)
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "WORDS_AT_ONCE", 7)
    assert simhash.fingerprint(text) == whole == plain_fingerprint(text)


def test_trie_finds_every_near_pair():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 60, dtype=np.uint64)
    bits = np.unique(np.concatenate([centres ^ (np.uint64(1) << np.uint64(int(k))) for k in rng.integers(0, 64, 12)]))
    found = {(int(a), int(b)) for i, j in simhash.near_pairs(bits, np.array([0]), 0, 3) for a, b in zip(i, j)}
    assert found == {(i, j) for i in range(len(bits)) for j in range(i + 1, len(bits)) if int(bits[i] ^ bits[j]).bit_count() <= 3}


def test_crowded_groups_are_dealt_out_again(spark, monkeypatch):
    rng = random.Random(4)
    base = rng.getrandbits(64)
    marks = {n: base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for n in range(1, 150)}
    marks = {n: m for m, n in {m: n for n, m in marks.items()}.items()}
    signed = [(n, m - 2**64 if m >> 63 else m) for n, m in marks.items()]
    monkeypatch.setattr(simhash, "GROUP_ROWS", 5)
    nodes = spark.createDataFrame(signed, "node long, bits long")
    links = [(r["a"], r["b"]) for r in simhash.fingerprint_links(nodes).collect()]
    root = {n: n for n in marks}
    for _ in marks:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert root == plain_groups(marks, 3)


def test_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], DOCUMENTS)).collect() == []
