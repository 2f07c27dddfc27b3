"""MinHash groups, lexical search and token alignment against plain statements of what they return."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from nunatak.llm import lexical_search, minhash_dedup, token_alignment

WORDS = "ice snow melt river basin flow of the and in core field layer thick thin cold warm wind rock bed".split()


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def changed(text, *places):
    words = text.split(" ")
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


def families(rows):
    """Smallest reachable id of each (id, text), by comparing all pairs."""
    found = {}
    for i, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        found[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    name = {i: i for i in found}
    for a in found:
        for b in found:
            if a < b and found[a] and 100 * len(found[a] & found[b]) >= 85 * len(found[a] | found[b]) and name[a] != name[b]:
                x, y = sorted((name[a], name[b]))
                name = {i: x if n == y else n for i, n in name.items()}
    return {i: (len(found[i]), name[i], name[i] == i) for i in found}


def neighbours(docs, items, top=50):
    """Ranked documents of each item, term by term."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
    counts = {i: Counter(terms(t)) for i, t in docs}
    n_docs, total = sum(map(bool, counts.values())), sum(map(Counter.total, counts.values()))
    held = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 50 + 50 * c.total() * n_docs // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return out


def alignments(rows, folder):
    """Measures of each (id, text), token by token, with the vocabularies' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from nunatak.llm.token_counts import byte_letters

    a_side, b_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a_side.encode_special_tokens = True
    byte = {c: bytes([k]) for k, c in enumerate(byte_letters())}
    piece = lambda k: bytes([int(b_side.id_to_piece(k)[3:5], 16)]) if b_side.is_byte(k) else b_side.id_to_piece(k).replace("▁", " ").encode()
    links, sides = {}, {}
    for i, text in rows:
        a = [(k, b"".join(map(byte.get, a_side.id_to_token(k)))) for k in a_side.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(k, piece(k)) for k in b_side.encode(text)] if text else []
        if not text or {b"".join(t for _, t in side) for side in (a, b)} != {(" " + text).encode()}:
            a = b = []
        ends = []
        for side in (a, b):
            at, place = 0, {}
            for n, (k, t) in enumerate(side):
                at += len(t)
                place[at] = (n, k)
            ends.append(place)
        common = sorted(ends[0].keys() & ends[1].keys())
        links[i] = [(ends[0][e][1], ends[1][e][1]) for e in common]
        cuts = [(-1, -1), *((ends[0][e][0], ends[1][e][0]) for e in common)]
        ids = lambda side, x, y: ",".join(str(k) for k, _ in side[x + 1 : y + 1])
        sides[i] = (len(a), len(b), ";".join(f"{ids(a, p[0], q[0])}|{ids(b, p[1], q[1])}" for p, q in zip(cuts, cuts[1:])))
    count = Counter(x for found in links.values() for x in found)
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return {
        i: (n_a, n_b, len(links[i]), len(links[i]), sum(count[x] == most[x[1]] for x in links[i]), sum(count[x] for x in links[i]), hashlib.sha256(text.encode()).hexdigest() if text else "")
        for i, (n_a, n_b, text) in sides.items()
    }


BASE, LONG = prose(80, 1), prose(3000, 2)
TEXTS = [
    BASE, BASE, BASE.upper(), changed(BASE, 0), changed(BASE, 0, 79), changed(BASE, 40, 41, 42), changed(BASE, 30, 60), LONG, changed(LONG, 5, 500, 1500), "two words", "Two\twords",
    "", None, " \n ", "one", "é É ß 漢字 a\x1cb\x85c", "a  b", "a <|endoftext|> b </s>", prose(81, 3), "it's 2024, isn't it?", "ice ice ice", " ice _ snow-melt",
]
ROWS = [(k, t) for k, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string")


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, missing ids and columns whose names the operators could use themselves."""
    rows = [(1, BASE, 1, 1), (1, BASE, 1, 1), (None, BASE, 1, 1), (None, None, None, None), (2, changed(BASE, 0), 2, 2), (None, "alone here", 3, 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, component long")


def test_families(docs, odd):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.component_id == r.doc_id) for r in minhash_dedup.near_duplicates(docs).collect()}
    assert got == families(ROWS)
    assert {r.doc_id for r in minhash_dedup.first_of_families(docs).collect()} == {i for i, (_, _, kept) in got.items() if kept}
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in minhash_dedup.near_duplicates(odd).collect())
    assert got == [(0, 0), (0, 0), (0, 1), (1, 1), (1, 1), (2, 1)]
    assert minhash_dedup.first_of_families(odd).columns == odd.columns
    assert minhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_a_chain_of_near_texts_is_one_family(spark):
    rows = [(k, changed(LONG, *range(0, 40 * k, 8))) for k in range(30)]
    got = {r.doc_id: r.component_id for r in minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: name for i, (_, name, _) in families(rows).items()} and len(set(got.values())) < 5


def test_ranked_documents(docs, odd, spark, monkeypatch):
    items = [(1, BASE), (2, "snow melt Ice"), (3, None), (4, "nowhere"), (5, "ice core of the 漢字"), (6, "ICE"), (7, "the ice bed"), (8, "the ice of the bed"), (9, "the ice bed and wind")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    run = lambda top: sorted(map(tuple, lexical_search.best_documents(docs, asked, top).collect()))
    assert run(50) == neighbours(ROWS, items) and run(2) == neighbours(ROWS, items, 2)
    monkeypatch.setattr(lexical_search, "QUERIES", 4)
    assert run(3) == neighbours(ROWS, items, 3)
    assert {r.doc_id for r in lexical_search.best_documents(odd, asked).collect()} == {1, 2}
    assert lexical_search.best_documents(docs.limit(0), asked).count() == lexical_search.best_documents(docs, asked.limit(0)).count() == 0


def test_shared_sums():
    r = np.random.default_rng(3)
    queries = [set(r.choice(60, r.integers(0, 40), replace=False, p=np.arange(1, 61) / 1830).tolist()) for _ in range(50)]
    sums = lexical_search.SharedSums.of(queries, 60)
    value = r.integers(0, 1000, (7, 60))
    doc, term = np.indices(value.shape)
    got = sums.totals(doc.ravel(), term.ravel(), value.ravel(), 7)
    assert got.tolist() == [[int(sum(row[list(q)])) for row in value] for q in queries]
    assert sums.pairs and sum(map(len, sums.queries)) + len(sums.pairs) < 0.7 * sum(map(len, queries))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_alignment(docs, odd):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f, open(f"{folder}/piece_bpe_32k.model", "rb") as g:
        files = f.read(), g.read()
    digest = lambda groups: hashlib.sha256(groups).hexdigest() if groups else ""
    assert {r[0]: tuple(r)[1:] for r in token_alignment.alignment(docs, *files, digest).collect()} == alignments(ROWS, folder)
    assert token_alignment.alignment(odd, *files).count() == 6 and token_alignment.alignment(docs.limit(0), *files).count() == 0
    pairs = token_alignment.token_pairs(token_alignment.aligned_texts(docs, *files), 32000).collect()
    assert {r.b for r in pairs} == {r.b for r in pairs if r.best}


def test_blocks_of_a_common_key_are_compared_in_parts(monkeypatch):
    import pyarrow as pa

    from nunatak.llm import repeated_strings

    monkeypatch.setattr(repeated_strings, "BLOCKS", 4)
    keys = [1] * 3 + [2] * 11 + [3] * 6  # equal strings always have one key
    rows = [(key, k, 0, 150, f"{prose(14, 10 * key + k % 3)}{k % 2}{prose(30, 90 + key)}".encode()[:150]) for k, key in enumerate(keys)]
    batches = pa.Table.from_pylist([dict(zip(("key", "doc_id", "start", "size", "data"), r)) for r in rows]).to_batches(max_chunksize=3)
    gone, first = defaultdict(set), {}
    for r in sorted((r for b in repeated_strings._compared(batches) for r in b.to_pylist()), key=lambda r: (r["doc_id"], r["start"])):
        if r["known"] or first.setdefault((r["key"], r["other"]), r) is not r:
            gone[r["doc_id"]].update(range(r["start"], r["end"]))
    want, seen = defaultdict(set), set()
    for key, doc, _, _, data in rows:
        for k in range(51):
            if (key, data[k : k + 100]) in seen:
                want[doc].update(range(k, k + 100))
            seen.add((key, data[k : k + 100]))
    assert gone == want and len(want) > 4
