"""The text operators against plain statements of what they compute, on rows made up for these tests."""

import hashlib
import os
import re
import time
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from nunatak.llm import decontamination, mixing, quality_classifier, quality_rules, repeated_strings
from nunatak.llm import simhash_dedup, spans, substring_dedup, token_counts, url_filters
from nunatak.llm.components import connected_components
from nunatak.session import reliable_checkpoint

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, bits int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
RNG = np.random.default_rng(3)


def prose(n, salt=0):
    r = np.random.default_rng(n * 1000 + salt)
    return " ".join("".join(r.choice(list("abcdefghij"), r.integers(2, 9))) for _ in range(n))


PASSAGE, LONG = prose(60), prose(9000)
TEXTS = [
    prose(40), prose(40), None, "", " \n\t ", "one", "one two", PASSAGE, prose(30, 1) + "\n" + PASSAGE, PASSAGE.upper(), LONG, LONG + " tail",
    "same line of words here\n" * 6, prose(80, 2) + "\x00é中" + PASSAGE[:150], "a b c d e f g h " * 9, "ß" * 300, "a" * 500, f"{prose(25, 4)}\n{prose(25, 5)}\n{PASSAGE}",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", i, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def odd(spark):
    """No ids, repeated rows and nulls everywhere."""
    return spark.createDataFrame([(None,) * 7, (None, PASSAGE, None, None, None, None, None), (1, PASSAGE, "en", "a", 1, "", 2), (1, PASSAGE, "en", "a", 1, "", 2)], SCHEMA)


def test_rules_measure_like_plain_python(docs):
    for r in quality_rules.ledger(docs).collect():
        text = r.doc.text or ""
        w = WORD.findall(text)
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        seen, covered = Counter(windows), set()
        for i, x in enumerate(windows):
            covered.update(range(i, i + 8) if seen[x] > 1 else ())
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert bool(r.failures & 1) == (len(w) < 20)


def test_ablation_counts_what_only_one_rule_removes(docs):
    rows = quality_rules.ledger(docs)
    found = {r.rule: r for r in quality_rules.ablation(rows, quality_rules.POLICIES["1"]).collect()}
    failures = [r.failures & 3 for r in rows.collect()]
    assert found["few_words"].n_failed == sum(f & 1 for f in failures)
    assert found["repeated_windows"].n_only == sum(f == 2 for f in failures)


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (7, 8), (8, 7), (6, 6), (None, 2)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(4, 3), (5, 3), (9, 3), (8, 7)}
    assert connected_components(links.limit(0)).count() == 0


def test_near_fingerprints_are_all_linked(spark):
    base = RNG.integers(0, 1 << 64, 30, np.uint64)
    flips = [np.uint64(1 << int(a) | 1 << int(b)) for a, b in RNG.integers(0, 64, (500, 2))]
    bits = np.unique(np.r_[base, [base[i % 30] ^ f for i, f in enumerate(flips)]])
    label = list(range(len(bits)))
    for i in range(len(bits)):
        for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 2):
            a, b = label[i], label[j]
            label = [min(a, b) if x in (a, b) else x for x in label]
    rows = spark.createDataFrame([(int(b.view(np.int64)), i) for i, b in enumerate(bits)], "bits long, node long")
    got = {r.node: r.component for r in connected_components(simhash_dedup.near_links(rows, 2)).collect()}
    assert [got.get(i, i) for i in range(len(bits))] == label


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = PASSAGE.split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash_dedup.fingerprint(PASSAGE.upper()) % (1 << 64) == want


def test_near_duplicates(docs, odd):
    got = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(docs).collect()}
    assert got[9] == got[7] == 7 and got[11] == got[10] == 10 and got[2] == got[3] == got[4] == 2
    assert simhash_dedup.first_of_groups(odd).columns == odd.columns


def test_repeated_rows_stay_once(spark):
    rows = [(1, PASSAGE), (1, PASSAGE), (2, PASSAGE), (3, LONG), (None, LONG), (None, TEXTS[0]), (None, TEXTS[0]), (None, prose(50, 5))]
    got = simhash_dedup.first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, PASSAGE), (3, LONG), (None, TEXTS[0]), (None, prose(50, 5))]))


def test_repeated_strings_match_brute_force(docs):
    seen, want = set(), {}
    for i, t in enumerate(TEXTS):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        want[i] = sum(gone), hashlib.sha256(bytes(x for x, g in zip(data, gone) if not g)).hexdigest()
    got = spans.without(docs, repeated_strings.repeated_strings(docs)).collect()
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in got} == want


def test_chunks_meet_again_after_an_insertion(docs):
    data = LONG.encode()
    a, b = ({*zip(*substring_dedup.chunks(d)[:2])} for d in (data, data[:5000] + b"new" + data[5000:]))
    assert len(a - b) <= 3
    _, _, start, end = substring_dedup.chunks(data)
    assert start[0] == 0 and end[-1] == len(data) and (start[1:] == end[:-1]).all()
    kept = {r.doc_id: r for r in substring_dedup.without_repeated_passages(docs).collect()}
    assert kept[11].n_removed > 0.9 * len(LONG) and kept[7].n_removed == 0 and kept[8].n_removed > 150
    assert kept[0].kept == TEXTS[0]


def test_short_copies_of_whole_texts_are_removed(spark):
    rows = [(1, "a short text"), (2, "a short text"), (3, "a short text, longer")]
    got = substring_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept for r in got} == {1: rows[0][1], 2: "", 3: rows[2][1]}


def test_stored_steps_leave_no_shuffle_files(spark):
    roots = (os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")).split(",")
    files = lambda: {x for root in roots for x in Path(root).glob("**/blockmgr-*/*/shuffle_*")}
    before = files()
    rows = reliable_checkpoint(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    ends = time.monotonic() + 20
    while files() - before and time.monotonic() < ends:
        time.sleep(0.2)
    assert not files() - before
    assert rows.count() == 7


def test_benchmark_passages(docs, odd, spark):
    items = spark.createDataFrame([(1, PASSAGE), (2, "one two"), (3, None), (4, prose(50, 77))], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()}
    assert got == {(7, 1), (8, 1), (9, 1), (17, 1), (6, 2)}
    assert {r.doc_id for r in decontamination.decontaminated(docs, items).collect()} == set(range(len(TEXTS))) - {6, 7, 8, 9, 17}
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens_match_the_library(docs, spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(99, "a<|endoftext|> b   c<|endoftext|>")], "doc_id long, text string"))
    for r in more.select("text", token_counts.n_tokens(spark, F.col("text"), path).alias("n")).collect():
        assert r.n == len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_mix_takes_what_each_source_owes(docs, odd):
    sizes = docs.select("doc_id", "source", mixing.n_words().alias("size"))
    rows = mixing.training_positions(sizes).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size and r.target <= 3 * r.source_size + 1e-6 and all(0 <= p <= 1 for p in r.positions)
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert sorted(map(str, rows)) == sorted(map(str, mixing.training_positions(sizes.repartition(3)).collect()))
    assert mixing.in_training_order(odd).count() >= 1
    assert mixing.training_positions(sizes.limit(0)).count() == 0


def test_url_rules_and_links(spark):
    link = '<a href="http://{}/x">'.format
    rows = [
        (1, "HTTP://A.Example.NET/en/1?x", None), (2, "http://a.example.net/de", None), (3, "https://b.example.com/de/", link("a.example.net")), (4, None, None),
        (5, "no address", ""), (6, "http://farm.org", link("bad.net")), (7, "http://x.org/fr/a#b", link("good.com")), (8, "http://good.com/", ""), (9, "http://bad.net/q", ""),
    ]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.filtered_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("a.example.net", "/de", "net/", "block"), 3: ("b.example.com", "/de/", "example.com/de/", "block"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("farm.org", "", None, "block"), 7: ("x.org", "/fr/a", "org/fr/", "allow"), 8: ("good.com", "/", None, "allow"), 9: ("bad.net", "/q", "net/", "block"),
    }


def test_classifier_on_held_out_documents(spark):
    r = np.random.default_rng(5)
    rows, labels = [], []
    for i in range(600):
        bad, toxic = r.random() < 0.3, r.random() < 0.2
        text = prose(60, i) + (" vileword" if toxic else "") + (" | | | | | | | |" if bad else "")
        rows.append((i, text, "en", "junk" if bad and i % 2 else f"s{i % 4}", len(text)))
        labels.append((i, int(not bad), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    known = spark.createDataFrame(labels[::2], "doc_id long, quality int, toxic int")
    got = {x.doc.doc_id: x.kept for x in quality_classifier.scored(docs, known).collect()}
    assert np.mean([got[i] == bool(q and not t) for i, q, t in labels[1::2]]) > 0.95
    assert quality_classifier.scored(docs.limit(5), known.limit(0)).count() == 5
    clashing = docs.withColumns({"quality": F.lit("x"), "toxic": F.lit(7), "held": F.lit(None)})
    again = quality_classifier.scored(clashing, known)
    assert {x.doc.doc_id: x.kept for x in again.collect()} == got and again.select("doc.*").columns == clashing.columns


def test_classifier_learns_from_every_document_without_a_label(spark):
    junk = F.col("doc_id") % 2 == 0
    ids = spark.range(11_000).select(F.col("id").alias("doc_id"))
    late = ids.where("doc_id >= 400").orderBy(F.xxhash64(F.lit(11), "doc_id").desc()).limit(500).withColumn("late", F.lit(True))
    text = F.concat_ws(" ", F.lit("some plain words"), F.when(junk & F.col("late"), "lateword"))
    docs = ids.join(late, "doc_id", "left").select("doc_id", text.alias("text"), F.lit("en").alias("lang"), F.when(junk, "junk").otherwise("good").alias("source"), F.lit(30).alias("n_chars"))
    labels = ids.where("doc_id < 400").select("doc_id", F.when(junk, 0).otherwise(1).alias("quality"), F.lit(0).alias("toxic"))
    assert quality_classifier.train(docs, labels)["quality"].views["text"].weights[crc32(b"lateword")] < 0


def test_pipeline_runs_on_odd_rows(spark, docs, odd, data_dir):
    for rows in (docs.select("doc_id", "text", "lang", "source", "n_chars"), odd.drop("words", "bits"), odd.drop("words", "bits").limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, rows, os.path.join(data_dir, "sf0.001"))
            assert out.columns[:5] == rows.columns, name
            out.count()


def test_regressions_read_no_more_partitions_than_run_at_once(spark):
    lessons = spark.range(200, numPartitions=100).selectExpr("id % 2 as task", "array(cast(id % 3 as short)) as columns", "1D as label", "2D as weight")
    examples = quality_classifier._examples(lessons, 1, 3)
    assert examples.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism and examples.count() == 100
