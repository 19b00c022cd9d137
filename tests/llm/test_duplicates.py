"""Copies, near copies and repeated passages against plain loops over the same texts."""

import re
import tracemalloc
from functools import partial

import numpy as np

from autovalue.llm.byte_repeats import COVER, PERIOD, remove_repeated_bytes
from autovalue.llm.components import components
from autovalue.llm.exact_dedup import exact_duplicates
from autovalue.llm.near_duplicates import near_duplicates, shingle_sets
from autovalue.llm.quality import text_features
from autovalue.llm.word_repeats import remove_repeats

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_the_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_exact_copies_keep_the_longest_then_first(odd_docs, texts):
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t) for i, t in texts.items()}
    for r in exact_duplicates(odd_docs, digest=True).collect():
        group = [i for i in texts if bare[i] == bare[r.id]]
        best = min(group, key=lambda i: (-len(texts[i]), i))
        assert (r.keep_id, r.group_size, r.kept) == (best, len(group), best == r.id)


def test_near_copies_share_a_component(odd_docs, texts):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in texts.items():
        w = WORDS.findall(t.translate(fold))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = {r.doc: (r.n_shingles, r.component) for r in near_duplicates(odd_docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_passages_of_earlier_documents_go(odd_docs, texts):
    seen, expected = {}, {}
    for i, t in sorted(texts.items()):
        w, gone = WORDS.findall(t), set()
        for s in range(len(w) - 12):
            if seen.setdefault(tuple(w[s : s + 13]), i) < i:
                gone.update(range(s, s + 13))
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert {r.doc: tuple(r)[1:] for r in remove_repeats(odd_docs).collect()} == expected


def test_repeated_bytes_go_wherever_they_stand(odd_docs, texts):
    raw = {i: t.encode() for i, t in texts.items()}
    times = {}
    for t in raw.values():
        for s in range(len(t) - 199):
            times[t[s : s + 200]] = times.get(t[s : s + 200], 0) + 1
    for r in remove_repeated_bytes(odd_docs).collect():
        t, gone = raw[r.doc], set()
        for s in range(len(t) - 199):
            if times[t[s : s + 200]] > 1:
                gone.update(range(s, s + 200))
        runs = sum(1 for j in gone if j - 1 not in gone)
        left = bytes(c for j, c in enumerate(t) if j not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(t), len(gone), runs, left)


def test_empty_tables_give_empty_results(odd_docs):
    none = odd_docs.limit(0)
    for run in (exact_duplicates, near_duplicates, remove_repeats, remove_repeated_bytes):
        assert run(none).count() == 0


def test_every_row_counts_where_ids_are_missing_or_repeated(spark):
    """The long passage is made up of letters and numbers of its own, so that it repeats only where a row holds it."""
    passage = " ".join(f"w{i}" for i in range(80))
    size = len(passage)
    rows = [(7, passage), (7, passage), (7, "other words"), (3, passage + " end"), (None, passage), (None, None), (-2, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    removed = sorted((r.doc or 0, r.n_words, r.n_removed) for r in remove_repeats(docs).collect())
    assert removed == [(-2, 1, 0), (0, 0, 0), (0, 80, 80), (3, 81, 0), (7, 2, 0), (7, 80, 80), (7, 80, 80)]
    left = sorted((r.doc or 0, r.n_removed, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect())
    assert left == [(-2, 0, b"x"), (0, 0, b""), (0, size, b""), (3, size, b" end"), (7, 0, b"other words"), (7, size, b""), (7, size, b"")]
    groups = sorted(((r.doc or 0, r.n_shingles, r.component) for r in near_duplicates(docs).collect()), key=str)
    assert groups == sorted([(-2, 1, -2), (0, 0, None), (0, 76, 3), (3, 77, 3), (7, 1, 7), (7, 76, 3), (7, 76, 3)], key=str)


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(1, 40).selectExpr("id as a", "id - 1 as b")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(40)}


def test_a_very_long_text_takes_little_more_than_its_own_size():
    """Peak memory, by the interpreter's own count, of features and shingles of a text of 32 MB."""
    words = np.random.default_rng(3).integers(97, 123, 32 << 20, dtype=np.uint8)
    words[::7] = 32
    ends = np.array([0, len(words)])
    for work in (text_features, partial(shingle_sets, size=5)):
        tracemalloc.start()
        work(words, ends)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 450 << 20


def test_texts_are_shuffled_once(odd_docs, capsys):
    found = remove_repeated_bytes(odd_docs)
    found.collect()
    found.explain()
    final = capsys.readouterr().out.split("Initial Plan")[0]
    assert "REPARTITION_BY_COL" in final and "ReusedExchange" in final
