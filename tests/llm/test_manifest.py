"""The manifest, fill-in-middle forms and sentence pieces against plain loops and the tokenizer's own library."""

import hashlib
import os
import random
import re
import zlib
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from autovalue.llm import fill_in_middle as fim
from autovalue.llm import manifest as mf
from autovalue.llm import sentence_pieces as sp


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root of ``nodes`` and the siblings of each, level by level."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(where):
            start = at // 3 * 3
            paths[leaf].append("".join(n for i, n in enumerate(nodes[start : start + 3], start) if i != at))
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        where = [at // 3 for at in where]
    return nodes[0], ["".join(p) for p in paths]


def plain_leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.mark.parametrize("levels", [7, 2])
def test_every_witness_leads_to_the_root(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(mf, "manifest", partial(mf.manifest, block_levels=levels))
    sizes = {None: 5, "": 1, "a": 100, "é": 28, "b": 3, "Z": 1}
    rows = [(i, f"text\n{i}\n" if i % 7 else None, None if i % 5 else "en", s, i * i) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumn("root", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in mf.document_manifest(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    leaves = {i: plain_leaf((i, s, lang, n, text)) for i, text, lang, s, n in rows}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    inner = {s: plain_tree([leaves[r[0]] for r in rows if r[3] == s]) for s in order}
    root, tops = plain_tree([inner[s][0] for s in order])
    for s, top in zip(order, tops):
        for path, (i, text, lang, _, n) in zip(inner[s][1], (r for r in rows if r[3] == s)):
            r = got[i]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaves[i], inner[s][0], root, digest(path + top))
            assert r.verified == (zlib.crc32(str(i).encode()) % 2 == 1 or text is None) and r.verified == (r.folded_root == root)


def test_repeated_rows_and_empty_tables_have_a_manifest(spark):
    rows = spark.createDataFrame([(1, "a", "x")] * 4 + [(None, None, "y")], "id int, part string, leaf string").withColumn("root", F.lit(1))
    got = mf.manifest(rows, "part", "id").collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1
    assert mf.manifest(rows.limit(0), "part", "id").count() == 0


def plain_form(i, text):
    """(tokens, form, prefix, middle, suffix) by the plain rules."""
    tokens = re.findall(r"(?s)[A-Za-z]+|[^A-Za-z]", text)
    h = hashlib.sha256(f"1:{i}".encode()).hexdigest()
    h = [int(h[j : j + 8], 16) for j in range(0, 32, 8)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90
    parts = ["".join(tokens[x:y]) for x, y in ((0, a), (a, b), (b, None))]
    return len(tokens), "plain" if plain else "spm" if h[3] % 100 < 20 else "psm", *parts


def test_middles_move_behind_the_end_and_back(spark, texts):
    rng = random.Random(5)
    made = [*texts.values(), "a <P> b", "<S", "<" * 50, "é" * 9000, "日本 x" * 3000, "letters" * 4000, " " * 5000, "<M", "S>" * 9]
    made += ["".join(rng.choice(["ab", " ", "é", "\n", "x", "𝄞", "<", "P>"]) for _ in range(rng.randrange(4000))) for _ in range(150)]
    docs = spark.createDataFrame([*enumerate(made), (9999, None)], "doc_id long, text string").withColumn("n", F.lit("clash"))
    out = fim.fill_in_middle(docs).withColumn("back", fim.restored(F.col("output"), F.col("form")))
    for r in out.collect():
        text = r.text or ""
        n, form, prefix, middle, suffix = plain_form(r.doc_id, text)
        cut = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.back) == (n, form, *cut, text)
        assert r.output == {
            "plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"
        }[form]
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_a_passage_falls_into_the_same_chunks_wherever_it_stands():
    rng = np.random.default_rng(1)
    passage = rng.integers(97, 123, 20_000, dtype=np.uint8)
    ends = lambda before: {e - before for e in fim.chunk_ends(np.concatenate([rng.integers(32, 127, before, dtype=np.uint8), passage]))}
    one, two = ends(777), ends(0)
    assert len({e for e in one if e > 5000} ^ {e for e in two if e > 5000}) == 0


def test_piece_ids_equal_the_librarys(spark, odd_docs, texts):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in sp.decode(sp.encode(odd_docs, sp.read_model(), digest_col="hex"), sp.read_model()).collect():
        ids = library.encode(texts[r.doc_id], add_eos=True)
        assert np.frombuffer(r.piece_ids, "<u4").tolist() == ids and r.decoded == library.decode(ids)
        assert r.hex == digest(" ".join(map(str, ids)))
    assert sp.encode(odd_docs.limit(0), sp.read_model()).count() == 0


def test_merges_of_odd_and_very_long_words_equal_the_librarys():
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng, own = random.Random(2), sp.piece_model(sp.read_model())
    pieces = [library.id_to_piece(i).replace(sp.BLANK, " ") for i in range(259, 32000)]
    alphabets = ["ab er", "aeinrst", pieces, "=", "-", " ", ["an"], "\n\x00é日𝄞▁�a", "0123456789abcdef"]
    made = ["".join(rng.choice(rng_letters) for _ in range(n)) for rng_letters in alphabets for n in (1, 2, 5, 17, 70, 400, 401, 3000) for _ in range(6)]
    made += ["a" * 1_200_000, "".join(rng.choices("aeinrst", k=1_200_000)), "".join(rng.choices("aeinrst   ", k=2_500_000))]
    for text, packed in zip(made, own.encode(made)):
        ids = library.encode(text, add_eos=True)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert own.decode(packed) == library.decode(ids)
