"""Byte-pair encoding and decoding by speculation.

A word is first cut greedily into its longest known tokens.  Such a cut is what
merging would give exactly when every adjacent pair of tokens stays apart when
merged on its own, so all adjacent pairs of a batch's new words are looked up at
once in a growing table of checked pairs.  Only words with a failing pair are
merged step by step.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue.llm.tables import table

#: Words remembered per Python worker; those not met for longest are forgotten.
MAX_KNOWN_WORDS = 400_000
#: Checked token pairs remembered per Python worker before it starts over.
MAX_KNOWN_PAIRS = 1_500_000
#: Characters of text whose new words are encoded together.
GROUP_CHARS = 1_000_000
#: Rows decoded together.
DECODED_ROWS = 500
#: Rank of a pair that no merge joins.
NEVER = 1 << 60


def byte_letters() -> dict[int, str]:
    """The printable letter standing for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all others for the
    characters from U+0100 on, in order.
    """
    own = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordTokenizer:
    """A lower-casing word tokenizer read from the JSON text of a ``tokenizers`` file.

    It covers files with a BPE model with an end-of-word suffix, the split
    pattern kept as matches, NFC and lower case as normalisation, and special
    tokens that are found in the text as given.
    """

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        pattern = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = [""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.letters = byte_letters()
        self.longest = max(map(len, self.ids))
        self.own = {t for t in self.ids if self._merge(self._symbols(t)) == [t]}
        self.pairs, self.apart = np.zeros(0, np.int64), np.zeros(0, bool)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _symbols(self, token: str) -> list[str]:
        """A token's letters, the end-of-word suffix joined to the last."""
        if token.endswith(self.suffix) and len(token) > len(self.suffix):
            bare = token[: -len(self.suffix)]
            return [*bare[:-1], bare[-1] + self.suffix]
        return list(token)

    def _merge(self, symbols: list[str]) -> list[str]:
        """Join the adjacent pair of lowest rank, leftmost first, until none is known."""
        rank = self.ranks.get
        ranks = [rank(pair, NEVER) for pair in zip(symbols, symbols[1:])]
        while ranks and (least := min(ranks)) != NEVER:
            at = ranks.index(least)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((symbols[at - 1], symbols[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank((symbols[at], symbols[at + 1]), NEVER)
        return symbols

    def _greedy(self, word: str) -> list[int] | None:
        """Ids of the longest tokens from left to right; None where no token fits."""
        out, at, n = [], 0, len(word)
        end = n + len(self.suffix)
        full = word + self.suffix
        while at < n:
            if full[at:] in self.own:
                return [*out, self.ids[full[at:]]]
            for stop in range(min(n - 1, at + self.longest), at, -1):
                if word[at:stop] in self.own:
                    out.append(self.ids[word[at:stop]])
                    at = stop
                    break
            else:
                return None
        return out if at == end else None

    def _check_pairs(self, pairs: np.ndarray) -> np.ndarray:
        """For pairs (left * size + right): whether merging leaves the two tokens apart."""
        size = len(self.tokens)
        if len(self.pairs) > MAX_KNOWN_PAIRS:
            self.pairs, self.apart = self.pairs[:0], self.apart[:0]
        pairs, back = np.unique(pairs, return_inverse=True)
        fresh = np.setdiff1d(pairs, self.pairs, assume_unique=True)
        if len(fresh):
            apart = []
            for left, right in zip((fresh // size).tolist(), (fresh % size).tolist()):
                a, b = self.tokens[left], self.tokens[right]
                apart.append(self._merge([*a, *self._symbols(b)]) == [a, b])
            merged = np.concatenate([self.pairs, fresh])
            order = np.argsort(merged, kind="stable")
            self.pairs, self.apart = merged[order], np.concatenate([self.apart, np.array(apart, bool)])[order]
        return self.apart[np.searchsorted(self.pairs, pairs)][back]

    def learn(self, words: set[str]) -> None:
        """Encode words not met before."""
        if len(self.known) > MAX_KNOWN_WORDS // 2:
            self.older, self.known = self.known, {}
        words = words.difference(self.known)
        met = words.intersection(self.older)
        self.known.update((w, self.older[w]) for w in met)
        words -= met
        spelled = [(w, "".join(map(self.letters.__getitem__, w.encode()))) for w in words]
        if not spelled:
            return
        cuts = [self._greedy(s) for _, s in spelled]
        sizes = np.array([len(c) if c else 0 for c in cuts])
        flat = np.array([i for c in cuts if c for i in c], np.int64)
        of = np.repeat(np.arange(len(cuts)), sizes)
        inner = of[1:] == of[:-1]
        pairs = flat[:-1][inner] * len(self.tokens) + flat[1:][inner]
        good = sizes > 0
        if len(pairs):
            good[of[1:][inner][~self._check_pairs(pairs)]] = False
        for (word, letters), cut, fine in zip(spelled, cuts, good.tolist()):
            if not fine:
                cut = [self.ids[t] for t in self._merge(self._symbols(letters + self.suffix)) if t in self.ids]
            self.known[word] = np.array(cut, "<u4").tobytes()

    def _parts(self, text: str) -> list[list[str]]:
        """The words of ``text``, in runs; a special token is a run of its own."""
        runs = []
        for part in self.cuts.split(text) if self.cuts and "<" in text else (text,):
            if part in self.special:
                runs.append([part])
                continue
            # Capital sigma has one lower-case form here, wherever it stands in a word.
            plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
            runs.append(self.words.findall(plain.lower()))
        return runs

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._parts(text) for text in texts]
        self.learn({word for runs in split for run in runs for word in run}.difference(self.special))
        of = self.known.__getitem__
        return [
            b"".join(
                self.special[run[0]].to_bytes(4, "little") if run and run[0] in self.special else b"".join(map(of, run))
                for run in runs
            )
            for runs in split
        ]

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` joined by a space, as these vocabularies have no decoder of their own."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def tokenizer(spec: str) -> WordTokenizer:
    """The tokenizer of ``spec``, kept with what it has learned for the life of the Python worker."""
    return WordTokenizer(spec)


def read_spec(path: str | None = None) -> str:
    """A tokenizer file's text; the default is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.

    The driver reads it and sends it along, so executors need no such file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts as strings, about ``GROUP_CHARS`` characters at a time; NULL is empty."""
    group, chars = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        chars += len(group[-1])
        if chars >= GROUP_CHARS:
            yield group
            group, chars = [], 0
    yield group


def encode(
    docs: DataFrame, spec: str, text_col: str = "text", ids_col: str = "token_ids", decoded_col: str | None = None
) -> DataFrame:
    """``docs`` with the token ids of each text, packed as little-endian unsigned 32-bit integers.

    ``decoded_col`` names a column for the text the ids decode to, made in the
    same pass.  NULL text counts as empty and has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    @F.arrow_udf("ids binary, decoded string")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = tokenizer(shared.value)
        for texts in batches:
            for group in _groups(texts):
                ids = own.encode(group)
                decoded = map(own.decode, ids) if decoded_col else [None] * len(ids)
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.binary()), pa.array(list(decoded), pa.string())], ["ids", "decoded"]
                )

    made = docs.withColumn("__tokens", tokens(F.col(text_col))).withColumn(ids_col, F.col("__tokens.ids"))
    return (made.withColumn(decoded_col, F.col("__tokens.decoded")) if decoded_col else made).drop("__tokens")


def decode(encoded: DataFrame, spec: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text its packed token ids stand for; NULL ids give empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(spec)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = tokenizer(shared.value)
        for ids in batches:
            parts = (ids.slice(at, DECODED_ROWS) for at in range(0, len(ids) or 1, DECODED_ROWS))
            yield pa.concat_arrays([pa.array([own.decode(i.as_py() or b"") for i in part], pa.string()) for part in parts])

    return encoded.withColumn(text_col, text(F.col(ids_col)))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    spec = read_spec()
    encoded = encode(table(spark, data_dir, "documents").select("doc_id", "text"), spec, decoded_col="decoded")
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
