"""Encoding and decoding with a SentencePiece byte-pair model by vectorised merge rounds.

The symbols of all new words of a batch lie in one flat array.  Each round finds
the best pair of every word, merges it in all words at once and compacts the
arrays; words without a known pair leave.  Within a word the result is that of
merging one pair at a time, best score first and leftmost among equals.

In a very long word one merge a round would take too many rounds.  No piece is
longer than a known number of characters, so what lies further off than twice
that cannot change which pair is merged next at a place: every pair that is the
best one within this reach is merged in the same round.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from autovalue.llm.tables import table

#: Words remembered per Python worker; those not met for longest are forgotten.
MAX_KNOWN_WORDS = 400_000
#: Characters of text whose new words are encoded together.
GROUP_CHARS = 1_000_000
#: Stands for a blank in pieces.
BLANK = "▁"
#: Rank of a pair that no piece joins.
NEVER = 1 << 24


def least_near(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of each value and the ``reach`` values on either side of it."""
    edge = np.full(reach, np.iinfo(np.int64).max)
    out, width = np.concatenate([edge, values, edge]), 1
    while width < 2 * reach + 1:
        step = min(width, 2 * reach + 1 - width)
        out, width = np.minimum(out[:-step], out[step:]), width + step
    return out


class PieceModel:
    """A byte-pair model with byte fallback, read from the bytes of its file.

    It covers models that leave text as it is but for one blank put in front.
    """

    def __init__(self, proto: bytes):
        library = SentencePieceProcessor(model_proto=proto)
        if library.normalize(" ①  a ") != f"{BLANK * 2}①{BLANK * 2}a{BLANK}":
            raise ValueError("only models that add a blank in front and change nothing else are supported")
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(size)]
        self.end = library.eos_id()
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.uint32)
        self.surface = [b"" if s else n.replace(BLANK, " ").encode() for n, s in zip(names, special)]
        self.surface[library.unk_id()] = " ⁇ ".encode()
        for b, i in enumerate(self.byte_ids.tolist()):
            self.surface[i] = bytes([b])
        self.digits = [str(i) for i in range(size)]
        self._read_pairs({n: i for i, (n, s) in enumerate(zip(names, special)) if not s}, library.get_score)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _read_pairs(self, ids: dict[str, int], score) -> None:
        """Tables of the characters, of the pairs that merge and of what they merge to.

        Characters that only occur inside longer pieces get numbers beyond the pieces'.
        """
        self.pieces = len(self.digits)
        letters = {c for piece in ids for c in piece}
        symbols = ids | {c: self.pieces + i for i, c in enumerate(sorted(letters.difference(ids)))}
        self.inner = np.array([ord(c) for c in sorted(letters.difference(ids))], np.uint32)
        self.unknown = self.pieces + len(self.inner)
        self.size = self.unknown + 1
        self.of_char = np.full(0x110000, self.unknown, np.int32)
        for c in letters:
            self.of_char[ord(c)] = symbols[c]
        found = [
            (symbols[a] * self.size + symbols[b], i, -score(i))
            for piece, i in ids.items() for cut in range(1, len(piece))
            if (a := piece[:cut]) in symbols and (b := piece[cut:]) in symbols
        ]
        found.sort()
        self.pairs = np.array([f[0] for f in found] + [self.size**2], np.int64)
        self.merged = np.array([f[1] for f in found] + [0], np.int32)
        costs = np.array([f[2] for f in found], float)
        self.ranks = np.append(np.unique(costs, return_inverse=True)[1], NEVER)
        self.reach = 2 * max(map(len, ids), default=1)
        # A piece has blanks only in front, so text can be cut before a blank that follows something else, and around
        # characters that no longer piece holds.
        joining = "".join(map(re.escape, sorted({c for p in ids if len(p) > 1 for c in p} - {BLANK})))
        if any(BLANK in piece.lstrip(BLANK) for piece in ids) or not joining:
            self.words = self.breaks = re.compile("(?s).+")
        else:
            self.words = re.compile(f"{BLANK}*[{joining}]+|{BLANK}+|[^{BLANK}{joining}]+")
            self.breaks = re.compile(f"(?s)[^{BLANK}](?={BLANK})")

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols and what it merges to."""
        pair = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER), self.merged[at]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols and their words; ``word`` numbers the word of each symbol in rising order."""
        rank, into = self._ranked(symbols, np.append(symbols[1:], self.unknown))
        rank[:-1][word[1:] != word[:-1]] = NEVER
        done = []
        while len(symbols):
            firsts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(firsts, len(word)))
            least = np.minimum.reduceat(rank, firsts)
            over = least == NEVER
            least = np.repeat(least, sizes)
            if sizes.max() > 2 * self.reach:
                long = np.repeat(sizes > 2 * self.reach, sizes)
                least[long] = least_near(rank[long], self.reach)
            first = (rank == least) & (rank < NEVER)
            waits = np.zeros(len(rank), bool)
            if sizes.max() > 2 * self.reach:
                # An equally good pair nearby that must itself wait for a better one comes first.
                waits[long] = least_near(np.where(first, NEVER, rank)[long], self.reach) == rank[long]
            best = self._together(np.flatnonzero(first), waits, symbols, word, rank, into)
            symbols[best] = into[best]
            keep = np.ones(len(symbols), bool)
            keep[best + 1] = False
            if over.any():
                over = np.repeat(over, sizes)
                done.append((symbols[over], word[over]))
                keep &= ~over
            best = (np.cumsum(keep) - 1)[best]
            symbols, word, rank, into = symbols[keep], word[keep], rank[keep], into[keep]
            for left in (best, best[best > 0] - 1):
                left = left[left + 1 < len(symbols)]
                found, into[left] = self._ranked(symbols[left], symbols[left + 1])
                rank[left] = np.where(word[left] == word[left + 1], found, NEVER)
            rank[-1:] = NEVER
        symbols, word = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _together(self, best: np.ndarray, waits: np.ndarray, symbols: np.ndarray, word: np.ndarray, rank: np.ndarray, into: np.ndarray) -> np.ndarray:
        """Those of the ``best`` places that would be merged in turn before any new pair gets ahead of them."""
        if not len(best):
            return best
        apart = np.append(True, (np.diff(best) > self.reach) | (np.diff(word[best]) != 0))
        # Of places that overlap, every second one is left over.
        runs = np.flatnonzero(np.append(True, np.diff(best) != 1) | apart)
        second = (np.arange(len(best)) - np.repeat(runs, np.diff(np.append(runs, len(best))))) % 2 == 1
        best, apart = best[~second], apart[~second]
        if apart.all():
            return best[~waits[best]]
        made = into[best]
        before = np.where(~apart & (np.diff(best, prepend=-9) == 2), np.roll(made, 1), symbols[best - 1])
        after = np.append(symbols, [self.unknown] * 2)[best + 2]
        ahead = (self._ranked(before, made)[0] <= rank[best]) | (self._ranked(made, after)[0] <= rank[best])
        ahead |= waits[best]
        earlier = np.cumsum(ahead) - ahead
        starts = np.flatnonzero(apart)
        return best[(earlier == np.repeat(earlier[starts], np.diff(np.append(starts, len(best))))) & ~waits[best]]

    def learn(self, words: set[str]) -> None:
        """Encode words not met before."""
        if len(self.known) > MAX_KNOWN_WORDS // 2:
            self.older, self.known = self.known, {}
        words = words.difference(self.known)
        met = words.intersection(self.older)
        self.known.update((w, self.older[w]) for w in met)
        fresh = list(words - met)
        if not fresh:
            return
        chars = np.frombuffer("".join(fresh).encode("utf-32-le"), np.uint32)
        symbols = self.of_char[chars]
        unknown = chars[symbols == self.unknown]
        ids, word = self._merge(symbols, np.repeat(np.arange(len(fresh)), [len(w) for w in fresh]))
        packed, sizes = self._spelled(ids, unknown)
        ends = 4 * np.append(0, np.cumsum(sizes))[np.searchsorted(word, np.arange(len(fresh) + 1))]
        self.known.update((w, packed[a:b]) for w, a, b in zip(fresh, ends.tolist(), ends[1:].tolist()))

    def _spelled(self, ids: np.ndarray, unknown: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Packed ids with the UTF-8 bytes of characters that are no piece, and how many ids each symbol became."""
        bare = ids >= self.pieces
        chars = np.append(self.inner, 0).astype(np.uint32)[ids[bare] - self.pieces]
        chars[ids[bare] == self.unknown] = unknown
        sizes = np.ones(len(ids), np.int64)
        sizes[bare] += (chars > 0x7F).astype(int) + (chars > 0x7FF) + (chars > 0xFFFF)
        out = np.repeat(ids, sizes).astype("<u4")
        utf8 = chars.astype("<u4").tobytes().decode("utf-32-le").encode()
        out[np.repeat(bare, sizes)] = self.byte_ids[np.frombuffer(utf8, np.uint8)]
        return out.tobytes(), sizes

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, the end id last."""
        end, out = self.end.to_bytes(4, "little"), [b""] * len(texts)
        shown = [BLANK + text.replace(" ", BLANK) if text else "" for text in texts]
        split = {i: self.words.findall(text) for i, text in enumerate(shown) if len(text) <= GROUP_CHARS}
        self.learn({word for words in split.values() for word in words})
        for i, words in split.items():
            out[i] = b"".join(map(self.known.__getitem__, words)) + end
        for i in set(range(len(texts))).difference(split):
            out[i] = b"".join(self._encode_long(shown[i])) + end
        return out

    def _encode_long(self, text: str) -> Iterator[bytes]:
        """The ids of a long text, about ``GROUP_CHARS`` characters at a time."""
        at = 0
        while at < len(text):
            cut = self.breaks.search(text, at + GROUP_CHARS)
            end = cut.end() if cut else len(text)
            words = self.words.findall(text, at, end)
            self.learn(set(words))
            yield b"".join(map(self.known.__getitem__, words))
            at = end

    def decode(self, ids: bytes) -> str:
        """The text ``ids`` stand for, without the blank that encoding puts in front."""
        numbers = np.frombuffer(ids, "<u4")
        parts = [
            b"".join(map(self.surface.__getitem__, numbers[at : at + GROUP_CHARS].tolist()))
            for at in range(0, len(numbers), GROUP_CHARS)
        ]
        text = b"".join(parts)
        return (text[1:] if text[:1] == b" " else text).decode(errors="replace")

    def digest(self, ids: bytes) -> str:
        """Lowercase hex SHA-256 of the decimal ids joined by one blank."""
        numbers, out = np.frombuffer(ids, "<u4"), sha256()
        for at in range(0, len(numbers), GROUP_CHARS):
            out.update((" " * (at > 0) + " ".join(map(self.digits.__getitem__, numbers[at : at + GROUP_CHARS].tolist()))).encode())
        return out.hexdigest()


@lru_cache(maxsize=2)
def piece_model(proto: bytes) -> PieceModel:
    """The model of ``proto``, kept with what it has learned for the life of the Python worker."""
    return PieceModel(proto)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; the default is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.

    The driver reads it and sends it along, so executors need no such file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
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
    docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids", decoded_col: str | None = None,
    digest_col: str | None = None,
) -> DataFrame:
    """``docs`` with the ids of each text, packed as little-endian unsigned 32-bit integers.

    ``decoded_col`` names a column for the text the ids decode to, ``digest_col``
    one for the SHA-256 of the decimal ids; both are made in the same pass.  Rows
    stay as they are, repeated ones too.  NULL text counts as empty, and an empty
    text has the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("ids", pa.binary()), ("decoded", pa.string()), ("digest", pa.string())])

    @F.arrow_udf("ids binary, decoded string, digest string")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = piece_model(shared.value)
        for texts in batches:
            parts = [pa.array([], kind)]
            for group in _groups(texts):
                ids = own.encode(group)
                parts.append(pa.StructArray.from_arrays([
                    pa.array(ids, pa.binary()),
                    pa.array([own.decode(i) if decoded_col else None for i in ids], pa.string()),
                    pa.array([own.digest(i) if digest_col else None for i in ids], pa.string()),
                ], fields=list(kind)))
            yield pa.concat_arrays(parts)

    made = docs.withColumn("__pieces", pieces(F.col(text_col))).withColumn(ids_col, F.col("__pieces.ids"))
    for name, field in ((decoded_col, "decoded"), (digest_col, "digest")):
        made = made.withColumn(name, F.col(f"__pieces.{field}")) if name else made
    return made.drop("__pieces")


def decode(encoded: DataFrame, model: bytes, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text its packed ids stand for; NULL ids give empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = piece_model(shared.value)
        for ids in batches:
            yield pa.array((own.decode(i.as_py() or b"") for i in ids), pa.string())

    return encoded.withColumn(text_col, text(F.col(ids_col)))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id count of every document, with digests of its ids and of the text decoded from them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return encode(docs, read_model(), decoded_col="decoded", digest_col="ids_sha256").select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
