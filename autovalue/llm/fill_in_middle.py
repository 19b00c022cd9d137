"""Fill-in-middle training texts: a document's middle moved behind its end.

A text is cut in three at token boundaries, where a token is a run of ASCII
letters or any other single character.  Finding a boundary needs only counts:
texts fall into chunks where a rolling hash of their bytes says so, each chunk's
counts are kept under its content, and passages shared by many documents are
counted once.  A running total of the counts then names the chunk that holds a
cut, and only that chunk is read again.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from autovalue.llm.tables import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Documents of a hundred that stay as they are, and of the others those that begin with their suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

#: Chunks hold about 2**CHUNK_BITS bytes and MAX_CHUNK at most.
CHUNK_BITS, MAX_CHUNK = 8, 4096
#: Bytes of text that are hashed at once, and of chunks remembered per Python worker.
PIECE_BYTES, MEMORY_BYTES = 1 << 20, 32 << 20
#: Bytes before a place that decide whether a chunk ends there.
WINDOW = 32

TOKENS = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)
LETTERS = re.compile(rb"[A-Za-z]+")
LETTER_BYTES = bytes([*range(65, 91), *range(97, 123)])
INNER_BYTES = bytes(range(0x80, 0xC0))


@lru_cache(maxsize=1)
def byte_weights() -> np.ndarray:
    """A fixed random 32-bit weight per byte."""
    return np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_ends(data: np.ndarray) -> list[int]:
    """Ends of the chunks of UTF-8 ``data``, always between characters.

    Whether a chunk ends at a place depends on the ``WINDOW`` bytes before it
    alone, so a passage falls into the same chunks wherever it stands.
    """
    ends = []
    for at in range(0, len(data), PIECE_BYTES):
        start = max(0, at - WINDOW + 1)
        sums, width = byte_weights()[data[start : at + PIECE_BYTES]], 1
        while width < WINDOW:
            sums[width:] += sums[:-width] << np.uint32(width)
            width *= 2
        found = start + 1 + np.flatnonzero(sums >> np.uint32(32 - CHUNK_BITS) == 0)
        ends.append(found[found > at])
    found = np.concatenate([*ends, [len(data)]]).astype(np.int64)
    found = found[(found == len(data)) | ((data[np.minimum(found, len(data) - 1)] & 0xC0) != 0x80)] if len(data) else found
    out = [0]
    for end in found.tolist():
        while end - out[-1] > MAX_CHUNK:
            cut = out[-1] + MAX_CHUNK
            while data[cut] & 0xC0 == 0x80:
                cut -= 1
            out.append(cut)
        if end > out[-1]:
            out.append(end)
    return out[1:]


class ChunkCounts:
    """Counts of chunks, remembered by their content."""

    def __init__(self):
        self.known: dict[bytes, tuple[int, int, bool, bool]] = {}
        self.held = 0

    def of(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        """(tokens, characters, starts with a letter, ends with a letter) of a chunk."""
        found = self.known.get(chunk)
        if found is None:
            if self.held > MEMORY_BYTES:
                self.known, self.held = {}, 0
            others = len(chunk.translate(None, LETTER_BYTES + INNER_BYTES))
            found = (
                others + len(LETTERS.findall(chunk)), len(chunk.translate(None, INNER_BYTES)),
                chunk[0] in LETTER_BYTES, chunk[-1] in LETTER_BYTES,
            )
            self.known[chunk] = found
            self.held += len(chunk)
        return found

    def cut(self, text: bytes, draws: tuple[int, int]) -> tuple[int, int, int]:
        """Tokens of ``text``, and the characters of its first and its second part.

        Each draw modulo one more than the number of tokens gives a boundary.
        """
        ends = chunk_ends(np.frombuffer(text, np.uint8))
        counts = [self.of(text[a:b]) for a, b in zip([0, *ends], ends)]
        # A run of letters that goes on into the next chunk is one token.
        joined = [False, *(a[3] and b[2] for a, b in zip(counts, counts[1:]))]
        tokens = [0, *accumulate(c[0] - j for c, j in zip(counts, joined))]
        chars = [0, *accumulate(c[1] for c in counts)]

        def place(token: int) -> int:
            if token in (0, tokens[-1]):
                return chars[-1] if token else 0
            i = bisect_right(tokens, token) - 1
            chunk = text[ends[i - 1] if i else 0 : ends[i]].decode()
            return chars[i] + next(islice(TOKENS.finditer(chunk), token - tokens[i] + joined[i], None)).start()

        first, second = sorted(place(draw % (tokens[-1] + 1)) for draw in draws)
        return tokens[-1], first, second - first


@lru_cache(maxsize=1)
def chunk_counts() -> ChunkCounts:
    """The counts met so far, kept for the life of the Python worker."""
    return ChunkCounts()


@F.arrow_udf(StructType().add("n", "long").add("prefix_chars", "long").add("middle_chars", "long"))
def _cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    counts = chunk_counts()
    for texts, one, two in batches:
        made = [
            counts.cut(text.as_buffer().to_pybytes() if text.is_valid else b"", (a, b))
            for text, a, b in zip(texts, one.to_pylist(), two.to_pylist())
        ]
        columns = zip(*made) if made else ([], [], [])
        yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "prefix_chars", "middle_chars"])


def _draw(key: Column, number: int) -> Column:
    """The ``number``-th 32-bit number drawn for ``key``."""
    return F.conv(F.substring(F.sha2(key, 256), 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, doc_col: str = "doc_id", text_col: str = "text", seed: int = 1,
    plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """``docs`` with ``n, form, prefix_chars, middle_chars, output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` for texts left as they are: ``plain_percent`` of all, empty ones
    and those that hold a mark themselves.  ``n`` counts tokens; the lengths are
    in characters and NULL for plain texts.  Form and cuts are drawn from
    ``seed`` and the row's id, so reruns and repeated rows agree; rows without
    an id share one draw.  NULL text counts as empty.  Columns of ``docs`` with
    the name of a new one are replaced.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_col).cast("string"), F.lit("")))
    text = F.coalesce(F.col(text_col), F.lit(""))
    made = docs.select(
        "*", text.alias("__text"), _draw(key, 3).alias("__plain"), _draw(key, 4).alias("__first"),
        _cuts(F.col(text_col), _draw(key, 1), _draw(key, 2)).alias("__cuts"),
    )
    text, before, middle = F.col("__text"), F.col("__cuts.prefix_chars").cast("int"), F.col("__cuts.middle_chars").cast("int")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (F.col("__plain") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("__first") % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), before))
    inner = F.concat(F.lit(MIDDLE), F.substring(text, before + 1, middle))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, before + middle + 1, F.char_length(text)))
    made = made.withColumn("form", form)
    is_plain = F.col("form") == "plain"
    output = F.when(is_plain, text).when(F.col("form") == "psm", F.concat(prefix, suffix, inner)).otherwise(F.concat(suffix, prefix, inner))
    return made.withColumns({
        "n": F.col("__cuts.n"),
        "prefix_chars": F.when(~is_plain, F.col("__cuts.prefix_chars")),
        "middle_chars": F.when(~is_plain, F.col("__cuts.middle_chars")),
        "output": output,
    }).drop("__text", "__plain", "__first", "__cuts")


def _around(text: Column, mark: str) -> tuple[Column, Column]:
    """What stands before and after the first ``mark`` in ``text``."""
    before = F.substring_index(text, mark, 1)
    return before, F.substring(text, F.char_length(before) + len(mark) + 1, F.char_length(text))


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of :func:`fill_in_middle`."""
    body = F.substring(output, F.lit(len(PREFIX) + 1), F.char_length(output))
    prefix, rest = _around(body, SUFFIX)
    suffix, middle = _around(rest, MIDDLE)
    own_suffix, own_rest = _around(body, PREFIX)
    own_prefix, own_middle = _around(own_rest, MIDDLE)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(own_prefix, own_middle, own_suffix)).otherwise(output)
    )


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fill-in-middle form, with digests of the text made of it and of the text rebuilt from that."""
    made = fill_in_middle(table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
