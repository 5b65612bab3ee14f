"""Pack documents into training sequences of power-of-two lengths."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from revledger.llm.tables import new_folder

#: Kinds of bytes: any that are in none of the others, white space, letters, digits, signs and the apostrophe.
OTHER, SPACE, LETTER, DIGIT, SIGN, APOSTROPHE = range(6)
KIND = bytes(
    SPACE if c in b" \t\n\r\x0b\x0c" else OTHER if c < 32 or c > 126 else APOSTROPHE if c == 39 else DIGIT if 48 <= c < 58 else LETTER if chr(c).isalpha() else SIGN
    for c in range(256)
)
#: Whether a text can be cut between two kinds. An apostrophe stays with the letters after it, as in "it's".
CUT = np.zeros((6, 6), bool)
CUT[SPACE] = True
CUT[LETTER, [DIGIT, SIGN, APOSTROPHE]] = CUT[DIGIT, [LETTER, DIGIT, SIGN, APOSTROPHE]] = CUT[SIGN, [LETTER, DIGIT]] = CUT[APOSTROPHE, DIGIT] = True
#: Words in which nothing is left to normalise or split.
PLAIN = "^[a-zß-öø-ÿ]+$"
#: Bytes of the words whose tokens a worker remembers, and of the texts it
#: tokenises at a time. Both bound memory alone.
REMEMBERED, CHARACTERS = 1 << 24, 1 << 22
PIECE = "doc_id long, start long, doc_tokens long, tokens array<int>"


class WordTokens:
    """Token ids of texts by a lower-casing tokenizer that never joins text across
    white space, nor letters, digits and signs. Each such word is tokenised once and
    its ids are remembered; every text ends with the id ``end``."""

    def __init__(self, definition: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer, self.end = Tokenizer.from_str(definition), end
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        # The ids with which words end.
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.counts = np.array([], np.int32), np.array([], np.int64)

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` and how many each has."""
        own = [x.ids for x in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(own), np.int32), np.fromiter(map(len, own), np.int64)

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for plain words, which are tokenised as one text: that is faster."""
        together = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ").to_pylist()
        ids = np.array(self.plain.encode_batch_fast(together, add_special_tokens=False)[0].ids, np.int32)
        ends = np.flatnonzero(self.last[ids])
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(words) else self._encode(words)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The places of different ``words`` among those remembered, after learning new ones."""
        numbers = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy().copy()
        new = numbers < 0
        plain = pc.match_substring_regex(words, PLAIN).to_numpy(zero_copy_only=False)
        for chosen, encode in ((new & plain, self._encode_plain), (new & ~plain, self._encode)):
            if chosen.any():
                some = words.filter(pa.array(chosen))
                ids, counts = encode(some)
                numbers[chosen] = np.arange(len(self.words), len(self.words) + len(some))
                self.words = pa.concat_arrays([self.words, some])
                self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        return numbers

    def _split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, and the number of words before each text and after the last."""
        whole = b"".join(texts)
        lower, ends = whole.lower(), np.cumsum([0, *map(len, texts)])
        raw, data, kind = np.frombuffer(whole, np.uint8), np.array(bytearray(lower)), np.array(bytearray(whole.translate(KIND)))
        # The letters from U+00C0 to U+00FF, without the signs for times and divided by.
        accented = np.flatnonzero((raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7))
        kind[accented] = kind[accented + 1] = LETTER
        # A capital and an accent after it can be one character that has no small form.
        accents = np.flatnonzero((kind[:-1] == LETTER) & (kind[1:] == OTHER))
        data[accents] = raw[accents]
        first = np.ones(len(data), bool)
        first[1:] = CUT.ravel()[kind[:-1] * np.uint8(len(CUT)) + kind[1:]]
        # Small letters could make a special token of others: texts with such keep theirs and are cut at white space alone.
        if any(token in whole or token in lower for token in self.special):
            for text, end in zip(texts, ends[1:].tolist()):
                if any(token in text or token in text.lower() for token in self.special):
                    own = slice(end - len(text), end)
                    data[own], first[own][1:] = raw[own], kind[own][:-1] == SPACE
        first[ends[ends < len(data)]] = True
        kept, spaces = kind != SPACE, np.flatnonzero(kind == SPACE)
        cuts = np.r_[np.flatnonzero(first[kept]), np.count_nonzero(kept)].astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data[kept])])
        return words, np.searchsorted(cuts, ends - np.searchsorted(spaces, ends))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and how many each text has."""
        if self.words.nbytes > REMEMBERED:
            self._forget()
        words, before = self._split([text.encode() for text in texts])
        words = words.dictionary_encode()
        numbers = self._numbers(words.dictionary)[words.indices.to_numpy()]
        counts = self.counts[numbers]
        sums = np.r_[0, np.cumsum(counts)]
        places = np.repeat((np.cumsum(self.counts) - self.counts)[numbers] - sums[:-1], counts) + np.arange(sums[-1])
        return np.insert(self.ids[places], sums[before[1:]], self.end), np.diff(sums[before]) + 1


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as a sum of powers of two: as many of ``longest`` as fit, then
    the binary digits of the rest, largest first."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << n for n in reversed(range(longest.bit_length())) if rest >> n & 1]


def _groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in groups of about CHARACTERS characters."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= CHARACTERS:
            yield group
            group, size = [], 0
    if group:
        yield group


def pack_documents(docs: DataFrame, tokenizer_file: str, longest: int = 2048, end: int = 1) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into sequences of up to ``longest`` tokens, a
    power of two.

    Every document becomes its token ids and ``end``, split into pieces by the
    binary digits of their number. Each piece is a sequence of its own: none
    crosses documents, none needs padding, and all of one length form a bucket
    that a training run can batch together. ``tokenizer_file`` defines a tokenizer
    as :class:`WordTokens` needs; only the session itself reads the file.

    The sequences are written to the shared folder with a sub-folder for each
    length. Returns them read back: ``doc_id, start`` (the document's tokens
    before the piece), ``doc_tokens, tokens, sequence_id`` (a number of its own for
    every piece) and ``length``. Null and empty texts are one piece, ``end`` alone;
    repeated rows and null ids are documents like any other.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    spark = docs.sparkSession
    # A Python worker keeps its copy for all its tasks, and in it the words that they have met.
    shared = spark.sparkContext.broadcast({"definition": Path(tokenizer_file).read_text()})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        if "tokenise" not in kept:
            kept["tokenise"] = WordTokens(kept["definition"], end)
        tokenise = kept["tokenise"]
        for batch in batches:
            at = 0
            for texts in _groups(text.as_py() for text in batch["text"]):
                ids, sizes = tokenise(texts)
                lengths = [piece_lengths(size, longest) for size in sizes.tolist()]
                pieces = np.array(list(chain.from_iterable(lengths)), np.int64)
                ends = np.cumsum(pieces)
                counts = [len(own) for own in lengths]
                starts = ends - pieces - np.repeat(np.cumsum(sizes) - sizes, counts)
                owner = pa.array(np.repeat(np.arange(at, at + len(texts)), counts))
                tokens = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(ids))
                columns = [batch["doc_id"].take(owner), pa.array(starts), pa.array(np.repeat(sizes, counts)), tokens]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECE.split(", ")])
                at += len(texts)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, PIECE)
    rows = rows.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("length", F.size("tokens"))
    folder = new_folder(spark, "sequences")
    rows.write.partitionBy("length").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
