"""Pack tokenized documents into training sequences by best-two-fit.

A sequence is filled greedily with the longest piece that still fits. Then
its smallest piece is swapped for two unpacked pieces if they fill the gap
more tightly. Pieces are packed in groups of bounded size, dealt at random,
so the work spreads over tasks and the loss is at most a few sequences a group.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tickbars.llm.words import split_words, text_slices

SEQUENCE_TOKENS = 4096
#: Id that ends each document.
END_ID = 1
#: Mean number of documents in a packing group.
GROUP_DOCUMENTS = 8192
#: Distinct words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_000_000
#: Text tokenized at once.
TOKENIZE_BYTES = 8 << 20
#: Words that one call of the tokenizer gets.
_CALL_WORDS = 2000


class WordTokenizer:
    """Ids of texts by a tokenizer that treats words apart, found once for each distinct word.

    White space must end a token and leave no trace in the ids, as in
    vocabularies with word ends. A word is looked up as its body and the
    punctuation behind it, which such tokenizers never join.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._lengths = np.zeros(0, np.int32)
        self._starts = np.zeros(0, np.int32)
        self._ids = np.zeros(0, np.uint32)

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        """Tokenize new words, many in one text with a special token between them."""
        mark = next((t.content for t in self._tokenizer.get_added_tokens_decoder().values()), None)
        mark_id = self._tokenizer.token_to_id(mark) if mark else None
        found: list[np.ndarray] = []
        for at in range(0, len(words), _CALL_WORDS):
            part = words[at : at + _CALL_WORDS]
            if mark is None or any("<|" in w for w in part):
                found += [np.array(self._encode(w), np.uint32) for w in part]
                continue
            ids = np.array(self._encode(mark.join(part)), np.uint32)
            cuts = np.flatnonzero(ids == mark_id)
            found += [x if k == 0 else x[1:] for k, x in enumerate(np.split(ids, cuts))]
        lengths = np.array([len(x) for x in found], np.int32)
        starts = (len(self._ids) + np.cumsum(lengths) - lengths).astype(np.int32)
        self._places.update(zip(words, range(len(self._lengths), len(self._lengths) + len(words))))
        self._lengths = np.concatenate([self._lengths, lengths])
        self._starts = np.concatenate([self._starts, starts])
        self._ids = np.concatenate([self._ids, *found])

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Places of words in the tables of lengths and starts."""
        unique = words.dictionary_encode()
        texts = unique.dictionary.to_pylist()
        if len(self._places) > REMEMBERED_WORDS:
            self._forget()
        new = [w for w in texts if w not in self._places]
        if new:
            self._learn(new)
        places = np.fromiter(map(self._places.__getitem__, texts), np.int32, len(texts))
        return places[unique.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): `ids[offsets[i]:offsets[i + 1]]` are those of text i; a null text has none."""
        words = split_words(texts)
        vocabulary = words.vocabulary
        # the bodies end in a letter or digit, so punctuation behind them starts a token of its own
        bodies = pc.ascii_rtrim(vocabulary, """.,;:!?'"()#$%&*-""")
        apart = pc.and_(pc.match_substring_regex(bodies, r"[\p{L}\p{Nd}]$"), pc.invert(pc.match_substring(vocabulary, "<|")))
        bodies = pc.if_else(apart, pc.ascii_lower(bodies), vocabulary)
        behind = pc.binary_length(bodies).to_numpy(zero_copy_only=False)
        ended = np.flatnonzero(behind < pc.binary_length(vocabulary).to_numpy(zero_copy_only=False))
        texts = vocabulary.take(pa.array(ended)).cast(pa.large_binary()).to_pylist()
        tails = pa.array([w[n:].decode() for w, n in zip(texts, behind[ended])], pa.large_string())
        places = self._look_up(pa.concat_arrays([bodies.cast(pa.large_string()), tails, pa.array([""], pa.large_string())]))
        n = len(vocabulary)
        tail_places = np.full(n, places[-1])
        tail_places[ended] = places[n:-1]
        # two parts for each word of the texts: body and tail
        parts = np.column_stack([places[:n][words.codes], tail_places[words.codes]]).ravel()
        lengths = self._lengths[parts]
        ends = np.cumsum(lengths, dtype=np.int32)
        at = np.repeat(self._starts[parts] - (ends - lengths), lengths)
        at += np.arange(len(at), dtype=np.int32)
        return np.concatenate(([0], ends))[2 * words.offsets], self._ids[at]


PIECES = ArrayType(
    StructType(
        [StructField("piece", LongType()), StructField("start", LongType()), StructField("length", LongType()), StructField("ids_crc32", LongType())]
    )
)

_tokenizers: dict[str, WordTokenizer] = {}


def cut_tokens(texts: pa.Array, tokenizer: WordTokenizer, most: int) -> pa.Array:
    """The pieces of each text: its ids and END_ID, cut every `most` tokens."""
    offsets, ids = tokenizer.encode(texts)
    rows = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
        rows.append(
            [
                {"piece": k, "start": at, "length": min(most, len(own) - at), "ids_crc32": zlib.crc32(own[at : at + most].tobytes())}
                for k, at in enumerate(range(0, len(own), most))
            ]
        )
    return pa.array(rows, PIECE_ARROW)


PIECE_ARROW = pa.list_(pa.struct([(f.name, pa.int64()) for f in PIECES.elementType.fields]))


def token_pieces(docs: DataFrame, tokenizer_path: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32."""

    @F.arrow_udf(PIECES)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if tokenizer_path not in _tokenizers:
            _tokenizers[tokenizer_path] = WordTokenizer(tokenizer_path)
        tokenizer = _tokenizers[tokenizer_path]
        for texts in batches:
            parts = [cut_tokens(part, tokenizer, most) for part in text_slices(texts, TOKENIZE_BYTES)]
            yield pa.concat_arrays(parts) if parts else pa.array([], PIECE_ARROW)

    cut = docs.select("doc_id", pieces.asNondeterministic()(F.col("text").cast("string")).alias("pieces"))
    return cut.select("doc_id", F.inline("pieces"))


def best_two_fit(lengths: np.ndarray, most: int) -> list[list[int]]:
    """Pack pieces of the given lengths, each from 1 to `most`; returns the rows of each sequence.

    The lengths that are left are bits of one integer, so the longest one
    that fits a gap is its highest bit below the gap.
    """
    rows: dict[int, list[int]] = defaultdict(list)
    for row in range(len(lengths) - 1, -1, -1):
        rows[int(lengths[row])].append(row)
    left = sum(1 << length for length in rows)

    def longest(gap: int) -> int:
        return (left & ((2 << gap) - 1)).bit_length() - 1

    def take(length: int) -> int:
        nonlocal left
        row = rows[length].pop()
        if not rows[length]:
            left ^= 1 << length
        return row

    out = []
    while left:
        gap, taken = most, []
        while (length := longest(gap)) > 0:
            taken.append((length, take(length)))
            gap -= length
        if gap and left and len(taken) > 1:
            smallest = taken[-1][0]
            room, best, pair = gap + smallest, smallest, None
            first = longest(room - 1)
            while first > 0 and 2 * first > best and best < room:
                second = longest(min(first, room - first))
                if second == first and len(rows[first]) < 2:
                    second = longest(first - 1)
                if second > 0 and first + second > best:
                    best, pair = first + second, (first, second)
                first = longest(first - 1)
            if pair:
                rows_back = taken.pop()
                taken += [(length, take(length)) for length in pair]
                rows[rows_back[0]].append(rows_back[1])
                left |= 1 << rows_back[0]
        out.append([row for _, row in taken])
    return out


def pack_pieces(pieces: DataFrame, groups: int, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces (doc_id, piece, start, length, ids_crc32)."""

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], kind="stable", ignore_index=True)
        lengths = group["length"].to_numpy()
        sequence = np.zeros(len(group), np.int64)
        offset = np.zeros(len(group), np.int64)
        for number, rows in enumerate(best_two_fit(lengths, most)):
            sequence[rows] = (int(key[0]) << 32) + number
            offset[rows] = np.cumsum(lengths[rows]) - lengths[rows]
        return group.assign(sequence_id=sequence, offset=offset).drop(columns="_group")

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.groupBy("_group").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize and pack whole documents; longer ones are cut into pieces of `most` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset
    per piece. A null or empty text is one END_ID. Repeated rows are packed as
    often as they occur, a null id stays null, and an empty table gives none.
    """
    groups = max(1, docs.count() // GROUP_DOCUMENTS)
    return pack_pieces(token_pieces(docs, tokenizer_path, most), groups, most)
