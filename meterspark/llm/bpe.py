"""Byte-level BPE encoding and decoding with a given vocabulary of ranked byte strings."""

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.llm.batches import lengths_to_offsets
from meterspark.llm.merging import MAX_TOKENS, BatchMerger

# Pre-tokenization regex of the common 50k byte-level vocabularies; splits text into pieces before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. tiktoken does not recognize them yet and splits them off
# as symbols, so they must be treated as symbols here too for the token ids to match.
_NEWER_UNICODE_CHARS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479]"
)

# A task clears its piece cache once the cache holds more than this many token ids.
REMEMBERED_IDS = 2_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Mapping of tokens to ranks. A rank is both the token id and its merge priority, lowest first.

    The vocabulary is broadcast, so its size is limited. The pattern must not have capturing groups.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        ids = set(self.ranks.values())
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if len(ids) < len(self.ranks) or min(ids) < 0 or max(ids) >= MAX_TOKENS:
            raise ValueError(
                f"Ranks must be distinct and between 0 and {MAX_TOKENS - 1}"
            )


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a local file with a base64 token and its rank on each line. Executors do not need the file."""
    entries = Path(path).read_bytes().split()
    return Vocabulary(
        dict(
            zip(
                map(base64.b64decode, entries[::2]),
                map(int, entries[1::2]),
                strict=True,
            )
        ),
        pattern,
    )


class _Encoder:
    """Encodes texts, keeping a bounded cache of the token ids of previously seen pieces."""

    def __init__(self, merger: BatchMerger, pattern: str):
        self._merger = merger
        self._pattern = regex.compile(pattern)
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = defaultdict(count().__next__)
        self._ids = self._merger.merge([])

    def _pieces(self, text: str, has_newer_unicode: bool) -> list[str]:
        if not has_newer_unicode:
            return self._pattern.findall(text, concurrent=False)
        masked = regex.sub(_NEWER_UNICODE_CHARS, "\ufffd", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if len(self._ids.values) > REMEMBERED_IDS:
            self._forget()
        piece_indices, text_offsets = array("i"), [0]
        has_newer_unicode = pc.match_substring_regex(
            texts, _NEWER_UNICODE_CHARS
        ).to_pylist()
        for pieces in map(
            self._pieces, texts.fill_null("").to_pylist(), has_newer_unicode
        ):
            piece_indices.fromlist(list(map(self._numbers.__getitem__, pieces)))
            text_offsets.append(len(piece_indices))
        uncached_pieces = [
            piece.encode() for piece in islice(self._numbers, len(self._ids), None)
        ]
        self._ids = pa.concat_arrays([self._ids, self._merger.merge(uncached_pieces)])
        pieces = self._ids.take(np.asarray(piece_indices))
        return pa.ListArray.from_arrays(
            pieces.offsets.take(text_offsets), pieces.values
        )


def encode(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column with the encoded ``text``, without truncation. Does not shuffle.

    Each match of the split pattern is encoded independently, and one that is already a token skips merging.
    There are no special tokens. Null and empty texts produce no ids, and invalid UTF-8 bytes are treated as
    the replacement character. Duplicate rows are encoded identically, and empty input gives empty output.
    An existing ``token_ids`` column is overwritten; all other columns pass through.
    """
    tables_bc = docs.sparkSession.sparkContext.broadcast(
        (dict(vocab.ranks), BatchMerger.pair_table(vocab.ranks))
    )
    pattern = vocab.pattern

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Encoder(BatchMerger(*tables_bc.value), pattern), batches)

    return docs.withColumn("token_ids", encode_udf(F.make_valid_utf8("text")))


def decode(encoded_df: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the bytes decoded from ``token_ids``.

    The result is null if the array is null or contains a null or unknown id. An existing ``decoded`` column
    is overwritten; all other columns pass through.
    """
    tokens_by_id = {rank: token for token, rank in vocab.ranks.items()}
    unknown_id = max(tokens_by_id) + 1
    tokens_bc = encoded_df.sparkSession.sparkContext.broadcast(
        [tokens_by_id.get(rank) for rank in range(unknown_id + 1)]
    )

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup_table = pa.array(tokens_bc.value, pa.binary())
        for id_lists in batches:
            ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            token_bytes = lookup_table.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            yield pc.binary_join(
                pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()),
                b"",
            )

    return encoded_df.withColumn("decoded", decode_udf("token_ids"))
