"""Exact byte-level BPE encoding with reuse of word pieces.

A byte-level BPE tokenizer first cuts a text into pieces (words with their leading space,
numbers, punctuation, white space) and merges bytes inside each piece only. Pieces repeat far
more often than texts, so their ids are kept per process and a text's ids are a lookup. The
cuts are found for many texts at once from character classes, which are read from the
tokenizer library's own pattern engine. The driver reads the tokenizer's file and sends it with
those classes to the executors (a few megabytes, whatever the data).
"""

from __future__ import annotations

import json
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_KEPT_PIECES = 1 << 18

LETTER, NUMBER, SPACE = 1, 2, 3


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or 0 for anything else."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    codes = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)]).astype("<u4")
    text = codes.tobytes().decode("utf-32-le")
    table = np.zeros(0x110000, np.uint8)
    for pattern, known, value in ((r"\p{L}+", "a", LETTER), (r"\p{N}+", "0", NUMBER), (r"\s+", " ", SPACE)):
        # Matches and gaps alternate, so one known character tells which spans are matches.
        spans = [span for _, span in Split(Regex(pattern), "isolated").pre_tokenize_str(text)]
        at = next(i for i, (a, b) in enumerate(spans) if a <= ord(known) < b)
        for a, b in spans[at % 2::2]:
            table[codes[a:b]] = value
    return table


class Vocabulary(NamedTuple):
    """What an encoder is built from: the tokenizer's JSON definition and the character classes."""

    definition: str
    classes: bytes


def send_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer's JSON file on the driver and send it to the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(Vocabulary(file.read(), character_classes().tobytes()))


def piece_starts(codes: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each character; ``first`` marks the first character of each text.

    Pieces: contractions ('s 't 'm 'd 're 've 'll), runs of letters, of numbers or of other
    characters, each with one blank before it, and white space without that blank.
    """
    kind = classes[codes]
    starts = first.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    word = np.flatnonzero(starts[1:] & ~first[1:] & (kind[1:] != SPACE) & (kind[:-1] == SPACE)) + 1
    starts[word - 1] = True
    starts[word[codes[word - 1] == 32]] = False

    quote = np.flatnonzero((codes == 39) & starts)
    quote = quote[quote + 1 < len(codes)]
    quote = quote[~first[quote + 1]]
    one = quote[np.isin(codes[quote + 1], [ord(c) for c in "stmd"])]
    two = quote[quote + 2 < len(codes)]
    two = two[~first[two + 2]]
    pairs = [(ord(a) << 21) | ord(b) for a, b in ("re", "ve", "ll")]
    two = two[np.isin((codes[two + 1].astype(np.int64) << 21) | codes[two + 2], pairs)]
    for found, length in ((one, 2), (two, 3)):
        starts[found + 1] = False
        after = found + length
        starts[after[after < len(codes)]] = True
    return starts


def pieces(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The pieces of all texts in order, and where each text's pieces begin (one more than texts)."""
    if not len(data):
        return [], np.zeros(len(offsets), np.int64)
    raw = data.tobytes()
    text = raw.decode()
    if len(text) == len(raw):
        codes, at = data, None
        where = offsets
    else:
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        at = np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])
        where = np.searchsorted(at, offsets)
    first = np.zeros(len(codes), bool)
    first[where[:-1][where[:-1] < where[1:]]] = True
    begins = np.flatnonzero(piece_starts(codes, first, classes))
    bounds = np.searchsorted(begins, where)
    if at is not None:
        begins = at[begins]
    cuts = begins.tolist()
    cuts.append(len(raw))
    return [raw[a:b] for a, b in zip(cuts, cuts[1:])], bounds


class Kept(dict):
    """Results of a function of a piece, worked out on first use; a bounded number is kept."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, piece: bytes):
        if len(self) >= MAX_KEPT_PIECES:
            self.clear()
        value = self[piece] = self.function(piece)
        return value


class ByteBpe:
    """Encoder and decoder for one byte-level BPE tokenizer.

    Special tokens named in a text become their ids, as the tokenizer library does by default.
    Ids must follow the order of the merges, as they do in trained byte-level vocabularies.
    """

    def __init__(self, vocabulary: Vocabulary):
        import tiktoken
        from tokenizers import Tokenizer

        self.classes = np.frombuffer(vocabulary.classes, np.uint8)
        self.library = Tokenizer.from_str(vocabulary.definition)
        self.library.no_truncation()
        self.library.no_padding()
        size = self.library.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.special = {t.content.encode(): i for i, t in self.library.get_added_tokens_decoder().items()}
        back = {c: b for b, c in enumerate(byte_symbols())}
        self.token_bytes = [b""] * size
        for token, i in self.library.get_vocab(with_added_tokens=True).items():
            known = token.encode() in self.special
            self.token_bytes[i] = token.encode() if known else bytes(back[c] for c in token)
        self.merges = merge_table(vocabulary.definition)
        if any(a >= b for a, b in zip(list(self.merges.values()), list(self.merges.values())[1:])):
            raise ValueError("token ids do not follow the order of the merges")
        ranks = {token: i for i, token in enumerate(self.token_bytes) if token and token not in self.special}
        self.merger = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.kept = Kept(self._encode_piece)

    def _encode_piece(self, piece: bytes) -> bytes:
        return np.array(self.merger.encode_ordinary(piece.decode()), self.dtype).tobytes()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and where each text's ids begin (one more than texts)."""
        raw = data.tobytes()
        if any(token in raw for token in self.special):
            texts = [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])]
            found = [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
            ends = np.cumsum([0, *map(len, found)])
            return np.array([i for ids in found for i in ids], self.dtype), ends
        cut, bounds = pieces(data, offsets, self.classes)
        ids = list(map(self.kept.__getitem__, cut))
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))])
        return np.frombuffer(b"".join(ids), self.dtype), ends[bounds] // self.dtype.itemsize

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a sequence of ids."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def merge_table(definition: str) -> dict[tuple[int, int], int]:
    """The id that each mergeable pair of ids becomes, in order of the merges."""
    model = json.loads(definition)["model"]
    vocab = model["vocab"]
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    return {(vocab[a], vocab[b]): vocab[a + b] for a, b in pairs}


@lru_cache(maxsize=2)
def load(vocabulary: Vocabulary) -> ByteBpe:
    """The encoder for a vocabulary, built once per process."""
    return ByteBpe(vocabulary)
