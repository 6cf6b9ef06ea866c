"""Byte-level BPE with word ends: encoding in batched merge rounds, and decoding."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from apledger.llm.tables import bounded_batches, slices

NO_RANK = np.iinfo(np.int64).max
#: Distinct chunks whose ids a worker remembers before it starts afresh.
REMEMBERED = 300_000
#: Unicode white space as the inside of a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Separators that str.split() knows but the tokenizer treats as text.
_CONTROLS = re.compile("[\x1c-\x1f]")
_SPACES = re.compile(f"[{SPACE}]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others take the
    characters from U+0100 on in order.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def category_ranges(major: str) -> str:
    """All characters of a Unicode category such as L or N, as the inside of a character class."""
    inside = np.array([unicodedata.category(chr(i))[0] == major for i in range(sys.maxunicode + 1)])
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return "".join(f"\\U{first:08x}-\\U{end - 1:08x}" for first, end in edges.reshape(-1, 2))


class WordBpe:
    """The tokenizer of a ``tokenizers`` JSON file that holds a byte-level BPE with a word-end suffix.

    Texts are brought into NFC and lower case; white space only separates.
    Strings of added tokens are recognised in the raw text.
    """

    def __init__(self, spec: str) -> None:
        spec = json.loads(spec)
        model = spec["model"]
        vocab, self._end = model["vocab"], model["end_of_word_suffix"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if spec["decoder"] or not self._end or not split["invert"] or model["unk_token"]:
            raise ValueError("only byte-level BPE with a word-end suffix and without a decoder is supported")
        words = split["pattern"]["Regex"].replace(r"\s", SPACE)
        for major in "LN":
            words = words.replace(rf"\p{{{major}}}", category_ranges(major))
        self._words = re.compile(words)
        letters = byte_characters()
        self._inner = np.array([vocab[c] for c in letters])
        self._last = np.array([vocab[c + self._end] for c in letters])
        self._added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._added_split = re.compile("(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + ")")
        self._size = len(vocab) + len(self._added)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self._size + vocab[b] for a, b in pairs])
        self._rank = np.argsort(keys, kind="stable")
        self._keys = keys[self._rank]
        self._merged = np.array([vocab[a + b] for a, b in pairs])[self._rank]
        self.pieces = [""] * self._size
        for piece, i in (vocab | self._added).items():
            self.pieces[i] = piece
        self._forget()

    def _forget(self) -> None:
        self._code: dict[str, int] = {}
        self._ids, self._counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Merge the symbols of many words at once; returns ids by first position, -1 elsewhere.

        ``word`` numbers the word of each symbol in ascending order.  Each
        round looks up all neighbouring pairs by binary search, and every word
        merges its pair of lowest rank, wherever it stands.
        """
        out, at = np.full(len(symbols), -1, np.int32), np.arange(len(symbols))
        while len(symbols):
            inside = word[1:] == word[:-1]
            pair = symbols[:-1] * self._size + symbols[1:]
            found = np.minimum(np.searchsorted(self._keys, pair), len(self._keys) - 1)
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1] = np.where(inside & (self._keys[found] == pair), self._rank[found], NO_RANK)
            starts = np.concatenate(([0], np.flatnonzero(~inside) + 1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(symbols)))
            open_ = lowest < NO_RANK
            out[at[~open_]] = symbols[~open_]
            picked = np.flatnonzero(open_ & (rank == lowest))
            # In a run of one repeated symbol the pairs overlap: from the left, every other one is merged.
            run = np.concatenate(([True], np.diff(picked) != 1))[: len(picked)]
            number = np.arange(len(picked))
            picked = picked[(number - np.maximum.accumulate(np.where(run, number, 0))) % 2 == 0]
            symbols[picked] = self._merged[found[picked]]
            open_[picked + 1] = False
            symbols, word, at = symbols[open_], word[open_], at[open_]
        return out

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many chunks one after the other, and how many each has; " x" is the added token x."""
        words, owners, added = [], [], []
        for n, chunk in enumerate(chunks):
            if chunk[0] == " ":
                added.append((n, self._added[chunk[1:]]))
            else:
                found = self._words.findall(chunk)
                words += found
                owners += repeat(n, len(found))
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self._inner[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self._last[data[ends]]
        word = np.repeat(np.arange(len(raw)), lengths)
        ids = self.merge(symbols, word)
        owner = np.array(owners, np.int64)[word[ids >= 0]] if len(word) else np.empty(0, np.int64)
        ids = ids[ids >= 0]
        if added:
            at, special = np.array(added).T
            order = np.argsort(np.concatenate((owner, at)), kind="stable")
            owner, ids = np.concatenate((owner, at))[order], np.concatenate((ids, special))[order]
        return ids.astype(np.int32), np.bincount(owner, minlength=len(chunks))

    def _chunks(self, text: str) -> Iterator[str]:
        parts = self._added_split.split(text) if self._added else [text]
        for n, part in enumerate(parts):
            if n % 2:
                yield " " + part
                continue
            # Every capital sigma becomes the same letter, also at the end of a word.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            yield from filter(None, _SPACES.split(part)) if _CONTROLS.search(part) else part.split()

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each text.  Every distinct chunk between white space is encoded once."""
        if len(self._code) > REMEMBERED:
            self._forget()
        known, codes = len(self._code), []
        for text in texts:
            chunks = list(self._chunks(text))
            codes.append(np.fromiter((self._code.setdefault(c, len(self._code)) for c in chunks), np.int32, len(chunks)))
        if len(self._code) > known:
            ids, counts = self._encode_chunks(list(self._code)[known:])
            self._ids, self._counts = np.concatenate((self._ids, ids)), np.concatenate((self._counts, counts))
        starts = np.cumsum(self._counts) - self._counts
        out = []
        for code in codes:
            counts = self._counts[code]
            shift = starts[code] - (np.cumsum(counts) - counts)
            out.append(self._ids[np.repeat(shift, counts) + np.arange(counts.sum())])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The pieces of the ids, joined by blanks, since the file names no decoder."""
        return " ".join(map(self.pieces.__getitem__, ids.tolist()))


def encode_and_decode(texts: DataFrame, key: str, text: str, tokenizer: str) -> DataFrame:
    """Encode whole texts and decode the ids again.

    ``tokenizer`` is the path of the JSON file on the machine that plans the
    job; its content goes to the executors.  Returns ``key``, ``ids`` (packed
    little-endian unsigned 32-bit integers) and ``decoded``, one row per row.
    A null text counts as empty and has no ids.
    """
    spark = texts.sparkSession
    bounded_batches(spark)
    with open(tokenizer, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(WordBpe(file.read()))
    rows = texts.select(texts[key].alias("key"), texts[text].alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                ids = bpe.encode(t or "" for t in part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                     pa.array([bpe.decode(i) for i in ids], pa.string())], ["key", "ids", "decoded"])

    return (rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, ids binary, decoded string")
            .withColumnRenamed("key", key))
