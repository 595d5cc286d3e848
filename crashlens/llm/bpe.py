"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its decoder.

The merge list itself tells how many symbols past a token can still change it.
A word is therefore encoded through a window of that size: tokens leave as soon
as they are stable, and a word of any length needs constant memory.  Decoding
feeds token bytes to an incremental UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from crashlens.llm.shingles import word_hashes

WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # for the brackets of a pattern
CACHED_CHUNKS = 400_000
PIECE_CHARS = 1 << 16
GROUP_CHARS = 1 << 21
SHORT_CHUNK = 64
CHUNK_BYTES = np.isin(np.arange(256), list(b"\t\n\v\f\r "), invert=True)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


@cache
def character_class(initial: str, most: int = sys.maxunicode) -> str:
    """The characters up to ``most`` whose Unicode category starts with ``initial``, as ranges for a pattern's brackets."""
    member = [unicodedata.category(chr(i)).startswith(initial) for i in range(most + 1)] + [False]
    edges = [i for i in range(len(member)) if member[i] != (i > 0 and member[i - 1])]
    return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b - 1))}" for a, b in zip(edges[::2], edges[1::2]))


class Merges:
    """Ranked merges of one vocabulary, with the lookahead that they need."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]):
        self.ids = vocabulary
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.lookahead, self.longest = self._reach()

    def _reach(self) -> tuple[int, int]:
        """Symbols right of a token that can change it, and symbols in the longest token.

        What follows a boundary decides whether a merge crosses it.  That merge
        uses up the token left of the boundary, so the next decision moves to that
        token's start, and only a later merge can cross there, one whose right
        part starts with the token used up before.  The longest such chain of
        left parts, in merge order, bounds how far any influence reaches.
        """
        size: dict[str, int] = {}
        first: dict[str, str] = {}
        chain: dict[str, int] = {}
        most = longest = 0
        for left, right in self.ranks:
            for part in (left, right):
                size.setdefault(part, 1)
            follows, start = chain.get(right, 0), right
            while start in first:
                start = first[start]
                follows = max(follows, chain.get(start, 0))
            reach = size[left] + follows
            chain[left] = max(chain.get(left, 0), reach)
            merged = left + right
            if merged not in first:
                first[merged], size[merged] = left, size[left] + size[right]
            most, longest = max(most, reach), max(longest, size[merged])
        return most, max(longest, 1)

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the lowest-ranked merge, leftmost first, until none is left."""
        ranks, none = self.ranks, len(self.ranks)
        while len(symbols) > 1:
            found = [ranks.get(pair, none) for pair in zip(symbols, symbols[1:])]
            best = min(found)
            if best == none:
                break
            at = found.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _pair_table(self) -> None:
        """Merges as sorted pairs of ids with their rank and result, for many words at once."""
        ids, size = self.ids, len(self.ids)
        keys = np.array([ids[a] * size + ids[b] for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self.keys, self.rank_of = np.append(keys[order], -1), np.append(order, len(keys))
        self.result = np.array([ids[a + b] for a, b in self.ranks] + [0], np.int32)

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of symbol ids; the number of merges for pairs that never merge."""
        key = left.astype(np.int64) * len(self.ids) + right
        at = np.searchsorted(self.keys[:-1], key)
        return np.where(self.keys[at] == key, self.rank_of[at], len(self.ranks))

    def merge_all(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` for many words at once: their symbol ids one after another, and each word's length."""
        if not hasattr(self, "keys"):
            self._pair_table()
        none = len(self.ranks)
        word = np.repeat(np.arange(len(sizes)), sizes)
        rank = np.full(len(symbols), none)  # of each symbol with the next one of its word
        same = np.flatnonzero(word[:-1] == word[1:])
        rank[same] = self.rank_pairs(symbols[same], symbols[same + 1])
        done = [(symbols[:0], word[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            over = best == none
            if over.any():
                done.append((symbols[over], word[over]))
                symbols, word, rank, best = (x[~over] for x in (symbols, word, rank, best))
            hit = np.flatnonzero(rank == best)  # the leftmost of each word merges
            if not len(hit):
                break
            hit = hit[np.concatenate(([True], word[hit[1:]] != word[hit[:-1]]))]
            symbols[hit] = self.result[rank[hit]]
            stay = np.ones(len(symbols), bool)
            stay[hit + 1] = False
            symbols, word, rank = symbols[stay], word[stay], rank[stay]
            hit -= np.arange(len(hit))
            rank[hit] = none
            for at in (hit[hit + 1 < len(word)], hit[hit > 0] - 1):
                at = at[word[at] == word[at + 1]]
                rank[at] = self.rank_pairs(symbols[at], symbols[at + 1])
        words = np.concatenate([x[1] for x in done])
        return np.concatenate([x[0] for x in done])[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(sizes))

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word, each as soon as no later symbol can change it."""
        window = 2 * (self.lookahead + self.longest)
        held: list[str] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) >= window:
                left = len(held)
                for token in self.merge(held[:]):
                    used = self.length(token)
                    if left - used < self.lookahead:
                        break
                    yield token
                    left -= used
                del held[: len(held) - left]
        yield from self.merge(held)

    def length(self, token: str) -> int:
        return len(token.removesuffix("</w>"))


class ChunkEncoder(dict):
    """Token ids of text between white space, by its UTF-8 bytes; kept for chunks that come again."""

    def __init__(self, merges: Merges, split: str, suffix: str, cached: int = CACHED_CHUNKS):
        super().__init__()
        self.merges, self.suffix, self.cached, self.symbols = merges, suffix, cached, byte_symbols()
        self.inner = np.array([merges.ids[c] for c in self.symbols], np.int32)
        self.final = np.array([merges.ids[c + suffix] for c in self.symbols], np.int32)

        def finder(most: int):
            pattern = split.replace(r"\s", WHITE_SPACE)
            for name in "LN":
                pattern = pattern.replace(rf"\p{{{name}}}", character_class(name, most))
            return re.compile("\n|" + pattern).findall

        # Small character classes are matched much faster, so each text takes the narrowest.
        self.find_ascii, self.find_plain, self.find_any = finder(0x7F), finder(0xFFFF), finder(sys.maxunicode)

    def words(self, text: str) -> list[str]:
        """All words, and line ends as words of their own."""
        return (self.find_ascii if text.isascii() else self.find_plain if max(text) <= "\uffff" else self.find_any)(text)

    def stream(self, chunk: bytes) -> bytes:
        """Token ids of a chunk of any length."""
        ids = array("i")
        for word in map(str.encode, self.words(chunk.decode())):
            symbols = chain((self.symbols[b] for b in islice(word, len(word) - 1)), [self.symbols[word[-1]] + self.suffix])
            ids.extend(map(self.merges.ids.__getitem__, self.merges.stream(symbols)))
        return ids.tobytes()

    def encode(self, chunks: list[bytes]) -> list[bytes]:
        """Token ids of distinct chunks as 32-bit integers; the new ones are encoded together."""
        found = list(map(self.get, chunks))
        new = [i for i, ids in enumerate(found) if ids is None]
        if len(self) + len(new) > self.cached:
            self.clear()
        for plain in (True, False):
            at = [i for i in new if len(chunks[i]) <= SHORT_CHUNK and chunks[i].isascii() == plain]
            for i, ids in zip(at, self._merge([chunks[i] for i in at]) if at else ()):
                found[i] = self[chunks[i]] = ids
        return [self.stream(chunk) if ids is None else ids for chunk, ids in zip(chunks, found)]

    def _merge(self, chunks: list[bytes]) -> list[bytes]:
        parts = self.words(b"\n".join(chunks).decode() + "\n")
        words = np.array([part != "\n" for part in parts])
        last = np.cumsum(words)[~words]  # words up to the end of each chunk
        parts = [part.encode() for part in parts if part != "\n"]
        data = np.frombuffer(b"".join(parts), np.uint8)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        symbols, ends = self.inner[data], np.cumsum(sizes)
        symbols[ends - 1] = self.final[data[ends - 1]]
        ids, counts = self.merges.merge_all(symbols, sizes)
        cuts = (ids.itemsize * np.concatenate(([0], np.concatenate(([0], np.cumsum(counts)))[last]))).tolist()
        held = ids.tobytes()
        return [held[a:b] for a, b in zip(cuts, cuts[1:])]


class TextEncoder:
    """Encoder for vocabulary files that lower-case text, drop white space and mark word ends."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.chunks = ChunkEncoder(Merges(model["vocab"], merges), split, model["end_of_word_suffix"])
        self.special = {x["content"]: np.array([x["id"]], np.int32) for x in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.mark = next(iter(self.special), "\0")[:2]
        self.gap = re.compile(f"[{WHITE_SPACE}]")
        self.wide_gap = re.compile(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

    def pieces(self, text: str) -> Iterator[str]:
        """The text cut at white space, which no token spans, about every ``PIECE_CHARS`` characters."""
        start = 0
        while len(text) - start > PIECE_CHARS:
            gap = self.gap.search(text, start + PIECE_CHARS)
            if gap is None:
                break
            yield text[start : gap.start()]
            start = gap.start()
        yield text[start:]

    def normalize(self, text: str) -> bytes:
        """Composed lower-case text with ASCII white space only; a final sigma stays a plain one."""
        if text.isascii():
            return text.encode().lower()
        return self.wide_gap.sub(" ", unicodedata.normalize("NFC", text)).replace("Σ", "σ").lower().encode()

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[int, np.ndarray]]:
        """Token ids of texts, piece by piece, each with its text's number."""
        held: list[tuple[int, bytes | np.ndarray]] = []
        chars = 0
        for number, text in enumerate(texts):
            for piece in self.pieces(text):
                for part in self.special_pattern.split(piece) if self.special and self.mark in piece else (piece,):
                    held.append((number, self.special[part] if part in self.special else self.normalize(part)))
                chars += len(piece)
                if chars >= GROUP_CHARS:
                    yield from self._encode(held)
                    held, chars = [], 0
        yield from self._encode(held)

    def _encode(self, held: list[tuple[int, bytes | np.ndarray]]) -> Iterator[tuple[int, np.ndarray]]:
        """Encode each distinct chunk once and lay the ids out in text order."""
        parts = [part if isinstance(part, bytes) else b"" for _, part in held]
        joined = b"".join(parts)
        offsets = np.concatenate(([0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))))
        hashes, starts, ends, first = word_hashes(np.frombuffer(joined, np.uint8), offsets, CHUNK_BYTES)
        _, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        found = self.chunks.encode([joined[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())])
        flat = np.frombuffer(b"".join(found), np.int32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // flat.itemsize
        at, sizes = (np.cumsum(sizes) - sizes)[which], sizes[which]
        last = np.cumsum(sizes)
        ids = flat[np.arange(last[-1] if len(last) else 0) + np.repeat(at - last + sizes, sizes)]
        cuts = np.concatenate(([0], last))[first].tolist()
        for (number, part), a, b in zip(held, cuts, cuts[1:]):
            yield number, ids[a:b] if isinstance(part, bytes) else part


class TextDecoder:
    """Turns token ids into text as they come; a character may span tokens."""

    def __init__(self, definition: str, readable: bool = False):
        """``readable`` restores words with a space after each; else tokens read as in the vocabulary, a space between."""
        spec = json.loads(definition)
        suffix = spec["model"]["end_of_word_suffix"]
        names = {i: token for token, i in spec["model"]["vocab"].items()} | {x["id"]: x["content"] for x in spec["added_tokens"]}
        back = {symbol: b for b, symbol in enumerate(byte_symbols())}
        special = {x["id"] for x in spec["added_tokens"]}

        def read(i: int, name: str) -> bytes:
            if not readable or i in special:
                return name.encode() + b" " * readable
            word = name.removesuffix(suffix)
            return bytes(back[c] for c in word) + b" " * (word != name)

        self.bytes_of = [read(i, names.get(i, "")) for i in range(max(names) + 1)]
        self.between = b"" if readable else b" "
        self.restart()

    def restart(self) -> None:
        self.started, self.state = False, codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        """Text that these ids complete."""
        if not len(ids):
            return ""
        made = self.between.join(map(self.bytes_of.__getitem__, ids.tolist()))
        made = self.between + made if self.started else made
        self.started = True
        return self.state.decode(made)

    def finish(self) -> str:
        """What is left of an unfinished character."""
        left = self.state.decode(b"", True)
        self.restart()
        return left


_loaded: dict[tuple[str, bool], tuple[TextEncoder, TextDecoder]] = {}


def codec(definition: str, readable: bool) -> tuple[TextEncoder, TextDecoder]:
    """This process's encoder and decoder of a vocabulary."""
    key = (hashlib.sha256(definition.encode()).hexdigest(), readable)
    if key not in _loaded:
        _loaded[key] = TextEncoder(definition), TextDecoder(definition, readable)
    return _loaded[key]


def read_definition(spark: SparkSession, path: str) -> str:
    """A vocabulary file from any storage that Spark reads, or from the local disk."""
    try:
        with open(path, encoding="utf-8") as file:
            return file.read()
    except FileNotFoundError:
        return spark.read.text(path, wholetext=True).first()[0]


def encode_documents(docs: DataFrame, definition: str, with_ids: bool = True, with_text: bool = False) -> DataFrame:
    """Encode and decode every whole text.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, and
    if asked for ``ids`` (array of int) and ``decoded``, the readable text.  NULL
    texts count as empty: no tokens, empty decoded text.  Repeated rows and NULL
    ids are encoded like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>" * with_ids + ", decoded string" * with_text
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()] + [pa.list_(pa.int32())] * with_ids + [pa.string()] * with_text

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = codec(shared.value, False)
        reader = codec(shared.value, True)[1] if with_text else None

        def result(doc_id: int | None, parts: Iterable[np.ndarray]) -> list:
            count, ids_hash, text_hash, ids, words = 0, hashlib.sha256(), hashlib.sha256(), [], []
            for part in parts:
                count += len(part)
                ids_hash.update(part.astype("<u4").tobytes())
                text_hash.update(decoder.feed(part).encode())
                if with_ids:
                    ids.append(part)
                if reader:
                    words.append(reader.feed(part))
            text_hash.update(decoder.finish().encode())
            row = [doc_id, count, ids_hash.hexdigest(), text_hash.hexdigest()] + ([np.concatenate([np.zeros(0, np.int32), *ids])] if with_ids else [])
            return row + ["".join(words) + reader.finish()] if reader else row

        for batch in batches:
            names = batch["doc_id"].to_pylist()
            encoded = groupby(encoder.encode(text.as_py() or "" for text in batch["text"]), key=itemgetter(0))
            rows = []
            for number, parts in encoded:
                rows += [result(name, ()) for name in names[len(rows) : number]]
                rows.append(result(names[number], (part for _, part in parts)))
            rows += [result(name, ()) for name in names[len(rows) :]]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[x.split()[0] for x in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(encode, schema)
