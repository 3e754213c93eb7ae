"""Byte-pair encoding by backtracking over longest token matches, and decoding by an offset table.

A sequence of tokens is what merging pairs in rank order gives exactly if every
two neighbours are compatible: merging their bytes gives the same two tokens. So
the encoder takes the longest token at each place, as an Aho-Corasick automaton
finds them in one pass, and goes to a shorter one, or back, where a neighbour
isn't compatible. The time is linear in the length of a word.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import unicodedata
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm.tables import map_batches, read_documents

WORD_END = "</w>"
VOCABULARY_FILE = "word_bpe_49k.json"
#: Added to the last byte of a word, which has tokens of its own.
LAST = 256
NEVER = 1 << 60
CACHED_WORDS = 200_000
#: str.split() takes these for spaces, the vocabulary's pattern doesn't.
NOT_SPACE = "\x1c\x1d\x1e\x1f"


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable bytes as they are, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class WordEncoder(dict):
    """Token ids of words, as little-endian 32-bit bytes; words seen are kept."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        super().__init__()
        from_character = byte_characters()

        def symbols(token: str) -> str:
            ends = token.endswith(WORD_END) and token != WORD_END
            own = [from_character[c] for c in (token[:-len(WORD_END)] if ends else token)]
            return "".join(map(chr, own[:-1])) + chr(own[-1] + LAST * ends)

        self.ranks, self.parts = {}, {}
        for rank, pair in enumerate(merges):
            left, right = pair if isinstance(pair, (list, tuple)) else pair.split(" ")
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.ranks[a, b] = rank
            self.parts.setdefault(whole, (a, b))
        self.length, self.automaton = {}, ahocorasick.Automaton()
        texts = {}
        for token, i in vocabulary.items():
            texts[i] = symbols(token)
            if len(texts[i]) == 1 or i in self.parts:
                self.length[i] = len(texts[i])
                self.automaton.add_word(texts[i], i)
        self.automaton.make_automaton()
        self.shorter = {i: self._longest_prefix(texts[i]) for i in self.length}
        self.spine = lru_cache(maxsize=None)(self._spine)
        self.compatible = lru_cache(maxsize=1 << 17)(self._compatible)

    def _longest_prefix(self, text: str) -> int | None:
        """The longest token that ``text`` begins with, other than itself."""
        for size in range(len(text) - 1, 0, -1):
            if text[:size] in self.automaton:
                return self.automaton.get(text[:size])
        return None

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at the left (0) or right (1) edge while ``token`` is being merged, from the byte on, each with the rank of the merge that ends it."""
        edge = [(token, NEVER)]
        while edge[-1][0] in self.parts:
            pair = self.parts[edge[-1][0]]
            edge.append((pair[side], self.ranks[pair]))
        return edge[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens' edges before they are whole."""
        a, b = self.spine(left, 1), self.spine(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            rank = self.ranks.get((x, y), NEVER)
            # Of equal merges that overlap, the one further left comes first.
            if rank < x_ends and rank <= y_ends and rank < NEVER:
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def encode(self, word: bytes) -> list[int]:
        text = word[:-1].decode("latin-1") + chr(word[-1] + LAST)
        size, length, compatible = len(text), self.length, self.compatible
        longest = [None] * (size + 1)
        for end, token in self.automaton.iter(text):  # by end, so the longest token from each start comes last
            longest[end + 1 - length[token]] = token
        dead: set[int] = set()  # places from which no tokens lead to the word's end
        tokens: list[int] = []
        at, token = 0, longest[0]
        while at < size:
            while token is not None and (at + length[token] in dead or tokens and not compatible(tokens[-1], token)):
                token = self.shorter[token]
            if token is not None:
                tokens.append(token)
                at += length[token]
                token = longest[at]
            else:
                dead.add(at)
                token = tokens.pop()
                at -= length[token]
        return tokens

    def __missing__(self, word: str) -> bytes:
        tokens = self.encode(word.encode())
        ids = pack(f"<{len(tokens)}I", *tokens)
        if len(self) < CACHED_WORDS and len(word) < 64:
            self[word] = ids
        return ids


class Tokenizer(dict):
    """A vocabulary file of lower-cased words with word ends, as a text's ids and back.

    Maps what stands between spaces to its ids; the first ones seen, most of them frequent, are kept.
    """

    def __init__(self, definition: str):
        super().__init__()
        content = json.loads(definition)
        model = content["model"]
        special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.words = WordEncoder({k: v for k, v in model["vocab"].items() if k not in special}, model["merges"])
        self.special = {k: pack("<I", v) for k, v in special.items()}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        pattern = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        names = {v: k for k, v in (model["vocab"] | special).items()}
        #: The offset table: token i is what lies between offsets i and i+1.
        self.table = pa.array([names.get(i, "") + " " for i in range(max(names) + 1)])

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
            # A sigma at the end of a word is lower-cased like any other.
            text = "σ".join(x.lower() for x in text.split("Σ"))
        else:
            text = text.lower()
        if text.isprintable() or not any(x in text for x in NOT_SPACE):
            return b"".join(map(self.__getitem__, text.split()))
        return b"".join(map(self.words.__getitem__, self.split(text)))

    def __missing__(self, part: str) -> bytes:
        ids = b"".join(map(self.words.__getitem__, self.split(part)))
        if len(self) < CACHED_WORDS and len(part) < 64:
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if self.at_special is None or "<" not in text:
            return self._plain(text)
        return b"".join(self.special.get(x) or self._plain(x) for x in self.at_special.split(text))

    def decode(self, ids: bytes) -> bytes:
        """The tokens' names in UTF-8 with a space between them, word ends included."""
        taken = self.table.take(pa.array(np.frombuffer(ids, "<u4")))
        offsets = np.frombuffer(taken.buffers()[1], np.int32)
        return taken.buffers()[2].to_pybytes()[:offsets[len(taken)] - 1] if len(taken) else b""


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """The vocabulary file's text. ``path`` defaults to ``VOCABULARY_FILE`` in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str, decoded: bool = True) -> DataFrame:
    """Add each text's token ids and decoded text: columns ids, n_tokens and decoded.

    ``ids`` holds little-endian unsigned 32-bit integers. A null text counts as
    empty and has no tokens. All other columns but earlier ones of these names
    are kept. Without ``decoded``, texts aren't decoded and that column is null.
    """
    docs = docs.drop("ids", "n_tokens", "decoded")
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary, whatever the data's size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [tokenizer.encode(x.as_py() or "") for x in part.column("text")]
                added = [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                         pa.array([tokenizer.decode(x) if decoded else None for x in ids], pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "ids", "n_tokens", "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(docs, run, f"{fields}, ids binary, n_tokens long, decoded string")


def encode_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return encode_texts(docs, tokenizer_definition()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
