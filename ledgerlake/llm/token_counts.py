"""Token counts of texts without building the tokens.

A byte-pair vocabulary is compiled into a deterministic transducer: it reads a
piece byte by byte, and each transition says by how much the number of tokens
changes. Transitions are compiled when a text first needs them and then kept.

How a prefix is encoded is fixed by its last token: the rest is the encoding
of the prefix before that token, and two neighbouring tokens are possible only
if encoding their joined bytes gives back the same two. A state therefore
holds the unfinished tokens that may still end in one, each with the token
before it and its count. The pre-tokenizer's boundaries return the transducer
to its start, whatever came before. Pieces thus map every state to the same
one, and composing the maps of a text's pieces adds up their counts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import filled, table

PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TOKEN_LIMIT = 512


def byte_of_symbol() -> dict[str, int]:
    """The bytes that byte-level vocabularies write as letters: printable ones stand for themselves,
    the others for the characters from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """The merges of a byte-level BPE tokenizer file, in order, and its added tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    split = content["pre_tokenizer"]
    if content["model"]["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or content["normalizer"]:
        raise ValueError(f"{path}: only byte-level BPE without normalisation or added spaces can be compiled")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in content["added_tokens"]):
        raise ValueError(f"{path}: added tokens that take in their surroundings can't be compiled")
    symbols = byte_of_symbol()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
    return [tuple(bytes(symbols[c] for c in part) for part in pair) for pair in pairs], [t["content"] for t in content["added_tokens"]]


class State(dict):
    """A state of the transducer: byte -> (next state, change in tokens), as far as compiled."""

    __slots__ = ("live",)

    def __init__(self, live: tuple[tuple[bytes, bytes, int], ...]):
        self.live = live


class Known(dict):
    """Counts of the strings met lately; others are counted when looked up."""

    def __init__(self, count: Callable[[str], int], limit: int, longest: int = 64):
        self.count, self.limit, self.longest = count, limit, longest

    def __missing__(self, string: str) -> int:
        total = self.count(string)
        if len(string) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[string] = total
        return total


class TokenCounter:
    """Counts tokens with a transducer that grows with the texts it has seen, up to a limit."""

    def __init__(self, merges: list[tuple[bytes, bytes]], added: list[str], max_states: int = 150_000, max_pieces: int = 200_000):
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.made_of = {a + b: (a, b) for a, b in reversed(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | set(self.made_of)
        self.first_edge = lru_cache(20_000)(lambda token: self.edge(token, 0))
        self.last_edge = lru_cache(20_000)(lambda token: self.edge(token, 1))
        self.prefixes = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.added = regex.compile("|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True))) if added else None
        self.split = regex.compile(PIECE_PATTERN).findall
        self.max_states = max_states
        self.pieces = Known(self.count_piece, max_pieces)
        self.forget()

    def forget(self) -> None:
        """Back to the start state alone: nothing read, no token before."""
        self.start = State(((b"", b"", 0),))
        self.states = {self.start.live: self.start}

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that a token has had at its first (0) or last (1) byte, each with the rank of the merge that ends it."""
        parts, end = [], len(self.ranks)
        while True:
            parts.append((token, end))
            if len(token) == 1:
                return parts
            pair = self.made_of[token]
            token, end = pair[side], self.ranks[pair]

    def follows(self, before: bytes, token: bytes) -> bool:
        """Whether the two can stand side by side in an encoding; nothing before is empty.

        They can unless a merge joins parts of both before their own merges
        take the parts away; of equal merges the first in the text comes first.
        """
        if not before:
            return True
        for right, right_end in self.last_edge(before):
            for left, left_end in self.first_edge(token):
                rank = self.ranks.get((right, left))
                if rank is not None and rank < right_end and rank <= left_end:
                    return False
        return True

    def compile(self, state: State, byte: int) -> tuple[State, int]:
        """The next state and the change in tokens when the transducer reads a byte in a state."""
        grown = [(part + bytes([byte]), before, count) for part, before, count in state.live]
        last, total = next((part, count + 1) for part, before, count in grown if part in self.tokens and self.follows(before, part))
        live = ((b"", last, 0), *((part, before, count - total) for part, before, count in grown if part in self.prefixes))
        state[byte] = move = self.states.setdefault(live, State(live)), total
        return move

    def count_piece(self, piece: str) -> int:
        if len(self.states) > self.max_states:
            self.forget()
        state, total = self.start, 0
        for byte in piece.encode():
            state, change = state.get(byte) or self.compile(state, byte)
            total += change
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; an added token's string is one token, and texts around it are separate."""
        parts = self.added.split(text) if self.added else [text]
        return len(parts) - 1 + sum(sum(map(self.pieces.__getitem__, self.split(part))) for part in parts)


_counters: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of every text, 0 for null and empty ones.

    The file is read once, here, and sent to the executors (its size doesn't
    depend on the data). No begin, end or padding tokens are counted. A column
    named ``n_tokens`` is replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        key = hash((len(vocabulary.value[0]), *vocabulary.value[0][::997], *vocabulary.value[1]))
        if key not in _counters:  # one for all tasks of a Python worker
            _counters[key] = TokenCounter(*vocabulary.value)
        for texts in batches:
            yield pd.Series([_counters[key].count(t) for t in texts], dtype="int64")

    return docs.withColumn(n_tokens, counted(filled(F.col(text))))


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(table(spark, tables_dir, "documents").select("doc_id", "text"), path).select(
        "doc_id", F.octet_length(filled(F.col("text"))).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
