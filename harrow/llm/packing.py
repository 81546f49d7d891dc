"""Packing tokenized documents into fixed-length training sequences.

Documents are dealt at random into groups of bounded expected size, and every group
is packed on its own. Within a group a document's full sequences are cut off first;
what remains of each document is placed first-fit decreasing: longest first, each
into the first sequence with room, found in a tournament tree over the sequences'
free room. Sequences left with more than ``SLACK`` free places are poured together
in order, cutting documents where a sequence is full, so a group pads next to nothing.

A sequence is padded to its full length unless its length is a power of two; the last
poured sequence is therefore cut into such lengths.

Defined cases: NULL text is an empty document, which is just the end mark; repeated
rows are packed as documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_LENGTH = 1024
END_ID = 0
#: Expected size of a group, in documents and in bytes of text.
DOCUMENTS_PER_GROUP, BYTES_PER_GROUP = 1000, 16_000_000
#: Free places that a sequence may keep as padding.
SLACK = 8
#: Distinct words whose ids a worker remembers.
KNOWN_WORDS = 600_000

PIECES = (
    "doc_id {id}, start long, length long, ids binary, doc_tokens long, group long, sequence long, offset long"
)


class WordIds(dict):
    """The ids of words after a space, encoded when first asked for."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.encode(" " + word)
        return ids


class WordTokenizer:
    """Byte-level BPE that encodes each distinct word once.

    ``path`` is a tokenizer file in JSON whose ids follow the order of its merges, as
    this kind of file has them. The text is split before each single space that a word
    follows; tokens never reach across that, so the ids of a text are those of its parts.
    """

    #: How byte-level BPE splits a text before merging.
    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ODD_SPACE = re.compile(r" (?=\s)| $")
    BEFORE_WORD = re.compile(r" (?=\S)")
    #: Matching ``SPLIT`` takes stack space for each character of a run of white space, so
    #: texts with very long ones are encoded by the tokenizers library.
    LONG_SPACE, LONG = re.compile(r"\s{100000}"), 100_000

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        added = {t["content"] for t in held["added_tokens"]}
        byte_of = {c: b for b, c in byte_letters().items()}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in held["model"]["vocab"].items() if t not in added}
        self.encode = tiktoken.Encoding("words", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known = WordIds(self._encoded)

    def ids(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, as unsigned 32-bit numbers."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        find, found = self.known.__getitem__, []
        for text in texts:
            if len(text) >= self.LONG and self.LONG_SPACE.search(text):
                found.append(array("I", self.patient.encode(text, add_special_tokens=False).ids).tobytes())
                continue
            first, *words = self.BEFORE_WORD.split(text) if self.ODD_SPACE.search(text) else text.split(" ")
            found.append(self._encoded(first) + b"".join(map(find, words)))
        return found

    @cached_property
    def patient(self) -> Tokenizer:
        """The same tokenizer, slower, without a limit on white space."""
        held = Tokenizer.from_file(self.path)
        held.encode_special_tokens = True
        return held

    def _encoded(self, text: str) -> bytes:
        return array("I", self.encode(text)).tobytes()


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: the byte's own
    character if that is printable, else the next free one from 256 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def worker_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class RoomTree:
    """Tournament tree over the free room of up to ``bins`` sequences.

    Every inner node has the largest room below it, so the first sequence with enough
    room is found, and its room updated, in a logarithmic number of steps.
    """

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Takes ``length`` from the first sequence that has it, and returns its number."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < length:
                node += 1
        most[node] -= length
        found, node = node - self.leaves, node // 2
        while node:
            most[node] = max(most[2 * node], most[2 * node + 1])
            node //= 2
        return found


def pack(lengths: list[int], room: int = SEQUENCE_LENGTH, slack: int = SLACK) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once."""
    pieces, rest, sequences = [], [], 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - room + 1, room):
            pieces.append((doc, start, room, sequences, 0))
            sequences += 1
        if n % room:
            rest.append((n % room, doc))
    rest.sort(key=lambda x: (-x[0], x[1]))
    tree, filled = RoomTree(len(rest), room), {}
    for n, doc in rest:
        filled.setdefault(tree.place(n), []).append((doc, lengths[doc] - n, n))
    loose = []
    for _, held in sorted(filled.items()):
        if room - sum(n for _, _, n in held) > slack:
            loose += held
            continue
        offset = 0
        for doc, start, n in held:
            pieces.append((doc, start, n, sequences, offset))
            offset += n
        sequences += 1
    left = sum(n for _, _, n in loose)
    sizes = [room] * (left // room) + [1 << b for b in reversed(range(room.bit_length())) if (left % room) >> b & 1]
    offset = 0
    for doc, start, n in loose:
        while n:
            size = sizes[0]
            part = min(n, size - offset)
            pieces.append((doc, start, part, sequences, offset))
            start, n, offset = start + part, n - part, offset + part
            if offset == size:
                sizes.pop(0)
                sequences, offset = sequences + 1, 0
    return pieces


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every piece of every document with its token ids and its place.

    ``tokenizer`` is the path of a byte-level BPE file on the workers. A sequence is
    known by (group, sequence). Copies of a document go to groups of their own choice, so
    that they seldom share a sequence; for this ``docs`` should be a stored table, whose
    rows have the same numbers when a task is repeated.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    count, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(count // DOCUMENTS_PER_GROUP, size // BYTES_PER_GROUP) + 1

    def pack_group(key: tuple, rows: pa.Table) -> pa.Table:
        words = worker_tokenizer(tokenizer)
        rows = rows.combine_chunks().sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, end = [], array("I", [END_ID]).tobytes()
        for at in range(0, rows.num_rows, 100):
            texts = rows["text"].slice(at, 100).to_pylist()
            ids += [x + end for x in words.ids(t or "" for t in texts)]
        found = pack([len(x) // 4 for x in ids])
        doc, start, length, sequence, offset = (np.array(x, dtype=np.int64) for x in zip(*found))
        return pa.table({
            "doc_id": rows["doc_id"].take(pa.array(doc)),
            "start": start,
            "length": length,
            "ids": pa.array([ids[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in found], pa.binary()),
            "doc_tokens": np.array([len(x) // 4 for x in ids], dtype=np.int64)[doc],
            "group": np.full(len(found), key[0].as_py(), dtype=np.int64),
            "sequence": sequence,
            "offset": offset,
        })

    dealt = docs.select("doc_id", "text").withColumn("group", F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(pack_group, PIECES.format(id=kind))
