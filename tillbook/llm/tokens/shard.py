"""Binary format of a shard: consecutive documents compressed with a shared grammar.

A token file is a concatenation of shards. All numbers are little-endian, and a symbol is 2 or 4
bytes wide depending on the number of terminals::

    "RePair01"
    6 x int64     counts of terminals, documents, documents with an id, marks, rules, symbols
    int64[]       document ids; documents without an id come first and have no entry
    int64[]       document token offsets (number of documents + 1 entries)
    int64[]       marks (token offset of each checkpoint)
    uint32[]      expansion length of each rule
    symbol[][2]   rules
    symbol[]      sequence
    uint32        CRC-32 of all the above
    1 to 8 zero bytes of padding, up to a multiple of 8
"""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillbook.llm.tokens.grammar import Grammar, symbol_dtype

_MAGIC = b"RePair01"
_HEADER = struct.Struct("<8s6q")
_CHECKSUM = struct.Struct("<I")


@dataclass(frozen=True)
class Shard:
    doc_ids: list[int | None]
    offsets: np.ndarray
    grammar: Grammar

    @property
    def n_tokens(self) -> int:
        return int(self.offsets[-1])

    def to_bytes(self) -> bytes:
        grammar = self.grammar
        non_null_ids = np.array(
            [doc_id for doc_id in self.doc_ids if doc_id is not None], "<i8"
        )
        counted_fields = (
            self.doc_ids,
            non_null_ids,
            grammar.marks,
            grammar.rules,
            grammar.sequence,
        )
        arrays = (
            non_null_ids,
            self.offsets.astype("<i8"),
            grammar.marks.astype("<i8"),
            grammar.rule_lengths,
            grammar.rules,
            grammar.sequence,
        )
        header = _HEADER.pack(_MAGIC, grammar.terminals, *map(len, counted_fields))
        body = b"".join([header, *(array.tobytes() for array in arrays)])
        padding = bytes(8 - (len(body) + _CHECKSUM.size) % 8)
        return body + _CHECKSUM.pack(zlib.crc32(body)) + padding


def read_shards(buffer: memoryview) -> Iterator[Shard]:
    """Yield a file's shards as views into ``buffer``. Raise ``ValueError`` if it is corrupt."""
    while len(buffer):
        if len(buffer) < _HEADER.size or bytes(buffer[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("Not a token file")
        _, terminals, n_docs, n_doc_ids, marks, rules, n_symbols = _HEADER.unpack_from(
            buffer
        )
        symbol_type = symbol_dtype(terminals)
        layout = [
            ("<i8", n_doc_ids),
            ("<i8", n_docs + 1),
            ("<i8", marks),
            ("<u4", rules),
        ]
        layout += [(symbol_type, 2 * rules), (symbol_type, n_symbols), ("<u4", 1)]
        arrays, end = [], _HEADER.size
        for dtype, count in layout:
            arrays.append(np.frombuffer(buffer, dtype, count, end))
            end += arrays[-1].nbytes
        doc_ids, offsets, marks, rule_lengths, rules, sequence, (checksum,) = arrays
        if checksum != zlib.crc32(buffer[: end - _CHECKSUM.size]):
            raise ValueError("A shard of a token file fails its checksum")
        grammar = Grammar(
            terminals, marks, rule_lengths, rules.reshape(-1, 2), sequence
        )
        yield Shard([None] * (n_docs - n_doc_ids) + doc_ids.tolist(), offsets, grammar)
        buffer = buffer[end + 8 - end % 8 :]
