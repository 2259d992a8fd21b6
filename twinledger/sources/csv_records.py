"""Separate valid CSV records from malformed lines within a single file split.

A valid record follows RFC 4180 quoting and has as many fields as the header; a quote inside an
unquoted field is a literal character. A line that does not start a valid record is malformed, and
parsing resumes on the next line.

A split may begin inside a quoted value, so its task finds the first unambiguous record boundary and
parses from there. The *head* before that boundary and the unparsed *tail* are returned so that they
can be stitched to the fragments of the neighbouring splits.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow import csv

RECORD = "record"
DAMAGED = "damaged"
OTHER_HEADER = "other_header"
# START marks a tail at the beginning of a file whose header has not been read yet.
HEAD, TAIL, START = "head", "tail", "start"

_QUOTED_TEXT = rb'[^"]*+(?:""[^"]*+)*+'
_FIELD = rb'(?:[^",\r\n][^,\r\n]*+|"%s")?+' % _QUOTED_TEXT
# Text that starts a record and ends inside quotes.
_OPENS_QUOTE = re.compile(rb'(?:%s,)*+"%s' % (_FIELD, _QUOTED_TEXT))
# Lines that start inside quotes, and either end the record or end inside quotes again.
_CLOSES_QUOTE = re.compile(rb'%s"(?:,%s)*+\r?\n' % (_QUOTED_TEXT, _FIELD))
_CONTINUES_QUOTE = re.compile(rb'%s(?:",%s)?' % (_QUOTED_TEXT, _OPENS_QUOTE.pattern))
_EMPTY_LINES = re.compile(rb"(?:\r?\n)*+")


class SplitReader:
    """Incremental parser for one file split, supplied as chunks of complete lines.

    ``initial_state`` is ``START`` for a file's first split, ``TAIL`` for a split known to begin at
    a record boundary, and ``HEAD`` otherwise. A record that ends neither on its first line nor
    within ``max_record_bytes`` is treated as having an unclosed quote.
    """

    def __init__(
        self, header: Sequence[str], max_record_bytes: int, initial_state: str
    ) -> None:
        self._header = list(header)
        self._limit = max_record_bytes
        self._place = initial_state
        self._pending = b""
        record_pattern = rb"%s(?:,%s){%d}\r?\n" % (_FIELD, _FIELD, len(header) - 1)
        self._record = re.compile(record_pattern)
        self._records = re.compile(rb"(?:%s)++" % record_pattern)

    def read(
        self, chunks: Iterable[bytes], *, is_whole: bool
    ) -> Iterator[tuple[str, bytes]]:
        """Yield ``(kind, text)`` for blocks of records, malformed lines and boundary fragments.

        Set ``is_whole`` when no record continues past the last chunk.
        """
        for chunk in chunks:
            self._pending += chunk
            if self._place == HEAD and (boundary := self._first_boundary()) is not None:
                yield HEAD, self._pending[:boundary]
                self._place, self._pending = TAIL, self._pending[boundary:]
            if self._place != HEAD:
                yield from self._decided(is_final=False)
        if is_whole:
            yield from self._decided(is_final=True)
        else:
            yield self._place, self._pending

    def fields(self, records: bytes) -> pa.Table:
        """Parse a block of records into string columns; empty fields become null."""
        column_names = [str(position) for position in range(len(self._header))]
        # Prepend an empty line so that a leading byte-order mark in a value is not stripped.
        return csv.read_csv(
            pa.BufferReader(b"\n" + records),
            csv.ReadOptions(
                column_names=column_names,
                use_threads=False,
                block_size=len(records) + 2,
            ),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                column_types=dict.fromkeys(column_names, pa.string()),
                null_values=[""],
                strings_can_be_null=True,
                check_utf8=False,
            ),
        )

    def _first_boundary(self) -> int | None:
        buffer, offset = self._pending, 0
        while (quote_pos := buffer.find(b'"', offset, offset + self._limit)) >= 0:
            line_start = buffer.rfind(b"\n", 0, quote_pos) + 1
            line_end = buffer.index(b"\n", quote_pos) + 1
            if _CLOSES_QUOTE.fullmatch(buffer, line_start, line_end):
                if not _OPENS_QUOTE.fullmatch(buffer, line_start, line_end):
                    return line_end
            elif not _CONTINUES_QUOTE.fullmatch(buffer, line_start, line_end):
                return offset
            offset = line_end
        return offset if len(buffer) - offset >= self._limit else None

    def _decided(self, *, is_final: bool) -> Iterator[tuple[str, bytes]]:
        buffer = self._pending
        offset = 0
        valid_records = []
        while (offset := _EMPTY_LINES.match(buffer, offset).end()) < len(buffer):
            line_end = buffer.index(b"\n", offset) + 1
            pattern = self._record if self._place == START else self._records
            match = pattern.match(buffer, offset, max(offset + self._limit, line_end))
            may_continue = not is_final and len(buffer) - offset < self._limit
            if not match and may_continue and _OPENS_QUOTE.fullmatch(buffer, offset):
                break
            line = buffer[offset : line_end - 1].removesuffix(b"\r")
            if self._place == START:
                self._place = TAIL
                if not (match and self._is_header(match[0])):
                    yield OTHER_HEADER, line
            elif match:
                valid_records.append(match[0])
            else:
                yield DAMAGED, line
            offset = match.end() if match else line_end
        self._pending = buffer[offset:]
        if valid_records:
            yield RECORD, b"".join(valid_records)

    def _is_header(self, record: bytes) -> bool:
        return [
            column[0].as_py() or "" for column in self.fields(record).columns
        ] == self._header
