"""Read a byte range of a CSV file as a standalone CSV chunk.

Ranges are aligned to line boundaries. A line starts a record unless it begins inside a quoted
field, so each range can be parsed independently given the quote state at its first line.
"""

import codecs
import io
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO

# A quote only opens a quoted field at the start of a field. Group 1 matches if it is unterminated.
_QUOTED_FIELD = re.compile(rb'"(?<![^,\n]")[^"]*(?:""[^"]*)*(?:"|(\Z))')
# Buffer a record beyond this many lines only after confirming that it has a closing quote.
_MAX_LOOKAHEAD_LINES = 10_000


def ends_in_quotes(lines: bytes, starts_in_quotes: bool) -> bool:
    last_match = deque(
        _QUOTED_FIELD.finditer(b'"' + lines if starts_in_quotes else lines), maxlen=1
    )
    return any(match[1] is not None for match in last_match)


def closes_quotes(lines: bytes) -> bool:
    """Return whether a quoted field that is open at the start of `lines` closes within them."""
    return _QUOTED_FIELD.match(b'"' + lines)[1] is None


def _read_rest_of_record(lines: Iterable[bytes], in_quotes: bool) -> bytes:
    record_lines = []
    for line in lines:
        record_lines.append(line)
        if not (in_quotes := ends_in_quotes(line, in_quotes)):
            break
    return b"".join(record_lines)


def _read_header(stream: BinaryIO) -> bytes:
    stream.seek(0)
    if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    while (record := _read_rest_of_record(stream, False)) in (b"\n", b"\r\n"):
        pass
    return record


def read_lines(stream: BinaryIO, start: int, size: int) -> tuple[bytes, bytes]:
    """Return the header and the data lines whose preceding line feed falls within the range."""
    header = _read_header(stream)
    if start >= stream.tell():
        stream.seek(start)
        stream.readline(size + 1)
    remaining = start + size - stream.tell()
    return header, stream.read(remaining) + stream.readline() if remaining >= 0 else b""


def read_range(
    stream: BinaryIO, start: int, size: int, in_quotes: bool, closes_later: bool = True
) -> bytes:
    """Return the header and the records that start in the range. The last may extend past it.

    `closes_later` indicates whether a closing quote follows the range. If not, an unterminated
    quote is treated as stray and does not start a multiline record.
    """
    header, lines = read_lines(stream, start, size)
    records = (
        lines[len(_read_rest_of_record(io.BytesIO(lines), True)) :]
        if in_quotes
        else lines
    )
    crosses_boundary = closes_later and ends_in_quotes(records, False)
    return (
        header
        + records
        + (_read_rest_of_record(stream, True) if crosses_boundary else b"")
    )


def _has_closing_quote(stream: BinaryIO) -> bool:
    position = stream.tell()
    found = any(map(closes_quotes, stream))
    stream.seek(position)
    return found


def read_pieces(stream: BinaryIO, size: int) -> Iterator[bytes]:
    """Yield standalone CSV chunks of about `size` bytes from a file that is read sequentially."""
    header = _read_header(stream)
    while True:
        lines = stream.read(size) + stream.readline()
        if ends_in_quotes(lines, False):
            lines += _read_rest_of_record(islice(stream, _MAX_LOOKAHEAD_LINES), True)
        if ends_in_quotes(lines, False) and _has_closing_quote(stream):
            lines += _read_rest_of_record(stream, True)
        yield header + lines
        if len(lines) < size:
            return
