"""Extract ZIP archives and decode CSV bytes on executors, the one step with no Spark built-in.

Only the selected members are decompressed. They are emitted as blocks of complete records, which
Spark splits into fields in downstream tasks. This module does not depend on Spark and is pickled
by value for the executors.
"""

import codecs
import copy
import io
import lzma
import re
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial
from itertools import chain
from typing import IO, NamedTuple

import pyarrow as pa

from duetally.sources.zip_cipher import HEADER_BYTES, Cipher

BLOCK_CHARS = 1 << 20

# A member must be fully validated before any of its records are emitted. Members up to this size
# are buffered in memory; larger ones are decompressed twice to keep memory usage bounded.
BUFFERED_BYTES = 128 << 20

BROKEN = "broken_archive"
NO_MEMBER = "no_data_member"
UNDECODABLE = "member_not_utf8"

# Candidate separators to detect in the header when none is configured, most likely first.
USUAL_SEPARATORS = ";\t,"

_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

# General purpose bit flags of a ZIP entry: encrypted, and has a data descriptor.
_IS_LOCKED, _HAS_DESCRIPTOR = 1, 8

# Takes an archive's member names in stored order and returns the indices of the members to read.
MemberSelector = Callable[[list[str]], list[int]]


@dataclass(frozen=True)
class Dialect:
    """CSV format options for delivered files, with an optional archive password.

    If separator is None, it is inferred from each file's header. A file whose header contains all
    of fixed_width_names and no separator is fixed-width: it has no quoting and one record per line.
    """

    separator: str | None = ";"
    encoding: str = "utf-8-sig"
    password: str | None = field(default=None, repr=False)
    fixed_width_names: Sequence[str] = ()

    def __post_init__(self):
        if self.separator is not None and not re.fullmatch(
            r'[^\w"\r\n]', self.separator
        ):
            raise ValueError(f"{self.separator!r} cannot separate fields")
        try:
            codecs.lookup(self.encoding)
        except LookupError as error:
            raise ValueError(error) from error


class Block(NamedTuple):
    """Consecutive records of a member, starting at record first_no. The header is record 0."""

    member: str | None
    problem: str | None = None
    separator: str | None = None
    header: str | None = None
    first_no: int = 0
    records: Sequence[str] = ()


BLOCK_SCHEMA = pa.schema(
    zip(
        Block._fields,
        [*[pa.string()] * 4, pa.int32(), pa.list_(pa.string())],
        strict=True,
    )
)


def every_csv(names: list[str]) -> list[int]:
    """Select all members with a .csv extension."""
    return [index for index, name in enumerate(names) if name.lower().endswith(".csv")]


def first_csv(names: list[str]) -> list[int]:
    """Select the first member with a .csv extension."""
    return every_csv(names)[:1]


def best_text(names: list[str], keyword: str) -> list[int]:
    """Select one member, ranking .txt before .csv, then by keyword match, then by name."""
    ranked = sorted(
        (name.endswith(".csv"), keyword not in name, name, index)
        for index, name in enumerate(map(str.lower, names))
        if name.endswith((".txt", ".csv"))
    )
    return [index for *_, index in ranked[:1]]


def block_batches(
    files: Iterator[pa.RecordBatch],
    choose: MemberSelector,
    dialect: Dialect,
    with_records: bool,
) -> Iterator[pa.RecordBatch]:
    """Replace each file's `content` and `zipped` with its blocks, in size-bounded Arrow batches."""
    for batch in files:
        passthrough = batch.drop_columns(["content", "zipped"])
        pending, size = [], 0
        contents = zip(batch["content"].to_pylist(), batch["zipped"].to_pylist())
        for index, members in enumerate(_open_files(contents, choose, dialect)):
            for block in _member_blocks(members, dialect):
                if with_records or not block.first_no:
                    pending.append(
                        (index, block if with_records else block._replace(records=()))
                    )
                size += sum(map(len, block.records))
                if pending and size >= BLOCK_CHARS:
                    yield _to_record_batch(passthrough, pending)
                    pending, size = [], 0
        if pending:
            yield _to_record_batch(passthrough, pending)


def _to_record_batch(
    passthrough: pa.RecordBatch, pending: list[tuple[int, Block]]
) -> pa.RecordBatch:
    indices, blocks = zip(*pending)
    batch = passthrough.take(pa.array(indices))
    for column, values in zip(BLOCK_SCHEMA, zip(*blocks)):
        batch = batch.append_column(column, pa.array(values, column.type))
    return batch


def read_file_blocks(
    content: bytes | None, zipped: bool, choose: MemberSelector, dialect: Dialect
) -> Iterable[Block]:
    """Return at least one block per selected member, or a single block with the file's error.

    A file that is not an archive is treated as a single unnamed member.
    """
    (members,) = _open_files([(content, zipped)], choose, dialect)
    return _member_blocks(members, dialect)


@dataclass
class _Locked:
    """An encrypted member's bytes. After decryption, call the instance to open the member."""

    entry: zipfile.ZipInfo
    data: bytes

    @classmethod
    def of(cls, archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> "_Locked":
        """Read a member's raw bytes by treating it as unencrypted and uncompressed."""
        raw = copy.copy(entry)
        raw.flag_bits, raw.compress_type = (
            entry.flag_bits ^ _IS_LOCKED,
            zipfile.ZIP_STORED,
        )
        raw.file_size, raw.CRC = entry.compress_size, None
        return cls(entry, archive.read(raw))

    def accepts(self, header: bytes) -> bool:
        """Return whether the decrypted header ends with the expected password check byte."""
        entry, (*_, hour, minute, _) = self.entry, self.entry.date_time
        expected = (
            hour << 3 | minute >> 3
            if entry.flag_bits & _HAS_DESCRIPTOR
            else entry.CRC >> 24
        )
        return header[HEADER_BYTES - 1 :] == bytes([expected])

    def __call__(self) -> IO[bytes]:
        entry = copy.copy(self.entry)
        stream = io.BytesIO(self.data)
        if not self.accepts(stream.read(HEADER_BYTES)):
            raise zipfile.BadZipFile("the password is wrong")
        entry.compress_size -= HEADER_BYTES
        return zipfile.ZipExtFile(stream, "r", entry)


def _open_files(
    files: Iterable[tuple], choose: MemberSelector, dialect: Dialect
) -> list[list[tuple] | None]:
    """Return each file's selected members (None if corrupt), batch-decrypting encrypted ones."""
    members_per_file = []
    for content, zipped in files:
        members_per_file.append(None)
        if content is not None:
            with suppress(*_DAMAGE):
                members_per_file[-1] = _select_members(content, zipped, choose, dialect)
    openers = (
        opener for members in filter(None, members_per_file) for _, opener, _ in members
    )
    if encrypted := [opener for opener in openers if isinstance(opener, _Locked)]:
        _decrypt_members(encrypted, Cipher(dialect.password.encode()))
    return members_per_file


def _decrypt_members(members: Sequence[_Locked], cipher: Cipher) -> None:
    """Decrypt members in place. Members that fail the password check are left empty."""
    headers = cipher.decrypt([member.data[:HEADER_BYTES] for member in members])
    ciphertexts = [
        m.data if m.accepts(header) else b"" for m, header in zip(members, headers)
    ]
    for member, plaintext in zip(members, cipher.decrypt(ciphertexts)):
        member.data = plaintext


def _member_blocks(members: list[tuple] | None, dialect: Dialect) -> Iterable[Block]:
    if members is None:
        return [Block(None, BROKEN)]
    buffered = sum(size for *_, size in members) <= BUFFERED_BYTES
    try:
        validated = [
            _checked(name, opener, dialect, buffered) for name, opener, _ in members
        ]
    except _DAMAGE:
        return [Block(None, BROKEN)]
    return chain(*validated) if validated else [Block(None, NO_MEMBER)]


def _select_members(
    content: bytes, zipped: bool, choose: MemberSelector, dialect: Dialect
) -> list[tuple]:
    """Return (name, opener, size) for each selected member, without decompressing it."""
    if not zipped:
        return [(None, partial(io.BytesIO, content), len(content))]
    archive = zipfile.ZipFile(io.BytesIO(content))

    def make_opener(entry: zipfile.ZipInfo) -> Callable[[], IO[bytes]]:
        can_decrypt = entry.flag_bits & _IS_LOCKED and dialect.password
        return (
            _Locked.of(archive, entry) if can_decrypt else partial(archive.open, entry)
        )

    selected = [archive.infolist()[index] for index in choose(archive.namelist())]
    return [(entry.filename, make_opener(entry), entry.file_size) for entry in selected]


def _checked(
    name: str | None, opener: Callable[[], IO[bytes]], dialect: Dialect, buffered: bool
) -> Iterable[Block]:
    """Return a member's blocks after reading it in full to validate its encoding and checksum."""
    try:
        blocks = deque(
            _iter_blocks(name, opener, dialect), maxlen=None if buffered else 0
        )
    except UnicodeError:
        return [Block(name, UNDECODABLE)]
    return blocks or _iter_blocks(name, opener, dialect)


def _iter_blocks(
    name: str | None, opener: Callable[[], IO[bytes]], dialect: Dialect
) -> Iterator[Block]:
    with io.TextIOWrapper(opener(), dialect.encoding, newline="\n") as stream:
        remainder = next((line for line in stream if line not in ("\n", "\r\n")), "")
        separator, pattern = _record_pattern(remainder, dialect)
        header, record_no = "", 0
        while True:
            chunk_size = max(BLOCK_CHARS, len(remainder))
            chunk = stream.read(chunk_size)
            at_eof = len(chunk) < chunk_size
            records = list(
                filter(None, pattern.findall(remainder + chunk + stream.readline()))
            )
            # Only a record with an unclosed quote can end in a newline.
            is_incomplete = not at_eof and records and records[-1].endswith("\n")
            remainder = records.pop() if is_incomplete else ""
            if records or at_eof and not record_no:
                header = header or "".join(records[:1])
                yield Block(name, None, separator, header, record_no, records)
                record_no += len(records)
            if at_eof:
                return


def _record_pattern(first_line: str, dialect: Dialect) -> tuple[str, re.Pattern]:
    """Return a file's separator and a regex that captures one record without its line ending."""
    unquoted = re.sub('"[^"]*"?', "", first_line)
    separator = dialect.separator or next(
        (s for s in USUAL_SEPARATORS if s in unquoted), ";"
    )
    names = dialect.fixed_width_names
    if (
        names
        and separator not in first_line
        and all(name in first_line for name in names)
    ):
        return separator, re.compile(r"((?:[^\r\n]++|\r(?!\n))*+)(?:\r?\n|\Z)")
    sep_re = re.escape(separator)
    field_re = rf'(?:"(?:[^"]++|"")*+)?+(?:[^{sep_re}\r\n]++|\r(?!\n))*+'
    return separator, re.compile(
        rf'([^"\r\n]*+|{field_re}(?:{sep_re}{field_re})*+)(?:\r?\n|\Z)'
    )
