"""Batch-decrypt ZIP members that use traditional PKWARE encryption (ZipCrypto).

Each byte's key depends on the previous plaintext byte, so a single member cannot be vectorised.
Members are independent, though: numpy decrypts one byte of every member per step, and only the
tails of the few longest fall back to a scalar loop. On Linux executors with unzip installed, large
members are decrypted by unzip instead, with identical results. This module is pickled by value for
the executors.
"""

import os
import re
import shutil
import struct
import subprocess
import zlib
from collections.abc import Sequence

import numpy as np

# The cipher's initial keys and multiplier, from the ZIP specification.
_INITIAL_KEYS = (0x12345678, 0x23456789, 0x34567890)
_MULTIPLIER = 134775813

# With fewer members than this, a vectorised numpy step is slower than the scalar loop.
MIN_LANES = 32

# For members of at least this size, spawning a subprocess is faster than either loop.
MIN_NATIVE_BYTES = 32 << 10

# Size of the random header that precedes an encrypted member. It ends with the password check byte.
HEADER_BYTES = 12

_CRC_STEPS = [zlib.crc32(bytes([byte]), 0xFFFFFFFF) ^ 0xFFFFFFFF for byte in range(256)]


class Cipher:
    """ZipCrypto decryptor for a single password."""

    def __init__(self, password: bytes):
        self._password = password
        # unzip misparses a password that starts with a dash or contains a quote or backslash.
        can_use_unzip = hasattr(os, "memfd_create") and not re.search(
            rb'^-|["\\]', password
        )
        self._unzip = shutil.which("unzip") if can_use_unzip else None
        low_bits = np.arange(1 << 16, dtype=np.uint32) | 2
        self._masks = (low_bits * (low_bits ^ 1) >> 8).astype(np.uint8).tobytes()
        # Key initialisation treats the password as plaintext; all-zero masks make the XOR a no-op.
        self._keys = _in_turn(password, _INITIAL_KEYS, bytes(1 << 16))[1]

    def decrypt(self, members: Sequence[bytes]) -> list[bytes]:
        """Return the plaintext of each member."""
        results = [self._natively(member) for member in members]
        fallback = iter(
            self._in_python(
                [m for m, result in zip(members, results) if result is None]
            )
        )
        return [next(fallback) if result is None else result for result in results]

    def _natively(self, member: bytes) -> bytes | None:
        """Decrypt with unzip. Return None for small members or if unzip is unavailable or fails."""
        if not self._unzip or len(member) < MIN_NATIVE_BYTES:
            return None
        prefix = _in_turn(member[: 4 * HEADER_BYTES], self._keys, self._masks)[0]
        header = prefix[:HEADER_BYTES]
        try:
            plaintext = header + _unzipped(
                self._unzip, _wrap_as_archive(member, header[-1]), self._password
            )
        except (OSError, ValueError):
            return None
        return (
            plaintext
            if len(plaintext) == len(member) and plaintext.startswith(prefix)
            else None
        )

    def _in_python(self, members: Sequence[bytes]) -> list[bytes]:
        lengths = sorted(map(len, members), reverse=True)
        prefix_len = lengths[MIN_LANES - 1] if len(members) >= MIN_LANES else 0
        prefixes, keys = self._in_step([member[:prefix_len] for member in members])
        return [
            prefix + _in_turn(member[prefix_len:], member_keys, self._masks)[0]
            for member, prefix, member_keys in zip(members, prefixes, keys)
        ]

    def _in_step(self, members: Sequence[bytes]) -> tuple[list[bytes], list[list[int]]]:
        """Return each member's plaintext and final keys. Vector lanes are ordered longest first."""
        lengths = np.array([len(member) for member in members], np.int64)
        starts = lengths.cumsum() - lengths
        order = np.argsort(-lengths)
        data = np.frombuffer(bytearray(b"".join(members)), np.uint8)
        offsets = starts[order]
        keys = np.repeat(np.array(self._keys, np.uint32)[:, None], len(members), axis=1)
        masks = np.frombuffer(self._masks, np.uint8)
        crc_table = np.array(_CRC_STEPS, np.uint32)
        for active_lanes in np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        ):
            positions, (key0, key1, key2) = (
                offsets[:active_lanes],
                keys[:, :active_lanes],
            )
            data[positions] = plaintext = data.take(positions) ^ masks.take(
                key2.astype(np.uint16)
            )
            key0[:] = (key0 >> 8) ^ crc_table.take(key0.astype(np.uint8) ^ plaintext)
            key1[:] = (key1 + key0.astype(np.uint8)) * _MULTIPLIER + 1
            key2[:] = (key2 >> 8) ^ crc_table.take(
                (key2 ^ (key1 >> 24)).astype(np.uint8)
            )
            positions += 1
        plaintexts = [
            data[start : start + length].tobytes()
            for start, length in zip(starts, lengths)
        ]
        return plaintexts, keys.T[order.argsort()].tolist()


def _wrap_as_archive(member: bytes, check_byte: int) -> list[bytes]:
    """Return the parts of a ZIP archive containing one encrypted member, marked as uncompressed.

    Only the password check byte of its CRC is correct. The real CRC is verified later, when the
    member is decompressed.
    """
    sizes = len(member), len(member) - HEADER_BYTES
    # Version 2.0, encrypted, stored, no time or date; then CRC, sizes, name length, no extra field.
    header_fields = struct.pack(
        "<5H3L2H", 20, 1, 0, 0, 0, check_byte << 24, *sizes, 1, 0
    )
    header = b"PK\3\4" + header_fields + b"m"
    central_dir = b"PK\1\2" + struct.pack("<H", 20) + header_fields + bytes(14) + b"m"
    eocd = b"PK\5\6" + struct.pack(
        "<4H2LH", 0, 0, 1, 1, len(central_dir), len(header) + len(member), 0
    )
    return [header, member, central_dir, eocd]


def _unzipped(
    executable: str, archive_parts: Sequence[bytes], password: bytes
) -> bytes:
    """Run unzip on an in-memory archive and return its stdout.

    The password is passed in an environment variable because command lines are visible to all users.
    """
    with open(os.memfd_create("locked"), "w+b") as file:
        file.writelines(archive_parts)
        file.seek(0)
        command = [executable, "-p", "/dev/stdin"]
        env = {b"UNZIP": b'-P "%b"' % password}
        return subprocess.run(command, stdin=file, env=env, capture_output=True).stdout


def _in_turn(
    member: bytes, keys: Sequence[int], masks: bytes
) -> tuple[bytes, tuple[int, ...]]:
    (key0, key1, key2), plaintext = keys, bytearray()
    for byte in member:
        byte ^= masks[key2 & 0xFFFF]
        key0 = (key0 >> 8) ^ _CRC_STEPS[(key0 & 0xFF) ^ byte]
        key1 = ((key1 + (key0 & 0xFF)) * _MULTIPLIER + 1) & 0xFFFFFFFF
        key2 = (key2 >> 8) ^ _CRC_STEPS[(key2 & 0xFF) ^ (key1 >> 24)]
        plaintext.append(byte)
    return bytes(plaintext), (key0, key1, key2)
