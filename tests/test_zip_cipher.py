"""Tests that batch decryption of ZIP members matches zipfile. All passwords are dummy values."""

import io
import random
import shutil
import sys
import zipfile
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duetally.defaults import ARCHIVE_PASSWORD
from duetally.sources import unpacking, zip_cipher
from tests.test_mailbox import locked


def read_first_blocks(archives: list[bytes | None], password: str) -> list[tuple]:
    """Read the archives in one batch and return (problem, records) for the first block of each."""
    batch = pa.record_batch(
        {"content": archives, "zipped": [True] * len(archives), "n": archives}
    )
    dialect = unpacking.Dialect(password=password, encoding="latin-1")
    batches = unpacking.block_batches(
        [batch], lambda names: [0], dialect, with_records=True
    )
    blocks = [block for batch in batches for block in batch.to_pylist()]
    return [
        (block["problem"], block["records"])
        for block in blocks
        if not block["first_no"]
    ]


@pytest.mark.parametrize("count", [1, zip_cipher.MIN_LANES, 100])
def test_decrypts_members_of_varying_lengths(count):
    rng = random.Random(count)
    texts = [
        rng.randbytes(rng.choice([1, 5, 5, 300, n * 20 + 1])).hex()
        for n in range(count)
    ]
    archives = [locked("l.txt", text.encode(), "sésamo".encode()) for text in texts]
    invalid_archives = [None, archives[0][:-30], locked("l.txt", b"a;b", b"another")]
    assert read_first_blocks([*invalid_archives, *archives], "sésamo") == [
        *[(unpacking.BROKEN, [])] * 3,
        *[(None, [text]) for text in texts],
    ]


def test_wrong_password_decrypts_only_header(monkeypatch):
    original_decrypt = zip_cipher.Cipher.decrypt
    sizes = []

    def decrypt_spy(cipher, members):
        sizes.extend(map(len, members))
        return original_decrypt(cipher, members)

    monkeypatch.setattr(zip_cipher.Cipher, "decrypt", decrypt_spy)
    archive = locked("l.txt", random.Random(0).randbytes(5000), b"another")
    assert read_first_blocks([archive], "sésamo") == [(unpacking.BROKEN, [])]
    assert sum(sizes) == 12


@pytest.mark.skipif(
    sys.platform != "linux" or not shutil.which("unzip"), reason="needs unzip"
)
@pytest.mark.parametrize("password", ["sésamo", "two -x $words'"])
def test_large_member_is_decrypted_with_native_unzip(monkeypatch, password):
    decrypt, sizes = zip_cipher._in_turn, []
    monkeypatch.setattr(
        zip_cipher, "_in_turn", lambda *a: sizes.append(len(a[0])) or decrypt(*a)
    )
    text = random.Random(0).randbytes(zip_cipher.MIN_NATIVE_BYTES).hex()
    large_zip, small_zip = (
        locked("l.txt", s.encode(), password.encode()) for s in (text, "a;b")
    )
    corrupt_zip = large_zip[:9000] + bytes([large_zip[9000] ^ 1]) + large_zip[9001:]
    assert read_first_blocks([large_zip, small_zip, corrupt_zip], password) == [
        (None, [text]),
        (None, ["a;b"]),
        (unpacking.BROKEN, []),
    ]
    assert sum(sizes) < 200


@pytest.mark.parametrize("program", [None, "/no/such/unzip", shutil.which("echo")])
def test_large_member_falls_back_to_python_without_working_unzip(monkeypatch, program):
    monkeypatch.setattr(shutil, "which", lambda name: program)
    text = random.Random(0).randbytes(zip_cipher.MIN_NATIVE_BYTES).hex()
    assert read_first_blocks([locked("l.txt", text.encode(), b"open")], "open") == [
        (None, [text])
    ]


@pytest.mark.parametrize("password", ["-x", 'a" -d "b', "a\\"])
def test_cli_unsafe_password_is_not_passed_to_unzip(monkeypatch, password):
    monkeypatch.delattr(zip_cipher, "_unzipped")
    text = "a" * zip_cipher.MIN_NATIVE_BYTES
    archive = locked("l.txt", text.encode(), password.encode())
    assert read_first_blocks([archive], password) == [(None, [text])]


def test_sample_archive_decryption_matches_zipfile(small):
    def decrypt_with_zipfile(content: bytes | None) -> bytes | None:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as output:
                output.writestr(
                    "l", archive.read(archive.infolist()[0], ARCHIVE_PASSWORD.encode())
                )
        except (zipfile.BadZipFile, zlib.error, RuntimeError):
            return None
        return buffer.getvalue()

    archives = pq.read_table(f"{small}/notary_mail.parquet")["content"].to_pylist()
    assert read_first_blocks(archives, ARCHIVE_PASSWORD) == read_first_blocks(
        [*map(decrypt_with_zipfile, archives)], ""
    )
