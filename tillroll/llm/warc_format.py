"""Serialize and parse Zstandard WARC files, following ISO 28500 and the IIPC `.warc.zst` proposal.

A file may start with a skippable frame containing a dictionary, followed by one frame per record.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_HEADER_TERMINATOR = b"\r\n\r\n"
# Headers required on every record, and additional ones required per record type.
_REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_REQUIRED_HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?")


class WarcError(ValueError):
    """A malformed WARC record or archive."""


@dataclass(frozen=True)
class Record:
    """A validated WARC record. Header names are lowercase; `digest` is the payload's hex SHA-1.

    A revisit has no payload, and its `digest` is the one it declares for the original payload.
    """

    headers: Mapping[str, str]
    payload: bytes | None
    digest: str | None


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the archive's leading skippable frame, which holds the compressed dictionary."""
    compressed = zstandard.compress(dictionary)
    return struct.pack("<II", _DICTIONARY_MAGIC, len(compressed)) + compressed


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length to the given headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join(
        [header_text.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )


def format_digest(content: bytes) -> str:
    """Return the SHA-1 of `content` in WARC digest format (`sha1:<base32>`)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_records(source: BinaryIO) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield each frame's offset with its parsed record, or with a `WarcError` if it is invalid.

    Frame boundaries are found without decompressing, so a corrupt record does not affect the
    others. Reading stops early only if the framing or the dictionary is corrupt. Only one record
    is held in memory at a time.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while magic := source.read(4):
        try:
            frame = _read_frame(magic, source)
            if offset == 0 and int.from_bytes(magic, "little") == _DICTIONARY_MAGIC:
                decompressor = _build_decompressor(frame[8:])
        except (WarcError, zstandard.ZstdError) as error:
            yield offset, WarcError(f"{error}; the rest of the archive is unreadable")
            return
        if magic == zstandard.FRAME_HEADER:
            try:
                yield offset, parse_record(
                    decompressor.decompressobj().decompress(frame)
                )
            except (WarcError, zstandard.ZstdError) as error:
                yield offset, WarcError(str(error))
        offset += len(frame)


def parse_record(content: bytes) -> Record:
    """Parse exactly one record, validating its version, headers, length and digests."""
    header_bytes, _, rest = content.partition(_HEADER_TERMINATOR)
    headers = _parse_headers(header_bytes.decode(errors="replace"))
    block = rest.removesuffix(_HEADER_TERMINATOR)
    if len(block) == len(rest):
        raise WarcError("the record does not end with two line ends")
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise WarcError(
            f"Content-Length is {headers['content-length']}, not {len(block)}"
        )
    _verify_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] == "revisit":
        algorithm, digest = _parse_digest(headers, "warc-payload-digest")
        return Record(headers, None, digest.hex() if algorithm == "sha1" else None)
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
    if not {"warc-truncated", "warc-segment-number"} & headers.keys():
        _verify_digest(headers, "warc-payload-digest", payload)
    return Record(headers, payload, hashlib.sha1(payload).hexdigest())


def _read_frame(magic: bytes, source: BinaryIO) -> bytes:
    frame = bytearray(magic)

    def read_exact(num_bytes: int) -> bytes:
        content = source.read(num_bytes)
        if len(content) < num_bytes:
            raise WarcError("a frame is cut short")
        frame.extend(content)
        return content

    if int.from_bytes(magic, "little") in _SKIPPABLE_MAGICS:
        read_exact(int.from_bytes(read_exact(4), "little"))
    elif magic == zstandard.FRAME_HEADER:
        checksum_bytes = read_exact(1)[0] & 4
        read_exact(zstandard.frame_header_size(frame) - len(frame))
        is_last = False
        while not is_last:
            block_header = int.from_bytes(read_exact(3), "little")
            is_last = block_header & 1
            is_rle = block_header >> 1 & 3 == 1
            read_exact(1 if is_rle else block_header >> 3)
        read_exact(checksum_bytes)
    else:
        raise WarcError("no Zstandard frame starts here")
    return bytes(frame)


def _build_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)
    return zstandard.ZstdDecompressor(dictionary)


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcError(f"unknown version {version[:20]!r}")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise WarcError("a header line is no named field")
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    required = (
        *_REQUIRED_HEADERS,
        *_REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    )
    if missing := [name for name in required if not headers.get(name)]:
        raise WarcError(f"the header lacks {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise WarcError("warc-date is no UTC time")
    return headers


def _parse_digest(headers: Mapping[str, str], field: str) -> tuple[str, bytes]:
    """Parse a hex or base32 digest into (algorithm, bytes). Treat unknown algorithms as absent."""
    algorithm, _, value = headers.get(field, "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return "", b""
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise WarcError(f"{field} is unreadable") from error


def _verify_digest(headers: Mapping[str, str], field: str, content: bytes) -> None:
    algorithm, expected_digest = _parse_digest(headers, field)
    if algorithm and hashlib.new(algorithm, content).digest() != expected_digest:
        raise WarcError(f"{field} does not match")
