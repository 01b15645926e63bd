"""Finds credentials in texts, confirming encoded keys by their inner structure.

Three surface patterns are always reported: values assigned to a credential's name,
cloud access keys, and long hexadecimal strings.  Longer base64 and hexadecimal runs
are decoded, and reported as keys only if the bytes parse: DER structures whose nested
lengths add up, SSH keys with their length-prefixed fields, or signed tokens with a
JSON header that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{32,}={0,2}")
#: Line ends of a key file, also as JSON and environment strings escape them.
PEM_BREAK = re.compile(r"\s+|\\+[nr]")
PEM = re.compile(r"-----BEGIN (?:[A-Z0-9]+ )*KEY-----((?:[A-Za-z0-9+/=\s]++|\\++[nr])+)-----END (?:[A-Z0-9]+ )*KEY-----")
TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: In the order in which kinds that start at the same place are listed.
KINDS = ("assign", "access", "hex", "pem_key", "der_key", "ssh_key", "signed_token")


def _der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER elements that fill ``data`` exactly, or None."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size >= 128:
            wide = size - 128
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at : at + wide], "big"), at + wide
        if at + size > len(data):
            return None
        parts.append((tag, data[at : at + size]))
        at += size
    return parts


def is_der_key(data: bytes) -> bool:
    """A DER sequence that holds integers or an algorithm's identifier, as key files do."""
    outer = _der_parts(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _der_parts(outer[0][1])
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _ in inner]
    named = next((_der_parts(content) for tag, content in inner[:2] if tag == 0x30), None)
    return bool(named and named[0][0] == 0x06) or tags[0] == 0x02 and tags[1] in (0x02, 0x04)


def is_ssh_key(data: bytes) -> bool:
    """An OpenSSH private key, or a public key blob whose fields fill it exactly."""
    if data.startswith(b"openssh-key-v1\0"):
        data = data[15:]
        return len(data) >= 4 and 4 + int.from_bytes(data[:4], "big") <= len(data)
    fields, at = [], 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at : at + 4], "big")
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) >= 2 and fields[0].startswith((b"ssh-", b"ecdsa-", b"sk-"))


def _decoded(run: str) -> bytes:
    """Bytes of a hexadecimal or base64 run; empty if it is neither."""
    try:
        if re.fullmatch(r"(?:[0-9A-Fa-f]{2})+", run):
            return bytes.fromhex(run)
        run = run.rstrip("=")
        return base64.b64decode(run + "=" * (-len(run) % 4), altchars=b"-_" if set(run) & {"-", "_"} else None)
    except (binascii.Error, ValueError):
        return b""


def _is_signed_token(run: str) -> bool:
    try:
        header = json.loads(_decoded(run.split(".")[0]))
    except (ValueError, RecursionError):  # no JSON, or nested too deeply to be a header
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets by place; ends are exclusive, in characters."""
    found = [(m.start(), m.end(), "assign") for m in NAMED.finditer(text) if len(m[1]) >= 6]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    for m in ENCODED.finditer(text):
        data = _decoded(m[0])
        if is_der_key(data):
            found.append((*m.span(), "der_key"))
        elif is_ssh_key(data):
            found.append((*m.span(), "ssh_key"))
    if "-----BEGIN " in text:
        for m in PEM.finditer(text):
            data = _decoded(PEM_BREAK.sub("", m[1]))
            if is_der_key(data) or is_ssh_key(data):
                found.append((*m.span(), "pem_key"))
    if "eyJ" in text:
        found += [(*m.span(), "signed_token") for m in TOKEN.finditer(text) if _is_signed_token(m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, secrets) of every row; secrets is an array of (start, end, kind) by place.

    Null and empty texts have an empty array.  Other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            found = [
                [{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t.as_py() or "")] for t in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["doc_id", "secrets"])

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, secrets array<struct<start: long, end: long, kind: string>>"
    return docs.select(doc_id, text).mapInArrow(scan, schema)
