"""Distinguish real key material from random-looking text by decoding it and validating its structure."""

import base64
import binascii
import json

# ASN.1 tags.
_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20

# Encoded OID prefixes 1.2.840.113549.1.5 and 1.2.840.113549.1.12.1: PKCS #5 and #12 password-based encryption.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Signature sizes in bytes for the JSON Web Signature algorithms with fixed-length signatures.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
}
_RSA_ALGORITHMS = ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512")
_MIN_RSA_SIGNATURE_BYTES = 128

# Recursion limit for the DER parser; no key format is nested more deeply.
_MAX_DER_DEPTH = 16

DerElement = tuple[int, "bytes | list[Element]"]


def decode_base64(text: str) -> bytes | None:
    """Decode standard or URL-safe base64, with or without padding. Return None if it is invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except binascii.Error:
        return None


def is_private_key(data: bytes) -> bool:
    """Check that ``data`` is exactly one private key: PKCS #1, PKCS #8 (plain or encrypted), SEC 1, DSA or OpenSSH."""
    if data.startswith(_OPENSSH_MAGIC):
        return _is_openssh_key(data[len(_OPENSSH_MAGIC) :])
    elements = _parse_der_elements(data) if data[:1] == bytes([_SEQUENCE]) else None
    if not elements or len(elements) > 1 or len(fields := elements[0][1]) < 2:
        return False
    tags = [tag for tag, _ in fields]
    first = fields[0][1]
    second = fields[1][1]
    if tags == [_INTEGER] * 6 or tags[:9] == [_INTEGER] * 9:
        return first in (b"\0", b"\1") and len(second) >= 32
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTET_STRING]:
        return (
            first in (b"\0", b"\1")
            and bool(_get_algorithm_oid(second))
            and len(fields[2][1]) >= 16
        )
    if tags[:2] == [_INTEGER, _OCTET_STRING]:
        return first == b"\1" and len(second) >= 16
    return tags == [_SEQUENCE, _OCTET_STRING] and _get_algorithm_oid(first).startswith(
        _PBE_OID_PREFIXES
    )


def is_signed_jwt(token: str) -> bool:
    """Check that a three-part token has a JSON header, a payload, and a signature of valid length for its algorithm."""
    header, payload, signature = map(decode_base64, token.split("."))
    if not header or payload is None or not signature:
        return False
    try:
        algorithm = str(json.loads(header)["alg"])
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    if algorithm in _RSA_ALGORITHMS:
        return len(signature) >= _MIN_RSA_SIGNATURE_BYTES
    return len(signature) in _SIGNATURE_BYTES.get(algorithm, ())


def _parse_der_elements(data: bytes, depth: int = 0) -> list[DerElement] | None:
    """Parse all of ``data`` into (tag, content) elements. Return None on an invalid length or excessive nesting."""
    elements, pos = [], 0
    while pos < len(data):
        if pos + 2 > len(data) or depth > _MAX_DER_DEPTH or data[pos + 1] == 0x80:
            return None
        tag = data[pos]
        length = data[pos + 1]
        pos = pos + 2
        if length > 0x80:
            n_length_bytes = length - 0x80
            length = int.from_bytes(data[pos : pos + n_length_bytes])
            pos = pos + n_length_bytes
        if pos + length > len(data):
            return None
        content = data[pos : pos + length]
        pos = pos + length
        if (
            tag & _DER_CONSTRUCTED_BIT
            and (content := _parse_der_elements(content, depth + 1)) is None
        ):
            return None
        elements.append((tag, content))
    return elements


def _get_algorithm_oid(identifier: list[DerElement]) -> bytes:
    return identifier[0][1] if identifier and identifier[0][0] == _OBJECT_ID else b""


def _is_openssh_key(body: bytes) -> bool:
    """Validate the OpenSSH layout: cipher, KDF, KDF options, a key count of 1, public key and private section."""
    pos = 0
    for field in ("cipher", "derivation", "options", "count", "public", "private"):
        value = int.from_bytes(body[pos : pos + 4])
        pos = pos + 4
        if field == "count" and value != 1:
            return False
        pos += 0 if field == "count" else value
    return pos == len(body)
