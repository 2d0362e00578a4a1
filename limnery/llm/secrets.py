"""Detect and redact secrets in text.

Three base rules report secrets by pattern matching alone. Any other string that looks encoded is only
a candidate: it is decoded, and reported if it parses as a private key or signed token, or is text that
itself contains a secret. Base64-encoded checksums, images and public certificates are not reported.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnery.functions.batches import merge_spans
from limnery.llm.documents import annotate_documents
from limnery.llm.key_formats import decode_base64, is_private_key, is_signed_jwt

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "signed_token", "encoded")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_VALUE_GROUP = 2

# Maps each base kind to (pattern, capture group, minimum length of that group for a match to count).
_BASE_RULES = {
    "assign": (_ASSIGNMENT_PATTERN, _VALUE_GROUP, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}

_PEM_BLOCK_PATTERN = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
_PEM_ENCRYPTION_PATTERN = re.compile(
    r"Proc-Type:4,ENCRYPTEDDEK-Info:[A-Z0-9-]+,(?:[0-9A-F]{32}|[0-9A-F]{16})"
)
_LINE_BREAK_PATTERN = re.compile(r"\s|\\[rn]")
_JWT_PATTERN = re.compile(r"(?<![\w-])e[wy][\w-]{12,}+\.[\w-]*+\.[\w-]{40,}+", re.ASCII)
_BASE64_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{24,}+={0,2}")
_WRAPPED_BASE64_PATTERN = re.compile(
    r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{60,}+\r?\n)++[A-Za-z0-9+/]*+={0,2}"
)
_HEX_PATTERN = re.compile(r"[0-9A-Fa-f]{36,}+")

# Every secret reported by the patterns above also matches this prefilter, which Arrow applies to whole columns.
_PREFILTER_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[0-9a-f]{16}|[\w+/-]{24}|-----BEGIN"""

_OUTPUT_SCHEMA = (
    "secrets ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG>>, redacted_text STRING"
)


class SecretSpan(NamedTuple):
    """A detected secret's kind and half-open range ``[start, end)``, in code points."""

    kind: str
    start: int
    end: int


def scan_secrets(docs: DataFrame, placeholder: str = "<SECRET>") -> DataFrame:
    """Scan each row's full ``text`` and add ``secrets`` (kind, start, end) and ``redacted_text`` columns.

    Secrets are sorted by start offset, then by the order of ``KINDS``; different kinds may overlap. An
    assignment spans from its keyword to the end of its value. In ``redacted_text``, each merged span
    of secrets is replaced with ``placeholder``, but assignments keep their keyword. Null text has no
    secrets and stays null.
    """

    def scan_batch(batch: pa.RecordBatch) -> list:
        secrets_by_row = [[]] * len(batch)
        redacted_texts = [None] * len(batch)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], _PREFILTER_PATTERN)
        ).to_pylist():
            text = batch["text"][row].as_py()
            if secrets := find_secrets(text):
                secrets_by_row[row], redacted_texts[row] = secrets, _redact(
                    text, secrets, placeholder
                )
        return [secrets_by_row, redacted_texts]

    return annotate_documents(docs, _OUTPUT_SCHEMA, lambda: scan_batch).withColumn(
        "redacted_text", F.coalesce("redacted_text", "text")
    )


def find_secrets(text: str) -> list[SecretSpan]:
    """Return the base rule matches and validated candidates in ``text``."""
    secrets = [
        *_find_base_matches(text),
        *_drop_nested_secrets(_find_validated_secrets(text)),
    ]
    return sorted(secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind)))


def _find_base_matches(text: str) -> Iterator[SecretSpan]:
    for kind, (pattern, group, min_length) in _BASE_RULES.items():
        yield from (
            SecretSpan(kind, *match.span())
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        )


def _find_validated_secrets(text: str) -> Iterator[SecretSpan]:
    yield from (
        SecretSpan("private_key", *match.span())
        for match in _PEM_BLOCK_PATTERN.finditer(text)
        if _is_pem_private_key(match)
    )
    yield from (
        SecretSpan("signed_token", *match.span())
        for match in _JWT_PATTERN.finditer(text)
        if is_signed_jwt(match[0])
    )
    for start, end, data in _decode_candidates(text):
        if data and is_private_key(data):
            yield SecretSpan("private_key", start, end)
        elif data and _is_text_with_secret(data):
            yield SecretSpan("encoded", start, end)


def _decode_candidates(text: str) -> Iterator[tuple[int, int, bytes | None]]:
    for match in _BASE64_PATTERN.finditer(text):
        yield *match.span(), decode_base64(match[0])
    for match in _WRAPPED_BASE64_PATTERN.finditer(text):
        # The last full line is followed by either the rest of the payload or an unrelated word, so try both.
        for body in (match[0], match[0][: match[0].rindex("\n")]):
            yield match.start(), match.start() + len(body.rstrip()), decode_base64(
                _LINE_BREAK_PATTERN.sub("", body)
            )
    for match in _HEX_PATTERN.finditer(text):
        if len(match[0]) % 2 == 0:
            yield *match.span(), bytes.fromhex(match[0])


def _is_pem_private_key(pem_match: re.Match) -> bool:
    """Return whether a PEM block contains a private key.

    Keys with legacy PEM encryption can only be recognised by their headers and cipher block alignment.
    """
    body, encrypted = _PEM_ENCRYPTION_PATTERN.subn(
        "", _LINE_BREAK_PATTERN.sub("", pem_match[2])
    )
    data = decode_base64(body) if body.isascii() else None
    return bool(data) and (len(data) % 8 == 0 if encrypted else is_private_key(data))


def _is_text_with_secret(data: bytes) -> bool:
    """Return whether ``data`` is UTF-8 text containing a secret. A bare hex match is not sufficient evidence.

    Each decoding step shrinks the text by at least a quarter, so the recursion is shallow.
    """
    try:
        return any(secret.kind != "hex" for secret in find_secrets(data.decode()))
    except UnicodeDecodeError:
        return False


def _drop_nested_secrets(secrets: Iterator[SecretSpan]) -> Iterator[SecretSpan]:
    max_end = 0
    for secret in sorted(secrets, key=lambda secret: (secret.start, -secret.end)):
        if secret.end > max_end:
            max_end = secret.end
            yield secret


def _redact(text: str, secrets: list[SecretSpan], placeholder: str) -> str:
    def get_redaction_start(secret: SecretSpan) -> int:
        return (
            _ASSIGNMENT_PATTERN.match(text, secret.start).start(_VALUE_GROUP)
            if secret.kind == "assign"
            else secret.start
        )

    spans = merge_spans((get_redaction_start(secret), secret.end) for secret in secrets)
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return placeholder.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
