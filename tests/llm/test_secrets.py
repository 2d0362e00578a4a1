"""Tests for secret scanning. All keys, tokens and passwords are dummy values."""

import base64
import json
import random
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from limnery.llm.key_formats import is_private_key
from limnery.llm.secrets import find_secrets, scan_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support.compare import collect_by_key, collect_rows

RANDOM_BYTES = random.Random(1).randbytes(2000)


def encode_der(tag, *parts):
    content = b"".join(parts)
    return (
        bytes([tag])
        + (
            bytes([len(content)])
            if len(content) < 128
            else b"\x82" + len(content).to_bytes(2)
        )
        + content
    )


def encoded(data):
    return base64.b64encode(data).decode()


def encode_pem(data, label="PRIVATE KEY", headers=""):
    return f"-----BEGIN {label}-----\n{headers}{textwrap.fill(encoded(data), 64)}\n-----END {label}-----"


def make_jwt(header, signature):
    parts = json.dumps(header).encode(), b'{"sub":"nobody"}', signature
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_length_prefixed(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


RSA = encode_der(
    0x30,
    encode_der(2, b"\0"),
    *(encode_der(2, RANDOM_BYTES[start : start + 64]) for start in range(8)),
)
PKCS8_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
    encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
)
EC_KEY = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, RANDOM_BYTES[:32]),
    encode_der(0xA0, encode_der(6, b"\x2b\x81\x04\x00\x0a")),
)
PUBLIC = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
    encode_der(3, RANDOM_BYTES[:33]),
)
OPENSSH = (
    b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_length_prefixed(RANDOM_BYTES[:51], RANDOM_BYTES[:136])
)

TRUE_POSITIVES = [
    ("private_key", encode_pem(RSA, "RSA PRIVATE KEY")),
    ("private_key", encode_pem(OPENSSH, "OPENSSH PRIVATE KEY")),
    ("private_key", encode_pem(PKCS8_KEY).replace("\n", "\\n")),
    (
        "private_key",
        encode_pem(
            RANDOM_BYTES[:320],
            "RSA PRIVATE KEY",
            f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'A1' * 16}\n\n",
        ),
    ),
    ("private_key", textwrap.fill(encoded(RSA), 64)),
    ("private_key", encoded(EC_KEY)),
    ("private_key", PKCS8_KEY.hex().upper()),
    ("signed_token", make_jwt({"alg": "HS256"}, RANDOM_BYTES[:32])),
    ("signed_token", make_jwt({"typ": "JWT", "alg": "RS256"}, RANDOM_BYTES[:256])),
    ("encoded", encoded(b"password = made.up.password")),
    ("encoded", encoded(encoded(encode_pem(RSA).encode()).encode())),
]
FALSE_POSITIVE_CANDIDATES = [
    encode_pem(PUBLIC, "PUBLIC KEY"),
    encode_pem(RSA[:-3]),
    encode_pem(RSA + b"\0\0\0"),
    encode_pem(encode_der(0x30, encode_der(2, b"\0"), b"\x02\x7f", RANDOM_BYTES[:40])),
    encoded(RANDOM_BYTES),
    encoded(b"a harmless sentence that is long enough"),
    make_jwt({"alg": "HS256"}, RANDOM_BYTES[:40]),
    make_jwt({"alg": "none"}, RANDOM_BYTES[:32]),
    make_jwt({"name": "no algorithm"}, RANDOM_BYTES[:32]),
]


@pytest.mark.parametrize(
    ("kind", "secret"), TRUE_POSITIVES, ids=range(len(TRUE_POSITIVES))
)
def test_detects_well_formed_secrets(kind, secret):
    assert find_secrets(f"é😀 {secret} end") == [(kind, 3, 3 + len(secret))]


@pytest.mark.parametrize(
    "text", FALSE_POSITIVE_CANDIDATES, ids=range(len(FALSE_POSITIVE_CANDIDATES))
)
def test_ignores_false_positive_candidates(text):
    assert find_secrets(text) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('API_Key\' : "0123456789abcdef"', [("assign", 0, 28), ("hex", 12, 28)]),
        ("token=AKIAMADEUPMADEUP12", [("assign", 0, 24), ("access", 6, 24)]),
        ("passwd=elevenchars AKIAMADEUPMADEUP1 0123456789abcde", []),
        ("token=secret: twelve-chars", []),
        ("ſecret=twelve-chars", []),
    ],
)
def test_base_pattern_boundary_cases(text, expected):
    assert find_secrets(text) == expected


@given(
    st.sampled_from([RSA, PKCS8_KEY, EC_KEY, OPENSSH]),
    st.integers(0, 60),
    st.binary(max_size=3),
)
def test_parser_does_not_raise_on_corrupted_keys(key, offset, replacement):
    assert is_private_key(key[:offset] + replacement + key[offset + 1 :]) in (
        True,
        False,
    )


def test_dataframe_scan_matches_per_text_scan(spark):
    texts = [
        "a token=0123456789abcdef, b secret:twelve-chars",
        "word " * 300_000 + "AKIAMADEUPMADEUP12",
    ]
    texts += (
        EDGE_CASE_TEXTS
        + FALSE_POSITIVE_CANDIDATES
        + [secret for _, secret in TRUE_POSITIVES]
        + ["A" * 1_000_000]
    )
    rows = collect_by_key("doc_id", scan_secrets(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            tuple(finding.values()) for finding in rows[doc_id]["secrets"]
        ] == find_secrets(text or "")
        assert (rows[doc_id]["redacted_text"] == text) == (not rows[doc_id]["secrets"])
    assert rows[0]["redacted_text"] == "a token=<SECRET>, b secret:<SECRET>"


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    assert len(collect_rows(scan_secrets(documents(spark, [(None, "x")] * 2)))) == 2
    assert collect_rows(scan_secrets(documents(spark, []))) == []
