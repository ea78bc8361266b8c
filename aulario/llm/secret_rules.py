"""Default secret detection rules and their checksum validators."""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

# Encoding alphabets and the Bech32 checksum generator (BIP 173).
BASE62 = digits + ascii_uppercase + ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0IOl")
BECH32 = "QPZRY9X8GF2TVDW0S3JN54KHCE6MUA7L"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


@dataclass(frozen=True)
class Rule:
    """Detection rule for one type of secret.

    ``pattern`` is tried only where one of the ``keywords`` starts (case-insensitive). A rule without keywords
    specifies an ``alphabet`` instead, and is tried at the start of a run of ``min_length`` such characters.
    The secret is the ``secret`` capture group if present, otherwise the whole match. It is reported if it has
    at least ``min_length`` characters and passes ``check``. Patterns see every non-ASCII character as ``?``.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    alphabet: str = ""
    min_length: int = 1
    check: Callable[[str], bool] | None = None


def _decode_base_n(text: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), text, 0
    )


def ends_in_base62_crc(token: str) -> bool:
    """Return whether the last six characters are the Base62-encoded CRC-32 of the payload after the prefix."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def is_base58check(key: str) -> bool:
    """Return whether the last four decoded bytes match the first four of the payload's double SHA-256."""
    value = _decode_base_n(key, BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(key: str) -> bool:
    """Return whether an uppercase Bech32 string has a valid checksum (a polymod remainder of 1)."""
    prefix, _, data = key.rpartition("1")
    prefix_bytes = prefix.lower().encode()
    remainder = 1
    for value in [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
        *map(BECH32.index, data),
    ]:
        top_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (top_bits >> bit & 1)
    return remainder == 1


def has_signing_header(token: str) -> bool:
    """Return whether the JWT header decodes to a JSON object with an ``alg`` field."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


# Baseline patterns that every scan should report: credential assignments, cloud access key ids and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]+", ("akia",), min_length=20),
    Rule("hex", "[0-9a-f]+", alphabet="0123456789abcdef", min_length=24),
)

# Published formats of widely used keys and tokens.
RULES = (
    *BASE_RULES,
    Rule(
        "age",
        rf"\bAGE-SECRET-KEY-1[{BECH32}]{{58}}\b",
        ("age-secret-key-1",),
        check=is_bech32,
    ),
    Rule(
        "github",
        r"\bgh[oprsu]_[0-9A-Za-z]{36}\b",
        tuple(f"gh{token_type}_" for token_type in "oprsu"),
        check=ends_in_base62_crc,
    ),
    Rule("google", r"\bAIza[\w-]{35}(?![\w-])", ("aiza",)),
    Rule(
        "jwt",
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]{16,}",
        ("eyj",),
        check=has_signing_header,
    ),
    Rule("npm", r"\bnpm_[0-9A-Za-z]{36}\b", ("npm_",), check=ends_in_base62_crc),
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!----))*+-----END \1-----",
        ("-----begin ",),
        min_length=110,
    ),
    Rule("slack", r"\bxox[abprs]-\d{8,}-[0-9A-Za-z-]{16,}", ("xox",)),
    Rule("stripe", r"\b[rs]k_live_[0-9A-Za-z]{24,}", ("rk_live_", "sk_live_")),
    Rule(
        "url_password",
        r"://[^\s:/@]*+:(?P<secret>[^\s/@<>{}$*]++)@",
        ("://",),
        min_length=4,
    ),
    Rule(
        "wallet",
        rf"\b[xyz]prv[{BASE58}]{{107}}\b",
        ("xprv", "yprv", "zprv"),
        check=is_base58check,
    ),
)
