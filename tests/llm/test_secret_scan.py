"""All keys, tokens and passwords in this module are fake test data and grant no access."""

import base64
import hashlib
import random
import re
import time
import zlib

import pytest

from aulario.llm import jobs, jobs_sql
from aulario.llm.secret_rules import BASE58, BASE62, BASE_RULES, RULES, Rule, is_bech32
from aulario.llm.secret_scan import _SecretScanner, redact, scan_secrets
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, make_df, explain_plan, rows, values

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FUZZ_FRAGMENTS = [
    *"password PassWd secret TOKEN api_key apiKey secretoken ſecret to\N{KELVIN SIGN}en AKIA akia é 🙂 İ".split(),
    *(
        "=",
        "=",
        ":",
        " ",
        " ",
        '"',
        "'",
        "\n",
        "x",
        "0123456789ab",
        "0123456789ab",
        "ABCDEFGH",
        "ABCDEFGH",
        "token=",
    ),
]


def reference_scan(text):
    matches = [
        (match.start(group), i, kind, match.end(group))
        for i, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def spans(spark, texts, rules=RULES):
    scanned = sorted(
        rows(scan_secrets(documents(spark, texts), rules)),
        key=lambda row: row["doc_id"],
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in row["secrets"]]
        for row in scanned
    ]


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** place % len(alphabet)]
        for place in reversed(range(width))
    )


def make_crc_token(prefix):
    body = "MadeUpForATest" + "0" * 16
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)


def make_wallet_key():
    data = bytes.fromhex("0488ade4") + bytes(74)
    return encode_base_n(
        int.from_bytes(
            data + hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
        ),
        BASE58,
        111,
    )


def make_jwt(header):
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=")
        for part in (header, b"{}", b"made up" * 4)
    )


@pytest.fixture(scope="module")
def jumbles():
    rng = random.Random(1)
    return [
        "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.randrange(120))) for _ in range(3000)
    ]


def test_prefilter_preserves_all_reference_pattern_matches(spark, jumbles):
    expected = [reference_scan(text) for text in jumbles]
    assert {kind for matches in expected for kind, _, _ in matches} == set(
        REFERENCE_PATTERNS
    )
    assert spans(spark, jumbles, BASE_RULES) == expected


def test_detects_tokens_only_with_valid_checksum(spark):
    tokens = {
        "github": make_crc_token("ghp_"),
        "npm": make_crc_token("npm_"),
        "wallet": make_wallet_key(),
        "age": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }
    assert spans(spark, [f"é {token}." for token in tokens.values()]) == [
        [(kind, 2, 2 + len(token))] for kind, token in tokens.items()
    ]
    corrupted = [token[:-9] + "3" + token[-8:] for token in tokens.values()]
    assert (
        spans(spark, [*corrupted, make_jwt(b'{"a": 1}'), make_jwt(b'{"alg"')])
        == [[]] * 6
    )
    assert is_bech32("A12UEL5L") and not is_bech32("A12UEL5M")


def test_detects_secret_types_without_checksums(spark):
    secrets = {
        "google": "AIza" + "x" * 35,
        "jwt": make_jwt(b'{"alg": "HS256"}'),
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4\n{'Z' * 64}\n-----END RSA PRIVATE KEY-----",
        "slack": "xoxb-00000000-" + "x" * 20,
        "stripe": "sk_live_" + "x" * 24,
    }
    actual = spans(
        spark,
        [
            *secrets.values(),
            "db://me:madeup@host",
            "http://host:80/a@b db://me:${NAME}@host",
        ],
    )
    assert actual == [
        *([(kind, 0, len(text))] for kind, text in secrets.items()),
        [("url_password", 8, 14)],
        [],
    ]


def test_overlapping_secrets_get_one_mask(spark):
    texts = {f'🙂 token="{"ab" * 12}x" y {make_crc_token("ghp_")}': '🙂 token="*" y *'}
    texts |= {"f" * 24 + "!": "*!", "ok": "ok", None: ""}
    redacted_df = scan_secrets(documents(spark, texts)).select(
        "doc_id", redact("text", mask="*").alias("text")
    )
    assert values(redacted_df, "doc_id", "text") == list(enumerate(texts.values()))


@pytest.mark.parametrize(
    "piece",
    ["eyJ", "a", "token ", "AKIA", "://a:", "-----BEGIN PRIVATE KEY-----", "xoxb-1"],
)
def test_scan_with_many_prefilter_hits_takes_linear_time(piece):
    start_time = time.process_time()
    _SecretScanner(RULES)([piece * 200_000])
    assert time.process_time() - start_time < 5


def test_job_matches_reference_sql(spark, data_dir, corpus_sql, jumbles, tmp_path):
    documents(spark, [*jumbles[:300], None]).toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )
    for input_dir in (data_dir, str(tmp_path)):
        assert_same_rows(
            jobs.secret_report(spark, input_dir).drop("spans"),
            corpus_sql(jobs_sql.BASE_SECRETS_SQL, input_dir),
        )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = {
        f'🙂 Token = "{"ab" * 12}" passwd=short': "assign:2:35,hex:11:35",
        f"{'0' * 23}apikey:AKIA{'X' * 16}": "hex:0:24,assign:23:50,access:30:50",
        f"AKIA{'X' * 11}TOKEN=madeup": "access:0:20,assign:15:27",
    }
    documents(spark, texts).toPandas().to_parquet(tmp_path / "documents.parquet")
    expected = [
        (i, spans_str, hashlib.sha256(spans_str.encode()).hexdigest())
        for i, spans_str in enumerate(texts.values())
    ]
    assert (
        values(
            jobs.secret_report(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
        )
        == expected
    )


def test_edge_case_rows(spark):
    docs = edge_case_documents(spark).selectExpr("*", "1 AS secrets")
    scanned_df = scan_secrets(docs)
    assert scanned_df.columns == docs.columns and "Exchange" not in explain_plan(
        scanned_df
    )
    assert values(scanned_df, "secrets") == [[]] * len(EDGE_CASE_ROWS)
    long_text = random_text(1, 200_000)
    assert spans(spark, [f"{long_text} secret: madeup"]) == [
        [("assign", len(long_text) + 9, len(long_text) + 15)]
    ]


def test_empty_input(spark):
    assert rows(scan_secrets(make_df(spark, DOCUMENTS_SCHEMA, []))) == []


def test_rejects_rule_without_keywords_or_alphabet(spark):
    with pytest.raises(ValueError, match="keywords or an alphabet"):
        scan_secrets(make_df(spark, DOCUMENTS_SCHEMA, []), [Rule("any", ".+")])


def test_redaction_matches_reference_on_nested_and_adjacent_spans(spark):
    rng, cases = random.Random(5), []
    for length in (1, 255, 256, 257, 512, 700, 3000):
        for n_spans in (0, 1, 4, 60):
            text = "".join(rng.choices("añ😀\n\r", k=length))
            starts = sorted(rng.randrange(length) for _ in range(n_spans))
            spans = [
                (start, min(start + rng.choice([1, 2, 9, 300]), length))
                for start in starts
            ]
            expected, cursor = "", 0
            for start, end in spans:
                expected, cursor = expected + (text[cursor:start] + "#") * (
                    start >= cursor
                ), max(cursor, end)
            cases.append((text, spans, expected + text[cursor:]))
    df = spark.createDataFrame(
        cases,
        "text string, secrets array<struct<start: int, end: int>>, expected string",
    )
    assert all(
        actual == expected
        for actual, expected in df.select(
            redact("text", mask="#"), "expected"
        ).collect()
    )


def test_long_list_of_hashes_is_fully_redacted(spark):
    # The hashes are fake test data.
    hashes_df = spark.range(1).selectExpr(
        "repeat('ñ 0123456789abcdef0123456789abcdef;', 200000) AS text"
    )
    assert (
        scan_secrets(hashes_df).select(redact("text", mask="#")).first()[0]
        == "ñ #;" * 200_000
    )
