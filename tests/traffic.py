"""Builders for small test tables. All requests, cookies and attack strings are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reqsift.sources import schemas
from reqsift.sources.schemas import CAPTURE_COLUMNS, FEATURES

START = datetime(2025, 3, 7, 23, 0, tzinfo=UTC)

_TEXT, _NUMBER = pa.string(), pa.float64()
_VECTOR_SCHEMA = to_arrow_schema(schemas.VECTORS)
SCHEMAS = {
    "raw_requests": to_arrow_schema(schemas.RAW_REQUESTS),
    "parsed_requests": to_arrow_schema(schemas.PARSED_REQUESTS),
    "capture_lines": to_arrow_schema(schemas.CAPTURE_LINES),
    "train_vectors": _VECTOR_SCHEMA,
    "test_vectors": pa.schema(reversed(_VECTOR_SCHEMA)),
    "saved_scaler": pa.schema({"feature": _TEXT, "mean": _NUMBER, "scale": _NUMBER}),
    "site_rules": pa.schema(
        dict.fromkeys(
            ["rule_id", "rule_set", "feature", "severity", "category", "message"], _TEXT
        )
        | {"threshold": _NUMBER}
    ),
    "site_signatures": pa.schema(
        {"signature_id": pa.int64(), "category": _TEXT, "regex": _TEXT}
    ),
    "engine_profiles": pa.schema(
        {
            "profile_id": pa.int64(),
            "rule_set": _TEXT,
            "threshold": pa.int32(),
            "active_categories": pa.list_(_TEXT),
        }
    ),
}


def add_rows(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in `data_dir`. Omitted columns are null."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table_name]), part_file)
    return str(data_dir)


def make_df(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table_name]))


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_delivery(request_id: int, delivery_minute: float = 0, **columns) -> dict:
    defaults = {
        "captured_at": at(0),
        "url": "http://shop.test/ HTTP/1.1",
        "classification": 0,
    }
    return {
        "request_id": request_id,
        "delivered_at": at(delivery_minute),
        **defaults,
        **columns,
    }


def make_vector(request_id: int, label: int = 0, **features) -> dict:
    return {
        "request_id": request_id,
        "label": label,
        **dict.fromkeys(FEATURES, 0.0),
        **features,
    }


def make_site_rule(
    rule_id: str, feature: str, threshold: float = 0.5, **columns
) -> dict:
    defaults = {
        "rule_set": "standard",
        "severity": "HIGH",
        "category": "XSS",
        "message": "test",
    }
    return {
        "rule_id": rule_id,
        "feature": feature,
        "threshold": threshold,
        **defaults,
        **columns,
    }


def make_signature(signature_id: int, regex: str, category: str = "Test") -> dict:
    return {"signature_id": signature_id, "category": category, "regex": regex}


# Synthetic text fragments for tests, deliberately malicious or malformed.
FRAGMENTS = (
    *(
        "a",
        "id=7",
        "q=",
        "=",
        "&",
        "?",
        "/",
        ".php",
        ".PL",
        "-",
        "_",
        "+",
        ",",
        '"',
        "\\",
        "NA",
    ),
    *(
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "\xa0",
        "\u2003",
        "\ufeff",
        "\uffff",
        "é",
        "Я",
        "٣",
        "🌰",
    ),
    *("%", "%2", "%zz", "%27", "%2527", "%252527"),
    *("%ff", "%e2%82", "%c0%af", "%ED%A0%80", "%C3%A9"),
    *(
        "' OR 1=1",
        "or",
        "union select",
        "select x from",
        "exec(",
        "--",
        ";",
        "#",
        "<script>",
    ),
    *("<img ", "onerror=", "alert(", "%3Csvg"),
    *("../", "..\\", "%2e%2e%2f", "%0d%0aLocation:", ".*?"),
)
COOKIES = (
    None,
    "",
    "none",
    "MISSING",
    "hot",
    "hot",
    "hot",
    "hot",
    "a",
    "A",
    "é",
    "🌰",
    "x' or 1",
)
METHODS = (
    None,
    "",
    "GET",
    "GET",
    "POST",
    "POST",
    " post ",
    "\xa0get",
    "PUT",
    "TRACE",
    "unknown",
)
CONTENT_TYPES = (None, "", "none", "MISSING", "application/JSON", "multipart/form-data")
CONNECTIONS = (None, "close", "Keep-Alive", "Connection: CLOSE")
LENGTHS = (
    None,
    "",
    "0",
    "3",
    " 3 ",
    "3.0",
    "-1",
    "1e2",
    "NaN",
    "many",
    "Content-Length: 4",
    "9" * 30,
)
LABELS = (0, 0, 0, 1, 1, None, 2)


def _random_text(rng: random.Random) -> str | None:
    return (
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))
        if rng.random() > 0.15
        else None
    )


def _random_timestamp(rng: random.Random) -> datetime | None:
    minutes = rng.choice([0, 60, 7200, 7260]) + rng.choice([0, 1, 2, 5, 10, 30, 31, 60])
    return at(minutes) if rng.random() > 0.05 else None


def _random_capture(rng: random.Random) -> dict:
    url = _random_text(rng)
    if url is not None:
        url = rng.choice(["http://h.test/", "https://h.test", " /", ""]) + url
        url += rng.choice([" HTTP/1.1", "\tHTTP/2.0", " HTTP/1.1 ", ""])
    return {
        "class_text": rng.choice(["Normal", "Anomalous", None]),
        "method": rng.choice(METHODS),
        "user_agent": _random_text(rng),
        "pragma": "no-cache",
        "accept": rng.choice([None, "", "*/*"]),
        "host": rng.choice([None, "a.test", "A.test", "a.test:80", "b.test"]),
        "cookie": rng.choice(COOKIES),
        "content_type": rng.choice(CONTENT_TYPES),
        "connection": rng.choice(CONNECTIONS),
        "lenght": rng.choice(LENGTHS),
        "content": _random_text(rng),
        "classification": rng.choice(LABELS),
        "url": url,
    }


def _random_raw_requests(rng: random.Random) -> list[dict]:
    delivery_minutes = [0, 59, 60, 61, 7260, 9000]
    keys = sorted(
        {(rng.randrange(300), rng.choice(delivery_minutes)) for _ in range(500)}
    )
    rows = [
        make_delivery(*key, captured_at=_random_timestamp(rng), **_random_capture(rng))
        for key in keys
    ]
    rows += rng.choices(rows, k=40) + rows[:1] * 200
    rows += [row | {"request_id": row["request_id"] + 1000} for row in rows[:10]]
    return rng.sample(rows, len(rows))


def _random_parsed_requests(rng: random.Random) -> list[dict]:
    replayed_payloads = [f"payload-that-is-replayed-{index}" for index in range(40)]
    return [
        {
            "request_id": request_id,
            "captured_at": _random_timestamp(rng),
            "method": rng.choice(METHODS),
            "cookie": rng.choice([*COOKIES, *(f"session-{n}" for n in range(40))]),
            "content_type": rng.choice(CONTENT_TYPES),
            "connection": rng.choice(CONNECTIONS),
            "content_length": rng.choice([None, 0, 5]),
            "body": rng.choice(
                [_random_text(rng), _random_text(rng), rng.choice(replayed_payloads)]
            ),
            "label": rng.choice(LABELS),
            "url_path": _random_text(rng),
            "query_string": _random_text(rng),
        }
        for request_id in range(-5, 500)
    ]


def _random_record(rng: random.Random) -> str | None:
    values = _random_capture(rng)
    fields = [
        "" if values.get(name) is None else str(values[name])
        for name in CAPTURE_COLUMNS
    ]
    record = ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if set(field) & set(',"\r\n') or rng.random() < 0.1
            else field
        )
        for field in fields
    )
    offset = rng.randrange(len(record))
    extra_char = rng.choice('"\n')
    malformed_records = [
        None,
        "",
        record[:offset],
        record + ",x",
        record[:offset] + extra_char + record[offset:],
    ]
    return record if rng.random() < 0.75 else rng.choice(malformed_records)


def _vectors(rng: random.Random) -> list[dict]:
    values = [None, float("nan"), -0.0, 0.07, 0.44, 0.5, 2.5, 7.0, 13.0] + [-0.25] * 30
    return [
        make_vector(
            request_id,
            rng.randrange(2),
            **{name: rng.choice(values) for name in FEATURES},
        )
        | {"url_entropy": rng.gauss(0, 1), "method_put": 0.1, "body_entropy": None}
        for request_id in range(300)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table, covering nulls, ties, duplicates, hot keys and malicious text."""
    rng = random.Random(seed)
    rules = [
        make_site_rule(
            f"{rng.randrange(1000):03d}{index:03d}",
            rng.choice([*FEATURES[:12], "no_such_feature", "label", "URL_LENGTH", ""]),
            rng.choice([-1.0, -0.0, 0.5, 2.5, 1e-05]),
            rule_set=rng.choice(["standard", "candidate", "it's odd"]),
            severity=rng.choice(["CRITICAL", "HIGH", "MEDIUM", "LOW", "high"]),
            category=rng.choice(["XSS", "Scanner", 'a, "b"']),
        )
        for index in range(40)
    ]
    profiles = [
        ("standard", None, None),
        ("standard", 0, []),
        ("candidate", 3, ["XSS", "XSS", "xss", None]),
        ("candidate", 1, ["Unheard of"]),
        ("dead", 5, None),
        ("no such set", 0, None),
    ]
    regexes = [
        r"(?i)union( |\+)+SELECT",
        r"\.\./",
        "%[0-9a-f]{2}",
        "[<']",
        "never-seen",
        "id=",
    ]
    return {
        "raw_requests": _random_raw_requests(rng),
        "parsed_requests": _random_parsed_requests(rng),
        "capture_lines": [
            dict(
                line_id=n,
                file_name=f"{n % 3}.csv",
                line_no=n // 3 + 1,
                record=_random_record(rng),
            )
            for n in range(400)
        ],
        "train_vectors": _vectors(rng),
        "test_vectors": _vectors(rng),
        "saved_scaler": [
            {
                "feature": name,
                "mean": rng.uniform(-0.1, 0.3),
                "scale": rng.uniform(0.05, 2),
            }
            for name in reversed(FEATURES)
        ],
        "site_rules": [
            *rules,
            make_site_rule("999999", "no_such_feature", rule_set="dead"),
        ],
        "site_signatures": [
            make_signature(-n, regex, f"kind {n % 3}")
            for n, regex in enumerate(regexes)
        ],
        "engine_profiles": [
            dict(
                zip(
                    SCHEMAS["engine_profiles"].names,
                    (profile_id, *profile),
                    strict=True,
                )
            )
            for profile_id, profile in enumerate(profiles)
        ],
    }
