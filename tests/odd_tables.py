"""Small tables of mostly edge-case values. All data, including corruption, is synthetic."""

import base64
import random
from datetime import timedelta

from rollbook.schemas import DIALECTS, HEADERS, KINDS
from tests.handmade_xlsx import build_workbook
from tests.support import DEPOSIT, BASE_TIMESTAMP, REDUCTION, TUITION

BLANKS = [None, None, "", " ", "--", " -- ", "\u3000", "\t\xa0"]
IDS = [
    "30000001",
    "S30000001",
    "30000001/2",
    "30000002?",
    "30000001 or 30000002",
    "30000001.5",
    *map(str, range(1, 60)),
    "7",
    "7",
    "7",
    "7",
    "0",
    "-3",
    "+4",
    "0012",
    "12.0",
    " 12 ",
    "1.2e1",
    "12.5",
    "\t12",
    "9223372036854775807",
    "9223372036854775808",
    "unknown",
    "١٢",
    "",
    None,
    None,
]
AMOUNTS = [
    "20000",
    "18000.005",
    "9000",
    "1000",
    "-500",
    "-2000",
    "-30000",
    "700",
    "0",
    "-0.004",
    ".5",
    "1.85E+04",
    " 262144.01 ",
    "9999999999999999.99",
    "99999999999999999",
    "1,250.00",
    "(500)",
    "£900",
    "NaN",
    "",
    None,
]
DATES = [
    "2023-08-01",
    "2023-07-31",
    "2023-07-01",
    "2024-06-30 23:59:59",
    "2024-07-31T23:59:59",
    "2024-08-01",
    "02/04/2025",
    "28-sep-2023",
    " 15-JAN-2000 ",
    "30-Dec-2011",
    "2021-10-10",
    "2022-12-25",
    "1678-01-01",
    "1677-12-31",
    "2262-01-01",
    "2023-02-29",
    "31/04/2024",
    "2023-8-1",
    "01-Foo-2024",
    "awaiting form",
    "--",
    None,
]
PROGRAM_CODES = ["4287", "8332.0", " 8811", "9541", "1000", "4287.5", "TBC", "", None]
CODES = [
    *BLANKS,
    *BLANKS,
    "A1",
    "A1",
    " A1\n",
    "a1",
    "B2",
    "C3",
    "D4",
    "É5",
    "～",
    "🎓",
]
NAMES = [
    *BLANKS,
    *BLANKS,
    "Alpha  Study",
    "alpha study\xa0",
    "Alpha Stduy",
    "Béta 留学",
    "Beta 留学",
    'Gamma "G", <Ltd> & Co',
    "\ufeffDelta",
    "N/A",
    "x",
    "🎓y",
]
VALUE_POOLS = {
    "student_id": IDS,
    "amount": AMOUNTS,
    "program_code": PROGRAM_CODES,
    "application_date": DATES,
    "decision_date": DATES,
    **dict.fromkeys(["agency_code", "assisting_code", "agent_code_post_app"], CODES),
    **dict.fromkeys(["agency_name", "assisting_name", "post_app_agent"], NAMES),
    **dict.fromkeys(
        ["registration_code", "enrolment_status"], ["EN"] * 6 + ["en", "EN ", None]
    ),
    "levl_code": ["UG", "PC", "PR", "pc", "PC ", "PGT", "", None],
    "oncampus": ["Y", "N", "y", None],
    "entry_term": ["202309", "202409", "999999", "soon", None],
    "transaction_type": ["T", "T", "T", "P", "t", None],
    "decision_description": [
        "Offer",
        'said "no",\nthen \\yes',
        "#note",
        "long " * 8_000,
        "",
        None,
    ],
}
OTHER_TEXT = [*BLANKS, "Home", "Home", " Home", "Overseas", "overseas", "ALL"]
FEE_ENTRIES = [
    TUITION,
    TUITION,
    REDUCTION,
    REDUCTION,
    DEPOSIT,
    {**TUITION, "sponsor_desc": "self"},
]

TEXTS = [
    "",
    " \n",
    "plain\ntext\n",
    "\ufeffa,b\r\n1,2\r\n",
    "a,b\n1,2\n\n  \n3\n4,5,6",
    "b, a\n,\n",
    'a,"b,c"\n"x ""y""\nz",w\n"q"r"s,t\ru\n"open,\nend',
    "a,b",
    "\xa0a,b\n \t\n\x1f",
    '{"k":1,"j":[],"k":{"z":{}}}',
    "[1.0, 1e-5, 1E16, -0, NaN, -Infinity, " + "9" * 40 + "]",
    "1 apple",
    '"é🎓\\u007f\\ud800"',
    "null",
    "\ufeff{}",
    '{"cut":',
]
FILE_NAMES = [
    "a.json",
    "a.txt",
    "a.tar.gz",
    ".env",
    "..",
    "in.box/a",
    "in/.b.c",
    "résumé 50%s.csv",
    "b.",
    "",
    " ",
    "line\nbreak.txt",
]
OBJECT_KEYS = [
    None,
    None,
    None,
    "",
    "x",
    "x/y",
    "x//y",
    "../../escape",
    "/rooted",
    ".",
    "x/",
    "_hidden",
    ".dot",
    "50% [1].gz",
    "a:b",
    "nul\x00",
    "long" * 90,
]


def generate_edge_case_tables():
    """Generate edge-case rows for every standard table, keyed by table name."""
    rng = random.Random(7)
    return {
        "applications": _generate_extract_rows(
            rng, [*DIALECTS["current"], "registration_code"], 300
        ),
        "agents": _generate_extract_rows(rng, HEADERS["agents"], 150),
        "fees": _generate_fee_rows(rng, 700),
        "report_requests": _requests(rng),
        "workbooks": _generate_workbook_rows(rng),
        "bundles": _bundles(rng),
        "bundle_files": _generate_bundle_file_rows(rng),
    }


def _random_timestamp(rng):
    return BASE_TIMESTAMP + timedelta(
        hours=rng.choice([-900, 0, 0, 24, 24, 25, 48, 5_000])
    )


def _random_cells(rng, columns):
    cells = {
        column: rng.choice(VALUE_POOLS.get(column, OTHER_TEXT)) for column in columns
    }
    return cells | rng.choice([*FEE_ENTRIES, {}]) if "fee_type" in columns else cells


def _generate_extract_rows(rng, columns, count):
    """Generate rows with a shuffled mix of dense, sparse and negative IDs."""
    row_ids = [
        *range(-20, count - 60),
        *(rng.randrange(-(2**63), 2**63) for _ in range(40)),
    ]
    rng.shuffle(row_ids)
    return [
        _random_cells(rng, columns)
        | {
            "row_id": row_id,
            "request_id": rng.randrange(-1, 9),
            "received_at": _random_timestamp(rng),
        }
        for row_id in row_ids
    ]


def _generate_fee_rows(rng, count):
    rows = _generate_extract_rows(rng, HEADERS["fees"], count)
    return rows + [
        {**row, "received_at": _random_timestamp(rng)}
        for row in rng.choices(rows[:20], k=60)
    ]


def _requests(rng):
    intakes = [
        ("U1", "2024/09"),
        ("U1", "2024/09"),
        ("U1", "2024/09"),
        ("u1 ", "2024-09"),
        ("", "2024-09"),
        (None, None),
        ("U=2", "%20"),
        ("U=2", "%20"),
        ("U3", ""),
        ("U1", "2024/09"),
        ("U9", "x"),
    ]
    return [
        {
            "request_id": request_id,
            "uni_id": uni_id,
            "intake_id": intake_id,
            "bi_log_hint": rng.choice(OTHER_TEXT),
            "requested_by": rng.choice(OTHER_TEXT),
            "requested_at": BASE_TIMESTAMP + timedelta(days=request_id in (0, 9)),
        }
        for request_id, (uni_id, intake_id) in enumerate(intakes)
    ]


def _generate_workbook_rows(rng):
    uploads = [(request_id, kind) for request_id in range(24) for kind in KINDS]
    uploads = [*uploads[2:], *rng.sample(uploads, 14), (5, "notes"), (99, "notes")]
    rng.shuffle(uploads)
    return [
        {
            "request_id": request_id,
            "kind": kind,
            "file_bytes": _generate_workbook_bytes(rng, kind),
            "received_at": _random_timestamp(rng),
        }
        for request_id, kind in uploads
    ]


def _generate_workbook_bytes(rng, kind):
    headers = HEADERS.get(kind, HEADERS["agents"])
    if kind == "applications" and rng.random() < 0.3:
        headers = rng.choice(list(DIALECTS.values()))
    columns = [column for column in headers.items() if rng.random() < 0.95]
    for index, (field, header) in enumerate(columns):
        if rng.random() < 0.06:
            columns[index] = field, rng.choice(
                [f" {header}", header.lower(), f"{header}_"]
            )
    extra_columns = [
        ("levl_code", "LEVEL"),
        ("levl_code", " level"),
        ("levl_code", "Levl  Code"),
        ("agency_code", "AGENT_CODE"),
        ("entry_term", "entry_term"),
        ("faculty", "Programme Name"),
        ("faculty", None),
        ("faculty", "NA"),
        ("faculty", " "),
        columns[0],
    ]
    columns += rng.sample(extra_columns, rng.randrange(4))
    rng.shuffle(columns)
    rows = []
    for _ in range(rng.choice([0, 12, 12, 12, 12, 12, 12])):
        cells = _random_cells(rng, [field for field, _ in columns]) | {
            "student_id": rng.choice(IDS[-14:])
        }
        rows.append(
            [cells[field] for field, _ in columns] if rng.random() < 0.9 else [""]
        )
    workbook = build_workbook([header for _, header in columns], *rows)
    return rng.choice(
        [*[workbook] * 50, None, b"", workbook[:-40], b"ID,name\n", build_workbook()]
    )


def _bundles(rng):
    merge_types = [
        "concatenate",
        *["csv_merge", "json_merge"] * 3,
        "CSV_MERGE",
        "json_merge ",
        None,
    ]
    return [
        {
            "bundle_id": bundle_id,
            "merge_type": rng.choice(merge_types),
            "output_filename": rng.choice(["out.txt", "out.txt/inner", " ", "", None]),
            "destination": rng.choice(["store"] * 8 + ["store/x", "..", " ", "", None]),
            "object_key": rng.choice(OBJECT_KEYS),
            "submitted_at": _random_timestamp(rng),
        }
        for bundle_id in range(150)
    ]


def _generate_bundle_file_rows(rng):
    files = []
    for bundle_id in range(2, 155):
        for file_no in rng.sample(
            [-5, 1, 2, 3, 4, 70_000], rng.choice([1, 2, 5, *[3] * 12])
        ):
            payload = base64.b64encode(rng.choice(TEXTS).encode()).decode()
            corrupt_payloads = [
                None,
                payload.rstrip("=")[:-1],
                "/w==",
                "7aCA",
                f"é{payload}",
                "QQ=A",
                "=",
            ]
            noisy_payload = f'"{payload[:5]}\r\n{payload[5:]}"'
            files.append(
                {
                    "bundle_id": bundle_id,
                    "file_no": file_no,
                    "file_name": rng.choice([*FILE_NAMES * 4, None]),
                    "payload": rng.choice(
                        [*[payload] * 120, *[noisy_payload] * 20, *corrupt_payloads]
                    ),
                }
            )
    files += rng.sample(files, 40)
    return [{**file, "received_at": _random_timestamp(rng)} for file in files]
