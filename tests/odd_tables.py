"""Small, synthetic versions of the five standard tables, populated with edge-case rows."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")
HEADER = (
    "step,customer,age,gender,zipcodeOri,merchant,zipMerchant,category,amount,fraud"
)
START = datetime(2024, 7, 1)

# The last two values sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "nan",
    "NA",
    "a,b",
    "it's",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "é",
    "é",
    "ｆ",
    "🎮",
]

# Deliberately malformed CSV lines, mixed with unusual but valid ones.
EDGE_CASE_LINES = [
    "1,'C1','2','F','7','M1','7','home, garden',10.5,0",
    "2,C2,3,M,7,M2,8,'kids'' toys',-.5,1.0",
    "3,C3,U,E,7,M2,7,kids'' toys,1.2e+03,0.6",
    " +4 ,'C1',NA,'NA',' 7 ',M1,'',\"quoted\",5.,-0.9",
    "5,C4",
    "6,'C5,'2','F',7,M1,7,food,1,0",
    "7,'C5'x,2,F,7,M1,7,food,1,0",
    "8,C6,2,F,7,M1,7,food,1,0,",
    "9.0,C6,2,F,7,M1,7,food,1,0",
    "9223372036854775808,C6,2,F,7,M1,7,food,1,0",
    "10,C6,2,F,7,M1,seven,food,lots,0",
    "11,C6,2,F,7,M1,7,food,1e999,0",
    "12,C6,2,F,7,M1,7,food,Infinity,0",
    "13,C6,2,F,7,M1,7,food,1d,0",
    "14,C6,2,F,\t7,M1,7,food,1,0",
    "15,C6,2,F,7,M1,7,food,1,yes",
    "16,C6,2,F, '7',M1,7,food,1,0",
    "17,'''','',' ',7,back\\,7,' 🎮 ',0,1.9",
    "18,C7,2,F,7,M1,7,'" + "long, ''text'' " * 2000 + "',3,1",
    "١٩,C7,2,F,7,M1,7,food,3,1",
    "20,C7,2,F,7,M1,7,car\rriage,3,1",
    ",,,,,,,,,",
    "'",
    " \t ",
    "",
    HEADER,
]

EDGE_CASE_FILES = {
    "top.csv": [HEADER, *EDGE_CASE_LINES],
    "a b/c+d%20/[1].csv": [
        "",
        " ",
        "'step',customer, 'age' ,gender" + HEADER.partition("gender")[2],
        *EDGE_CASE_LINES[:5],
    ],
    "a b/header only.csv": [HEADER],
    "a b/blank.csv": ["", "\t"],
    "other/lower.csv": [HEADER.lower(), EDGE_CASE_LINES[0]],
    "other/one field.csv": [f"'{HEADER}'", EDGE_CASE_LINES[0]],
    "other/bad header.csv": ["'step,customer", "1,C1"],
    "other/kinds.csv": [
        "i,'d',b,s,none,",
        "1,1,True,1,NA",
        "-2,2.5,false,TRUE,",
        "' 3 '",
        "1,2,3,4,5,6,7",
        "'x",
    ],
    "other/UPPER.CSV": [HEADER, EDGE_CASE_LINES[0]],
    "other/old.csv.bak": [HEADER, EDGE_CASE_LINES[0]],
}

EDGE_CASE_FILE_NAMES = [
    "a.csv",
    "_late/b.csv",
    "_c.csv",
    ".d.csv",
    "2024-01-01T10:00.csv",
    "a:b/é.csv",
    "_k=1/e.csv",
    "_a+b %2F é.csv",
    "_metadata/f.csv",
    "_metadata.csv",
]

_COLUMNS_BY_TYPE = {
    pa.int64(): "row_id step zipcodeori zipmerchant fraud message_id verdict_id line_no instalments",
    pa.float64(): "amount fee balance distance_km",
    pa.timestamp("us"): "sent_at decided_at",
}


def write_table(path: Path, rows: list[dict], **type_overrides: pa.DataType) -> None:
    """Write rows to a single Parquet file, using the standard column types unless overridden."""
    column_types = {
        name: dtype
        for dtype, names in _COLUMNS_BY_TYPE.items()
        for name in names.split()
    } | type_overrides
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema([(n, column_types.get(n, pa.string())) for n in rows[0]])
        ),
        path,
    )


def write_files(
    output_dir: Path, files: dict[str, list[str]], line_ending: str = "\n"
) -> str:
    for name, lines in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)

    def make_payment(*extra_categories: str) -> dict:
        return {
            "step": rng.choice([None, -1, 0, 1, 2, 3, 9]),
            "customer": rng.choice(
                ["busy", rng.choice([None, *EDGE_CASE_TEXTS]), f"C{rng.randrange(40)}"]
            ),
            "age": rng.choice([None, "10", "2", "2", "U"]),
            "gender": rng.choice([None, "F", "M", " F"]),
            "zipcodeori": rng.choice([None, 7]),
            "merchant": rng.choice(
                ["busy", rng.choice([None, *EDGE_CASE_TEXTS]), f"M{rng.randrange(20)}"]
            ),
            "zipmerchant": rng.choice([None, 7, 7, 8]),
            "category": rng.choice(
                [None, "food", "food", "food", *EDGE_CASE_TEXTS, *extra_categories]
            ),
            "amount": rng.choice(
                [None, NAN, 0.0, -0.0, -12.5, 1e6, *[rng.randrange(9999) / 100] * 6]
            ),
            "fraud": rng.choice([None, 0, 0, 0, 0, 0, 0, 0, 1, 2]),
        }

    def make_timestamp() -> datetime:
        return START + timedelta(
            days=rng.choice([0, 1, 2, 9, 14, 16]),
            microseconds=rng.choice([0, 0, 1, -1]),
        )

    def make_wide_payment(row_id: int) -> dict:
        row = {
            "row_id": row_id,
            **make_payment(),
            "zipcodeori": rng.choice([1, 2]),
            "zipmerchant": None,
        }
        del row["gender"]
        return row | {
            "fraud": rng.choice([None, NAN, 0.0, 0.0, 1.0, -0.4, 1.9, -3.5]),
            "channel": rng.choice([None, "web", "Web"]),
            "currency": None,
            "instalments": rng.choice([None, 1, 24]),
            "fee": rng.choice([None, 0.1]),
            "balance": 1e7 + rng.random() * 1e3,
            "distance_km": rng.choice([None, NAN]),
            "memo": rng.choice([None, "", "", *EDGE_CASE_TEXTS]),
        }

    def add_duplicates_and_shuffle(rows: list[dict]) -> list[dict]:
        with_duplicates = rows + rng.sample(rows, 10) + rows[:1] * 30
        return rng.sample(with_duplicates, len(with_duplicates))

    row_ids = [-(2**63), 2**63 - 1, *range(300)]
    feed_row_ids = [*row_ids[:20], *range(1000, 1040), *[1000] * 30]
    verdict_row_ids = [*feed_row_ids, 5000]
    feed = [
        {
            "message_id": i,
            "row_id": rng.choice(feed_row_ids),
            "sent_at": make_timestamp(),
            **make_payment("new"),
        }
        for i in range(150)
    ]
    verdicts = [
        {
            "verdict_id": i,
            "row_id": rng.choice(verdict_row_ids),
            "fraud": rng.choice([None, 0, 1]),
            "decided_at": make_timestamp(),
        }
        for i in range(80)
    ]
    lines = [
        {"file_path": name, "line_no": line_no, "line_text": text}
        for name, texts in EDGE_CASE_FILES.items()
        for line_no, text in enumerate(texts, 1)
    ]
    write_table(
        output_dir / "payments.parquet",
        [{"row_id": row_id, **make_payment()} for row_id in row_ids],
    )
    write_table(
        output_dir / "wide_payments.parquet",
        [make_wide_payment(row_id) for row_id in row_ids],
        fraud=pa.float64(),
    )
    write_table(output_dir / "payment_feed.parquet", add_duplicates_and_shuffle(feed))
    write_table(
        output_dir / "fraud_verdicts.parquet", add_duplicates_and_shuffle(verdicts)
    )
    write_table(output_dir / "csv_lines.parquet", rng.sample(lines, len(lines)))
    return str(output_dir)
