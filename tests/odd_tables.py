"""Small edge-case test dataset. All data is synthetic, including the malformed text."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from keepset.sources.catalog import SCHEMAS
from tests.support import make_arrow_table

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)
HEADER = "row_id,col_1,col_2,col_3,col_4,col_5,col_6"

EDGE_CASE_CONDITIONS = [
    None,
    "",
    " ; ;",
    "col_1>5",
    "col_1>=5",
    "col_1==1",
    "col_1=",
    "=1",
    "col_1=1\n",
    "col_1=1;.",
    "COL_1=1;col_1=1.0",
    "col_1=1;col_1=2",
    "\N{NO-BREAK SPACE}Col_2\N{IDEOGRAPHIC SPACE}=\t+2.e0\r",
    "col_2=-0",
    "col_2=1e-999",
    "col_2=1e999",
    "col_2=NaN",
    "col_2=1d",
    "col_2=0x1",
    "col_2=\N{ARABIC-INDIC DIGIT ONE}",
    "col_3=1e-7",
    "col_3=.0",
    f"col_3={'9' * 400}",
    "col_7=1;col_1=x",
    'a "note", with a comma;col_4=2',
    "row_id=7",
    "ROW_ID=14.0;col_1=1",
    ";".join(["col_5=1"] * 300),
]

UPLOADS = {
    "header_only.csv": [HEADER],
    "blank.csv": ["", " \t"],
    "one_row.csv": ["", HEADER, "1,1,1,1,1,1,1"],
    "equal_rows.csv": ["col_1,col_2", "1,2", "1,2", "1.0,2e0"],
    "ids_only.csv": ["row_id", "7", "7", "x", "14,surplus"],
    "odd header/ü:*.csv": [
        " COL_2 ,row_id,,col_2,ROW_ID\r",
        "2,7,5,9,x",
        "1,+8,6",
        "0,9",
        "3,1,7",
    ],
    "broken_ids.csv": [
        HEADER,
        HEADER,
        "1.0,1",
        ",1",
        "9223372036854775808,1",
        "-5,1,NA,Infinity",
    ],
    "no_ids.csv": ["col_0,col_1", "col_0,col_1", "5,1", "5,2", "5,0", "5,", ","],
}

RUN_LOG = [
    "",
    "method1,R_2k.csv,5,1,1,1,1",
    "method1,a,b/R_2k.csv,5,1,1,1,1,4",
    "method1,R_2k.csv,5.0,1,1,1,1,4",
    "method1,R_2k.csv,5,1,1,NaN,1,4",
    " Method1 , x/R_k/R_020k_R_3k.csv ,+5, 1 ,1e0,.5,1.,4\r",
    "method2,R_20K.csv,5,1,1,1,1,4",
    "method2,R_0k.csv,5,0,0,0,0,0",
    ",R_1k,5,1,1,1,1,-4",
]


def make_edge_case_tables(seed=0):
    """Return edge-case rows for every table in the standard data directory, keyed by name."""
    rng = random.Random(seed)
    edge_case_values = [None, math.nan, math.inf, -math.inf, -0.0, 1e-7]

    def random_vector():
        if rng.random() < 0.3:
            return [1.0, 2.0, 0.0, 2.0, 1.0, 0.0]
        return [
            rng.choice(edge_case_values if rng.random() < 0.03 else range(4))
            for _ in range(6)
        ]

    def random_query_line(n_ids):
        clauses = (
            f"col_{rng.randint(1, 6)}={rng.randrange(4)}"
            for _ in range(rng.randint(1, 3))
        )
        conds = (
            rng.choice(EDGE_CASE_CONDITIONS)
            if rng.random() < 0.25
            else ";".join(clauses)
        )
        return (
            rng.choices([rng.randrange(n_ids), -1, None], weights=[20, 10, 1])[0],
            conds,
        )

    def random_timestamp():
        week = rng.choice([0, 1, 3, 4])
        hour = rng.randrange(168)
        return MONDAY + timedelta(
            weeks=week, hours=hour, microseconds=-rng.randrange(2)
        )

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    rows = [(7 * i - 70, *random_vector()) for i in range(600)]
    rows += [(5000, *[0] * 6), (5001, 1e-7, *[0] * 5), (5002, 10, 0, 11, None, 0, 0)]
    uploads = UPLOADS | {
        "repeated_ids.csv": [HEADER]
        + [
            ",".join(map(str, [rng.randrange(90), *random_vector()]))
            for _ in range(150)
        ]
    }
    selections = {
        "method1_baseline_T500.csv": rows[:30],
        "method1_rerun.csv": rows[10:40],
        "method1_copy.csv": rows[:30] * 2,
        "größe.csv": rows[100:300] + rows[-3:],
        "_one.csv": rows[:1],
        "no_ids.csv": [(None, *random_vector()) for _ in range(3)],
        "outdated.csv": [
            (rng.choice([0, 7, 14, 99999]), *random_vector()) for _ in range(20)
        ],
        "my_TIMINGS.csv": rows[:30],
        "nested/part.csv": rows[:30],
        "upper.CSV": rows[:30],
    }
    changes = [
        (
            i,
            7 * rng.randrange(-20, 40),
            rng.choice(["upsert", "delete", "DELETE"]),
            *random_vector(),
            ts,
        )
        for i, ts in enumerate(
            rng.choices([random_timestamp() for _ in range(5)], k=150)
        )
    ]
    embeddings = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(30)]
    embeddings += [embeddings[0], [0.0] * 64, [-0.0] * 64, None, [], [1.0] * 63]
    embeddings += [[1.0] * 63 + [value] for value in (None, math.nan, math.inf)]
    return {
        "feature_rows": rows,
        "workload": [random_query_line(80) for _ in range(150)]
        + list(enumerate(EDGE_CASE_CONDITIONS, start=100)),
        "query_log": [
            (
                *random_query_line(900),
                maybe_null(rng.choice(["a", "A", "", "ü/="])),
                maybe_null(random_timestamp()),
                random_timestamp(),
            )
            for _ in range(1500)
        ],
        "table_lines": [
            (name, 2 * line_number, text)
            for name, lines in uploads.items()
            for line_number, text in enumerate(lines, start=1)
        ][::-1],
        "wide_rows": [
            (i, *rng.choices([0, 1, 2, 3, None], [99, 60, 30, 10, 1], k=32))
            for i in range(60)
        ],
        "wide_workload": [random_query_line(50) for _ in range(60)]
        + [(99, "col_0=1;col_31=0.0")],
        "selection_rows": [
            (
                name,
                *row,
                None if name == "no_ids.csv" else maybe_null(rng.randrange(9)),
                1.5,
            )
            for name, selected_rows in selections.items()
            for row in selected_rows
        ],
        "row_changes": changes + changes[:20],
        "run_log": [(text,) for text in RUN_LOG]
        + [
            (f"method1,R_{rng.randint(1, 3)}k,5,1,2,3,4,{rng.randrange(9)}",)
            for _ in range(50)
        ],
        "run_requests": [
            (1, 1, 0, None, None),
            (2, 1, 5000, "manhattan", True),
            (3, 2, 7, None, True),
            (4, 2, 0, "cosine", None),
            (5, 2, 7, "", False),
            (6, None, 7, None, None),
            (7, 1, -1, None, None),
        ],
        "embeddings": [(i, v, maybe_null(i // 12)) for i, v in enumerate(embeddings)],
    }


def write_tables(tables, output_dir):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
