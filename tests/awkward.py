"""Edge-case rows that break naive implementations. All data is synthetic, and malformed strings are intentional."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from carbontally.schemas import TABLES
from tests.support import create_arrow_table, at

NAN, INF = float("nan"), float("inf")
LARGE_INT = 2**40
BURST_SIZE = 2500
NOON = at("2024-11-05 12:00:00")
# This time falls in a DST gap, so it does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = at("2018-11-04 00:30:00.120999")

EDGE_CASE_PAYLOADS = [
    None,
    "",
    "   ",
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    '{"organizationId":1,"value":5} trailing',
    '{"organizationId":1,"value":5}{"organizationId":1,"value":6}',
    '{"organizationId":1,"value":5},1]',
    '{"organizationId":1,"value":5}]',
    '{"organizationId":1,"value":5,}',
    '{"organizationId":1,"value":5}\n',
    '\r\n\t {"organizationId" : 1 , "value" : 5} ',
    '{"organizationId":01,"value":5}',
    '{"organizationId":1,"value":5.}',
    '{"organizationId":1,"value":+5}',
    '{"organizationId":1,"value":NaN}',
    '{"organizationId":1,"value":5,"value":5}',
    '{"organizationId":1,"value":5,"valu\\u0065":5}',
    '{"organizationId":1,"value":5,"meter":{"a":1,"a":2}}',
    '{"organizationId":1,"value":5,"meter":[{"a":1},{"a":2}]}',
    '{"organizationId":1,"value":5,"note":"tab\there"}',
    '{"organizationId":1,"value":5,"note":"nan, ]"}',
    '{"organizationId":1,"value":5,"a":1,"a:b":2,"a b":null,"É":true,"😀":[],"\\uffee":{}}',
    '{"organizationId":2147483647,"value":1}',
    '{"organizationId":2147483648,"value":1}',
    '{"organizationId":-2147483648.9,"value":1}',
    '{"organizationId":4294967297,"value":1}',
    f'{{"organizationId":{LARGE_INT},"value":1}}',
    '{"organizationId":1e0,"value":1E+2}',
    '{"organizationId":0.9,"value":1}',
    '{"organizationId":"+2","value":"1e3"}',
    '{"organizationId":"002","value":"007"}',
    '{"organizationId":"2.0","value":5}',
    '{"organizationId":"2\\n","value":"5\\n"}',
    '{"organizationId":" 2","value":" 5"}',
    '{"organizationId":2,"value":"\\u00a05"}',
    '{"organizationId":2,"value":"\\u000b\\f-5 t"}',
    '{"organizationId":2,"value":"- 5"}',
    '{"organizationId":2,"value":"0x1A"}',
    '{"organizationId":2,"value":"5d"}',
    '{"organizationId":2,"value":"1e999"}',
    '{"organizationId":2,"value":1e999}',
    '{"organizationId":2,"value":-0.0}',
    '{"organizationId":2,"value":5e-7}',
    '{"organizationId":2,"value":-0.5}',
    '{"organizationId":2,"value":12345678.5}',
    '{"value":12345678.5e0,"organizationId":2}',
    '{"organizationId":77001,"value":1e21}',
    '{"organizationId":true,"value":true}',
    '{"organizationId":[2],"value":[7,8]}',
    *(
        f'{{"organizationId":3,"value":4,"timestamp":{timestamp}}}'
        for timestamp in [
            '"2018-11-04T00:30:00.120Z"',
            '"2024-02-29T23:59:59.999Z"',
            '"2023-02-29T00:00:00.000Z"',
            '"2024-01-31T24:00:00.000Z"',
            '"2024-01-31T23:59:60.000Z"',
            '"2024-01-31T23:59:59Z"',
            '"2024-01-31T23:59:59.000Z\\n"',
            '"9999-12-31T23:59:59.999Z"',
            '""',
            "null",
            "17",
        ]
    ),
]

_EDGE_CASE_VALUES = [NAN, INF, -INF, 0.0, -0.0, 0.1, -1e-9, 1e7 + 0.5, 1 / 3]
_MALFORMED_MONTHS = [
    "",
    "2024-1",
    "2024-13",
    "2024-11 ",
    " 2024-11",
    "2024-11\n",
    "２０２４-11",
    "null",
    "😀",
    "￮",
]


def _after_noon(**offset: float):
    return NOON + timedelta(**offset)


EDGE_CASE_ROWS = {
    "organizations": [
        (77001, "", at("2018-11-04 00:30:00")),
        (77002, 'line\nbreak "quoted" \\ 😀', at("2030-01-01")),
        (LARGE_INT, "beyond 32 bits", NOON),
        (-5, "negative", NOON),
        (0, "zero", NOON),
    ],
    "emissions": [
        *(
            (LARGE_INT + i, 77002, _after_noon(seconds=i), value)
            for i, value in enumerate(_EDGE_CASE_VALUES)
        ),
        (LARGE_INT + 20, 77001, DST_GAP_TIMESTAMP, 2e23),
        (LARGE_INT + 21, 88000, at("1969-12-31 23:59:59.999999"), 1.0),
        (LARGE_INT + 22, -5, at("2024-10-10 00:00:00"), 3.0),
        (LARGE_INT + 23, -5, at("2024-10-09 23:59:59.999999"), -3.0),
        (-7, 0, at("2019-06-01"), NAN),
        # Boundary cases: exactly at and just past the retry window, session gap and dual-write delay.
        *(
            (LARGE_INT + 30 + i, 3, _after_noon(days=1, seconds=s), 4242.0)
            for i, s in enumerate([0, 10, 20.000001])
        ),
        *(
            (LARGE_INT + 40 + i, 88001, _after_noon(minutes=m), 1.0)
            for i, m in enumerate([0, 30, 60.001, 90.001])
        ),
        *(
            (LARGE_INT + 50 + day, 2, _after_noon(days=2 + day, seconds=s), 999.5)
            for day, s in enumerate([5, 5.000001, 0, -1e-6])
        ),
        *((2 * LARGE_INT + i, 1, NOON, 7.0) for i in range(BURST_SIZE)),
        *(
            (3 * LARGE_INT + i, 1, _after_noon(minutes=i), i * 0.25)
            for i in range(BURST_SIZE)
        ),
    ],
    "stored_totals": [
        *((1, month, 5.0) for month in _MALFORMED_MONTHS),
        *(
            (77002, f"2024-{i + 1:02d}", value)
            for i, value in enumerate(_EDGE_CASE_VALUES)
        ),
        (77002, "2024-11", INF),
        (2147483647, "2024-11", NAN),
        (-5, "1999-12", 4.0),
        (-5, "2000-03", 4.0),
        (-5, "2023-10", 1.0),
        (-(2**63), "2019-01", -1.0),
        (2**63 - 1, "2019-01", 1.0),
        *((100_000 + i, "2024-05", float(i % 7)) for i in range(BURST_SIZE)),
    ],
    "submissions": [
        *(
            (LARGE_INT + i, _after_noon(hours=i), payload)
            for i, payload in enumerate(EDGE_CASE_PAYLOADS)
        ),
        *[(-1, DST_GAP_TIMESTAMP, '{"organizationId":-5,"value":2}')] * BURST_SIZE,
        *(
            (2 * LARGE_INT + i, NOON, '{"organizationId":1,"value":7}')
            for i in range(BURST_SIZE)
        ),
    ],
    "topic_messages": [
        *(
            (7, 3 * i - 70, _after_noon(hours=i), payload)
            for i, payload in enumerate(EDGE_CASE_PAYLOADS)
        ),
        *(
            (8, i + i // 97, NOON, '{"organizationId":1,"value":7}')
            for i in range(BURST_SIZE)
        ),
        *(
            (9, 4099 * i, _after_noon(minutes=i), '{"organizationId":1,"value":8}')
            for i in range(BURST_SIZE)
        ),
        *(
            (
                -1,
                LARGE_INT * i,
                _after_noon(days=2 + i),
                '{"organizationId":2,"value":999.5}',
            )
            for i in range(4)
        ),
    ],
    "consumer_commits": [
        (7, "tap", 30, NOON),
        (7, "tap", -10, _after_noon(hours=1)),
        (7, "tap", -20, _after_noon(hours=1)),
        (7, "Tap", 2**62, _after_noon(hours=20)),
        (7, "", -1000, NOON),
        (99, "elsewhere", 5, NOON),
        (8, "tap", 128, _after_noon(seconds=-5)),
        (8, "totals", 128, _after_noon(seconds=5)),
        *(
            (9, "totals", 3000 * i, _after_noon(minutes=i + i % 5))
            for i in range(BURST_SIZE)
        ),
    ],
    "load_runs": [
        (LARGE_INT, NOON, 5, [None]),
        (LARGE_INT + 1, NOON, -3, [1]),
        (LARGE_INT + 2, DST_GAP_TIMESTAMP, 9000, [4, None, 4, LARGE_INT]),
        (LARGE_INT + 3, NOON, 2, []),
    ],
    "send_log": [
        *[(LARGE_INT, 0, NOON, True, "ignored")] * 3,
        (LARGE_INT + 1, -1, _after_noon(seconds=-1), False, None),
        (LARGE_INT + 1, 999, _after_noon(microseconds=3), True, None),
        *(
            (LARGE_INT + 1, 1000 + i, NOON, False, text)
            for i, text in enumerate(["", "b", "B", "b ", "😀", "￮"])
        ),
        *(
            (LARGE_INT + 2, 997 * i, _after_noon(seconds=i % 500), i % 3 > 0, "late")
            for i in range(BURST_SIZE)
        ),
    ],
    "emission_imports": [
        (LARGE_INT, None, None, None, None),
        (LARGE_INT + 1, 5 * LARGE_INT, 404, NOON, NAN),
        (LARGE_INT + 2, 5 * LARGE_INT, 404, NOON, NAN),
        (LARGE_INT + 3, 5 * LARGE_INT, 1, None, 0.0),
        (LARGE_INT + 4, 5 * LARGE_INT, 1, None, -0.0),
        (LARGE_INT + 5, LARGE_INT, 77002, NOON, NAN),
        (LARGE_INT + 6, -7, 1, NOON, 1.0),
        *((2 * LARGE_INT + i, None, 1, NOON, 1.0) for i in range(BURST_SIZE)),
        *((3 * LARGE_INT + i, 4 * LARGE_INT, 1, NOON, 1.0) for i in range(BURST_SIZE)),
    ],
    "organization_roster": [
        (None, None),
        (None, "no id"),
        (500, None),
        (501, ""),
        *((502, name) for name in ["b", "B", "😀"]),
        (1, "renamed"),
    ],
    "organization_changes": [
        (LARGE_INT, NOON, "Delete", 77001, None),
        (LARGE_INT + 1, NOON, "delete", None, None),
        (LARGE_INT + 2, NOON, "delete", LARGE_INT, 1),
        (LARGE_INT + 3, NOON, "delete", 88000, None),
        (LARGE_INT + 4, NOON, "rekey", 77002, 77002),
        (LARGE_INT + 5, NOON, "rekey", 77002, 88001),
        (LARGE_INT + 6, NOON, "rekey", -5, 88001),
        (LARGE_INT + 7, NOON, "rekey", -5, 88002),
        (LARGE_INT + 8, NOON, "rekey", 0, None),
        *(
            (LARGE_INT + 10 + i, NOON, "rekey", 600 + i, 600 + (i + 1) % 3)
            for i in range(3)
        ),
        (LARGE_INT + 20, NOON, "rekey", 599, 600),
        *(
            (2 * LARGE_INT + i, NOON, "rekey", 10_000 + i, 88001)
            for i in range(BURST_SIZE)
        ),
    ],
}


def write(source_dir: Path, target_dir: Path) -> None:
    """Copy each table from ``source_dir`` to ``target_dir``, appending its edge-case rows."""
    for name, schema in TABLES.items():
        edge_cases = create_arrow_table(EDGE_CASE_ROWS[name], schema)
        base_table = pq.read_table(source_dir / f"{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), target_dir / f"{name}.parquet"
        )
