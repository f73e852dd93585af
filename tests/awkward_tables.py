"""Small synthetic test tables in which nearly every row is an edge case."""

from datetime import datetime, timezone

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
NAN, INFINITY = float("nan"), float("inf")


def make_timestamp(day: int, hour: int = 12) -> datetime:
    return datetime(2024, 9, day, hour, 30, tzinfo=timezone.utc)


def _make_file_rows(
    file_name: str, has_header: bool, lines: list, first: int = 1
) -> list[tuple]:
    return [
        (file_name, line_no, has_header, make_timestamp(20 - line_no % 7), line)
        for line_no, line in enumerate(lines, first)
    ]


CITATION_LINES = [
    '{"paper": 1, "reference": [2, 3, 3, 2982615777]}',
    '{"reference":[4],"venue":"on \\"paper\\": 7","paper":2}',
    ' \t{"paper": 3, "reference": [4, 3]}\r',
    '{"paper": 3,\n "reference": [5]}',
    '{"erratum": {"paper": 99, "reference": [98]}, "paper": 2982615777, "reference": [5]}',
    '{"paper": 6}',
    '{"paper": 7, "reference": null}',
    '{"paper": -8, "reference": []}',
    '{"paper": "x", "paper": 9, "reference": [1], "reference": [2, 40]}',
    f'{{"paper": {LARGEST}, "reference": [{SMALLEST}, 1]}}',
    '{"paper": 1, "reference": [2, 3, 3, 2982615777]}',
    f'{{"paper": {LARGEST + 1}}}',
    '{"paper": "10"}',
    '{"paper": 10.0}',
    '{"Paper": 10}',
    '{"paper": 10, "reference": [11, null]}',
    '{"paper": 10, "reference": [11, "12"]}',
    '{"paper": 10, "reference": 11}',
    '{"paper": 10} {"paper": 11}',
    '[{"paper": 10}]',
    '{"paper": 10, "reference": [11',
    "",
    None,
]

EDGE_CASE_TABLES = {
    "department": [
        (1, "CSE"),
        (2, "CSE"),
        (3, "cse"),
        (4, "CSE "),
        (5, None),
        (6, "Unused"),
    ],
    "student": [
        (1, "Ada", 1),
        (2, "", 1),
        (3, ' "quoted",\nbroken ', 2),
        (4, None, None),
        (5, "\U0001f989", 77),
        (LARGEST, "Ada", 3),
    ],
    "instructor": [(10, "Kim", 1), (11, None, 3), (12, "Idle", None), (13, "", 77)],
    "course": [
        ("CSE101", "Intro", 1, 10, "2023-1", True),
        ("CSE101", "Renamed", 3, 11, "2024-1", False),
        ("CSE101", "Intro", 1, 10, "2024-1", True),
        ("CSE101", "Undated", 2, 13, None, None),
        *[("CSE101", "Intro", 1, 10, "2024-2", True)] * 5,
        ("CSE102", "\U0001f989", 2, 10, "2024-1", False),
        ("CSE102", "\uff5e", 2, 10, "2024-1", True),
        ("CSE102", None, 2, None, "2024-1", False),
        ("CSE103", None, 1, 11, "2024-1", None),
        ("NEW'1", "New", None, 99, "2024-2", True),
        ("cse101", "Lower", 3, 11, None, True),
        ("", "Blank", 77, None, "2023/2", False),
    ],
    "enrollment": [
        *[(1, "CSE101", "2024-1")] * 9,
        (1, "CSE101", "2023-1"),
        (2, "CSE101", None),
        (None, "CSE101", "2024-1"),
        (None, "CSE101", None),
        (99, "CSE101", "2024-2"),
        (3, "CSE102", "2024-2"),
        (3, "CSE102", "2024-1"),
        (4, "NEW'1", "2024-1"),
        (4, "NEW'1", "2024-2"),
        (LARGEST, "cse101", "2020-1"),
        (2, "CSE101 ", "2024-1"),
        *[(2, None, "2024-1")] * 5,
        (None, None, None),
    ],
    "instructor_updates": [
        (1, 10, "Newest", None, make_timestamp(9)),
        (2, 10, "Late", 4, make_timestamp(2)),
        (1, 10, "Newest", None, make_timestamp(9)),
        (4, 11, "", None, make_timestamp(5)),
        (3, 11, "Same time", None, make_timestamp(5)),
        (5, 13, None, None, make_timestamp(7)),
        (6, 99, "Unknown", 1, make_timestamp(1)),
        (7, None, "Nobody", 1, make_timestamp(1)),
    ],
    "citation_links": [
        *[(1, 2)] * 4,
        *[
            (1, 3),
            (2, 4),
            (3, 4),
            (3, 5),
            (4, 4),
            (5, 6),
            (6, 5),
            (20, 4),
            (21, 4),
            (21, 20),
        ],
        *[(LARGEST, SMALLEST), (LARGEST, 1), (30, None), (None, 31), (None, None)],
    ],
    "citation_lines": [
        (line_id, make_timestamp(9 - line_id % 3, hour=23 * (line_id % 2)), line)
        for line_id, line in enumerate(CITATION_LINES)
    ],
    "social_edges": [
        *[
            (1, 2),
            (2, 1),
            (1, 2),
            (1, 3),
            (2, 3),
            (3, 4),
            (4, 5),
            (4, 6),
            (5, 6),
            (6, 6),
        ],
        *[(4, leaf) for leaf in range(50, 58)],
        *[(vertex + 1, vertex) for vertex in range(20, 32)],
        *[
            (7, 7),
            (8, 9),
            (LARGEST, SMALLEST),
            (LARGEST, -3),
            (40, None),
            (None, 1),
            (None, None),
        ],
    ],
    "edge_lines": [
        *_make_file_rows(
            "a.csv",
            True,
            ["src,dst", "1,2", "2,3", "3,1", "src,dst", "", None, "4", "+4,-05"],
        ),
        *_make_file_rows(
            "b/c.csv", True, ["page,dst,src,src", "x,70,71,y", "1,3,3", "1,2", "1,2,1 "]
        ),
        *_make_file_rows("", True, ["SRC,dst", "80,81"]),
        *_make_file_rows("lost header.csv", True, ["src,dst", "82,83"], first=2),
        *_make_file_rows("null header.csv", True, [None, "84,85"]),
        *_make_file_rows("only header.csv", True, ["src,dst"]),
        *_make_file_rows(
            "d.csv",
            False,
            ["src,dst", "1,2,x", "2,1", "9,9", f"{SMALLEST},{LARGEST}", "1;2"],
        ),
        *_make_file_rows(
            "e.csv",
            False,
            ["90,91", f"1,{LARGEST + 1}", "1.0,2", " 1,2", '"1",2', "1,2\r"],
        ),
        *_make_file_rows(
            "f.csv", False, ["\ufeff1,2", "\u0661,2", "1,", ",", "1,2\n", None, "91,92"]
        ),
    ],
    "developer": [
        (1, "one", True, [5, 5, 3], [1.0, 0.0, 2.0, 0.0, 1.0]),
        (2, None, False, [3, None, 5], [0.5, 0.25, 0.0, 0.0, 3e38]),
        (3, "one", None, None, [1.0, -0.5, 1.0, 1.0, 1.0]),
        (4, "", True, [], [1.0, None, 1.0, 1.0, 1.0]),
        (5, "five", None, [None], [1.0, NAN, 1.0, 1.0, 1.0]),
        (6, "six", True, [9], [1.0, INFINITY, 1.0, 1.0, 1.0]),
        (7, "seven", None, [1], [0.0, 0.0, 0.0, 0.0, 0.0]),
        (8, "eight", False, [2], [1.0, 2.0, 3.0]),
        (9, "nine", None, [1], [1.0, 1.0, 1.0, 1.0, 0.0]),
        (20, "twenty", True, [3], []),
        (60, "alone", None, [3], None),
        (LARGEST, "last", True, [3999], [1.0, -2.0]),
    ],
}
