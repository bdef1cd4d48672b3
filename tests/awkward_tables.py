"""Small synthetic versions of the standard tables, covering the edge cases that their constraints allow.

Values are sampled from short lists, so ties, duplicates and boundary cases are common. One hot player has a third of
all updates, ``seq`` is not ordered by arrival time, some days have no traffic, and one day predates the Unix epoch.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ladderworks.schema import COUNTERS, FIELDS, TABLE_SCHEMAS
from tests.support import at

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

LADDER = [
    ("Flint 1", "Flint", 1),
    ("Flint 2", "Flint", 2),
    ("Jasper 2", "Jasper", 5),
    ("Zenith", "Zenith", 9),
]
HOT_PLAYER = "hot#1"
_NAMES = [
    "",
    " ",
    "NA",
    "a,b",
    'say "hi"',
    "back\\slash",
    "Zo\u00eb",
    "zoe\u0308 ",
    "ZO\u00cb",
    "\U0001f3af",
    "\uff5e",
]
_NAMES += ["~tilde", "x" * 500, "P1", " p1", *(f"p{i}" for i in range(70))]
_TIERS = [
    *(tier for tier, _, _ in LADDER[:3] * 4),
    "Unplaced",
    "",
    " Flint 1",
    "flint 1",
    None,
    None,
]
_EDGE_CASE_NUMBERS = [
    None,
    0.0,
    -0.0,
    math.nan,
    math.inf,
    -math.inf,
    -2.0,
    -0.001,
    0.5,
    0.05,
    1e9,
    12.25,
]
_NUMBERS = [1.0, 3.0, 8.0, 10.0, 12.0, 20.0, 40.0, 107.0, 200.0, 1155.0]
_NUMERIC_STRINGS = ["1,155", " 12 ", "", "7d", "37%", "0x1F", "3_500", "1__0"]
_NUMERIC_STRINGS += [".5", "5.", "-1e2", "nan", "-INF", "2,5", "0"]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write the standard tables as Parquet. Omitted tables are empty, except ``tier_ladder``, which uses ``LADDER``."""
    tables.setdefault(
        "tier_ladder",
        [dict(zip(("tier", "league", "tier_rank"), row)) for row in LADDER],
    )
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class _DataGenerator(random.Random):
    def player(self) -> str:
        return HOT_PLAYER if self.random() < 1 / 3 else self.choice(_NAMES)

    def instant(self) -> datetime:
        day = self.choice([-20_200, 0, 1, 2, 3, 6, 7, 8, 10, 14, 17, 28])
        minutes = self.choice([0, 0, 5, 10, 20, 50, 80, 85, 1435])
        return at(
            days=day,
            minutes=minutes,
            microseconds=self.choice([0, 0, 0, 1, -1, 10_000_000]),
        )

    def record(self) -> dict:
        if self.random() < 0.08:
            counters = dict.fromkeys(COUNTERS, float(self.randrange(10, 70)))
        else:
            counters = {
                name: self.choice(
                    _EDGE_CASE_NUMBERS if self.random() < 0.15 else _NUMBERS
                )
                for name in COUNTERS
            }
        return {"tier": self.choice(_TIERS), **counters}

    def redelivered(self, rows: list[dict]) -> list[dict]:
        deliveries = rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
        return self.sample(deliveries, len(deliveries))

    def update(self, seq: int) -> dict:
        received_at = self.instant()
        lag = timedelta(minutes=self.choice([0, 0, 1, 5, 10, -10, 11, 30, 3000, -300]))
        sent_at = self.choice(
            [received_at - lag] * 8
            + [None, datetime.fromtimestamp(0, UTC), at(days=-30_000)]
        )
        player = None if self.random() < 0.03 else self.player()
        return {
            "seq": seq,
            "player": player,
            **self.record(),
            "sent_at": sent_at,
            "received_at": received_at,
        }

    def payload(self) -> bytes | None:
        if self.random() < 0.08:
            return self.choice(
                [
                    None,
                    b"",
                    b"null",
                    b"[1]",
                    b'{"player": "a"',
                    b'{"player": "a"} x',
                    b"{}",
                    b"\xff{}",
                ]
            )
        edge_values = [
            True,
            False,
            None,
            [1, "a"],
            {"total": {"kills": "2"}},
            "true",
            "NaN",
            "-Infinity",
            *_NUMERIC_STRINGS,
        ]
        fields = [
            (
                "player",
                (
                    self.choice([None, 5, math.nan])
                    if self.random() < 0.05
                    else self.player()
                ),
            )
        ]
        fields += [item for item in self.record().items() if self.random() < 0.9]
        keys = [
            *COUNTERS,
            "tier",
            "timestamp",
            "kd_ratio",
            "survival_rate",
            "Kills",
            "",
            "no\u00e9te",
        ]
        fields += [
            (self.choice(keys), self.choice(edge_values + [2.5, 7]))
            for _ in range(self.randrange(4))
        ]
        ascii_only = self.random() < 0.5
        pairs = (
            f"{json.dumps(key)} : {json.dumps(value, ensure_ascii=ascii_only)}"
            for key, value in fields
        )
        return f" {{{', '.join(pairs)}}}\n".encode()

    def csv_line(self, cells: list[str]) -> str:
        corruption_draw = self.random()
        cells = (
            cells[:-2]
            if corruption_draw < 0.05
            else [*cells, "more"] if corruption_draw < 0.1 else cells
        )
        quoted = (
            (
                '"' + cell.replace('"', '""') + '"'
                if "," in cell or self.random() < 0.1
                else cell
            )
            for cell in cells
        )
        return (
            ""
            if corruption_draw > 0.97
            else ",".join(quoted) + (',"12,4' if 0.03 < corruption_draw < 0.07 else "")
        )

    def feed_cells(self) -> list[str]:
        string_fields = {"player": self.player(), "tier": self.choice(_TIERS) or ""}
        numeric_strings = [str(number) for number in _NUMBERS] * 4 + _NUMERIC_STRINGS
        return [
            (
                string_fields[name]
                if name in string_fields
                else self.choice(numeric_strings)
            )
            for name in FIELDS
        ]

    def report_cell(self, column: str) -> str:
        if column in ("player", "tier"):
            return self.player() if column == "player" else self.choice(_TIERS) or ""
        if column in ("deaths", "blank"):
            return self.choice(["+3", " 4 ", "", "NaN"]) if column == "deaths" else ""
        return self.choice(
            ["0.125", "2.675", "2.5", "1", "-0.004", " 1.5 ", "1e2", "NaN", ""] * 3
            + _NUMERIC_STRINGS
        )


def _build_line_rows(id_column: str, files: dict[int, list[str | None]]) -> list[dict]:
    """Build one row per line, with gaps in the line numbers. A header of None produces a file without a header."""
    return [
        {id_column: file_id, "line_no": 2 * index, "line_text": text}
        for file_id, lines in files.items()
        for index, text in enumerate(lines)
        if text is not None
    ]


def _generate_feeds(generator: _DataGenerator) -> dict[int, list[str | None]]:
    header = ",".join(FIELDS)
    headers = [header] * 4 + [
        '\ufeff"a,b",' + ",".join("cdefghijk"),
        header + ",x",
        header.replace(",", ";"),
        "",
        None,
    ]
    files = {
        file_id: [
            header_line,
            *(
                generator.csv_line(generator.feed_cells())
                for _ in range(200 if file_id == 1 else 25)
            ),
        ]
        for file_id, header_line in enumerate(headers, start=1)
    }
    return files | {
        10: files[2],
        11: [header],
        12: [header],
        13: files[9],
        99: files[3],
    }


def _generate_reports(generator: _DataGenerator) -> dict[int, list[str | None]]:
    default_header = "player,kd_ratio,headshot_percentage,damage_per_kill,impact_score,tier,kills,deaths,headshots,assists"
    headers = [
        default_header,
        "\ufeffkd_ratio,tier,blank,kd_ratio",
        "player,KD_Ratio,impact_score,deaths",
        "",
        None,
    ]
    files = {}
    for report_id, header in enumerate(headers, start=1):
        columns = (header or default_header).lstrip("\ufeff").split(",")
        num_rows = 150 if report_id == 1 else 15
        files[report_id] = [
            header,
            *(
                generator.csv_line([*map(generator.report_cell, columns)])
                for _ in range(num_rows)
            ),
        ]
    return files | {6: [default_header]}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every table except ``tier_ladder``."""
    generator = _DataGenerator(seed)
    stored_players = [HOT_PLAYER, *_NAMES[:-15], *(f"idle{i}" for i in range(400))]
    messages = [
        {
            "topic": "totals",
            "partition_no": generator.choice([0, 0, 1, 7]),
            "log_offset": offset,
            "broker_time": generator.instant(),
            "payload": generator.payload(),
        }
        for offset in generator.sample(range(100, 900), 600)
    ]
    return {
        "stat_updates": generator.redelivered(
            [
                generator.update(seq)
                for seq in generator.sample(range(-500, 9_000), 1_500)
            ]
        ),
        "stat_messages": generator.redelivered(messages),
        "player_stats": [
            {
                "player": name,
                **generator.record(),
                "sent_at": generator.choice([None, at(), at(days=-1)]),
                "doc_id": doc_id,
            }
            for name, doc_id in zip(
                stored_players, generator.sample(range(-50, 950), len(stored_players))
            )
        ],
        "player_lookups": [
            {
                "lookup_id": lookup_id,
                "player": generator.choice([generator.player()] * 8 + [None, "?"]),
                "asked_at": generator.instant(),
            }
            for lookup_id in range(300)
        ],
        "feed_files": [
            {
                "file_id": file_id,
                "file_path": f"{file_id}.csv",
                "dropped_at": at(hours=generator.randrange(4)),
            }
            for file_id in range(1, 16)
        ],
        "feed_lines": _build_line_rows("file_id", _generate_feeds(generator)),
        "report_lines": _build_line_rows("report_id", _generate_reports(generator)),
    }
