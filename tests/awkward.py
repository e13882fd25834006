"""Generate small raw tables that are far dirtier than the sample data, with skew in every key column.

All names, addresses, numbers and deliberately corrupted text are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random

from seatlake.functions.times import EPOCH
from seatlake.sources.uploads import SHEET_FEEDS

BAD_IDS = [
    None,
    "",
    "  ",
    "#12",
    "12.0",
    "7\t",
    "7\n",
    "1e3",
    "٧",
    "+-3",
    "9223372036854775808",
    "0",
    "-4",
]
BAD_PRICES = [
    None,
    "",
    "0",
    "0.004",
    "0.005",
    "-12.345",
    "12,50",
    "€12",
    "1e3",
    ".5",
    "5.",
    "+7",
    "1" + "0" * 16,
]
BAD_EMAILS = [None, "", "no-at", "a@b", "a@b.c\n", "é@b.c"]
BAD_TIMES = [
    None,
    " ",
    "tbd",
    "31.01.2025 08:00",
    "30.02.2025 08:00",
    "1738310400000.0",
    "1738310400",
    "-1500",
    "999999999999999999",
    "2025-02-30",
    "2025-06-05",
    "2025-06-05 24:00:00",
    "2025-06-05 10:00",
    "2025-06-09T23:30:00-02:00",
    "1969-12-31 23:59:59.5",
    "0000-01-01",
    "1500-03-01 12:00:00",
]
CITIES = [
    "port bregor",
    " PORT BREGOR ",
    "Öst fi",
    "d'fen-on-wold",
    "upper  jør",
    "Tavfi",
    "Zu",
    "Ka",
    "Él",
    "",
    None,
]
STATUSES = [
    "Booked",
    "Finished",
    " booked ",
    "FINISHED",
    "pending",
    "Cancelled",
    "refunded",
    "on hold",
    "",
    None,
]
SEATS = ["1a", " 1A", "2b", "3C", "", None]
MAKERS = ["Aldervane", " ALDERVANE", "Brumholt", "Jørvane Aéro", "", None]
MODELS = ["Kelka 45", "kelka 45 ", "Kelka 55", "Vénul 90x", "Z", "", None]
MODEL_NAME_TYPOS = ["Kelka45", "Venul 9x", "Klka 5", "ZZZZ", "Nothing like it"]
NUMERIC_STRINGS = ["2", "12", " 30 ", "0", "-1", "4675.0", "2147483648", "", None]

# Load times that coincide exactly with a run or snapshot, plus one after the last run.
BOUNDARY_LOAD_TIMES = [
    datetime(2025, 5, 1),
    datetime(2025, 6, 10),
    datetime(2025, 7, 1),
    datetime(2025, 8, 5),
]

MODEL_FILES = [
    '{"Aldervane": {"Kelka 45": {"Max Seats": 12, "max_weight": 1.50, "max_distance": 1e3, "Pets-Allowed": true},'
    ' "KELKA 45": {"max_seats": 14, "engine_type": "true"}, "Z": null, "Y": [1]}, "Lumbrath": "{\\"A\\": {}}"}',
    json.dumps(
        {
            "Jørvane Aéro": {
                "Vénul 90x": {
                    "engine_type": 'a "b" \\ c: 1',
                    "max_seats": None,
                    "2nd": False,
                }
            }
        }
    ),
    '{"Brumholt": {"Kelka 55": {"max_seats": 9}}} and more',
    '{"Brumholt": {"Kelka 55": {"max_seats": NaN}}}',
    '{"Brumholt": {"Kelka 55": {"max_',
    '[{"Brumholt": {}}]',
    "{}",
    "",
    None,
]
MODEL_FILE_NAMES = [
    "airplane_model.json",
    "aeroplane_models.json",
    "my air_plane model.json",
    "Airplane_Model.json",
]
EXTRA_HEADERS = [
    "Paid?",
    " PAID ",
    "Price (EUR)",
    "2nd Contact",
    "",
    "Größe",
    "a/b\\c--d.",
    "\tnote ",
    "x,\ny",
    "№²",
]
EXTRA_CELLS = [
    "yes",
    " N ",
    "1.0",
    "T",
    "",
    " ",
    'say "hi"',
    "a,b",
    "two\r\nlines\n\n",
    '"',
    "x=y|z",
    "back\\slash",
]


class _FeedGenerator:
    """Generate random values for each feed's business columns."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def spoil(
        self, value: str, bad_values: list[str | None], error_rate: float = 0.12
    ) -> str | None:
        return self.pick(bad_values) if self.random.random() < error_rate else value

    def id(self, cardinality: int) -> str | None:
        key = 7 if self.random.random() < 0.33 else self.random.randrange(cardinality)
        return self.spoil(
            self.pick(["{}", "{}", " {} ", "00{}", "+{}"]).format(key), BAD_IDS, 0.06
        )

    def time(self, timestamp: datetime) -> str | None:
        millis = (timestamp - EPOCH) // timedelta(milliseconds=1) + self.pick([0, 999])
        variants = [
            str(millis),
            f" {millis}",
            str(timestamp),
            f"{timestamp.isoformat()}.25Z",
            f"{timestamp.isoformat()}+00:30",
        ]
        return self.spoil(self.pick(variants), BAD_TIMES)

    def load_time(self) -> datetime:
        timestamp = datetime(2025, 1, 20) + timedelta(
            hours=12 * self.random.randrange(350)
        )
        return self.pick(
            [timestamp] * 8
            + [timestamp + timedelta(seconds=0.75), self.pick(BOUNDARY_LOAD_TIMES)]
        )

    def raw_customer(self) -> list[str | None]:
        email = self.spoil(
            f"User{self.random.randrange(150)}@Mail.test ", BAD_EMAILS, 0.3
        )
        phone = self.spoil(
            f"+999 (0){self.random.randrange(150):04d}",
            [None, "n/a", "12.0", "000-0000"],
            0.4,
        )
        group_id = self.pick(
            [None, self.id(12), f"{self.random.randrange(12)}.0", "3.0.0", "3 .0"]
        )
        return [
            self.id(120),
            self.pick(["Lo Bre", " Lo Bre ", "Галфи", "Tab\t", " ", None]),
            group_id,
            email,
            phone,
        ]

    def raw_customer_group(self) -> list[str | None]:
        group_type = self.pick(["Company", "company", " Sports Club", "", None])
        return [
            self.id(10),
            group_type,
            self.pick(["Ul, Partners", " ", None]),
            self.pick(["RG-1", "", None]),
        ]

    def raw_airplane(self) -> list[str | None]:
        return [self.id(40), self.pick(MODELS + MODEL_NAME_TYPOS), self.pick(MAKERS)]

    def raw_airplane_model(self) -> list[str | None]:
        engine = self.pick(["Plumeq hx", " plumeq HX", "", None])
        return [
            self.pick(MAKERS),
            self.pick(MODELS),
            engine,
            *[self.pick(NUMERIC_STRINGS) for _ in range(3)],
        ]

    def raw_trip(self) -> list[str | None]:
        day_offset = self.pick([40, 118, 119, 150, 152, 154, 158, 159, 160, 161])
        start = datetime(2025, 1, 1) + timedelta(
            days=day_offset, minutes=30 * self.random.randrange(48)
        )
        end = start + timedelta(
            minutes=self.pick([-30, 0, 30, 30, 60, 90, 240, 3000, 900_000])
        )
        return [
            self.id(200),
            self.pick(CITIES),
            self.pick(CITIES),
            self.id(45),
            self.time(start),
            self.time(end),
        ]

    def raw_order(self) -> list[str | None]:
        price = self.spoil(
            f"{self.random.randrange(40) * 12.5:.{self.pick([0, 2, 3])}f}",
            BAD_PRICES,
            0.25,
        )
        return [
            self.id(700),
            self.id(130),
            self.id(220),
            price,
            self.pick(SEATS),
            self.pick(STATUSES),
        ]

    def records(self, feed_name: str, num_rows: int) -> list[list[object]]:
        rows = [
            [record_id, self.load_time(), *getattr(self, feed_name)()]
            for record_id in range(num_rows)
        ]
        return rows + self.random.sample(rows, num_rows // 10)

    def sheet(self, feed_name: str, columns: tuple[str, ...]) -> str | None:
        extra_headers = self.random.sample(EXTRA_HEADERS, self.pick([0, 1, 2, 3]))
        format_header = self.pick(
            [str, str.upper, lambda column: column.replace("_", " ").title()]
        )
        rows = [[*map(format_header, columns), *extra_headers]]
        for _ in range(self.random.randrange(25)):
            row = [
                *getattr(self, feed_name)(),
                *[self.pick(EXTRA_CELLS) for _ in extra_headers],
            ]
            rows.append(
                self.pick([row] * 8 + [row[:2], [*row, "surplus"], [], [""], rows[-1]])
            )
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = self.pick(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(rows)
        content = self.pick(["", "\ufeff", line_end]) + buffer.getvalue().removesuffix(
            self.pick(["", line_end])
        )
        return self.spoil(content, [None, "", "\ufeff", "\n\r\n"], 0.08)

    def uploads(self, num_folders: int) -> list[list[object]]:
        files = [
            ("lonely", "airplane_model.json", MODEL_FILES[0]),
            ("lonely", " order.csv", "order_id\n1\n"),
        ]
        for folder in map(str, range(num_folders)):
            for feed in SHEET_FEEDS:
                for _ in range(self.pick([0, 1, 1, 1, 2])):
                    file_name = self.pick([str, str.upper, str.title])(
                        f"{feed.entity}.csv"
                    )
                    files.append(
                        (folder, file_name, self.sheet(feed.name, feed.columns))
                    )
            files += [
                (
                    folder,
                    self.pick(MODEL_FILE_NAMES),
                    self.pick(MODEL_FILES[:2] + MODEL_FILES),
                )
                for _ in "ab"
            ]
        upload_times = [datetime(2025, 3, day) for day in (1, 2, 3)]
        return [
            [file_id, *path_parts, self.pick(upload_times), content]
            for file_id, (*path_parts, content) in enumerate(files)
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[list[object]]]:
    """Return rows for the six raw tables and the uploads table, keyed by table name."""
    generator = _FeedGenerator(seed)
    row_counts = {
        "raw_customer": 400,
        "raw_customer_group": 30,
        "raw_airplane": 90,
        "raw_airplane_model": 70,
        "raw_trip": 500,
        "raw_order": 2000,
    }
    return {
        **{name: generator.records(name, count) for name, count in row_counts.items()},
        "upload_files": generator.uploads(40),
    }
