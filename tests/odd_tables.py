"""A small synthetic dataset dense with edge cases: boundary values, ties, NaN and malformed input."""

import json
import math
import random
from collections.abc import Sequence
from datetime import timedelta

from fleetlake.schemas import BOOKING, DRIVER
from tests.builders import (
    TARIFFS,
    utc_datetime,
    message,
    encode_avro_record,
    report,
    report_message,
    ride,
    encode_varint,
    zoneless,
)

NAMES = ["Fleet"] * 6 + [
    "Ana",
    "ana",
    "Ana ",
    "",
    "Iñigo",
    "Iñigo",
    'Line\n"break"',
    "Ａ",
    "🚕",
    "x" * 9000,
]
VEHICLE_TYPES = ["Standard", "XL", "Electric", "Luxury"]
INVALID_VEHICLE_TYPES = ["", "standard", "XL ", "Van"]
EDGE_CASE_TIMESTAMPS = [
    *(
        "",
        "None",
        "2025-04-03",
        "2025-02-30T10:00:00",
        "2025-04-03T24:00:00",
        "2025-04-03T10:00:60",
    ),
    *(
        "2025-04-03 10:00:00",
        "2025-04-03T10:00:00Z",
        "2025-04-03T10:00:00\n",
        "2025-04-03T10:00:00.1234567",
    ),
    *(
        "2025-04-03T10:00:00.",
        "0000-01-01T00:00:00",
        "2000-01-01T00:00:00",
        "2025-04-03T20:59:59.999999",
    ),
]
EDGE_CASE_COORDINATES = [
    *(
        (math.nan, -3.7),
        (40.42, math.nan),
        (0.0, 0.0),
        (91.0, 181.0),
        (-3.7, 40.42),
        (90.0, -180.0),
        (math.inf, 0.0),
    ),
    *(
        (40.30, -3.85),
        (40.55, -3.55),
        (40.299999, -3.7),
        (40.42, -3.549999),
        (40.44, -3.70),
        (40.41, -3.705),
    ),
]
EDGE_CASE_MEASURES = [
    math.nan,
    math.nan,
    0.0,
    -1.0,
    1.1,
    2.0,
    0.125,
    3.5,
    4.0,
    1440.0,
    1500.0,
]
EDGE_CASE_RATINGS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    1e300,
    4.125,
    4.375,
    4.675,
    4.005,
    5.004,
    5.006,
    2.995,
    2.994,
    -1.0,
]
MALFORMED_ROSTERS = [
    *(
        "",
        "export failed",
        '[{"driver_id": "d1"}, {"driver_id": "d2',
        '{"driver_id": "d1"}',
        "null",
        "[1]",
        "[null]",
    ),
    *(
        '[{"driver_id": 7}]',
        '[{"driver_id": "d1", "shift_start": "6"}]',
        '[{"driver_id": "d1", "shift_start": 6.5}]',
    ),
    *(
        '[{"driver_id": "d1"}] trailing',
        '[{"driver_id": "d1"}], []',
        "[{'driver_id': 'd1'}]",
        '[{"location": [1, 2]}]',
    ),
    *(
        '[{"driver_id": "d1", "shift_start": 3000000000}]',
        '[{"location": ""}]',
        '[{"location": 4}, {}]',
        "[[], {}]",
    ),
]
ROSTER_WITH_DUPLICATE_UNKNOWN_KEYS = '[{"driver_id": "d3", "note": 1, "note": {"a": 1, "a": 2}, "location": {"x": 1, "x": 2}}]'


class EdgeCaseTableGenerator(random.Random):
    """Generate random test tables, deterministically for a given seed."""

    def mostly(
        self, default: object, edge_cases: Sequence, edge_case_rate: float = 0.12
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def time(self) -> str:
        """Sample a timestamp from a small set, so rides and reports often tie or are exactly a threshold apart."""
        start = zoneless(self.choice(["2025-03-30T23:30", "2025-03-31T06:45"]))
        jitter = timedelta(milliseconds=self.choice([0, 0, 0, 1, -1]))
        return (
            start
            + timedelta(days=self.randrange(10), minutes=5 * self.randrange(14))
            + jitter
        ).isoformat()

    def point(self, prefix: str = "") -> dict:
        coords = round(40.42 + self.randrange(-8, 9) * 0.001371, 6), round(
            -3.70 + self.uniform(-0.02, 0.02), 6
        )
        return dict(
            zip(
                (f"{prefix}latitude", f"{prefix}longitude"),
                self.mostly(coords, EDGE_CASE_COORDINATES, 0.2),
                strict=True,
            )
        )

    def with_copies(self, records: list[dict]) -> list[dict]:
        with_duplicates = (
            records + self.choices(records, k=len(records) // 10) + [records[0]] * 40
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def ride(self, index: int) -> dict:
        measures = {
            "surge_multiplier": round(self.uniform(0.8, 3.5), 2),
            "traffic_delay_multiplier": self.mostly(
                self.choice([1.0, 1.05, 1.1, 1.11, 1.4]), [-math.inf], 0.005
            ),
            "pickup_distance_km": round(self.uniform(0, 3), 2),
            "pickup_eta_min": self.choice([0.0, 2.5, 5.0]),
            "distance_km": round(self.uniform(0, 3), 2),
            "estimated_ride_time_min": self.choice([0.0, 2.5, 5.0, 7.3, 20.0]),
            "fare_euros": self.mostly(round(self.uniform(4, 15), 2), [math.inf], 0.005),
            "driver_rating_given": round(self.uniform(3, 5), 2),
        }
        return ride(
            request_id=f"r{index}",
            driver_name=self.mostly(self.choice(NAMES), [None, "Nobody"]),
            timestamp=self.mostly(self.time(), EDGE_CASE_TIMESTAMPS),
            vehicle_type=self.mostly(self.choice(VEHICLE_TYPES), INVALID_VEHICLE_TYPES),
            payment_method=self.mostly(
                self.choice(["Cash", "Voucher", "Credit Card", "Digital Wallet"]),
                ["", "cash"],
            ),
            **self.point("pickup_"),
            **self.point("destination_"),
            **{
                name: self.mostly(value, EDGE_CASE_MEASURES)
                for name, value in measures.items()
            },
        )

    def request(self, index: int) -> dict:
        booking = {
            name: value
            for name, value in self.ride(index).items()
            if name in BOOKING.names
        }
        destination_at_pickup = {
            f"destination_{axis}": booking[f"pickup_{axis}"]
            for axis in ("latitude", "longitude")
        }
        quote = {
            "quoted_surge": self.mostly(1.37, [None, math.nan, math.inf, 0.0]),
            "traffic_delay_multiplier": self.mostly(
                1.21, [None, math.nan, math.inf, 0.0]
            ),
            "payment_method": "Cash",
            "raw_rating": self.mostly(self.uniform(2.5, 5.5), EDGE_CASE_RATINGS, 0.4),
        }
        edge_case_endpoints = [
            destination_at_pickup,
            {"destination_latitude": None},
            {"pickup_longitude": None},
        ]
        return booking | quote | self.mostly({}, edge_case_endpoints)

    def report(self, index: int) -> dict:
        driver_index = self.mostly(self.randrange(len(NAMES)), [0], 0.33)
        return report(
            self.time(),
            driver_id=f"d{driver_index}" if driver_index != 1 else "",
            driver_name=self.mostly(NAMES[driver_index], NAMES, 0.005),
            vehicle_type=self.mostly(
                VEHICLE_TYPES[driver_index % 4], INVALID_VEHICLE_TYPES, 0.05
            ),
            status=self.mostly(
                self.choice(["available", "available", "busy"]),
                ["offline", "", "Available"],
            ),
            shift_start=self.mostly(
                6 * (driver_index % 4), [24, -1, 23, 2**31 - 1, -(2**31)], 0.02
            ),
            shift_duration=self.mostly(8, [0, -8, 1, 23, 480], 0.01),
            msg_partition=index % 3,
            msg_offset=2**32 + index // 3 * 7 // 6,
            **self.point(),
        )

    def damaged(self, msg: dict) -> dict:
        payload = msg["msg_value"]
        invalid_length = encode_varint(60000) + payload[1:]
        invalid_utf8 = payload[:1] + b"\xff" + payload[2:]
        corrupt_payloads = [
            None,
            b"",
            payload[:-1],
            payload + b"\0",
            b'{"id": 1}',
            invalid_length,
            invalid_utf8,
        ]
        return msg | {"msg_value": self.mostly(payload, corrupt_payloads, 0.08)}

    def roster(self) -> str:
        entries = []
        for index in range(self.randrange(6)):
            flat_record = {
                name: value
                for name, value in self.report(index).items()
                if name in DRIVER.names
            }
            entry = {
                name: value
                for name, value in flat_record.items()
                if name not in ("latitude", "longitude")
            }
            entry |= {
                "location": {"latitude": 40, "longitude": -3.7},
                "note": [1, {"more": None}],
            }
            entry["driver_id"] = self.mostly(entry["driver_id"], ["never-reports"])
            included_fields = [name for name in entry if self.random() > 0.05]
            entries.append(
                {
                    name: self.mostly(entry[name], [None], 0.05)
                    for name in included_fields
                }
            )
        return json.dumps(entries, indent=self.choice([None, 2]))

    def tables(self) -> dict[str, list[dict]]:
        rides = [self.ride(index) for index in range(500)]
        reports = [self.report(index) for index in range(900)]
        published_rides = self.with_copies(
            rides[:20] + [self.ride(index) for index in range(490, 640)]
        )
        rosters = [self.roster() for _ in range(8)] + [
            *MALFORMED_ROSTERS,
            ROSTER_WITH_DUPLICATE_UNKNOWN_KEYS,
        ]
        filters = [
            (0, 23, None),
            (0, 23, []),
            (22, 2, None),
            (7, 7, ["XL", None, "XL"]),
            (-5, 99, ["", "Van"]),
        ]
        return {
            "rides": self.with_copies(rides),
            "driver_updates": self.with_copies(reports[:750]),
            "trip_requests": self.with_copies(
                [self.request(index) for index in range(1000, 1300)]
            ),
            "ride_messages": [
                self.damaged(
                    message(
                        encode_avro_record(record),
                        self.time(),
                        msg_partition=index % 40,
                        msg_offset=index // 40 * 5 // 4,
                    )
                )
                for index, record in enumerate(published_rides)
            ],
            "driver_messages": [
                self.damaged(
                    report_message(
                        record | self.mostly({}, [{"driver_id": "newcomer"}], 0.02)
                    )
                )
                for record in reports[700:]
            ],
            "roster_files": [
                {
                    "file_name": f"{index}.json",
                    "exported_at": utc_datetime(f"0{index % 3}:00"),
                    "json_text": text,
                }
                for index, text in enumerate(rosters)
            ],
            "vehicle_tariffs": TARIFFS,
            "dashboard_filters": [
                {
                    "filter_id": index,
                    "hour_min": low,
                    "hour_max": high,
                    "vehicle_types": types,
                    "top_n": 5 + index,
                }
                for index, (low, high, types) in enumerate(filters)
            ],
        }
