"""Generate small input tables with ties, nulls, duplicates, invalid values and one hot user ID.

All data, including the corrupted files and strings, is synthetic test data.
"""

import base64
import csv
import io
import json
import random
import zipfile
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from eventmill.schemas import CSV_HEADERS
from tests.brute_force.formats import datetime_to_micros

START = datetime(2024, 1, 29, 23, 0, tzinfo=UTC)
HOT_USER_ID = "u-000000000000"
USERS = [
    "0029",
    "29",
    "58e5",
    "U-1",
    "u-1",
    "u-1 ",
    "é",
    "\U0001f331",
    "\uffee",
    "a:b",
    "7.50",
    "",
]
USERS += [f"u-{i}" for i in range(2, 30)]
BILLING_NAMES = [
    "subscription_started",
    "subscription_renewed",
    "non_subscription_purchase",
] * 3
BILLING_NAMES += ["subscription_cancelled", "subscription_expired"] * 3
BILLING_NAMES += ["billing_issue_detected"] * 2
BILLING_NAMES += [
    "subscription_refunded",
    "Subscription_Started",
    "first_event",
    "",
    None,
]
APP_NAMES = [
    "first_open",
    "paywall_view",
    "begin_checkout",
    "screen_view",
    "search",
] * 3
APP_NAMES += ["first_event", "app_exception", "share", "FIRST_OPEN", "bought", "", None]
APP_NAMES += ["subscription_renewed"]
PRODUCTS = ["weekly", "monthly", "Weekly", "Expired", "", None]
CANCELLATION_REASONS = [
    None,
    None,
    None,
    "",
    "  ",
    "price",
    " Price ",
    "ÉCHEC",
    'said "no",\r\nthen \\ left',
]
VALID_AMOUNTS = [
    "1.5",
    "-1.5",
    " 2 ",
    "+.5",
    "3.",
    "12e-1",
    "0.0000000005",
    "-0.0000000015",
    "0e99",
]
VALID_AMOUNTS += ["0", "", " ", None]
INVALID_AMOUNTS = ["$5", "5,00", "NaN", "1e40", "1 2", "\t1", "1\n", "1d", "٣", "."]
INVALID_TIMESTAMPS = [
    "Mar 5, 2024, 3:07 PM",
    " March 5, 2024, 3:07 PM",
    "February 30, 2024, 1:00 AM",
    "",
]
INVALID_TIMESTAMPS += [
    "March 5, 2024, 0:07 PM",
    "March 5, 2024, 13:07 PM",
    "2024-03-05T15:07:00Z",
    None,
]
INVALID_TIMESTAMPS += [
    "2024-02-30T15:07:00Z",
    "2024-03-05T24:00:00Z",
    "Sept 5, 2024, 3:07 PM",
]
EDGE_CASE_INTEGERS = [
    "null",
    '"17.9"',
    "1.7e15",
    "true",
    '"+17"',
    '" 17"',
    "[1]",
    "9223372036854775808",
]
EDGE_CASE_INTEGERS += ['"-86400000001"', "253402300800000000", "17e-1", "-0", '""']
EDGE_CASE_SCALARS = [
    "58e5",
    "7.50",
    "-0",
    "29",
    "true",
    "null",
    '{"a":1,"a":2}',
    "[]",
    '"{}"',
    '"7.50"',
]
EDGE_CASE_JSON_MEMBERS = [
    '"geo_city":"Later"',
    '"geo":{"region":"Only"}',
    '"a_b":1,"a":{"b":2},"a_b":3',
    '"touches":[[1,2.50],[],[[-3],null],{}]',
    '"labs":{"":"blank","a.b":1E+2,"A.b":"\\u00e9\\t\\ud83c\\udf31","q":"]},\\"\\\\"}',
    '"inner":{"user_id":1.5,"event_name":{}}',
    '"event_n\\u0061me":"p\\u0061ywall_view"',
    '"event_params":{"key":"placement"}',
]
NON_OBJECT_JSON = ["null", "17", '"text"', "[]", '[{"event_timestamp":1}]', "true"]
MALFORMED_JSON = [
    '{"event_timestamp":1',
    '{"event_timestamp":1} x',
    '{"event_timestamp":1,"a":NaN}',
]
MALFORMED_JSON += [
    "{'event_timestamp':1}",
    '{"event_timestamp":01}',
    '{"event_timestamp":1,}',
    "",
    " ",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    objects = generator.bucket_objects()
    return {
        "bucket_objects": objects,
        "file_notifications": generator.file_notifications(objects),
        "json_exports": generator.json_exports(),
        "subscription_rows": generator.subscription_rows(),
        "app_records": generator.app_records(),
        "trigger_messages": generator.trigger_messages(),
        "stored_events": generator.stored_events(),
        "stored_profiles": generator.stored_profiles(),
        "error_lines": generator.error_lines(),
    }


def build_zip_archive(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, member in members.items():
            archive.writestr(zipfile.ZipInfo(name), member, compression)
    return buffer.getvalue()


def _to_json(value) -> str:
    return json.dumps(value, ensure_ascii=False)


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, alternatives: list, odds: float = 0.1):
        return self.choice(alternatives) if self.random() < odds else default

    def with_copies(self, rows: list) -> list:
        rows = (
            rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 8)
        )
        return self.sample(rows, len(rows))

    def user(self) -> str | None:
        return self.mostly(self.choice([*USERS, None, None]), [HOT_USER_ID], odds=0.33)

    def minute(self) -> datetime:
        """Pick a timestamp from a small set so that ties and exact boundary values are common."""
        days = self.choice([0, 0, 1, 1, 2, 7, 30, 33, 95])
        minutes = self.choice([0, 1, 30, 60, 61])
        pre_epoch_ts = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
        return self.mostly(
            START + timedelta(days, minutes=minutes), [pre_epoch_ts], odds=0.01
        )

    def moment(self) -> datetime:
        return self.minute() + timedelta(
            microseconds=self.choice([0, 0, 0, 1, -1, 59_999_999])
        )

    def object_text(self, members: dict[str, str], edge_case_members: list[str]) -> str:
        colon = self.choice([":", ":", ": ", "\t:\n"])
        parts = [
            f'"{key}"{colon}{value}'
            for key, value in members.items()
            if self.random() > 0.02
        ]
        for member in self.sample(edge_case_members, self.choice([0, 0, 1, 2])):
            parts.insert(self.randint(0, len(parts)), member)
        return "{" + ",".join(parts) + "}"

    def scalar(self, *values) -> str:
        return self.mostly(_to_json(self.choice(values)), EDGE_CASE_SCALARS)

    def integer(self, number: int) -> str:
        return self.mostly(
            self.choice([f'"{number}"', f"{number}", f"{number}.99"]),
            EDGE_CASE_INTEGERS,
        )

    def csv_row(self) -> dict:
        ts = self.minute()
        formatted_ts = f"{ts:%B} {ts.day}, {ts.year}, {ts:%I}:{ts.minute} {ts:%p}"
        formatted_ts = self.choice(
            [formatted_ts, formatted_ts.lower(), formatted_ts.replace(" ", " \t")]
        )
        amounts = [
            self.mostly(self.choice(VALID_AMOUNTS), INVALID_AMOUNTS, 0.05)
            for _ in range(3)
        ]
        return {
            "user_id": self.mostly(self.user(), [None, ""], odds=0.2),
            "profile_id": self.mostly(
                f"p-{self.randrange(900)}", [None, "", "u-2", "29", "u-99"]
            ),
            "Event_Name": self.choice(BILLING_NAMES),
            "event_datetime": self.mostly(formatted_ts, INVALID_TIMESTAMPS),
            "proceeds_usd": amounts[0],
            "profile_total_revenue_usd": amounts[1],
            "cancellation_reason": self.choice(CANCELLATION_REASONS),
            "vendor_product_id": self.choice(PRODUCTS),
            "total_revenue_usd": amounts[2],
        }

    def app_record(self) -> str:
        def generate_event_param() -> str:
            value = f'{{"string_value":{self.scalar("home", "settings", "")}}}'
            key = self.choice(["placement", "screen"])
            return self.mostly(
                f'{{"key":"{key}","value":{self.mostly(value, ["7"])}}}', ["1", "null"]
            )

        device_names = '"mobile_marketing_name":"Marketed","mobile_model_name":"M-1"'
        members = {
            "event_name": self.scalar(*APP_NAMES),
            "event_timestamp": self.integer(datetime_to_micros(self.moment())),
            "event_params": f"[{','.join(generate_event_param() for _ in range(self.randrange(4)))}]",
            "user_id": self.scalar(self.user()),
            "user_pseudo_id": _to_json(
                self.mostly(f"d-{self.randrange(9000)}", ["", None, "u-77"])
            ),
            "user_first_touch_timestamp": self.integer(
                datetime_to_micros(self.moment())
            ),
            "device": f'{{{device_names},"operating_system_version":{self.scalar("16.10", "9")}}}',
            "geo": f'{{"city":{self.scalar("Ås", "", "Ely")},"region":"North","country":"Far"}}',
            "platform": self.scalar("ANDROID", "Android", "iOS", "WEB", "ios "),
            "app_info": f'{{"version":{self.scalar("2.10", "2.1.0")}}}',
        }
        return self.mostly(
            self.object_text(members, EDGE_CASE_JSON_MEMBERS),
            NON_OBJECT_JSON,
            odds=0.04,
        )

    def array_text(self, length_limit: int) -> str:
        elements = [self.app_record() for _ in range(self.randrange(length_limit))]
        text = (
            self.choice(["[", " \n[ "])
            + self.choice([",", " ,\r\n\t"]).join(elements)
            + "]\n"
        )
        truncated = text[: self.randrange(len(text))]
        invalid_texts = [
            truncated,
            truncated,
            text + "x",
            text[:-2] + ",]",
            text[:-2] + " {}]",
            f'{{"a":{text}}}',
            "7",
        ]
        return self.mostly(text, [*invalid_texts, "", "plain text"], odds=0.45)

    def csv_file(self) -> bytes:
        header = self.sample(
            [*CSV_HEADERS, "note", "", "user_id", "USER_ID"], self.randint(10, 13)
        )
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=self.choice(["\n", "\r\n"])
        )
        writer.writerow(header)
        for _ in range(self.randrange(30)):
            row = self.csv_row()
            values = [row.pop(name, "u-7") for name in header]
            writer.writerow(
                self.mostly(values, [[], [""], values[:-2], [*values, "surplus"]])
            )
        content = buffer.getvalue().encode(
            self.mostly("utf-8", ["utf-8-sig", "utf-16"], odds=0.3)
        )
        return self.mostly(
            content, [b"", b"\n\n", content + b"\xff", content.rstrip()], odds=0.2
        )

    def archive(self) -> bytes:
        members = {
            f"día/{i}.json": self.array_text(15).encode()
            for i in range(self.randrange(5))
        }
        members |= self.mostly(
            {}, [{"folder/": b""}, {"latin": b'[{}, "\xe9", {}]'}], odds=0.3
        )
        content = build_zip_archive(
            members, self.choice([zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
        )
        return self.mostly(
            content, [content[:-30], b"", content.replace(b"North", b"South")], 0.2
        )

    def bucket_objects(self) -> list[dict]:
        files = [("text/csv", self.csv_file()) for _ in range(30)]
        files += [("application/zip", self.archive()) for _ in range(30)]
        return [
            {
                "file_id": f"drop/ünï {i}/upload",
                "content_type": self.mostly(
                    content_type, [None, "TEXT/CSV", "text/csv", "application/zip"]
                ),
                "created_at": self.minute(),
                "content": content,
            }
            for i, (content_type, content) in enumerate(self.with_copies(files))
        ]

    def file_notifications(self, objects: list[dict]) -> list[dict]:
        content_types = [None, "text/csv; charset=utf-8", "text/csv", "application/zip"]
        rows = [
            {
                "message_id": message_id,
                "publish_time": self.minute() + timedelta(days=180),
                "content_type": self.mostly(row["content_type"], content_types),
                "file_id": self.mostly(
                    row["file_id"], [None, "", "/", "gone", "drop/", "/x/y"], 0.15
                ),
            }
            for message_id, row in enumerate(self.choices(objects, k=150))
        ]
        return self.with_copies(rows)

    def json_exports(self) -> list[dict]:
        return [
            {"file_id": f"ex/pört {i}", "content": self.array_text(200)}
            for i in range(25)
        ]

    def subscription_rows(self) -> list[dict]:
        rows = self.with_copies([self.csv_row() for _ in range(500)])
        return [
            {name.lower(): value for name, value in row.items()}
            | {"row_id": i * 20_000, "file_id": "landed", "landed_at": self.moment()}
            for i, row in enumerate(rows, start=-5)
        ]

    def app_records(self) -> list[dict]:
        bodies = [
            self.mostly(self.app_record(), [*MALFORMED_JSON, None], 0.05)
            for _ in range(700)
        ]
        return [
            {
                "record_id": record_id,
                "file_id": "landed",
                "landed_at": self.moment(),
                "body": body,
            }
            for record_id, body in enumerate(self.with_copies(bodies))
        ]

    def flat_parameters(self) -> str:
        members = {
            "geo_city": self.scalar("Ås", "", "Ely"),
            "platform": self.scalar("ANDROID", "android", "iOS", "WEB"),
            "app_info_version": self.scalar("2.10", "2.1"),
            "user_first_touch_timestamp": self.integer(
                datetime_to_micros(self.moment())
            ),
            "device_mobile_marketing_name": self.scalar("Marketed"),
            "device_mobile_model_name": self.scalar("M-1"),
            "traffic_source_medium": self.scalar("organic", "Organic", ""),
        }
        for i in self.sample([0, 1, 2, 9, 10, 11, 10**20], self.randrange(6)):
            param_names = (
                "session_id",
                "screen",
                "engagement_time_msec",
                "product_id",
                "price",
                "Price",
            )
            members[f"event_params_{i}_key"] = self.scalar(*param_names)
            members[f"event_params_{i}_value_string_value"] = self.scalar(
                "home", "", "7"
            )
            members[f"event_params_{i}_value_int_value"] = self.integer(
                self.randrange(99)
            )
            members[f"event_params_{i}_value_double_value"] = self.scalar(
                4.99, 5, "4.99"
            )
        return self.mostly(
            self.object_text(members, EDGE_CASE_JSON_MEMBERS),
            NON_OBJECT_JSON,
            odds=0.05,
        )

    def message_data(self) -> str | None:
        is_billing = self.random() < 0.75
        epoch_time = (
            datetime_to_micros(self.minute()) // 10**6
            if is_billing
            else datetime_to_micros(self.moment())
        )
        amount_fields = (
            "proceeds_usd",
            "profile_total_revenue_usd",
            "total_revenue_usd",
        )
        members = {
            "user_id": self.scalar(self.user()),
            "event_name": self.scalar(
                *(BILLING_NAMES if is_billing else APP_NAMES[:2])
            ),
            "event_datetime": self.integer(epoch_time),
            "event_parameters": "null" if is_billing else self.flat_parameters(),
            "source": self.scalar("csv" if is_billing else "json"),
            "vendor_product_id": self.scalar(*PRODUCTS),
            **{
                name: self.scalar(*VALID_AMOUNTS, "N/A", 2.25) for name in amount_fields
            },
        }
        text = self.mostly(
            self.object_text(members, EDGE_CASE_JSON_MEMBERS),
            NON_OBJECT_JSON + MALFORMED_JSON,
            0.04,
        )
        data = base64.b64encode(
            self.mostly(text.encode(), [b'{"user_id":"\xff"}'], 0.01)
        ).decode()
        return self.mostly(
            data, [None, f"%{data}", data.rstrip("="), f"{data}\n", data[:-1]], 0.05
        )

    def trigger_messages(self) -> list[dict]:
        rows = [
            {
                "message_id": message_id,
                "publish_time": self.moment(),
                "data": self.message_data(),
            }
            for message_id in range(800)
        ]
        return self.with_copies(rows)

    def money(self) -> Decimal | None:
        return self.choice(
            [None, *map(Decimal, ["0", "1.000000001", "2.000000002", "-1.000000001"])]
        )

    def stored_event(self) -> dict:
        row = {
            "user_id": self.user(),
            "city": self.mostly(None, ["Stale"]),
            "state": None,
        }
        if self.random() < 0.4:
            ts = self.minute()
            return row | {
                "source": "csv",
                "event_name": self.choice(BILLING_NAMES),
                "event_datetime": datetime_to_micros(ts) // 10**6,
                "event_ts": ts,
                "proceeds_usd": self.money(),
                "profile_total_revenue_usd": self.money(),
                "cancellation_reason": self.choice(CANCELLATION_REASONS),
            }
        ts = self.moment()
        return row | {
            "source": "json",
            "event_name": self.choice(APP_NAMES),
            "event_datetime": datetime_to_micros(ts),
            "event_ts": ts,
            "event_parameters": self.mostly(
                self.flat_parameters(), [*MALFORMED_JSON, None], odds=0.05
            ),
            "proceeds_usd": self.mostly(None, [Decimal(3)], odds=0.02),
        }

    def stored_events(self) -> list[dict]:
        return self.with_copies([self.stored_event() for _ in range(1000)])

    def stored_profiles(self) -> list[dict]:
        last_run = datetime(2024, 6, 24, tzinfo=UTC)
        return [
            {
                "insert_id": insert_id,
                "user_id": self.user(),
                "city": self.choice(["Ås", "", None]),
                "country": self.choice(["Far", "far", "(not set)", None]),
                "os": self.choice(["IOS", "iOS", "Android", None]),
                "install_date": self.mostly(
                    datetime_to_micros(self.moment()), [None, -1, 0, 2**63 - 1], 0.2
                ),
                "profile_total_revenue_usd": self.money(),
                "cancellation_reason": self.choice(CANCELLATION_REASONS),
                "state": self.choice([*PRODUCTS, "Cancelled"]),
                "updated_at": self.choice(
                    [None, START, last_run, *[last_run + timedelta(1)] * 2]
                ),
            }
            for insert_id in self.sample(range(60), 60)
        ]

    def error_line(self) -> str:
        timestamps = [
            "2024-03-08T23:58:26Z",
            "2024-03-09T00:00:00.5Z",
            "2024-03-08T23:59:59.9999999Z",
        ]
        row = self.csv_row() | {
            "event_datetime": self.choice(
                [*INVALID_TIMESTAMPS, "May 5, 2024, 3:07 PM "]
            )
        }
        members = {
            "row": self.mostly(
                _to_json(row), ["null", "{}", "[]", '"{}"', '{"user_id":7.50}'], 0.3
            ),
            "error": self.scalar(
                "bad time: 'a:b'", "bad amount", " Bad time : x", "", "404"
            ),
            "timestamp": self.scalar(
                *timestamps * 3, "2024-02-30T00:00:00Z", "2024-03-08 11:58:26"
            ),
        }
        return self.mostly(
            self.object_text(members, EDGE_CASE_JSON_MEMBERS),
            MALFORMED_JSON + NON_OBJECT_JSON,
        )

    def error_lines(self) -> list[dict]:
        lines = self.with_copies([self.error_line() for _ in range(200)])
        return [
            {"log_file": f"log-{self.randrange(9)}", "line_text": line}
            for line in lines
        ]
