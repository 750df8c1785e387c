"""Synthetic source tables that exercise the edge cases of every rule.

They cover cases missing from the sample extracts: fractional seconds on rounding boundaries, local
times in daylight saving gaps, many ties, empty and non-ASCII keys, and data skew (one registration
and one duplicated row each make up about a third of a table).
"""

import random
from datetime import date, datetime, timedelta

from fleetmart.sources import schemas

ONE_MICROSECOND = timedelta(microseconds=1)
REGISTRATIONS = ["XY-HOT"] * 4 + [
    "XY-AAA",
    "XY-BBB",
    "XY-CCC",
    "xy-aaa",
    "XY-AAA ",
    "",
    "XY-😀",
    "XY-ｚｚｚｚ",
]
AIRPORTS = ["AAA", "AAA", "BBB", "CCC", "ÅÅÅ", "LONG", "DD  "]
DAYS = [date(2023, 9, 30), date(2023, 11, 5), date(2023, 12, 31), date(2024, 1, 15)]
DAYS += [
    date(2024, 2, 29),
    date(2024, 3, 9),
    date(2024, 3, 10),
    date(2024, 4, 1),
    date(2024, 6, 1),
]
DELAY_CODES = [None, None, "41", "07", "4", "41\n", " 41", "４１", ""]
MODELS = ["0429", "Swift", "Swift", "Swift ", "Émerillon 300 XL", "UNKNOWN", "", None]
MANUFACTURERS = ["Brindaal", "Corvessa", "brindaal", "Brindaal Works", None]
SERIALS = [f"MSN {number}" for number in range(9)] + [" MSN 1", None]
EVENT_IDS = [
    f"MX-{number}".ljust(width) for number in range(12) for width in (0, 30)
] + [" MX-1"]
UUID = "0123abcd-0000-4000-8000-00000000cdef"
DELAY_SECONDS = [0, -0.3, -300, 899.7, 900, 901, 1500, 21600, 21600.3, 60000, 59999.7]
FLOWN_SECONDS = [0, 18, -18, 3600, 5418, 7200, 3_599_982, -360_000]
OUTAGE_SECONDS = [
    None,
    -60,
    0,
    1,
    431,
    432,
    600,
    3600,
    10800,
    21600,
    86400,
    129600,
    3_000_000,
]
FILE_HEADERS = {
    "one/lessor_lookup.csv": "REGISTRATION,MODEL,MANUFACTURER",
    "one/registry_lookup.csv": "registration,serial,model,manufacturer",
    "two & 3+4/registry_lookup.csv": "registration,model,manufacturer",
    "two & 3+4/wide_lookup.csv": "a,b,c,d,e",
    "blank_lookup.csv": "",
    "one/aircraft_brindaal_master.csv.csv": "serial,model",
    "aircraft_corvessa_master.csv.csv": "",
    "one/old_aircraft_corvessa_master.csv.csv": "serial,model",
    "one/aircraft_Corvessa_master.csv.csv": "serial,model",
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all source tables as lists of rows, deterministically for a given ``seed``."""
    generator = _EdgeCaseGenerator(seed)
    flights = generator.many(generator.flight, 500)
    events = generator.many(generator.event, 150)
    changes = [generator.change(change_id, flights) for change_id in range(80)]
    return {
        "flights": flights,
        "flight_changes": generator.sample(changes + changes[:20], 100),
        "slots": generator.many(generator.slot, 40),
        "maintenance_slots": generator.many(generator.slot, 60),
        "maintenance_events": events,
        "interruptions": generator.many(
            lambda: generator.interruption(events, flights), 60
        ),
        "attachments": generator.many(generator.attachment, 14),
        "work_packages": generator.many(generator.order, 8),
        "forecasted_orders": generator.many(generator.order, 50),
        "logbook_orders": generator.many(generator.order, 150),
        "aircraft_lookup": [generator.lookup_line(line_no) for line_no in range(24)],
        "fleet_files": generator.file_lines(),
    }


class _EdgeCaseGenerator(random.Random):
    def many(self, row_factory, count):
        rows = [row_factory() for _ in range(count)]
        rows += [rows[0]] * (count // 2) + rows[1:6]
        self.shuffle(rows)
        return rows

    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def span(self, seconds):
        return timedelta(seconds=self.choice(seconds)) + ONE_MICROSECOND * self.choice(
            [0, 0, 0, 1, -1]
        )

    def moment(self):
        midnight = datetime.combine(self.choice(DAYS), datetime.min.time())
        return midnight + self.span(
            [hour * 3600 for hour in (0, 0.5, 2, 3, 6, 9, 12, 18, 21)]
        )

    def slot(self):
        start = self.moment()
        return {
            "aircraft_registration": self.choice(REGISTRATIONS),
            "scheduled_departure": start,
            "scheduled_arrival": start
            + self.span([-60, 0, 60, 3600, 7200, 10800, 10800, 172800]),
            "kind": self.choice([*schemas.SLOT_KINDS, "Maintenance", "flight"]),
            "programmed": self.random() < 0.5,
            "loaded_at": start + timedelta(days=self.choice([0, 0, 30, 61, 200])),
        }

    def flight(self):
        slot = self.slot()
        origin = self.choice(AIRPORTS)
        destination = self.choice(AIRPORTS)
        actual_departure = slot["scheduled_departure"] + self.span(DELAY_SECONDS)
        flight_number = self.choice(
            [f"{self.randrange(50):04d}"] * 4 + ["12a4", "１２３４"]
        )
        id_parts = [
            f"{self.choice([actual_departure, actual_departure, self.moment()]):%d%m%y}",
            origin,
            "BBB",
            flight_number,
        ]
        return slot | {
            "flight_id": "-".join([*id_parts, self.choice(REGISTRATIONS)])[
                self.random() < 0.05 :
            ],
            "departure_airport": origin,
            "arrival_airport": destination,
            "actual_departure": self.maybe(actual_departure),
            "actual_arrival": self.maybe(actual_departure + self.span(FLOWN_SECONDS)),
            "cancelled": self.maybe(self.random() < 0.15),
            "delay_code": self.choice(DELAY_CODES),
            "passengers": self.maybe(self.choice([-1, 0, 180, 32767])),
            "cabin_crew": self.maybe(self.randrange(6)),
            "flight_crew": self.maybe(self.randrange(4)),
        }

    def change(self, change_id, flights):
        return self.flight() | {
            "flight_id": self.choice([*flights[:60], self.flight()])["flight_id"],
            "change_id": change_id,
            "change_kind": self.choice("IUUD"),
            "changed_at": self.moment(),
        }

    def event(self):
        return {
            "maintenance_id": self.maybe(self.choice(EVENT_IDS)),
            "aircraft_registration": self.choice(REGISTRATIONS),
            "airport": self.maybe(self.choice(AIRPORTS)),
            "subsystem": self.maybe(self.choice(["2100", "2100", "21  "])),
            "start_time": self.maybe(self.moment()),
            "duration_seconds": self.choice(OUTAGE_SECONDS),
            "kind": self.choice([*schemas.EVENT_KINDS, "revision"]),
            "loaded_at": self.slot()["loaded_at"],
        }

    def interruption(self, events, flights):
        flight = self.choice([self.choice(flights)] * 4 + [self.flight()])
        departure_date = flight["scheduled_departure"].date() + timedelta(
            days=self.randint(-2, 2)
        )
        join_keys = {"flight_id": flight["flight_id"], "departure_date": departure_date}
        event = self.choice([self.choice(events), self.event()])
        return event | join_keys | {"delay_code": self.choice(DELAY_CODES)}

    def attachment(self):
        file_ids = [
            UUID,
            UUID.upper(),
            UUID + "\n",
            UUID.replace("-", ""),
            "É",
            "é",
            None,
        ]
        event_ids = [*EVENT_IDS, "mx-1"]
        return {
            "file_id": self.choice(file_ids),
            "maintenance_id": self.choice(event_ids),
        }

    def order(self):
        reporter_id = self.randrange(8)
        report_classes = (
            [*schemas.REPORT_CLASSES * 2, "pirep"] if reporter_id else ["CAREP"]
        )
        return {
            "work_order_id": self.maybe(self.randrange(40)),
            "aircraft_registration": self.choice(REGISTRATIONS),
            "execution_date": self.maybe(self.choice(DAYS)),
            "execution_place": self.maybe(self.maybe(self.choice(AIRPORTS))),
            "work_package_id": self.maybe(self.randrange(8)),
            "kind": self.choice([*schemas.ORDER_KINDS * 3, "forecast"]),
            "deadline": self.choice(DAYS),
            "planned": self.choice(DAYS),
            "frequency": 1,
            "frequency_units": self.choice([*schemas.FREQUENCY_UNITS, "Days "]),
            "forecasted_man_hours": self.choice([0, 32767]),
            "reporteur_class": self.choice(report_classes),
            "reporteur_id": reporter_id,
            "reporting_date": self.choice(DAYS),
            "due": self.maybe(self.choice(DAYS)),
            "is_deferred": self.maybe(self.random() < 0.6),
            "mel": self.maybe(self.choice("ABCDc")),
            "loaded_at": self.slot()["loaded_at"],
        }

    def lookup_line(self, line_no):
        return {
            "line_no": line_no,
            "aircraft_reg_code": self.maybe(
                self.choice([*REGISTRATIONS[2:-1], "XY-IDL"])
            ),
            "manufacturer_serial_number": self.choice(SERIALS),
            "aircraft_model": self.choice(MODELS),
            "manufacturer": self.choice(MANUFACTURERS),
        }

    def file_lines(self):
        lines = []
        for file_name, header in FILE_HEADERS.items():
            body = [self.csv_line() for _ in range(14)] + [
                header,
                "",
                "  ",
                '#1,"a,b"\\',
            ]
            lines += [
                (file_name, text) for text in [header, *self.sample(body, len(body))]
            ]
        rows = [
            {"line_id": line_id, "file_name": file_name, "line_text": text}
            for line_id, (file_name, text) in enumerate(lines)
        ]
        return self.sample(rows, len(rows))

    def csv_line(self):
        registrations = [*REGISTRATIONS[3:], "XY-NEW", "\tXY-TAB"]
        layouts = (
            [SERIALS, MODELS],
            [registrations, MODELS, MANUFACTURERS],
            [registrations, SERIALS, MODELS, MANUFACTURERS],
        )
        return ",".join(self.choice(values) or " " for values in self.choice(layouts))
