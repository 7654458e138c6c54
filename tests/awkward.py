"""A small synthetic dataset with a high density of edge cases that are rare in real data.

Values are sampled from short lists, so ties, duplicates and boundary values are common. Timestamps
cluster around midnight and the cutoff date between two loads, rows arrive out of order, and
cities share coordinates or lie on the date line or at the poles.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from garoa.schemas import PAYLOAD_SCHEMA
from garoa.sources.dataset import TABLES
from tests.support import make_arrow_table, at

NAMES = ["Vila", "VILA", "Vila ", "São Zé", "São Zé", "Ыор", "😀", "Ａ", "", " "]
CONDITIONS = [
    "Clear",
    "Clouds",
    "Rain",
    "Rain",
    "Thunderstorm",
    "Drizzle",
    "Snow",
    "rain",
]
DESCRIPTIONS = ["céu limpo", "chuva", 'dita "forte"\nà noite', "😀", "Ａ", ""]
TEMPERATURES = [-95.0, -90.0, -0.5, 0.0, 12.0, 20.0, 20.25, 28.0, 28.25, 60.0, 301.5]
PRESSURES = [0, 869, 870, 1008, 1010, 1011, 1012, 1013, 1085, 9999]
DAYS = ["10-30", "10-31", "11-01", "11-02", "11-03", "11-04", "11-11", "11-12", "11-13"]
SITES = [
    *[(10.0, 20.0)] * 6,
    *((10.0, 20.0 + step * 0.4) for step in range(1, 7)),
    (-33.1, 179.9),
    (-33.2, -179.85),
    (-33.37, 180.0),
    (89.9, 10.0),
    (89.83, -170.0),
    (90.0, 0.0),
    (-89.7, 45.0),
    (None, 5.0),
    (5.0, None),
]

# Synthetic response bodies that are deliberately malformed or unusual.
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        " \n",
        "<html>",
        '{"dt": 1',
        '{"dt": 1} x',
        '{"dt": 1}{"dt": 2}',
        "{'dt': 1}",
    ),
    *(
        "{}",
        "{ }\n",
        "[]",
        "null",
        "0",
        "0.0",
        "false",
        '""',
        "true",
        "7",
        '"ok"',
        '[{"dt": 1}]',
    ),
    '{"name": "Vila"}',
    '{"dt": null, "id": 3}',
    '{"dt": "1541300000", "cod": "200", "id": 1.0, "main": {"temp": "-3.5", "pressure": 1013.0}}',
    '{"dt": "ontem", "main": {"temp": "n/d", "pressure": 1013.5}}',
    '{"dt": 1541300000, "wind": "calmo", "main": {"temp": 1e1, "pressure": 1e3}}',
    '{"dt": 1541300000, "cod": 3000000000, "id": "12 ", "main": {"temp": "1e1"}}',
    '{"dt": 1541300000, "weather": {"id": 1}, "main": [1]}',
    '{"dt": 1541300000, "weather": [{"id": 500}, {"id": "x"}], "cod": true}',
    '{"dt": 1541300000, "weather": [null], "name": 12, "base": true, "rain": {"1h": "2"}}',
    '{"dt": 1541300000, "rain": {"1h": 2, "3h": 5.5}, "snow": {"1h": 0.25}, "payload_id": 0}',
    '{"dt": 1541300000, "rain": 3, "a": {"b": {"c": {"d": [1], "e": {}}}, "B": null}, "a.B": null}',
]


class _RandomDataGenerator(random.Random):
    def maybe(self, values: list, null_rate: float = 0.08) -> object:
        return None if self.random() < null_rate else self.choice(values)

    def city(self) -> int | None:
        return self.maybe(
            [1] * 6 + [2, 3, 7, 8, 13, 14, 15, 16, 17, 19, 20, 99, 10**10]
        )

    def instant(self) -> object:
        minutes = self.choice(
            [0, 30, 60, 90, 120, 150, 180, 210, 240, 360, 600, 1200, 1380, 1410]
        )
        offset = timedelta(minutes=minutes, seconds=self.choice([0, 0, 0, 1, -1]))
        return self.maybe([at(f"2018-{self.choice(DAYS)}") + offset], 0.03)

    def arrival(self, start_date: str) -> object:
        return at(start_date) + timedelta(hours=self.randrange(0, 96, 12))

    def reading(self) -> dict:
        city_id, observed_at = self.city(), self.instant()
        midnight = (observed_at or at("2018-11-01")).replace(hour=0, minute=0, second=0)
        return {
            "city_id": city_id,
            "city_nome": self.maybe(NAMES),
            "coletado_em": observed_at,
            "weather_main": self.maybe(CONDITIONS),
            "weather_description": self.maybe(DESCRIPTIONS, 0.2),
            "temperatura": self.maybe(
                [20.0] * 15 + [21.0] if city_id == 2 else TEMPERATURES
            ),
            "feels_like": self.maybe(TEMPERATURES),
            "pressure": self.maybe(PRESSURES),
            "humidity": self.maybe([-1, 0, 19, 20, 100, 255]),
            "nuvens_cobertura": self.maybe([-1, 0, 10, 11, 25, 50, 84, 85, 100, 101]),
            "vento_velocidade": self.maybe([-1.0, 0.0, 0.49, 0.5, 2.0, 120.0, 121.0]),
            "vento_direcao": self.maybe([-1, 0, 22, 23, 180, 337, 338, 360, 361]),
            "vento_rajada": self.maybe([3.0, 9.5], 0.7),
            "http_status": self.maybe([200, 418, 502]),
            "sys_id": self.maybe([5, 5, 5, 2**40]),
            "pais": self.maybe(["XA", "XB", "xa"]),
            "fuso_horario": self.maybe([-10800, 0, 20700]),
            "nascer_sol": self.maybe([midnight + timedelta(hours=2)]),
            "por_sol": self.maybe([midnight + timedelta(hours=10)]),
        }

    def payload(self) -> dict:
        reading = self.reading()
        observed_at = reading["coletado_em"]
        conditions = [
            self.maybe(
                [
                    {
                        "id": 500,
                        "main": self.maybe(CONDITIONS),
                        "description": description,
                    }
                ]
            )
            for description in self.sample(
                DESCRIPTIONS, self.choice([0, 1, 1, 1, 2, 4])
            )
        ]
        return {
            **dict.fromkeys(PAYLOAD_SCHEMA),
            "id": reading["city_id"],
            "name": reading["city_nome"],
            "dt": observed_at and int(observed_at.timestamp()),
            "weather": self.maybe([conditions]),
            "main": self.maybe(
                [{"temp": reading["temperatura"], "pressure": reading["pressure"]}]
            ),
            "wind": self.maybe([{"gust": reading["vento_rajada"]}]),
            "clouds": self.maybe([{"all": reading["nuvens_cobertura"]}]),
            "sys": self.maybe([{"id": reading["sys_id"], "country": reading["pais"]}]),
            "cod": reading["http_status"],
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return self.sample(rows + self.choices(rows[:20], k=40), len(rows) + 40)


def _generate_api_calls(rng: _RandomDataGenerator) -> tuple[list[dict], list[dict]]:
    requests = [
        {
            "request_id": 3 * n,
            "scheduled_at": timestamp,
            "q": rng.maybe(NAMES),
            "units": "metric",
        }
        for n in range(120)
        for timestamp in [
            rng.arrival("2018-11-25") - timedelta(minutes=rng.choice([0, 5]))
        ]
    ]
    valid_bodies = [
        json.dumps(rng.payload(), indent=rng.maybe([4], 0.5)) for _ in range(160)
    ]
    bodies = EDGE_CASE_BODIES * 2 + valid_bodies
    responses = [
        {
            "response_id": response_id,
            "request_id": request["request_id"] + rng.choice([0] * 20 + [1]),
            "attempt": rng.choice([1, 1, 2, 3, 4]),
            "received_at": request["scheduled_at"]
            + timedelta(
                seconds=rng.choice([-0.5, 0, 1.25, 900, 900.001, 108_000, -108_000])
            ),
            "status_code": rng.maybe([200] * 12 + [201, 429, 503]),
            "body": body,
        }
        for response_id, body in enumerate(rng.sample(bodies, len(bodies)))
        for request in [rng.choice(requests)]
    ]
    return requests, rng.with_copies(responses)


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a dataset as Parquet files, using empty tables for any that are not provided."""
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    history = rng.with_copies([rng.reading() for _ in range(2500)])
    staged = rng.with_copies(history[:10] + [rng.reading() for _ in range(40)])
    payloads = rng.with_copies([rng.payload() for _ in range(600)])
    requests, responses = _generate_api_calls(rng)
    return {
        "observations": [
            {"id": n * n * 1000, "carregado_em": rng.arrival("2018-11-10"), **row}
            for n, row in enumerate(history, 1)
        ],
        "staged_observations": [
            {"stage_id": -(n**3), **row} for n, row in enumerate(staged)
        ],
        "raw_payloads": [
            {"payload_id": n - 50, "landed_at": rng.arrival("2018-11-21"), **row}
            for n, row in enumerate(payloads)
        ],
        "api_requests": requests,
        "api_responses": responses,
        "cities": [
            {
                "city_id": city_id,
                "city_nome": rng.maybe(NAMES),
                "pais": rng.maybe(["XA"] * 4 + ["XB"]),
                "latitude": latitude,
                "longitude": longitude,
                "altitude": rng.maybe([0, 800]),
            }
            for city_id, (latitude, longitude) in enumerate(SITES, 1)
        ],
    }
