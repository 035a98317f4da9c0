"""Generate small tables with skewed keys, where nearly every value is an edge case.

All data is synthetic, including the malformed JSON.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from sobremesa.sources.schemas import SERVICE_CALLS

NAMES = [
    "Ana",
    "ana",
    " Ana ",
    "Ñandú",
    "Zoë",
    "李",
    "😀",
    "￮",
    "",
    "n" * 255,
    "😀" * 255,
    "n" * 256,
]
EMAILS = [
    "a@x.invalid",
    "A@x.invalid",
    "",
    "e" * 256,
    *(f"{n}@x.invalid" for n in range(60)),
]
NOTES = [None, None, "", 'say "hi"\\\n😀\u2028', "ñ" * 500, "ñ" * 501]
TIMES = ["00:00:00", "09:00:00", "19:30:00", "22:15:59", "23:59:59"]
INVALID_TIMES = [
    "9:00",
    "09:00",
    "9:00:00",
    "24:00:00",
    "12:60:00",
    "12:00:00\n",
    " 12:00:00",
    "",
    "noon",
]
CATEGORIES = [
    None,
    "",
    "pizza",
    "pizza",
    "pizza",
    "Pizza",
    "pizza ",
    "general",
    "postre",
    "sopa de ajo",
]
WORDS = "de de de con pizza PIZZA ajo piña pina sopa nº7 2x1 queso,queso 🌶 sin".split()
ZONES = [
    "Sur Alto",
    "Sur",
    "Río",
    "Rio",
    "a.c",
    "(Este)",
    "Norte",
    "Norte Bajo",
    "Isla",
    "Ñu",
    "Lejos",
    "Cabo",
]
ADDRESSES = [
    "",
    "abc 1",
    "SUR ALTO",
    "insurgentes",
    "RÍO y norte bajo",
    "rio",
    "x" * 501 + "Cabo",
    *ZONES,
]
ORDER_STATES = [
    "PENDIENTE",
    "confirmado",
    "En_Preparacion",
    "LISTO",
    "ENTREGADO",
    "entregado",
    "Cancelado",
    "odd",
]
DELIVERY_TYPES = ["DOMICILIO", "domicilio", "RECOGIDA", "EN_RESTAURANTE", "DRONE"]
AMOUNTS = [
    0.0,
    0.01,
    0.1,
    0.5,
    0.8,
    1.005,
    2.675,
    10.0,
    10.8,
    19.99,
    -2.5,
    123456789.01,
]
TIMESTAMPS = [
    datetime(2023, 12, 19, 23, 59, 59, 999999),
    datetime(2024, 2, 29, 13, 5),
    datetime(2024, 12, 30),
    datetime(2025, 3, 2, 23, 59, 59, 999999),
    datetime(2025, 4, 1),
    datetime(2025, 7, 1),
    datetime(2025, 7, 1, 0, 0, 0, 1),
    datetime(2025, 10, 1),
    datetime(2025, 12, 6, 20),
]
DATES = [date(2025, 12, 31), date(2026, 1, 2), date(2026, 2, 14), date(2026, 2, 14)]
MALFORMED_ITEMS_JSON = [
    "[]",
    "{}",
    "null",
    "7",
    '"[{\\"menu_id\\": 1}]"',
    '[{"menu_id": 1',
    "",
    "[1, null]",
    '[{"menu_id": 1}] x',
]
MALFORMED_ITEM_ELEMENTS = [
    None,
    3,
    "x",
    [{"menu_id": 1, "cantidad": 1}],
    {},
    {"MENU_ID": 1, "cantidad": 1},
    {"menu_id": 2},
]
EDGE_CASE_NUMBERS = [None, "2", 2.0, 1.5, True, [1], {"n": 1}, 0, -1]
DATE_VARIANTS = [
    "2025-03-01",
    "2025-02-30",
    "2025-3-1",
    "2025-03-01T10:00:00Z",
    {"$date": "2025-03-01T10:00:00Z"},
    {"$date": "2025-03-31T23:30:00.123456-06:00"},
    {"$date": "2025-13-01T00:00:00Z"},
    {"$date": "yesterday"},
    {"$date": 1740823200000},
]


class _DataGenerator(Random):
    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.15
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def key(self, max_id: int) -> int:
        """Return a skewed foreign key that is 1 a third of the time and occasionally orphaned."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_id + 1)

    def text(self, max_words: int) -> str:
        return " ".join(self.choices(WORDS, k=self.randint(0, max_words)))

    def time(self) -> str:
        return self.mostly(self.choice(TIMES), INVALID_TIMES)

    def stamps(self) -> dict:
        return {
            "fecha_creacion": self.choice(TIMESTAMPS),
            "fecha_actualizacion": self.choice(TIMESTAMPS),
        }

    def arrival(self) -> datetime:
        return datetime(2026, 1, 1) + timedelta(
            hours=3 * self.randint(0, 12), microseconds=-self.randint(0, 1)
        )

    def user(self) -> dict:
        role = self.choice(["CLIENTE", "cliente", "cliente", "ADMIN", "admin", "chef"])
        return {
            "email": self.choice(EMAILS),
            "nombre": self.choice(NAMES),
            "rol": role,
            "activo": self.random() < 0.8,
        }

    def restaurant(self) -> dict:
        return {
            "nombre": self.choice(NAMES),
            "descripcion": self.mostly(None, ["", "d" * 1000, "d" * 1001]),
            "direccion": self.choice(ADDRESSES),
            "telefono": self.mostly("00000000", ["0" * 7, "0" * 20, "0" * 21]),
            "email": self.choice(EMAILS[:20]),
            "hora_apertura": self.mostly("09:00:00", TIMES + INVALID_TIMES),
            "hora_cierre": self.mostly("22:15:59", TIMES + INVALID_TIMES),
            "total_mesas": self.mostly(self.choice([3, 8, 40]), [0, -1, 1]),
        }

    def dish(self) -> dict:
        return {
            "nombre": self.mostly(self.text(3), NAMES),
            "descripcion": self.mostly(
                self.text(8), [None, "", " ", self.text(300)], 0.4
            ),
            "precio": self.choice(AMOUNTS),
            "disponible": self.random() < 0.85,
            "tiempo_preparacion": self.mostly(10, [None, 0, 1]),
            "categoria": self.mostly(
                self.choice(CATEGORIES), ["c" * 100, "c" * 101], 0.05
            ),
        }

    def reservation(self) -> dict:
        return {
            "fecha": self.choice(DATES),
            "hora": self.time(),
            "cantidad_personas": self.mostly(2, [0, 1, 20, 21]),
            "estado": self.choice(
                [
                    "reservada",
                    "reservada",
                    "RESERVADA",
                    "cancelada",
                    "Cancelada",
                    "completada",
                ]
            ),
            "notas": self.choice(NOTES),
            "numero_mesa": self.choice([None, 0, -3, 1, 2, 2, 4, 7, 99]),
        }

    def item_list(self) -> object:
        def make_item() -> object:
            base_item = {
                "menu_id": self.key(self.choice([6, 90])),
                "cantidad": self.randint(1, 3),
                "extra": [{"a": 1}],
            }
            return self.mostly(
                {
                    k: self.mostly(v, EDGE_CASE_NUMBERS, 0.1)
                    for k, v in base_item.items()
                },
                MALFORMED_ITEM_ELEMENTS,
                0.05,
            )

        return self.mostly(
            [make_item() for _ in range(self.mostly(self.randint(1, 5), [150], 0.02))],
            [make_item()],
        )

    def parties(self) -> dict:
        return {"usuario_id": self.key(30), "restaurante_id": self.key(8)}

    def order(self) -> dict:
        return {
            "items": self.mostly(
                json.dumps(self.item_list(), indent=self.choice([None, 1])),
                MALFORMED_ITEMS_JSON,
            ),
            **{
                name: self.choice(AMOUNTS) for name in ("subtotal", "impuesto", "total")
            },
            "estado": self.choice(ORDER_STATES),
            "tipo_entrega": self.choice(DELIVERY_TYPES),
            "direccion_entrega": self.mostly(self.choice(ADDRESSES), [None]),
            "notas": self.choice(NOTES),
            **self.parties(),
        }

    def change(self) -> dict:
        created_at = self.choice(TIMESTAMPS[-3:])
        return self.order() | {
            "op": self.choice(
                ["insert", "insert", "update", "update", "update", "delete"]
            ),
            "pedido_id": self.mostly(self.randint(360, 440), [400], 1 / 3),
            "fecha_creacion": created_at,
            "fecha_actualizacion": created_at
            + timedelta(seconds=self.choice([-0.5, 0, 3600, 3600.9, 3601])),
            "arrived_at": created_at
            + timedelta(hours=24, microseconds=self.randint(-1, 1)),
        }

    def document(self) -> dict:
        collection, fields = self.choice(
            [
                ("users", self.user()),
                (
                    "restaurants",
                    self.restaurant()
                    | {
                        "admin_id": 1,
                        "hora_cierre": self.choice(TIMES + INVALID_TIMES),
                    },
                ),
                ("menus", self.dish() | {"restaurante_id": 1}),
                (
                    "reservations",
                    self.reservation()
                    | self.parties()
                    | {"fecha": self.choice(DATE_VARIANTS)},
                ),
                (
                    "orders",
                    self.order()
                    | {
                        "items": self.item_list(),
                        "fecha_creacion": self.choice(DATE_VARIANTS),
                    },
                ),
            ]
        )
        fields["id"] = self.key(self.choice([15, 120, 900]))
        doc = {
            name: self.mostly(value, EDGE_CASE_NUMBERS, 0.04)
            for name, value in fields.items()
            if self.random() > 0.04
        }
        doc_json = json.dumps(doc, ensure_ascii=self.random() < 0.5)
        with_trailing_data = (doc_json + suffix for suffix in (" x", "}", ',"a":1'))
        edge_cases = [
            doc_json[:-1],
            doc_json[:20],
            f"[{doc_json}]",
            *with_trailing_data,
            f"\n {doc_json} ",
            "null",
            "",
        ]
        return {"collection_name": collection, "doc": self.mostly(doc_json, edge_cases)}

    def request(self) -> dict:
        items = [
            {"menu_id": self.key(90), "cantidad": self.mostly(2, [None, 0], 0.05)}
            for _ in range(self.key(2))
        ]
        order = self.order() | {
            "items": self.mostly(items, [None, [], [None], [{"cantidad": 1}]]),
            "tipo_entrega": self.choice(
                [
                    "domicilio",
                    "domicilio",
                    "recogida",
                    "en_restaurante",
                    None,
                    "DOMICILIO",
                ]
            ),
        }
        pagination = {
            "page_skip": self.choice([None, 0, 3, -1, 2**31 - 1]),
            "page_limit": self.choice([None, 0, 1, 100, 101]),
        }
        bodies = {
            "create_order": order,
            **dict.fromkeys(
                ["list_orders", "list_reservations", "list_restaurants", "list_users"],
                pagination,
            ),
            **dict.fromkeys(["create_user", "update_user", "find_user"], self.user()),
            **dict.fromkeys(
                ["create_restaurant", "update_restaurant"], self.restaurant()
            ),
            **dict.fromkeys(
                ["create_reservation", "update_reservation"], self.reservation()
            ),
            **dict.fromkeys(["create_menu", "update_menu"], self.dish()),
            **dict.fromkeys(
                [
                    "cancel_reservation",
                    "deactivate_user",
                    "delete_restaurant",
                    "delete_menu",
                ],
                {},
            ),
            **dict.fromkeys(["get_menu", "list_menus"], {}),
        }
        kind, body = self.choice(list(bodies.items()))
        default_caller_id = 1 if "reservation" in kind or kind == "create_order" else 2
        max_ids = {
            "restaurante_id": 8,
            "menu_id": 90,
            "reserva_id": 150,
            "target_user_id": 30,
        }
        return {
            "kind": kind,
            "received_at": self.arrival(),
            "usuario_id": self.mostly(
                default_caller_id, [None, 99, self.key(30), self.key(30)], 0.4
            ),
            **{
                name: self.mostly(self.key(max_id), [None, 0, 999], 0.1)
                for name, max_id in max_ids.items()
            },
            "sent": self.mostly(
                [name for name in body if self.random() < 0.35],
                [None, [None, "notas"], ["NOTAS"]],
            ),
            "body": self.mostly(
                {
                    name: self.mostly(value, [None], 0.05)
                    for name, value in body.items()
                },
                [None],
                0.05,
            ),
        }

    def log(self, id_column: str, entries: list[dict]) -> list[dict]:
        """Assign sequential IDs to the entries, duplicate some, and return them in random order."""
        records = [
            {id_column: entry_id, **entry}
            for entry_id, entry in enumerate(entries, start=1)
        ]
        records += self.sample(records, len(records) // 5)
        return self.sample(records, len(records))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = _DataGenerator(seed)
    users = [gen.user() | gen.stamps() for _ in range(30)]
    users[0]["rol"], users[1]["rol"] = "Cliente", "Admin"
    distances_km = [-1, 0, 1, 1, 2, 3, 1200]
    links = {
        (gen.randint(1, 9), gen.choice([*range(1, 10), 77]), gen.choice(distances_km))
        for _ in range(30)
    }
    referrals = [
        (gen.mostly(gen.key(30), [None, n, n - 1], 0.5), n)
        for n in gen.choices(range(2, 32), k=36)
    ]
    searches = [
        {
            "received_at": gen.arrival(),
            "q": gen.mostly(gen.text(4), CATEGORIES),
            "categoria": gen.choice(CATEGORIES),
        }
        for _ in range(300)
    ]
    tables = {
        "users": users,
        "restaurants": [
            gen.restaurant()
            | {
                "admin_id": gen.mostly(2, [1, 99], 0.3),
                "rating": gen.choice([None, 4.4, 4.5, 5.0]),
            }
            for _ in range(8)
        ],
        "menus": [
            gen.dish() | gen.stamps() | {"restaurante_id": gen.key(8) if n else 1}
            for n in range(90)
        ],
        "reservations": [
            gen.reservation() | gen.parties() | gen.stamps() for _ in range(150)
        ],
        "food_orders": [gen.order() | gen.stamps() for _ in range(400)],
        "zones": [{"nombre": name} for name in ZONES],
        "zone_links": [
            {"zona_a_id": a, "zona_b_id": b, "km": km}
            for a, b, km in [*sorted(links), (10, 11, 4)]
        ],
        "referrals": [
            {"referrer_id": referrer, "referred_id": referred}
            for referrer, referred in referrals
        ],
        "order_changes": gen.log("change_id", [gen.change() for _ in range(300)]),
        "store_documents": [
            {"object_id": f"{gen.getrandbits(64):016x}", **gen.document()}
            for _ in range(600)
        ],
        "search_requests": gen.log("request_id", searches),
    }
    requests = [gen.request() for _ in range(3600)]
    return tables | {
        "api_requests": gen.log(
            "request_id",
            [call for call in requests if call["kind"] not in SERVICE_CALLS],
        ),
        "service_calls": gen.log(
            "request_id", [call for call in requests if call["kind"] in SERVICE_CALLS]
        ),
    }
