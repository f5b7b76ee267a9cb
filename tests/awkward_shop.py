"""A small shop dataset covering edge cases and malformed input. All data is synthetic."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import unicodedata

from tests.support import make_date_rows, day

RUNS = 3
PRODUCT_IDS = [-3, 0, *range(2**33, 2**33 + 14)]
SELLER_IDS = list(range(70, 76))
CUSTOMER_IDS = [0, *range(900, 929)]
PRICES = [100.0, 100.0, 90.0, 89.5, 120.0, 25990001.0, 0.1, 20.0, 75.0, 110.0]
INVALID_PRICES = [0.0, -5.0, math.nan, math.inf, -math.inf, None]
TEXTS = [
    "Trà Đá",
    " TRÀ\t đá\r\n",
    unicodedata.normalize("NFD", "trà đá"),
    'O\'Brien "quoted" \\ ',
    "line\nbreak 🔥",
    "no break",
    "",
    " ",
    None,
]
EPOCHS = [
    0,
    -1,
    1719766800,
    1730613600,
    1735516800,
    1609632000,
    1735000000000,
    -2208988800,
    -2208988801,
    2**62,
    None,
]
WRONG_TYPE_VALUES = ["7", 4.0, 2.5, True, [], [{"id": 1}], {"value": 3}, ""]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _ShopDataGenerator(random.Random(seed))
    return {
        "listing_responses": generator.pages("listing_id", [1, 2, 3], generator.entry),
        "product_responses": generator.product_responses(),
        "review_responses": generator.pages(
            "product_id", PRODUCT_IDS, generator.review
        ),
        **generator.stored_dimensions(),
        **generator.stored_facts(),
    }


class _ShopDataGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.rng = rng
        self.pick = rng.choice
        self.days = make_date_rows(dt.date(2024, 9, 20), 100)

    def mostly(
        self, default: object, *alternatives: object, share: float = 0.1
    ) -> object:
        return (
            self.pick(alternatives or [None]) if self.rng.random() < share else default
        )

    def spoiled(self, document: dict, share: float) -> dict:
        """Return a copy of the document with random fields dropped, set to null or given the wrong type."""
        result = {}
        for name, value in document.items():
            random_value = self.rng.random()
            if random_value < share:
                result[name] = self.pick(WRONG_TYPE_VALUES)
            elif random_value < 3 * share:
                result[name] = None
            elif random_value >= 5 * share:
                result[name] = (
                    self.spoiled(value, share) if isinstance(value, dict) else value
                )
        return result

    def entry(self) -> object:
        return self.mostly(
            self.spoiled({"id": self.pick(PRODUCT_IDS[:-2])}, 0.03),
            None,
            5,
            '{"id":0}',
            [],
        )

    def product(self, product_id: int) -> dict:
        texts = (self.pick(TEXTS) for _ in range(9))
        document = {
            "id": self.mostly(product_id, *PRODUCT_IDS),
            "name": self.mostly("Kettle", *TEXTS, share=0.4),
            "price": self.mostly(self.pick(PRICES), 0, -1, 90),
            "list_price": self.mostly(120, 130.5),
            "original_price": 150,
            "description": self.mostly(next(texts), "long " * 14_000, share=0.03),
            "categories": {"id": 4, "name": next(texts), "is_leaf": True},
            "brand": {"name": "Acme"},
            "stock_item": {"qty": self.rng.randint(-1, 9)},
            "quantity_sold": self.rng.randint(0, 99),
            "current_seller": {
                "id": self.pick(SELLER_IDS),
                "link": next(texts),
                "logo": next(texts),
                "name": next(texts),
                "store_id": 2**63 - 1,
            },
        }
        extra_fields = [
            {"ID": 1},
            {"a b": {"c`d: <e>": {"f": [{"g": 1}], "": None}}},
            {"brand.name": 1},
            {"1x": {}},
        ]
        return self.spoiled(document | self.mostly({}, *extra_fields, share=0.3), 0.015)

    def review(self) -> object:
        author = {
            "name": self.pick(TEXTS),
            "full_name": self.pick(TEXTS),
            "region": self.pick(TEXTS),
        }
        document = {
            "id": self.rng.randint(560, 680),
            "customer_id": self.pick(CUSTOMER_IDS),
            "product_id": self.mostly(self.pick(PRODUCT_IDS), self.rng.randint(1, 50)),
            "seller": {"id": self.pick(SELLER_IDS)},
            "rating": self.rng.randint(0, 6),
            "thank_count": self.rng.randint(-1, 5),
            "created_at": self.pick(EPOCHS),
            "created_by": {
                "id": self.pick(CUSTOMER_IDS),
                **author,
                "created_time": self.pick(EPOCHS),
            },
        }
        return self.mostly(self.spoiled(document, 0.015), None, "text", share=0.04)

    def deliveries(self, requests: list[dict], make_body) -> list[dict]:
        """Generate up to three responses per request, some failed or duplicated. Later runs get lower fetch IDs."""
        rows = []
        for request in requests:
            for _ in range(self.mostly(self.pick([1, 2, 3]), 0)):
                body = json.dumps(
                    make_body(request),
                    ensure_ascii=self.pick([True, False]),
                    indent=self.pick([None, 1]),
                )
                malformed = [
                    None,
                    "",
                    " \n",
                    "<html>",
                    body[:-3],
                    body + " x",
                    body * 2,
                    f"[{body}]",
                    '{"code":404}',
                ]
                run_start = dt.datetime.combine(day(request["run"]), dt.time())
                row = request | {
                    "fetch_id": (RUNS - request["run"]) * 10_000 + len(rows),
                    "run_date": day(request["run"]),
                    "landed_at": run_start
                    + dt.timedelta(
                        minutes=self.pick([0, 10, 29, 360, 361, 370, 1440, 4000])
                    ),
                    "status_code": self.mostly(200, None, 404, 429, 500),
                    "body": self.mostly(body, *malformed, '{"data":{}}', share=0.15),
                }
                rows += [row] * self.mostly(1, 2)
        self.rng.shuffle(rows)
        return rows

    def pages(self, id_column: str, ids: list[int], make_record) -> list[dict]:
        def make_body(_request: dict) -> dict:
            paging = self.mostly(
                {
                    "last_page": self.mostly(
                        self.pick([1, 2, 3, 3, 4]), 0, "2", 2.0, None
                    )
                },
                None,
                3,
            )
            return {
                "data": [make_record() for _ in range(self.rng.randint(0, 5))],
                "paging": paging,
            }

        requests = [
            {"run": run, id_column: id_, "page": n}
            for run in range(RUNS)
            for id_ in ids
            for n in (1, 2, 3)
        ]
        return self.deliveries(requests, make_body)

    def product_responses(self) -> list[dict]:
        requests = [
            {"run": run, "product_id": id_}
            for run in range(RUNS)
            for id_ in PRODUCT_IDS[1:] * 2
        ]
        return self.deliveries(
            requests, lambda request: self.product(request["product_id"])
        )

    def price(self) -> float | None:
        return self.mostly(self.pick(PRICES), *INVALID_PRICES, share=0.2)

    def stored_dimensions(self) -> dict[str, list[dict]]:
        created_times = [
            dt.datetime(1970, 1, 1),
            dt.datetime(2024, 9, 30, 23, 59),
            dt.datetime(2024, 11, 1),
            None,
        ]
        date_rows = [
            {name: self.mostly(value, share=0.03) for name, value in row.items()}
            for row in self.days
        ]
        return {
            "stored_products": [
                {
                    "product_id": product_id,
                    "name": self.pick(TEXTS),
                    "price": self.price(),
                    "list_price": self.price(),
                    "original_price": self.price(),
                    "description": self.pick(TEXTS),
                    "category_id": self.pick([1, 1, 2, None]),
                    "brand_name": self.pick(TEXTS),
                    "category_name": self.pick(TEXTS),
                }
                for product_id in [*PRODUCT_IDS[:-4], *range(40, 52)]
            ],
            "stored_sellers": [
                {"seller_id": id_, "seller_name": self.pick(TEXTS)}
                for id_ in range(64, 73)
            ],
            "stored_customers": [
                {
                    "customer_id": id_,
                    "name": self.pick(TEXTS),
                    "region": self.pick(TEXTS),
                    "created_time": created_time,
                }
                for id_ in [*CUSTOMER_IDS[:-5], 5, 6]
                for created_time in [self.pick(created_times)]
            ],
            "stored_dates": [
                row | {"date_id": original_row["date_id"]}
                for row, original_row in zip(date_rows, self.days, strict=True)
                if self.mostly(True, False, share=0.04)
            ],
        }

    def stored_facts(self) -> dict[str, list[dict]]:
        date_ids = [row["date_id"] for row in self.days]
        prices = []
        for _ in range(900):
            days_ago = self.rng.randrange(45)
            price_row = {
                "product_id": self.mostly(self.pick(PRODUCT_IDS)),
                "price": self.price(),
                "list_price": self.price(),
                "original_price": self.price(),
                "stock_qty": self.pick([-1, 0, 0, 3, 8, 20, None]),
                "quantity_sold": self.mostly(
                    100 - 2 * days_ago + self.rng.randint(0, 3), None, 0
                ),
                "seller_id": self.mostly(self.pick(SELLER_IDS)),
                "date_id": self.mostly(date_ids[-1 - days_ago], share=0.03),
            }
            prices += [price_row] * self.mostly(1, 2)
        reviews = [
            {
                "review_id": review_id,
                "customer_id": self.mostly(self.pick(CUSTOMER_IDS)),
                "product_id": self.mostly(
                    self.pick(PRODUCT_IDS), None, self.rng.randint(1, 30)
                ),
                "seller_id": self.mostly(self.pick(SELLER_IDS), None, 99),
                "rating": self.mostly(self.rng.randint(1, 5), None, 0, 6),
                "thank_count": self.pick([None, -2, 0, 0, 1, 7]),
                "date_id": self.mostly(
                    self.pick(date_ids[5::31]), *date_ids, None, share=0.3
                ),
            }
            for review_id in range(-5, 600)
        ]
        return {"stored_prices": prices, "stored_reviews": reviews}
