"""Small edge-case tables with nulls, duplicates, ties, skewed keys, unusual Unicode and malformed HTML.

All data is synthetic, including the deliberately corrupted pages and files.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from html import escape
from random import Random

START = datetime(2025, 1, 26, 23, 0, tzinfo=UTC)
INT64_MAX = 2**63 - 1

CATALOG = {
    "velmora": [
        "Arlo",
        "Arlo R",
        "LO",
        "Sevessa",
        "Sevessa+",
        "é-Arlo",
        "JW.7",
        "1850",
        "Arede (2009+)",
        "+Go",
        "A|B",
    ],
    "émerac": ["Grand Rosondo", "Rosondo", "TN-4", "TN-40", "Ärlo"],
}
BRANDS = [
    "velmora",
    "velmora",
    "VELMORA",
    "émerac",
    "Émerac",
    "",
    "a/b=c %",
    "unlisted",
]
TITLES = [
    None,
    "",
    " \t",
    "!!!",
    "2016 Velmora Arlo R",
    " 2016  VELMORA ARLO-R! ",
    "2016 Velmora ArloR",
    "2016\xa0Ｖｅｌｍｏｒａ Arlo R\x1f",
    "2016Velmora Sevessa+ Sport",
    "2016 Sevessa+Sport | Arlo",
    "0000 \n\n Hatch\nArlo R",
    "Hatch\nArlo R x+Go",
    "1850 JWx7 JW.7 low km",
    "2020 É-ARLO ﬁne ½ ™ 🚗",
    "2020 e\N{COMBINING ACUTE ACCENT}-Arlo_2",
    "2019 Émerac Grand Rosondo TN-40",
    '2019 ÄRLO "18\\" [x], {y}',
    "٢٠١٩ Rosondo A|B",
    "2018 " + "very long " * 400 + "Sevessa",
]
PRICE_TEXTS = [
    None,
    "",
    "$18,995",
    "$18,995.00",
    "-$500",
    "Call",
    "$9,000 $8,500",
    "9" * 21,
    str(INT64_MAX),
    "٣5",
]
PLACES = [
    None,
    "",
    " - ",
    "Unknown",
    "pelbrook, om",
    "PELBROOK / ostermark / norvalia",
    "\xa0St. Orvan's - OM ",
    "belwick-sur-lac, br",
    "l'île  3rd|, ,x",
    ",,ΟΔΟΣ 東京a",
    "e\N{COMBINING ACUTE ACCENT}t\nb",
]
HREFS = [
    None,
    "",
    "/a/v/m/moose%20jaw/sk/1/",
    "/a/v/m/a+b%/%ff%C3%A9%4/2/",
    "/a/v/3/",
    "/////",
    "http://x/1",
    "HTTP://x",
]
DETAILS = [
    None,
    "",
    "90,000 KM",
    "Electric 380 km range",
    "6-Speed MANUAL",
    "automatic",
    "Plug-In Hybrid",
    "Gas",
    "CVT",
]
LINKS = [
    None,
    "",
    " ",
    "\xa0",
    " https://x/1 ",
    "https://x/1\t",
    "https://x/１",
    "https://x/1?y",
    "HTTPS://X/1",
]
JSON_VALUES = [
    *(
        "null",
        "true",
        "false",
        "0",
        "-0.0",
        "0e5",
        '"0"',
        '""',
        '" "',
        "[]",
        "{}",
        "[0]",
    ),
    *("2016", "2016.0", "18995.00", "12345678.5", "1e3", "-500", "9" * 25),
    *(
        '"-$500"',
        '"12-3"',
        '" 9995.00 "',
        '"1,200"',
        '"+.5e1"',
        '"NaN"',
        '"12f"',
        '"false"',
        '"[]"',
    ),
    '{"z": [1.50, "tr\\u00e8s\\n"], "a": {"k": null}}',
]
MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        '"text"',
        '{"listings": [{"title": "cut',
        '{"listings": []} trailing',
    ),
    *("{'listings': []}", '{"listings": [NaN]}', '{"listings": [1,]}', "[" * 100_000),
    *(
        '{"brand": "only-header", "location": 7}',
        '{"listings": {"a": 1}}',
        '{"Listings": []}',
    ),
    *(
        '{"listings": [], "total_number": 0.0}',
        '{"listings": [{}], "total_number": "1"}',
        '{"listings": [1], "listings": 2}',
    ),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    searches = _generate_searches(rng)
    return {
        "model_catalog": [
            {"brand": brand, "model": model, "priority": priority}
            for brand, models in CATALOG.items()
            for priority, model in reversed(list(enumerate(models)))
        ],
        "searches": searches,
        "result_pages": _with_duplicates(rng, _generate_captures(rng, searches)),
        "cards_a": _generate_cards(rng),
        "cards_b": _generate_cards(rng),
        "feed_files": _generate_feed_files(rng),
        "feed_listings": _with_duplicates(rng, _generate_feed_listings(rng)),
        "market_listings": _generate_market_listings(rng),
        "price_requests": _with_duplicates(rng, _generate_price_requests(rng)),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    duplicated_rows = (
        rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 5)
    )
    return rng.sample(duplicated_rows, len(duplicated_rows))


def _generate_searches(rng: Random) -> list[dict]:
    return [
        {
            "search_id": search_id,
            "layout": "abababc"[search_id % 7],
            "brand": rng.choice(BRANDS),
            "location": rng.choice(["Norvalia", " île Verdane", "", "%s"]),
            "started_at": START + timedelta(days=search_id),
        }
        for search_id in range(28)
    ]


def _generate_captures(rng: Random, searches: list[dict]) -> list[dict]:
    unknown_search = {**searches[0], "search_id": 999}
    return [
        {
            **search,
            "capture_id": capture_id,
            "page_no": rng.choice([0, 1, 1, 1, 2, 2, 3, 9]),
            "status": rng.choice([200] * 7 + [203, 429, 500, None]),
            "fetched_at": search["started_at"]
            + timedelta(minutes=rng.choice([-1, 0, 30, 60, 61])),
            "html": _generate_page(rng, search["layout"]),
        }
        for capture_id, search in enumerate(
            rng.choices([*searches[:-3], unknown_search], k=170)
        )
    ]


def _generate_page(rng: Random, layout: str) -> str | None:
    def sample_text(values: list) -> str:
        return escape(rng.choice(values) or "")

    def join_random_subset(*parts: str) -> str:
        return "".join(part for part in parts if rng.random() < 0.8)

    def generate_card_a() -> str:
        opening_tag = rng.choice(
            [
                '<div class="result-item">',
                "<DIV data-x='a > b' CLASS=result-item>",
                '<div class="Result-item">',
            ]
        )
        return opening_tag + join_random_subset(
            f'<a class="x inner-link" href="{sample_text(HREFS)}"><img src=x.jpg>',
            f'<h2 class="title-with-trim"> {sample_text(TITLES)} <!-- gone --> &nbsp;<b>1 < 2</b></i></h2></a>',
            f'<span class="price-amount">{sample_text(PRICE_TEXTS)}</span><s class="price-amount">$1</s><br/>',
            '<span class="kms"><b>Odometer</b> 90,000 km<script>"</span>"</script>',
            rng.choice(
                ["", "", '<div class="proximity"></div>', '<div class="proximity"/>']
            ),
            f'<div class="proximity"><p><span class="proximity-text">{sample_text(PLACES)}</span></div>',
            "</div>",
        )

    def generate_card_b() -> str:
        details = (
            f'<li><p class="eEvVV x sc-4b5a8895-2 epsmyv sc-991ea11d-0">{sample_text(DETAILS)}</li>'
            for _ in range(3)
        )
        return '<li data-testid="listing-card-list-item-1">' + join_random_subset(
            rng.choice(["", "", "", '<a data-testid="listing-link" href>first</a>']),
            f'<a data-testid="listing-link" href="{sample_text(HREFS)}">{sample_text(TITLES)}</a>',
            f"<p data-testid='autos-listing-price'>{sample_text(PRICE_TEXTS)}</p>",
            '<div class="sc-eb45309b-0 bOFieq faded"><span>Fair</span></div>',
            '<div class="sc-eb45309b-0 bOFieq"><i><span>Good &amp; great</span></i></div>',
            f'<p data-testid="listing-location">{sample_text(PLACES)}</P >',
            f'<ul>{"".join(details)}<p class="epsmyv">5 km</p></ul>',
            "</li>",
        )

    def generate_page_link() -> str:
        href = rng.choice(
            [
                "/page-2/",
                "/x/page-3/page-9/",
                "/page-0/",
                "/page-x/",
                f"/page-{'9' * 20}/",
            ]
        )
        return f'<li data-testid="pagination-list-item"><a data-testid="pagination-link-item" href="{href}">n</a></li>'

    count = rng.choice(
        ["0", "100", "101", " 2,50\n", "many", "-5", "9" * 20, "250,100"]
    )
    page = "<!DOCTYPE html><style>a>b{}</style><main>" + join_random_subset(
        '<!-- <div class="result-item"></div> --><SCRIPT>x="<div class=result-item>"</SCRIPT>',
        f'<span class="title-count">{count}</span>',
        *(
            (generate_card_b if layout == "b" else generate_card_a)()
            for _ in range(rng.randrange(5))
        ),
        "</main>",
        generate_page_link(),
        generate_page_link(),
        '<a data-testid="pagination-link-item" href="/page-77/">outside</a>',
    )
    return rng.choice([page] * 8 + [None, page[: page.rindex("<", 0, len(page) // 2)]])


def _generate_cards(rng: Random) -> list[dict]:
    return [
        {
            "card_id": card_id,
            "brand": rng.choice(BRANDS),
            "seen_at": START + timedelta(days=rng.randrange(3)),
            "title": rng.choice(TITLES),
            "price": rng.choice(PRICE_TEXTS),
            "mileage": rng.choice([None, "", "0 km", "Odometer90,000 km"]),
            "proximity": rng.choice([None, None, "", *PLACES[:5]]),
            "href": rng.choice([*HREFS, *[f"/v/{card_id}"] * 4]),
            "deal_text": rng.choice(
                [None, "", "Good, not GREAT", "Fairly good", "FAIR", "Discover", "New"]
            ),
            "province_city": rng.choice(PLACES),
            "details": (
                rng.choices(DETAILS, k=rng.randrange(5)) if card_id % 9 else None
            ),
        }
        for card_id in range(250)
    ]


def _generate_feed_files(rng: Random) -> list[dict]:
    typical_values = {
        **dict.fromkeys(["title", "name"], TITLES[:-1]),
        **dict.fromkeys(["price", "year", "mileage_km", "mileage"], [2016, "2017"]),
        **dict.fromkeys(["province_city", "location", "city"], PLACES),
        **dict.fromkeys(["link", "url"], LINKS),
        **dict.fromkeys(
            ["model", "fuel", "transmission", "deal_tag", "Title", 'é."q"', ""],
            ["Gas", "", " Ａrlo]", "\x00"],
        ),
    }

    def generate_listing() -> str:
        keys = rng.choices(list(typical_values), k=rng.choice([0, 3, 12, 40]))
        values = (
            (
                json.dumps(rng.choice(typical_values[key]))
                if rng.random() < 0.6
                else rng.choice(JSON_VALUES)
            )
            for key in keys
        )
        return (
            "{"
            + ", ".join(
                f"{json.dumps(key)}: {value}" for key, value in zip(keys, values)
            )
            + "}"
        )

    def generate_body() -> str:
        items = [
            generate_listing() if rng.random() < 0.9 else rng.choice(JSON_VALUES)
            for _ in range(rng.randrange(25))
        ]
        header = {
            key: rng.choice([None, "", 5, "Velmora", "île"])
            for key in ("brand", "location", "source")
        }
        header["total_number"] = len(items) + rng.choice([0, 0, 1])
        return (
            json.dumps(header)[:-1] + ',\n"listings": [\n' + ",\n".join(items) + "]}\n"
        )

    bodies = [generate_body() for _ in range(25)]
    bodies += bodies[:6] * 3 + MALFORMED_BODIES * 2
    return [
        {
            "file_id": index * 700 - 9000,
            "batch_id": rng.choice([1, 1, 1, 2, 3, 100 + index]),
            "source_rank": rng.randrange(3),
            "feed": rng.choice(["lot-a", "dealers"]),
            "written_at": START + timedelta(hours=index),
            "body": body,
        }
        for index, body in enumerate(rng.sample(bodies, len(bodies)))
    ]


def _generate_car_attributes(rng: Random) -> dict:
    return {
        "brand": rng.choice([None, "Unknown", " Velmora", *BRANDS, *["velmora"] * 8]),
        "model": rng.choice([None, "", " Ａrlo", "arlo ", "Sevessa", *["Arlo"] * 6]),
        "title": rng.choice(TITLES),
        "fuel": rng.choice([None, "", "Gas", "gas", "Diesel"]),
        "transmission": rng.choice([None, "Manual", "Automatic"]),
        "deal_tag": rng.choice([None, "Unknown", "Good"]),
        "province_city": rng.choice(PLACES),
    }


def _generate_feed_listings(rng: Random) -> list[dict]:
    def generate_record(record_id: int) -> dict:
        source_rank = rng.randrange(3)
        seen_at = START + timedelta(
            hours=rng.choice([0, 1, 240, 480, 721, 1500]),
            seconds=rng.choice([0, 0, 5, 700]),
        )
        return {
            **_generate_car_attributes(rng),
            "record_id": record_id,
            "source_rank": source_rank,
            "source": ["lot-a.example", "lot-b.example", "Dealers"][source_rank],
            "seen_at": seen_at,
            "loaded_at": seen_at + timedelta(days=rng.choice([0, 0, 12])),
            "price": rng.choice(
                [
                    None,
                    0,
                    -500,
                    INT64_MAX,
                    9500,
                    10_000,
                    10_000,
                    10_500,
                    10_000 + 10 * record_id,
                ]
            ),
            "mileage_km": rng.choice([None, 0, -1, 70_000, 70_000, 70_000, 80_000]),
            "year": rng.choice([None, 0, 2016, 2016, 2016]),
            "link": rng.choice(
                ["https://x/hot", rng.choice(LINKS), f"https://x/{rng.randrange(90)}"]
            ),
        }

    untitled_record = {
        **generate_record(-999),
        "source": "silent.example",
        "title": None,
    }
    return [*map(generate_record, rng.sample(range(-50, 650), 700)), untitled_record]


def _generate_market_listings(rng: Random) -> list[dict]:
    def generate_listing(listing_id: int) -> dict:
        year = rng.randrange(2012, 2020)
        mileage = rng.randrange(40) * 2500
        price = round((year - 2005) * 2000 - mileage / 20 + rng.gauss(0, 900), -2)
        return {
            **_generate_car_attributes(rng),
            "listing_id": listing_id,
            "listed_at": START + timedelta(hours=rng.choice([0, 1, 121, 900, 1500])),
            "source": rng.choice(["lot-a.example", "lot-b.example"]),
            "price": rng.choice(
                [None, 0, 1, -500, 499, 500, 2_000_000, *[int(price)] * 40]
            ),
            "mileage_km": rng.choice([None, -1, 0, 1_000_001, *[mileage] * 20]),
            "year": rng.choice([None, 1850, 2026, 3850, *[year] * 20]),
        }

    rare_model_rows = [
        {**generate_listing(1000 + index), "model": f"{'zＺ🚗'[index % 3]}{index}"}
        for index in range(60)
    ]
    collinear_rows = [
        {
            **generate_listing(2000 + age),
            "brand": "line",
            "model": "x",
            "year": 2020 - age,
            "mileage_km": 7919 * age,
            "price": 900 + age,
        }
        for age in range(7)
    ]
    zero_variance_rows = [
        {**collinear_rows[0], "listing_id": 3000 + index, "model": "same"}
        for index in range(7)
    ]
    return [
        *map(generate_listing, range(900)),
        *rare_model_rows,
        *collinear_rows,
        *zero_variance_rows,
    ]


def _generate_price_requests(rng: Random) -> list[dict]:
    return [
        {
            **_generate_car_attributes(rng),
            "request_id": request_id,
            "requested_at": START,
            "fuel": rng.choice([None, "", "Gas", " GAS ", "steam"]),
            "year": rng.choice(
                [None, float("nan"), 16.0, -0.5, 2016.9, 2015.0, 2015.0, 2022.0]
            ),
            "mileage": rng.choice(
                [
                    None,
                    float("inf"),
                    -0.5,
                    1e15,
                    41_250.0,
                    19_999.5,
                    rng.uniform(0, 120_000),
                ]
            ),
        }
        for request_id in range(200)
    ]
