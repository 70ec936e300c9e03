"""Brute-force reference implementation that parses pages and cards one at a time using a full element tree."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from urllib.parse import unquote
from xml.etree.ElementTree import Element, SubElement

from tests.support.brute_merge import is_word, parse_integer
from tests.support.compare import group_rows
from tests.support.tables import Tables


class _TreeBuilder(HTMLParser):
    def __init__(self, html: str | None):
        super().__init__()
        self.path = [Element("page")]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "input", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        del self.path[depths[-1] if depths else len(self.path) :]
        self.handle_comment("")

    def handle_comment(self, data):
        SubElement(self.path[-1], "#break")

    def handle_data(self, data):
        parent = self.path[-1]
        if parent.tag not in ("script", "style"):
            node = (
                parent[-1]
                if len(parent) and parent[-1].tag == "#text"
                else SubElement(parent, "#text")
            )
            node.text = (node.text or "") + data


def _find_elements(
    roots: list[Element], tag: str = "*", classes: str = "", **attributes: str
) -> list[Element]:
    return [
        element
        for root in roots
        for element in root.iterfind(f".//{tag}")
        if set(classes.split()) <= set(element.get("class", "").split())
        and all(
            element.get(name.strip("_").replace("_", "-")) == value
            for name, value in attributes.items()
        )
    ]


def _get_first_text(matches: list[Element]) -> str | None:
    return (
        "".join(node.text.strip() for node in matches[0].iter("#text"))
        if matches
        else None
    )


def _get_first_href(matches: list[Element]) -> str | None:
    return matches[0].get("href") if matches else None


@cache
def _parse_html(html: str | None) -> list[Element]:
    return _TreeBuilder(html).path[:1]


def parse_cards(html: str | None, layout: str) -> list[dict]:
    if layout == "a":
        cards = [
            _parse_card_a([card])
            for card in _find_elements(_parse_html(html), "div", "result-item")
        ]
    else:
        items = _find_elements(_parse_html(html), "li") if layout == "b" else []
        cards = [
            _parse_card_b([item])
            for item in items
            if item.get("data-testid", "").startswith("listing-card-list-item")
        ]
    return [{"pos": pos, **card} for pos, card in enumerate(cards)]


def _parse_card_a(card: list[Element]) -> dict:
    return {
        "title": _get_first_text(_find_elements(card, classes="title-with-trim")),
        "price": _get_first_text(_find_elements(card, classes="price-amount")),
        "mileage": _get_first_text(_find_elements(card, classes="kms")),
        "proximity": _get_first_text(
            _find_elements(
                _find_elements(card, "div", "proximity")[:1], "span", "proximity-text"
            )
        ),
        "href": _get_first_href(_find_elements(card, "a", "inner-link")),
    }


def _parse_card_b(card: list[Element]) -> dict:
    return {
        "title": _get_first_text(_find_elements(card, "a", data_testid="listing-link")),
        "href": _get_first_href(_find_elements(card, "a", data_testid="listing-link")),
        "price": _get_first_text(
            _find_elements(card, "p", data_testid="autos-listing-price")
        ),
        "deal_text": _get_first_text(
            _find_elements(
                _find_elements(card, "div", class_="sc-eb45309b-0 bOFieq"), "span"
            )
        ),
        "province_city": _get_first_text(
            _find_elements(card, "p", data_testid="listing-location")
        ),
        "details": [
            _get_first_text([detail])
            for detail in _find_elements(
                card, "p", "sc-991ea11d-0 epsmyv sc-4b5a8895-2 eEvVV"
            )
        ],
    }


def get_latest_capture(captures: list[dict]) -> dict:
    return max(
        captures,
        key=lambda capture: (capture["fetched_at"], capture["capture_id"]),
        default={},
    )


def get_latest_successful_capture(captures: list[dict]) -> dict:
    return get_latest_capture(
        [capture for capture in captures if capture["status"] == 200]
    )


def extract_captured_cards(tables: Tables) -> list[dict]:
    successful_captures = [
        capture
        for capture in tables.records("result_pages")
        if capture["status"] == 200
    ]
    return [
        {**capture, **card}
        for capture in successful_captures
        for card in parse_cards(capture["html"], capture["layout"])
    ]


def get_searches_with_counts(tables: Tables) -> Iterator[dict]:
    captures_by_page = group_rows(
        tables.records("result_pages"), "search_id", "page_no"
    )
    for search in tables.rows("searches"):
        first_page = _parse_html(
            get_latest_capture(captures_by_page.get((search["search_id"], 1), [])).get(
                "html"
            )
        )
        search |= {
            "brand": search["brand"].lower(),
            "location": search["location"].lower(),
        }
        if search["layout"] == "a":
            count = _parse_unsigned_integer(
                (
                    _get_first_text(_find_elements(first_page, "span", "title-count"))
                    or ""
                ).replace(",", "")
            )
            yield {
                **search,
                "advertised": count,
                "total_pages": -(-(count or 1) // 100),
            }
        elif search["layout"] == "b":
            links = _find_elements(
                _find_elements(first_page, "li", data_testid="pagination-list-item"),
                "a",
                data_testid="pagination-link-item",
            )
            segments = (_get_first_href(links[-1:]) or "").split("/")[1:-1]
            page_numbers = [
                _parse_unsigned_integer(segment[5:])
                for segment in segments
                if segment.startswith("page-") and segment[5:].isdigit()
            ]
            yield {
                **search,
                "advertised": None,
                "total_pages": (
                    1
                    if not page_numbers or page_numbers[0] is None
                    else page_numbers[0]
                ),
            }


def extract_crawled_listings(tables: Tables, layout: str) -> list[dict]:
    catalog = tables.rows("model_catalog")
    searches = {
        search["search_id"]: search
        for search in get_searches_with_counts(tables)
        if search["layout"] == layout
    }
    return [
        normalize_card(
            {**searches[search_id], "page_no": page_no, **card}, layout, catalog
        )
        for (search_id, page_no), captures in sorted(
            group_rows(tables.records("result_pages"), "search_id", "page_no").items()
        )
        if search_id in searches and 1 <= page_no <= searches[search_id]["total_pages"]
        for card in parse_cards(
            get_latest_successful_capture(captures).get("html"), layout
        )
    ]


def normalize_card(card: dict, layout: str, catalog: list[dict]) -> dict:
    brand = card["brand"].lower()
    title = card["title"] or ""
    models = [
        entry["model"]
        for entry in sorted(catalog, key=lambda entry: entry["priority"])
        if entry["brand"] == brand
    ]
    year = _parse_unsigned_integer(title[:4]) if len(title) >= 4 else None
    fields = (_parse_fields_a if layout == "a" else _parse_fields_b)(
        card, title, year, models
    )
    null_defaults = dict.fromkeys(["transmission", "fuel", "deal_tag"])
    return {
        **null_defaults,
        **card,
        "brand": brand,
        "price": parse_integer(card["price"]),
        **fields,
    }


def _parse_fields_a(
    card: dict, title: str, year: int | None, models: list[str]
) -> dict:
    segments = (card["href"] or "").split("/")
    return {
        "mileage_km": parse_integer(card["mileage"]),
        "year": year or None,
        "model": next(
            (model for model in models if model.lower() in title.lower()), None
        ),
        "province_city": card["proximity"]
        or (", ".join(map(unquote, segments[-4:-2])) if segments[5:] else None),
        "link": (
            None if card["href"] is None else f"https://lot-a.example{card['href']}"
        ),
    }


def _parse_fields_b(
    card: dict, title: str, year: int | None, models: list[str]
) -> dict:
    has_year_prefix = year is not None and title[4:5].isspace()
    model_text = (
        (title[4:].lstrip().partition("\n")[0] if has_year_prefix else title)
        .partition("|")[0]
        .lower()
    )
    unmatched_details = [
        detail.lower() for detail in card["details"] or [] if detail is not None
    ]
    detail_values = []
    for keywords in ("km", "automatic manual", "gas diesel electric hybrid"):
        matches = [
            detail
            for detail in unmatched_details
            if any(keyword in detail for keyword in keywords.split())
        ]
        unmatched_details = [
            detail for detail in unmatched_details if detail not in matches
        ]
        detail_values.append(matches[-1].capitalize() if matches else None)
    tags = [
        tag
        for tag in ("Great", "Good", "Fair", "Overpriced")
        if tag.lower().removesuffix("priced") in (card["deal_text"] or "").lower()
    ]
    is_relative = card["href"] and card["href"][:4] != "http"
    return {
        "mileage_km": parse_integer(detail_values[0]),
        "transmission": detail_values[1],
        "fuel": detail_values[2],
        "year": year if has_year_prefix else None,
        "model": max(
            (model for model in models if _contains_model(model_text, model.lower())),
            key=len,
            default=None,
        ),
        "deal_tag": [*tags, "Unknown"][0],
        "link": f"https://lot-b.example{card['href']}" if is_relative else card["href"],
    }


def _contains_model(text: str, model: str) -> bool:
    in_word = [False, *map(is_word, text), False]
    boundaries = {
        index for index in range(len(text) + 1) if in_word[index] != in_word[index + 1]
    }
    return any(
        text.startswith(model, start) and start + len(model) in boundaries
        for start in boundaries
    )


def _parse_unsigned_integer(text: str) -> int | None:
    return parse_integer(text) if set(text) <= set(string.digits) else None
