"""Listing site definitions: URL templates and selectors for listing cards and pagination."""

from __future__ import annotations

from dataclasses import dataclass

from forecourt.functions.markup import ElementSelector, Field


@dataclass(frozen=True)
class Site:
    """Scraping config for a site. ``page_url`` is a template taking brand, location, page number and result offset.

    ``paging`` selects the total result count if ``page_size`` is set, otherwise the last pagination link.
    """

    layout: str
    host: str
    page_url: str
    cards: Field
    paging: Field
    page_size: int | None = None

    @property
    def origin(self) -> str:
        return f"https://{self.host}"


def _test_id(tag: str, value: str) -> ElementSelector:
    return ElementSelector(tag, equals=("data-testid", value))


SITE_A = Site(
    layout="a",
    host="lot-a.example",
    page_url="/cars/%1$s/?rcp=100&rcs=%4$s",
    page_size=100,
    paging=Field(ElementSelector("span", ("title-count",))),
    cards=Field(
        ElementSelector("div", ("result-item",)),
        pick="all",
        fields={
            "title": Field(ElementSelector(classes=("title-with-trim",))),
            "price": Field(ElementSelector(classes=("price-amount",))),
            "mileage": Field(ElementSelector(classes=("kms",))),
            "proximity": Field(
                ElementSelector("span", ("proximity-text",)),
                inside=ElementSelector("div", ("proximity",)),
                first_container=True,
            ),
            "href": Field(ElementSelector("a", ("inner-link",)), attribute="href"),
        },
    ),
)

_LISTING_LINK = _test_id("a", "listing-link")

SITE_B = Site(
    layout="b",
    host="lot-b.example",
    page_url="/cars/%2$s/%1$s/page-%3$s/?view=list",
    paging=Field(
        _test_id("a", "pagination-link-item"),
        attribute="href",
        pick="last",
        inside=_test_id("li", "pagination-list-item"),
    ),
    cards=Field(
        ElementSelector("li", starts_with=("data-testid", "listing-card-list-item")),
        pick="all",
        fields={
            "title": Field(_LISTING_LINK),
            "href": Field(_LISTING_LINK, attribute="href"),
            "price": Field(_test_id("p", "autos-listing-price")),
            "deal_text": Field(
                ElementSelector("span"),
                inside=ElementSelector("div", equals=("class", "sc-eb45309b-0 bOFieq")),
            ),
            "province_city": Field(_test_id("p", "listing-location")),
            "details": Field(
                ElementSelector(
                    "p", ("sc-991ea11d-0", "epsmyv", "sc-4b5a8895-2", "eEvVV")
                ),
                pick="all",
            ),
        },
    ),
)

SITES = (SITE_A, SITE_B)
