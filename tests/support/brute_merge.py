"""Brute-force, row-by-row reference implementations of cleaning, feed parsing and deduplication."""

from __future__ import annotations

import json
import string
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter

from tests.support.compare import group_rows
from tests.support.tables import Tables

feed_sort_key = itemgetter("source_rank", "seen_at", "record_id")
file_sort_key = itemgetter("source_rank", "file_id")


def is_word(character: str) -> bool:
    return character == "_" or unicodedata.category(character)[0] in "LN"


def parse_integer(text: str | None, allowed_chars: str = string.digits) -> int | None:
    numeric_text = "".join(
        character for character in text or "" if character in allowed_chars
    )
    return (
        int(numeric_text)
        if numeric_text.removeprefix("-").isdigit()
        and -(2**63) <= int(numeric_text) < 2**63
        else None
    )


def tidy_text(text: str | None) -> str | None:
    return unicodedata.normalize("NFKC", (text or "").strip()) or None


def tidy_place(place: str | None) -> str | None:
    parts = filter(
        None,
        map(str.strip, (place or "").translate(str.maketrans("/|-", ",,,")).split(",")),
    )
    return ", ".join(list(parts)[:2]).title() or None


def add_dedup_keys(row: dict) -> dict:
    """Return the row with its title key and fingerprint added. The title must already be cleaned."""
    words = (
        "".join(filter(is_word, word)) for word in (row["title"] or "").lower().split()
    )
    title_key = " ".join(filter(None, words))
    return {
        **row,
        "title_key": title_key,
        "fingerprint": "|".join(
            str(part or "") for part in (title_key, row["year"], row["price"])
        ),
    }


def cleaned(row: dict) -> dict:
    text_fields = {name: tidy_text(row[name]) for name in ("title", "model", "link")}
    return add_dedup_keys(
        {
            **row,
            **text_fields,
            "mileage_km": row["mileage_km"] or None,
            "province_city": tidy_place(row["province_city"]),
        }
    )


def clean_records(tables: Tables) -> list[dict]:
    return sorted(map(cleaned, tables.records("feed_listings")), key=feed_sort_key)


def deduplicate_by(sorted_rows: list[dict], column: str) -> list[dict]:
    """Keep the first row for each value of ``column``, plus all rows where it is null."""
    first_by_key = {row[column]: row for row in reversed(sorted_rows)}
    return [
        row
        for row in sorted_rows
        if row[column] is None or first_by_key[row[column]] is row
    ]


def deduplicate_listings(sorted_rows: Iterable[dict]) -> list[dict]:
    return deduplicate_by(deduplicate_by(list(sorted_rows), "link"), "fingerprint")


def find_connected_components(
    ids: Iterable[int], groups: Iterable[list[int]]
) -> dict[int, frozenset[int]]:
    """Map each ID to its connected component, treating IDs in the same group as connected."""
    components = {node_id: frozenset([node_id]) for node_id in ids}
    for group in groups:
        for left, right in pairwise(group):
            if right not in components[left]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components


@dataclass(frozen=True)
class JsonNumber:
    text: str

    def __bool__(self) -> bool:
        return float(self.text) != 0


JSON_TYPES = {
    str: "string",
    JsonNumber: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def dump_json(value: object) -> str:
    marked_json = json.dumps(
        value,
        ensure_ascii=False,
        separators=(",", ":"),
        default=lambda number: f"«{number.text}»",
    )
    return marked_json.replace('"«', "").replace('»"', "")


def scalar(value: object) -> str | None:
    return (
        value.text
        if isinstance(value, JsonNumber)
        else value if isinstance(value, str) else None
    )


def load_json(text: str) -> object:
    return json.loads(
        text, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
    )


def parse_feed_files(tables: Tables) -> Iterator[dict]:
    for file in sorted(tables.rows("feed_files"), key=file_sort_key):
        try:
            document = load_json(file["body"] or "")
            parse_error = None if isinstance(document, dict) else "not_object"
        except (ValueError, RecursionError):
            parse_error = "bad_json" if file["body"] else "empty"
        header = {} if parse_error else document
        items = (
            header.get("listings") if isinstance(header.get("listings"), list) else None
        )
        text_fields = {
            key: value
            for key, value in header.items()
            if value and isinstance(value, str)
        }
        yield file | {
            "header": header,
            "items": items,
            "problem": parse_error or ("no_listings" if items is None else None),
            "brand": text_fields.get("brand"),
            "location": text_fields.get("location"),
            "source": text_fields.get("source", file["feed"]),
        }


def extract_file_listings(tables: Tables) -> list[dict]:
    return [
        add_dedup_keys({**file, "pos": pos, "item": item, **_normalize_listing(item)})
        for file in parse_feed_files(tables)
        for pos, item in enumerate(file["items"] or [])
        if isinstance(item, dict)
    ]


def _normalize_listing(item: dict) -> dict:
    def coalesce_text(*keys: str | None) -> str | None:
        value = next(filter(None, map(item.get, keys)), item.get(keys[-1]))
        return (
            str(json.loads(value.text))
            if isinstance(value, JsonNumber)
            else scalar(value)
        )

    signed_int_chars = string.digits + "-"
    mapped_keys = "title price mileage_km mileage year model province_city location link url".split()
    return {
        "title": tidy_text(coalesce_text("title", "name", None)),
        "price": parse_integer(coalesce_text("price"), signed_int_chars),
        "mileage_km": parse_integer(
            coalesce_text("mileage_km", "mileage"), signed_int_chars
        ),
        "year": parse_integer(coalesce_text("year"), signed_int_chars),
        "model": tidy_text(coalesce_text("model", None)),
        "province_city": tidy_place(
            coalesce_text("province_city", "location", "city", None)
        ),
        "link": tidy_text(coalesce_text("link", "url")),
        "extra": {key: value for key, value in item.items() if key not in mapped_keys},
    }


def get_batch_headers(tables: Tables) -> dict[int, dict]:
    return {
        batch_id: {"batch_id": batch_id}
        | {
            key: next(filter(None, (file[key] for file in files)), None)
            for key in ("brand", "location")
        }
        for (batch_id,), files in group_rows(
            parse_feed_files(tables), "batch_id"
        ).items()
    }


def merge_feed_files(tables: Tables) -> list[dict]:
    headers = get_batch_headers(tables)
    return [
        {
            **row,
            **headers[batch_id],
            "merged_pos": merged_pos,
            "extra_keys": len(row["extra"]),
        }
        for (batch_id,), rows in group_rows(
            extract_file_listings(tables), "batch_id"
        ).items()
        for merged_pos, row in enumerate(deduplicate_listings(rows))
    ]
