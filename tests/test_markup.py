"""Tests that only tags that could match a selector are parsed, using synthetic HTML."""

from forecourt.functions import markup
from forecourt.functions.markup import ElementSelector, Field


def test_prefilter_skips_irrelevant_tags_and_handles_entities_and_self_closing_tags(
    monkeypatch,
):
    match_calls = []
    original_matches = ElementSelector.matches
    monkeypatch.setattr(
        ElementSelector,
        "matches",
        lambda *args: match_calls.append(args) or original_matches(*args),
    )
    monkeypatch.setattr(markup, "parse_each", lambda html, parse, _: parse(html))
    img_tags = "".join(f'<img src="/{index}.jpg">' for index in range(100))
    page = f'{img_tags}<i class="kms">1<i id="x"/> km</i>!<i class="k&#109;s">2</i><i title="kms">3</i>'
    assert markup.extract_fields(
        page, {"kms": Field(ElementSelector(classes=("kms",)), pick="all")}
    ) == {"kms": ["1km", "2"]}
    assert len(match_calls) == 3
