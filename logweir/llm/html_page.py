"""Extract the visible text and metadata of an HTML page in a single linear-time pass."""

import html
import re
from dataclasses import dataclass, field

# A tag's attributes. An unclosed quote runs to the end of the page, as in a browser.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|template|noscript)(?=[\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,}")
_UNCOMMON_CHAR_REFERENCE = re.compile(r"&(?!amp;|lt;|gt;)")

# Elements that start a new line of text.
_BLOCK_TAGS = """
    address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th
    tr ul
""".split()
_LINE_BREAK_TAGS = {*_BLOCK_TAGS, *(f"/{name}" for name in _BLOCK_TAGS)}

# Maps each linking element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}


@dataclass
class Page:
    """A parsed page. ``links`` holds unresolved URLs with their element and any anchor text."""

    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)
    text: str = ""


def parse(markup: str) -> Page:
    """Parse any string as HTML. The text has one line per block, without scripts or styles."""
    page = Page()
    leading_text, *parts = _MARKUP.split(markup.replace("\0", "\ufffd"))
    # Collect the text between tags, marking each line break with a null character.
    fragments = [leading_text]
    anchor = None
    anchor_start = 0
    for hidden_tag, content, tag, attributes, trailing_text in zip(*[iter(parts)] * 5):
        tag = tag and tag.lower()
        if anchor and tag in ("a", "/a"):
            anchor["text"] = _normalise_whitespace(
                "".join(fragments[anchor_start:]).replace("\0", " ")
            )
            anchor = None
        if tag in _LINE_BREAK_TAGS:
            fragments.append("\0")
        elif tag in _LINK_ATTRIBUTES and (
            url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
        ):
            page.links.append(
                {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
            )
            if tag == "a":
                anchor = page.links[-1]
                anchor_start = len(fragments)
        elif tag == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif hidden_tag and hidden_tag.lower() == "title" and page.title is None:
            page.title = _normalise_whitespace(content)
        fragments.append(trailing_text)
    lines = [
        _normalise_whitespace(line) for line in "".join(fragments).split("\0") if line
    ]
    page.text = "\n".join(filter(None, lines))
    return page


def _parse_attributes(attribute_text: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(attribute_text))
    return {
        name.lower(): _unescape(double_quoted + single_quoted + unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


def _normalise_whitespace(text: str) -> str:
    text = _unescape(text)
    # The ASCII space is the only whitespace character that counts as printable.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _unescape(text: str) -> str:
    if "&" not in text:
        return text
    if not _UNCOMMON_CHAR_REFERENCE.search(text):
        return text.replace("&lt;", "<").replace("&gt;", ">").replace("&amp;", "&")
    # Replace overlong references first: Python rejects integer strings with thousands of digits.
    return html.unescape(_OVERLONG_CHAR_REFERENCE.sub("&#0", text))
