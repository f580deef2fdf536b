"""Text helpers as native Column expressions.

HTML fragments in crawled cells are reduced to their text the way an HTML
parser's ``get_text`` would: tags removed without a separator, character
references decoded, then surrounding Unicode white space stripped.
"""

from __future__ import annotations

import html
import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts, as a Java regex class.
WHITESPACE_CHARS = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())
WS_CLASS_BODY = "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE_CHARS)
WS = "[" + WS_CLASS_BODY + "]"

# Named character references of HTML5 (from the standard library), without the
# trailing ';' in the key: "amp" -> "&".
_NAMED_REFERENCES = {name[:-1]: text for name, text in html.entities.html5.items() if name.endswith(";")}

# Names that HTML also accepts without the closing ';' (legacy references such as "&amp").
_LEGACY_NAMES = sorted((name for name in html.entities.html5 if not name.endswith(";")), key=lambda n: (-len(n), n))
_REF_PATTERN = (r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;|(?:"
                + "|".join(_LEGACY_NAMES) + "))")
# Inside a tag, quoted values may hold ">"; where quotes do not pair up, the tag ends at the first ">".
_IN_TAG = r"""(?:(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*>)"""
_TAG_PATTERN = "<" + _IN_TAG


def strip(col: Column) -> Column:
    """Unicode-aware trim, like Python's str.strip(): no-break spaces included."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def codepoint_to_text(cp: Column) -> Column:
    """One character from its code point; invalid points give U+FFFD.

    The point is written as four big-endian bytes and read back as UTF-32,
    which keeps the expression small.
    """
    valid = (cp > 0) & (cp <= 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    c = F.when(valid, cp).otherwise(F.lit(0xFFFD)).cast("long")
    return F.decode(F.unhex(F.lpad(F.hex(c), 8, "0")), "UTF-32")


# All named references as one delimited text: "\x01amp\x02&\x01lt\x02<...\x01". A single
# literal keeps plans small; a reference is found with instr and cut out.
_NAMED_TABLE = "\x01" + "\x01".join(f"{name}\x02{text}" for name, text in sorted(_NAMED_REFERENCES.items())) + "\x01"


def _named_reference(name: Column) -> Column:
    key = F.concat(F.lit("\x01"), name, F.lit("\x02"))
    table = F.lit(_NAMED_TABLE)
    pos = F.instr(table, key)
    value = F.substring_index(F.substring(table, pos + F.length(key), 1 << 30), "\x01", 1)
    return F.when(pos > 0, value)


# HTML reads the numbers 128 to 159 as Windows-1252 characters; the five that it leaves open stay.
_CONTROLS = "".join(map(chr, range(128, 160)))
_WINDOWS_TEXT = "".join(html.unescape(f"&#{n};") for n in range(128, 160))


def _decode_reference(ref: Column) -> Column:
    body = F.regexp_replace(F.substring(ref, 2, 1 << 30), ";$", "")
    is_hex = F.lower(F.substring(body, 1, 2)) == "#x"
    is_dec = F.substring(body, 1, 1) == "#"
    hex_cp = F.conv(F.substring(body, 3, 1 << 30), 16, 10).cast("long")
    dec_cp = F.substring(body, 2, 1 << 30).try_cast("long")
    named = _named_reference(body)
    # Numeric references ('#...' or '#x...') share one conversion; unreadable numbers give U+FFFD.
    cp = F.coalesce(F.when(is_hex, hex_cp).otherwise(dec_cp), F.lit(0x110000))
    return F.when(is_dec, F.translate(codepoint_to_text(cp), _CONTROLS, _WINDOWS_TEXT)).otherwise(F.coalesce(named, ref))


# Pieces of a text: a character reference, a run without '&', or a lone '&'. Scanning left to right,
# a reference is tried first at every '&'.
_PIECE_PATTERN = _REF_PATTERN + "|[^&]+|&"


def decode_entities(col: Column) -> Column:
    """Decode numeric and named character references such as ``&amp;`` or ``&#233;``.

    The text is cut into pieces by one cached regular expression (a split
    would compile its pattern again for every row); references are decoded,
    other pieces kept. Unknown names stay as written. Only rows containing
    ``&`` are cut.
    """
    pieces = F.regexp_extract_all(col, F.lit(_PIECE_PATTERN), 0)
    decoded = F.array_join(F.transform(pieces, lambda p: F.when(
        p.startswith("&") & (F.length(p) > 1), _decode_reference(p)).otherwise(p)), "")
    return F.when(col.contains("&"), decoded).otherwise(col)


def strip_html(col: Column) -> Column:
    """Text of an HTML fragment: tags dropped, references decoded, ends stripped; null -> ''."""
    text = F.regexp_replace(col, _TAG_PATTERN, "")
    return F.coalesce(strip(decode_entities(text)), F.lit(""))


_IMG_TAG = r"(?i)<img(?=[\s/>])" + _IN_TAG
_SRC_ATTR = r"""(?i)[\s/]src\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""


def first_img_src(col: Column) -> Column:
    """``src`` of the first ``<img>`` tag (tag and attribute in any case), decoded; '' when absent."""
    tag = F.regexp_extract(col, _IMG_TAG, 0)
    src = F.concat(F.regexp_extract(tag, _SRC_ATTR, 1), F.regexp_extract(tag, _SRC_ATTR, 2),
                   F.regexp_extract(tag, _SRC_ATTR, 3))
    return F.coalesce(decode_entities(src), F.lit(""))


def extract_img_src(col: Column) -> Column:
    """When the text holds a lower-case ``<img``, the first image's ``src``; otherwise ''."""
    return F.when(F.coalesce(col.contains("<img"), F.lit(False)), first_img_src(col)).otherwise(F.lit(""))


def resolve_engraving(col: Column) -> Column:
    """An engraving cell's image address when it holds one, else its text."""
    # The address is wrapped in a one-element array so the plan holds its expression once.
    src = F.try_element_at(F.filter(F.array(extract_img_src(col)), lambda v: v != ""), F.lit(1))
    return F.coalesce(src, strip_html(col))


def normalize_image_url(col: Column) -> Column:
    """Absolute image URL of an engraving cell, or null when it holds no image.

    A value already starting with ``http://`` or ``https://`` passes unchanged.
    Otherwise the first ``<img>``'s ``src``: ``//host`` gains ``https:``, a
    relative path gains ``https://`` after losing its leading slashes.
    """
    src = first_img_src(col)
    absolute = src.startswith("http://") | src.startswith("https://")
    from_src = (
        F.when(src == "", F.lit(None).cast("string"))
        .when(src.startswith("//"), F.concat(F.lit("https:"), src))
        .when(absolute, src)
        .otherwise(F.concat(F.lit("https://"), F.regexp_replace(src, "^/+", "")))
    )
    passes = col.startswith("http://") | col.startswith("https://")
    return F.when(col.isNull() | (col == ""), F.lit(None).cast("string")).when(passes, col).otherwise(from_src)


def alnum_lower(col: Column) -> Column:
    """Unicode letters and numbers of the text, lower-cased; everything else dropped."""
    return F.lower(F.regexp_replace(col, r"[^\p{L}\p{N}]", ""))
