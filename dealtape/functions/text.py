"""String helpers shared by all message formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters and the space (U+0000 to U+0020).
TRIM_CHARS = "".join(map(chr, range(0x21)))

# XML escapes. The ampersand must come first to avoid double-escaping the others.
MARKUP_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}
WHITESPACE_ESCAPES = {"\t": "&#9;", "\n": "&#10;", "\r": "&#13;"}


def trim(text: Column | str) -> Column:
    """Strip spaces and control characters from both ends. Spark's `trim` only strips spaces."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def has_text(text: Column | str) -> Column:
    """Check whether the text is non-blank. Unlike a full trim, this only scans from the start."""
    return F.ltrim(text, F.lit(TRIM_CHARS)) != ""


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def substring_after(text: Column | str, delimiter: str) -> Column:
    """Return the text after the first `delimiter` character, or all of `text` if there is none."""
    return F.substr(text, F.instr(text, delimiter) + 1)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, used to avoid shuffling full payloads."""
    return F.unhex(F.sha2(text, 256))


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns and string literals."""
    return F.concat(*(F.lit(part) for part in parts))


def replace_each(text: Column | str, replacements: dict[str, str]) -> Column:
    """Apply literal replacements in order, which is much faster than `translate` or a regex."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape_markup(text: Column | str) -> Column:
    """Escape XML special characters."""
    return replace_each(text, MARKUP_ESCAPES)


def escape_controls(text: Column) -> Column:
    """Replace tab, LF and CR with character references and other control characters with U+FFFD."""
    return F.regexp_replace(
        replace_each(text, WHITESPACE_ESCAPES), r"[\x00-\x1f]", "\ufffd"
    )
