"""Text column functions: decoding, line splitting, edge trimming, blank tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every single character besides LF that Python treats as a line boundary: CR, VT, FF,
# the file/group/record separators, NEL, LINE SEPARATOR, PARAGRAPH SEPARATOR.
RARE_EOL = r"[\r\x0B\f\x1C-\x1E\x{0085}\x{2028}\x{2029}]"

# Leading or trailing white space as Python's str.strip() removes it:
# Unicode white space plus the four information separators.
EDGE_WS = r"(?U)^[\s\x1C-\x1F]+|[\s\x1C-\x1F]+\z"

# A cell made only of such white space (or nothing at all).
BLANK = r"(?U)^[\s\x1C-\x1F]*\z"


def decode_utf8(content: Column) -> Column:
    """Bytes to text; each invalid byte sequence becomes U+FFFD, never an error."""
    return F.make_valid_utf8(content.cast("string"))


def split_physical_lines(text: Column) -> Column:
    """Split on every line boundary; one final terminator adds no empty line.

    All boundaries become LF first, as splitting at one plain character needs no regular expression.
    """
    unix = F.regexp_replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), RARE_EOL, "\n")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(unix, r"\n\z", ""), "\n", -1)
    )


def strip_edges(c: Column) -> Column:
    return F.regexp_replace(c, F.lit(EDGE_WS), F.lit(""))


def is_blank(c: Column) -> Column:
    return c.rlike(BLANK)


def blank_to_empty(c: Column) -> Column:
    """Whitespace-only cells become ''; any other cell is kept exactly.

    Most cells begin with a visible ASCII character, which their place in the
    byte order tells without a regular expression.
    """
    visible = (c >= "!") & (c < "\x7F")
    return F.when(visible, c).when(is_blank(c), F.lit("")).otherwise(c)


def normalised_label(c: Column) -> Column:
    """Trimmed and lower-cased, for comparing labels such as ' mAx '."""
    return F.lower(strip_edges(c))


def base_name(name: Column) -> Column:
    """Text after the last slash of an object name."""
    return F.substring_index(name, "/", -1)
