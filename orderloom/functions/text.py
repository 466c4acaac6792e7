"""Parsing and formatting of order flags and free-text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, column

# Space, no-break space and three zero-width characters.
INVISIBLE_CHARS = " \u00a0\u200b\u200c\u200d"

# String representations of booleans sent by sales channels.
TRUE_WORDS = ("1", "on", "t", "tr", "tru", "true", "y", "ye", "yes")
FALSE_WORDS = ("0", "of", "off", "f", "fa", "fal", "fals", "false", "n", "no")


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def format_yes_no(flag: ColumnOrName, yes: str = "Ya", no: str = "Tidak") -> Column:
    """Format a boolean as yes/no text, in Indonesian by default. Null is treated as false."""
    return F.when(column(flag), yes).otherwise(no)


def has_booking(booking_no: ColumnOrName = "booking_no") -> Column:
    """Check for a non-empty express booking number. Whitespace-only values count as present."""
    return null_to_empty(booking_no) != ""


def order_no(salesorder_no: ColumnOrName = "salesorder_no") -> Column:
    """Strip the channel prefix, up to and including the first dash, if there is one."""
    return F.substr(salesorder_no, F.instr(salesorder_no, "-") + 1)


def clean_note(note: ColumnOrName = "note") -> Column:
    """Trim invisible characters, then collapse runs of them and other whitespace to one space."""
    return F.regexp_replace(
        F.btrim(note, F.lit(INVISIBLE_CHARS)), f"[{INVISIBLE_CHARS}\\t-\\r]+", " "
    )


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a boolean, ignoring case and surrounding spaces; null if unrecognized."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized.isin(*TRUE_WORDS), True).when(
        normalized.isin(*FALSE_WORDS), False
    )


def dropshipper_name(
    dropshipper: ColumnOrName = "dropshipper",
    is_dropshipper: ColumnOrName = "is_dropshipper",
    contact_name: ColumnOrName = "contact_name",
) -> Column:
    """Return the sender: the buyer if registered as a dropshipper, else the order's dropshipper."""
    return F.when(column(is_dropshipper), column(contact_name)).otherwise(
        null_to_empty(dropshipper)
    )
