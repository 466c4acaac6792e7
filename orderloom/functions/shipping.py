"""Address and courier fields for shipping labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName

# Sales channels whose labels must omit the street, or show only the street.
SOURCE_WITHOUT_STREET = 0
SOURCE_WITH_STREET_ONLY = 64

# Substrings of a shipping service name that indicate instant delivery.
INSTANT_MARKERS = ("sameday", "int")


def full_address() -> Column:
    """Format the label address from the order and contact address columns.

    Null order fields fall back to the contact's. Fields the channel disallows become empty
    strings, so the spaces between fields remain. Whitespace is not trimmed.
    """

    def get_field(name: str, prefix: str = "") -> Column:
        return F.concat(F.lit(prefix), F.coalesce(f"shipping_{name}", f"s_{name}"))

    source = F.col("source")
    street = F.when(source == SOURCE_WITHOUT_STREET, "").otherwise(get_field("address"))
    mask_if_street_only = F.when(source == SOURCE_WITH_STREET_ONLY, "").otherwise
    region_fields = [
        get_field("city"),
        get_field("province", ", "),
        get_field("post_code", ", "),
    ]
    return F.concat_ws(
        " ",
        F.concat_ws(" ", street, mask_if_street_only(get_field("area", ", "))),
        F.concat_ws(" ", *map(mask_if_street_only, region_fields)),
        mask_if_street_only(F.col("shipping_country")),
    )


def tracking(*, header_first: bool) -> Column:
    """Return the line's tracking number, falling back to its ticket number.

    With ``header_first``, the order header's tracking number takes precedence over both.
    """
    line_cols = ["tracking_no", "ticket_no"]
    return (
        F.coalesce("tracking_number", *line_cols)
        if header_first
        else F.coalesce(*line_cols)
    )


def instant_flag(shipping_service: ColumnOrName = "shipping_service") -> Column:
    """Return 1 if the service name contains an instant marker (case-insensitive), else 0."""
    return F.when(
        F.lower(shipping_service).rlike("|".join(INSTANT_MARKERS)), 1
    ).otherwise(0)


def district_label(district_cd: ColumnOrName, *fallback_codes: ColumnOrName) -> Column:
    """Return the district code, else the joined non-null fallbacks (e.g. 'JKT- 04'), else ''."""
    return F.coalesce(district_cd, F.concat_ws("- ", *fallback_codes))
