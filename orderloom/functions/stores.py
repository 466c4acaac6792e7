"""Sender fields for shipping labels."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName
from orderloom.functions.json_text import json_text
from orderloom.functions.text import null_to_empty

BADGE_LENGTH = 3


@dataclass(frozen=True)
class BrandRule:
    """Map store names to brands by case-insensitive substring, using the first matching entry."""

    brands: Mapping[str, str] = field(default_factory=dict)
    otherwise: str = "other"

    def brand(self, store_name: ColumnOrName) -> Column:
        name = F.lower(store_name)
        matches = [
            F.when(name.contains(key.lower()), brand)
            for key, brand in self.brands.items()
        ]
        return F.coalesce(*matches, F.lit(self.otherwise))


def store_badge(store_name: ColumnOrName) -> Column:
    """Return the store name prefix, printed where there is no room for a logo."""
    return F.substring(store_name, 1, BADGE_LENGTH)


def store_address(
    address: ColumnOrName, settings_json: ColumnOrName, key_prefix: str = ""
) -> Column:
    """Return the store address, or if null, the street from its 'Name - Street' pickup address."""
    pickup_address = json_text(
        settings_json, f"{key_prefix}default_pickup_address", "address"
    )
    return F.coalesce(address, F.split_part(pickup_address, F.lit(" - "), F.lit(2)))


def store_logo(logos: ColumnOrName) -> Column:
    """Return the first logo's thumbnail, or '' if there is none."""
    return null_to_empty(json_text(F.get(logos, 0), "thumbnail"))
