"""Default report parameters."""

from datetime import date

from orderloom.functions.stores import BrandRule
from orderloom.operators.selection import Scope

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 12, 31)

SCOPE = Scope(date_from=FIRST_DAY, date_to=LAST_DAY, as_of=LAST_DAY)

BRANDS = BrandRule({"lunavo": "lunavo"})
