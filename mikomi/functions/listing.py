"""Features extracted from a shop's dining guide listing. Text is neither trimmed nor normalized."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mikomi.functions.parsing import parse_loose_date

# Japanese listing keywords for "open", "possible" and "not possible".
OPEN = "営業"
POSSIBLE = "可"
NOT_POSSIBLE = "不可"

# Maps each flag to its source text column.
FLAG_SOURCES = {
    "has_dinner": "dinner_info",
    "has_lunch": "lunch_info",
    "has_home_page": "home_page_url",
    "has_phone": "phone_num",
    "reservable": "reservation_possibility_info",
}


def listing_flags() -> dict[str, Column]:
    """Return the boolean flag expressions by name. A flag is false if its source text is null.

    ``reservable`` is also true for 予約不可 ("no reservations"), because 不可 contains 可;
    see :func:`is_strictly_reservable`.
    """
    return {
        "has_dinner": _flag_text("has_dinner").startswith(OPEN),
        "has_lunch": _flag_text("has_lunch").startswith(OPEN),
        "has_home_page": _flag_text("has_home_page") != "",
        "has_phone": _flag_text("has_phone").contains("-"),
        "reservable": _flag_text("reservable").contains(POSSIBLE),
    }


def is_strictly_reservable() -> Column:
    """Check that the reservation text contains ``POSSIBLE`` but not ``NOT_POSSIBLE``."""
    text = _flag_text("reservable")
    return text.contains(POSSIBLE) & ~text.contains(NOT_POSSIBLE)


def parse_opening_date() -> Column:
    """Parse the opening date, returning null if it is invalid."""
    return parse_loose_date(F.col("opening_date"))


def shop_age() -> Column:
    """Return sales year minus opening year; negative if the listed opening year is later."""
    return (F.col("sales_year") - F.year(parse_opening_date())).cast("double")


def max_party() -> Column:
    """Return the maximum reservation party size, falling back to the seat count."""
    return F.coalesce("max_num_people_for_reservation", "num_seats")


def _flag_text(flag: str) -> Column:
    return F.coalesce(FLAG_SOURCES[flag], F.lit(""))
