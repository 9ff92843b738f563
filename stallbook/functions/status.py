"""Listing status normalization and predicates."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, try_element_at

from stallbook.functions.text import folded, is_blank

STATUSES = ("draft", "listed", "sold", "returned", "archived")

# Maps marketplace status aliases to canonical statuses.
STATUS_SYNONYMS = {
    "active": "listed",
    "live": "listed",
    "unsold": "archived",
    "ended": "archived",
    "completed": "archived",
    "return": "returned",
}


def normalized_status(text: Column | str) -> Column:
    """Trim and lowercase a status, then map it to its canonical value. Unknown values and nulls pass through."""
    status = folded(text)
    synonyms = map_from_arrays(
        lit(list(STATUS_SYNONYMS)), lit(list(STATUS_SYNONYMS.values()))
    )
    return coalesce(try_element_at(synonyms, status), status)


def has_status(*statuses: str) -> Column:
    """Check whether a listing's stored status exactly matches one of `statuses`."""
    return col("status").isin(*statuses)


def has_no_sale() -> Column:
    """Check whether a listing has neither a sale date nor a nonzero sale price. Never returns null."""
    return is_blank("sold_date") & (coalesce("sold_price", lit(0.0)) == 0)
