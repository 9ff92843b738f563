"""Strict JSON parsing."""

import json
import uuid

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, size, when

from stallbook.functions.once import bind

_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_json_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse the fields in `fields_ddl`, returning null unless the text is exactly one complete JSON object.

    `from_json` alone returns partial results for truncated input and ignores anything after the first
    value. To detect this, the text is wrapped in an array between two unguessable sentinels. Truncation,
    trailing content, or input that closes the array itself leaves a sentinel missing or misplaced.
    """
    sentinel = json.dumps({_SENTINEL_FIELD: True})
    envelope = from_json(
        concat(lit(f'{{"documents":[{sentinel},'), text, lit(f",{sentinel}]}}")),
        f"documents array<struct<{fields_ddl}, {_SENTINEL_FIELD} boolean>>, damage string",
        _STRICT_JSON_OPTIONS,
    )
    return bind(envelope, _extract_single_document)


def _extract_single_document(envelope: Column) -> Column:
    documents = envelope["documents"]
    has_sentinels = (
        (size(documents) == 3)
        & get(documents, 0)[_SENTINEL_FIELD]
        & get(documents, 2)[_SENTINEL_FIELD]
    )
    return when(
        has_sentinels & envelope["damage"].isNull(),
        get(documents, 1).dropFields(_SENTINEL_FIELD),
    )
