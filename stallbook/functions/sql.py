"""DuckDB SQL reference implementations of the scalar functions.

Each package's `sql` module uses these to define its expected query results independently of the
Spark code. Tests compare the two implementations; production jobs do not use these helpers.
"""


def trim_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def filled(*exprs: str) -> str:
    return "coalesce(" + ", ".join(f"nullif({expr}, '')" for expr in exprs) + ")"


def quote_literals(values) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join("'" + value.replace("'", "''") + "'" for value in values)


def expand_template(template: str, names) -> str:
    """Substitute each name for `@` in the template and join the results with commas."""
    return ", ".join(template.replace("@", name) for name in names)


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {data_type}) END"


def parse_strict_number(text: str) -> str:
    return _cast_if_matches(
        trim_whitespace(text),
        r"(?i)[-+]?((\d+\.?\d*|\.\d+)(e[-+]?\d+)?|inf|infinity)",
        "DOUBLE",
    )


def parse_whole_number(text: str) -> str:
    number = parse_strict_number(text)
    integer = _cast_if_matches(trim_whitespace(text), r"[-+]?\d+", "BIGINT")
    return f"coalesce({integer}, CASE WHEN ({number}) % 1 = 0 THEN try_cast({number} AS BIGINT) END)"


def parse_lenient_number(text: str) -> str:
    return _cast_if_matches(
        f"regexp_replace({text}, '[^0-9.+-]', '', 'g')",
        r"[-+]?(\d+\.?\d*|\.\d+)",
        "DOUBLE",
    )


def parse_lenient_count(text: str) -> str:
    return _cast_if_matches(
        trim_whitespace(f"replace({text}, ',', '')"), r"[-+]?\d+", "BIGINT"
    )


def parse_iso_date(text: str) -> str:
    return _cast_if_matches(text, r"\d{4}-\d\d-\d\d", "DATE")


def parse_export_date(text: str) -> str:
    pattern = r"^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\pL{3} \d\d?, \d{4}|\pL{3}-\d\d-\d\d)([ T]\d.*)?$"
    date_text = rf"regexp_replace(regexp_extract({trim_whitespace(text)}, '{pattern}', 1), '^(\pL+)-(\d+)-', '\1 \2, 20')"
    return f"strftime(try_strptime({date_text}, ['%Y-%m-%d', '%m/%d/%Y', '%b %d, %Y']), '%Y-%m-%d')"


def parse_item_time(text: str) -> str:
    """Return SQL that parses text as a UTC TIMESTAMP."""
    normalized = rf"regexp_replace({trim_whitespace(text)}, '^(\d{{4}})(\d\d)(\d\d)$', '\1-\2-\3')"
    pattern = r"^(\d{4}-\d\d?-\d\d?)(?:[ T](\d\d?(?::\d\d?(?::\d\d?(\.\d+)?)?)?)(?:Z|([-+])(\d\d):?(\d\d))?)?$"
    parts = f"regexp_extract({normalized}, '{pattern}', ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes'])"
    timestamp = """
        try_strptime(p.day || ' ' || coalesce(nullif(split_part(p.clock, '.', 1), ''), '0'),
                     ['%Y-%m-%d %H', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
        + to_microseconds(rpad(p.fraction[2:], 6, '0')::BIGINT)
        - to_minutes(coalesce(
            try_cast(p.sign || p.hours AS INT) * 60 + try_cast(p.sign || p.minutes AS INT), 0))"""
    return f"list_transform([{parts}], lambda p: {timestamp})[1]"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a stored timestamp to a UTC TIMESTAMP."""
    return f"make_timestamp(epoch_us({timestamp}))"


def format_utc_iso(timestamp: str) -> str:
    return f"strftime({to_utc(timestamp)}, '%Y-%m-%dT%H:%M:%S')"


def normalized_status(text: str) -> str:
    status = f"lower({trim_whitespace(text)})"
    return f"""CASE WHEN {status} IN ('active', 'live') THEN 'listed'
                    WHEN {status} IN ('unsold', 'ended', 'completed') THEN 'archived'
                    WHEN {status} = 'return' THEN 'returned' ELSE {status} END"""


def to_cents(amount: str) -> str:
    return f"(CASE WHEN isfinite({amount}) THEN {amount}::VARCHAR::DECIMAL(30, 2) * 100 ELSE 0 END)::BIGINT"


PROFIT_CENTS = (
    f"({to_cents('sold_price')} + {to_cents('shipping_cost_buyer')} - {to_cents('shipping_cost_seller')}"
    f" - {to_cents('market_fees')} - {to_cents('cost_of_goods')})"
)


def money_sum(amount: str, where: str = "true") -> str:
    """Return SQL that sums a column, or the derived `net_profit`, in dollars."""
    amount_cents = PROFIT_CENTS if amount == "net_profit" else to_cents(amount)
    return f"coalesce(sum({amount_cents}) FILTER ({where}), 0)::BIGINT / 100"


def csv_lines(files: str) -> str:
    """Split non-empty lines of `files(file_id, delimiter, content)` into `cells`. The header has `row_no` 0."""
    return rf"""
    WITH split AS (
        SELECT file_id, delimiter, list_filter(
            list_transform(
                regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\n])+'),
                lambda line: regexp_replace(line, '\r$', '')),
            lambda line: line <> '') AS lines
        FROM {files}
    ), numbered AS (
        SELECT file_id, delimiter, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_no FROM split
    )
    SELECT file_id, row_no, list_transform(
        regexp_extract_all(line || delimiter, '((?:"[^"]*"|[^"' || delimiter || '])*)' || delimiter, 1),
        lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END) AS cells
    FROM numbered"""


def header_positions(lines: str, aliases: dict[str, tuple[str, ...]]) -> str:
    """Return SQL that resolves each `field` to its `header` and `position` from the header rows in `lines`."""
    alias_rows = ", ".join(
        f"({quote_literals([field, alias.lower()])}, {rank})"
        for field, field_aliases in aliases.items()
        for rank, alias in enumerate(field_aliases)
    )
    return f"""
    SELECT file_id, field, {trim_whitespace("cell")} AS header, position::INT AS position
    FROM (SELECT file_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS position
          FROM {lines} WHERE row_no = 0)
    JOIN (VALUES {alias_rows}) AS aliases(field, name, preference) ON lower({trim_whitespace("cell")}) = name
    QUALIFY row_number() OVER (PARTITION BY file_id, field ORDER BY preference, position DESC) = 1"""
