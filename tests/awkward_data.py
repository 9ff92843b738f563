"""Generate small input tables full of edge-case values, key collisions and tied timestamps.

All data is synthetic, including the deliberately malformed CSV, JSON, numbers and dates.
"""

import csv
import hashlib
import io
import json
import math
from random import Random

from stallbook import schemas
from stallbook.imports.layout import EXPORT_HEADERS
from stallbook.schemas import DOUBLE, ITEM_TIME_FIELDS, LISTINGS, LONG
from stallbook.sync.remote import REPORT_HEADERS
from tests.support import at

WORDS = "brass lamp oak Größe ÉTÉ 限定 12 x9 tall old".split()
TEXTS = (
    None,
    "",
    " ",
    "N/A",
    "None",
    " pad ",
    '12" "x"',
    '"',
    "a,b;c\td",
    "two\nlines",
    "cr\r\nlf",
    "end\\",
    "#1 ✨",
)
ITEM_NUMBERS = (
    None,
    None,
    "",
    "None",
    " 1",
    "3.0",
    "31.0",
    "32.0",
    "x7",
    *map(str, range(1, 12)),
)
SKUS = (None, "", "NA", "LOT", "LOT", "lot", "007", "A1-1", "b2-2", "5", "[9]")
STATUSES = (
    *["listed", "sold"] * 6,
    "draft",
    "archived",
    "returned",
    None,
    "",
    " ",
    "Sold",
    " ACTIVE\xa0",
    "ended",
)
AMOUNTS = (
    None,
    0.0,
    -0.0,
    5.0,
    5.0,
    12.5,
    1.005,
    -2.675,
    0.004,
    12345678.9,
    math.inf,
    -math.inf,
    math.nan,
)
COUNTS = (None, 0, 1, 1, 2, -1, 2**53 + 1)
DAYS = (
    "2024-02-29",
    "2025-05-05",
    "2025-08-03",
    "2025-10-01",
    "2025-10-02",
    "2025-11-01",
    "2025-11-02",
)
DATES = (
    *DAYS,
    *DAYS,
    None,
    "",
    "2025-02-29",
    "2025-04-31",
    "2025-1-2",
    "10/02/2025",
    "2025-10-01\n",
    "soon",
)
TIMES = (
    *(
        None,
        None,
        "",
        "never",
        "2025-10",
        "10:11",
        "2025-02-30",
        "1759363200",
        "2025-10-01 24",
        "2025-10-01Z",
    ),
    *(
        "20251001",
        "2025-9-30",
        "2025-10-1 0",
        " 2025-10-01T00:00:00\t",
        "2025-09-30 23:59:59.9999999",
    ),
    *(
        "2025-10-01T05:29+05:30",
        "2025-09-30T19-0500",
        "2025-03-09 2:30Z",
        "2025-12-01T00:00:00.5",
    ),
)
NUMBER_CELLS = (
    "",
    "N/A",
    "0",
    "1",
    "5",
    "5",
    " 12 ",
    "+2.0",
    ".5",
    "-3",
    "1e3",
    "inf",
    "$12.00",
    "1,234",
    "1d",
    "5-9",
)
DATE_CELLS = (
    "",
    "--",
    "2025-10-02",
    "1/2/2025 23:30",
    "Feb 29, 2024",
    "Feb-29-25",
    "Oct-02-75 23:00:00 PDT",
)

_VALUES_BY_COLUMN = {
    "market_item_id": ITEM_NUMBERS,
    "listing_id": ITEM_NUMBERS,
    "sku": SKUS,
    "status": STATUSES,
    "category": (None, "", "Home > Décor", "home > décor ", "Tools", "Smart HOME"),
    "condition": (None, "New", "used"),
    "buyer_username": (None, "", " ", "ann", " ANN", "bo", "Éva"),
    "order_id": (None, "", "o1", "o2", "O2"),
    "list_date": DATES,
    "sold_date": DATES,
    "last_updated": TIMES,
    "offer_id": (None, "", *"abcdefgA"),
    "listing_status": ("ACTIVE", "ACTIVE", "ACTIVE", "active", None),
    "price_currency": ("USD", "USD", "EUR", None),
    "source": (None, "", "feed", "Feed"),
}


class _EdgeCaseGenerator(Random):
    def value(self, name, dtype):
        if name == "title" and self.random() < 0.8:
            return self.choice((" ", ", ")).join(
                self.sample(WORDS, self.choice((1, 1, 4, 5, 8, 9, 10)))
            )
        if hasattr(dtype, "fields"):
            return self.row(dtype) if self.random() < 0.9 else None
        return self.choice(
            AMOUNTS
            if dtype == DOUBLE
            else COUNTS if dtype == LONG else _VALUES_BY_COLUMN.get(name, TEXTS)
        )

    def row(self, schema, **given):
        return {
            field.name: self.value(field.name, field.dataType) for field in schema
        } | given

    def instant(self):
        return at(self.choice((-0.01, 0, 0, 14.99, 15, 59, 60, 200)))

    def ids(self, count):
        return self.sample(range(1, 2 * count), count)

    def log(self, rows):
        """Return the rows shuffled, with some of them duplicated."""
        rows = rows + self.sample(rows, len(rows) // 5)
        return self.sample(rows, len(rows))

    def cell(self, field):
        if field.endswith("_date"):
            return self.choice(DATE_CELLS)
        if LISTINGS.types().get(field, LONG) in (DOUBLE, LONG):
            return self.choice(NUMBER_CELLS)
        if field == "market_item_id" and self.random() < 0.4:
            return str(self.randint(30, 40))
        return self.value(field, None) or ""

    def delimited(self, headers, delimiter=","):
        """Generate CSV text with an inconsistently formatted subset of the headers and ragged, empty and duplicate rows."""
        fields = [
            *self.choices(list(headers), k=self.randint(0, 9)),
            "market_item_id",
            "sku",
        ][: self.randint(5, 14)]
        self.shuffle(fields)
        header_formatters = (str, str, str, str, str, str.upper, " {} ".format)
        lines = [
            [
                self.choice(header_formatters)(self.choice(headers[field]))
                for field in fields
            ]
        ]
        for _ in range(self.choice((0, 1, 5, 12))):
            cells = [self.cell(field) for field in fields]
            lines += self.choice(
                (
                    [cells],
                    [cells],
                    [cells] * 2,
                    [cells[:-1]],
                    [[*cells, "x"]],
                    [[], ["", ""]],
                )
            )
        buffer = io.StringIO()
        quoting = self.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        line_end = self.choice(("\n", "\r\n"))
        csv.writer(
            buffer, delimiter=delimiter, quoting=quoting, lineterminator=line_end
        ).writerows(lines)
        return (
            self.choice(("", "", "\N{ZERO WIDTH NO-BREAK SPACE}", "\r\n"))
            + buffer.getvalue()
        )

    def offer(self):
        numeric_values = (
            None,
            0,
            1,
            5,
            2.0,
            12.5,
            "5",
            " 7 ",
            "1e1",
            "many",
            True,
            [1],
        )
        price = {
            "value": self.choice(numeric_values),
            "currency": self.value("price_currency", None),
        }
        payload = {
            "offerId": self.value("offer_id", None),
            "listingId": self.value("listing_id", None),
            "listingStatus": self.value("listing_status", None),
            "format": self.choice(TEXTS),
            "sku": "not the one asked for",
            "availableQuantity": self.choice(numeric_values),
            "soldQuantity": self.choice(numeric_values),
            "pricingSummary": self.choice(
                [{"price": price}] * 6 + [None, {}, "free", {"price": [1]}]
            ),
        }
        return self.choice(
            [payload] * 9 + [None, 3, {}, [payload], json.dumps(payload)]
        )

    def document(self, payload):
        text = json.dumps(payload, indent=self.choice((None, 1)))
        return self.choice(
            [text] * 12
            + [text[:-1], text + " x", text + text, f"[{text}]", "null", "", "<html>"]
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = _EdgeCaseGenerator(seed)
    listing_ids = gen.ids(200)
    template_headers = {name: (name,) for name in LISTINGS.columns}
    contents = [
        gen.delimited(gen.choice((EXPORT_HEADERS, EXPORT_HEADERS, template_headers)))
        for _ in range(45)
    ]
    contents += [
        "",
        "\n",
        "foo,bar\n1,2\n",
        "Qty Sold\n3\n",
        *contents[:6],
        *[contents[9]] * 3,
    ]
    url_choices = (None, "", "https://reports.example/a")

    def make_task():
        status = gen.choice(
            (
                "COMPLETED",
                "COMPLETED",
                "COMPLETED_WITH_ERRORS",
                "FAILED",
                "completed",
                None,
            )
        )
        urls = gen.choice((None, "no list", gen.choices(url_choices, k=2), []))
        payload = {
            "taskId": "t",
            "status": status,
            "resultFileUrl": gen.choice(url_choices),
            "resultFileUrls": urls,
        }
        return gen.document(payload)

    def make_edit(edit_id):
        action = gen.choice(
            ("add", "edit", "metrics", "metrics", "sold", "relist") * 4
            + ("delete", "shrug")
        )
        target_id = gen.choice(
            (None, 0, *listing_ids[:3], *gen.choices(listing_ids[:90], k=8))
        )
        overrides = {
            "edit_id": edit_id,
            "edited_at": gen.instant(),
            "action": action,
            "listing_id": target_id,
        }
        return gen.row(schemas.LISTING_EDITS.schema, **overrides)

    def make_item(line_no):
        id_columns = ("id", "market_item_id", "item_id", "itemid")
        overrides = {
            name: gen.choice((None, None, "", gen.choice(ITEM_NUMBERS)))
            for name in id_columns
        }
        overrides |= {
            name: gen.choice(TIMES) if gen.random() < 0.2 else None
            for name in ITEM_TIME_FIELDS
        }
        overrides["mtime"] = gen.choice(
            (
                None,
                None,
                None,
                1759276800.25,
                -0.5,
                1759276800000.0,
                math.nan,
                -math.inf,
            )
        )
        return gen.row(schemas.LOCAL_ITEMS.schema, line_no=line_no, **overrides)

    def make_report(report_id):
        content = (
            gen.delimited(REPORT_HEADERS, gen.choice(",\t;")) if report_id % 9 else None
        )
        return {
            "report_id": report_id,
            "fetched_at": gen.instant(),
            "task": make_task(),
            "content": content,
        }

    def make_response(response_id):
        offers = gen.choice(
            [[gen.offer() for _ in range(gen.randint(0, 5))]] * 8 + [None, "none", {}]
        )
        response = {
            "http_status": gen.choice((200, 200, 200, 399, 400)),
            "body": gen.document({"offers": offers}),
        }
        return {
            "response_id": response_id,
            "sku": gen.choice(SKUS[1:]),
            "fetched_at": gen.instant(),
            **response,
        }

    def make_run(run_id):
        timestamps = {
            "started_at": gen.choice(TIMES[8:]),
            "ended_at": gen.choice((None, *TIMES[8:])),
        }
        return gen.row(schemas.SYNC_RUNS.schema, id=run_id, **timestamps)

    def make_event(event_id):
        overrides = {
            "run_id": gen.randint(1, 90),
            "kind": gen.choice(("begin", "begin", "end", "end", "End")),
        }
        return gen.row(
            schemas.RUN_EVENTS.schema,
            event_id=event_id,
            happened_at=gen.instant(),
            **overrides,
        )

    def make_result(result_id):
        return {
            "result_id": result_id,
            "run_id": gen.randint(1, 30),
            "item_key": gen.choice(ITEM_NUMBERS[2:]),
            "call_kind": gen.choice(("upsert", "delete", "Delete")),
            "had_remote": gen.random() < 0.5,
            "reply": gen.choice(
                (
                    None,
                    "true",
                    "true",
                    "True",
                    "added",
                    "deleted",
                    "skipped",
                    " updated",
                    "errors",
                )
            ),
            "error": gen.choice((None, None, "", "timeout")),
            "answered_at": gen.instant(),
        }

    imported_hashes = sorted(
        {hashlib.md5(content.encode()).hexdigest() for content in contents[3:9]}
    )
    return {
        "listings": [
            gen.row(LISTINGS.schema, id=listing_id) for listing_id in listing_ids
        ],
        "listing_edits": gen.log(list(map(make_edit, gen.ids(400)))),
        "export_files": [
            {
                "file_id": file_id,
                "file_name": f"{file_id % 7}.csv",
                "received_at": gen.instant(),
                "content": content,
            }
            for file_id, content in zip(gen.ids(len(contents)), contents)
        ],
        "import_ledger": [
            {
                "id": 3 * index,
                "file_hash": file_hash,
                "file_name": "old.csv",
                "imported_at": "2025-01-01 00:00:00",
            }
            for index, file_hash in enumerate(imported_hashes, 1)
        ],
        "local_items": list(map(make_item, gen.ids(200))),
        "inventory_reports": list(map(make_report, gen.ids(30))),
        "offers": gen.log(
            [
                gen.row(schemas.OFFERS.schema, last_seen_at=gen.choice(TIMES[2:]))
                for _ in range(40)
            ]
        ),
        "offer_responses": gen.log(list(map(make_response, gen.ids(80)))),
        "sync_runs": list(map(make_run, gen.ids(40))),
        "run_events": gen.log(list(map(make_event, gen.ids(100)))),
        "push_results": gen.log(list(map(make_result, gen.ids(150)))),
    }
