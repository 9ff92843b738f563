"""Row-by-row Python reference implementations of jobs that cannot be expressed in SQL."""

from stallbook.schemas import (
    COST_FIELDS,
    FORM_FIELDS,
    INTEREST_FIELDS,
    LISTINGS,
    SALE_FIELDS,
)


def replay(listings: list[dict], edit_log: list[dict]) -> list[dict]:
    """Apply the deduplicated edits in order and return the listings with `stored_id` and `added_by` prepended."""
    listings_by_id = {
        row["id"]: {"stored_id": row["id"], "added_by": None, **row} for row in listings
    }
    max_id, added = max(listings_by_id, default=0), []
    edits_by_id = {edit["edit_id"]: edit for edit in edit_log}
    for edit in sorted(
        edits_by_id.values(), key=lambda edit: (edit["edited_at"], edit["edit_id"])
    ):
        action, row = edit["action"], listings_by_id.get(edit["listing_id"])
        if action == "add":
            row = {
                "stored_id": None,
                "added_by": edit["edit_id"],
                **dict.fromkeys(LISTINGS.columns),
            }
            row |= dict.fromkeys(
                (
                    "shipping_cost_buyer",
                    "shipping_cost_seller",
                    "market_fees",
                    "tax_collected",
                ),
                0.0,
            )
            added.append(row)
            row["id"] = max_id + len(added)
        if row is not None and action == "delete":
            del listings_by_id[row["id"]]
        elif row is not None and action in _EDIT_HANDLERS:
            row |= _EDIT_HANDLERS[action](row, edit)
            row["last_updated"] = f"{edit['edited_at']:%Y-%m-%dT%H:%M:%S}"
    return [*listings_by_id.values(), *added]


def _save_form(row: dict, edit: dict) -> dict:
    form = edit["form"] or dict.fromkeys(FORM_FIELDS)
    changes = {name: None if value == "" else value for name, value in form.items()}
    changes |= {name: form[name] or None for name in ("list_price", "bin_price")}
    return changes | {"cost_of_goods": form["cost_of_goods"] or 0.0}


def _update_metrics(row: dict, edit: dict) -> dict:
    metrics = edit["metrics"] or {}
    counts = {
        name: (row[name] or 0) + (metrics.get(name) or 0) for name in INTEREST_FIELDS
    }
    return counts | {
        name: metrics.get(name) or row[name] or 0.0 for name in COST_FIELDS
    }


def _sell(row: dict, edit: dict) -> dict:
    sale = edit["sale"] or dict.fromkeys(SALE_FIELDS)
    return (
        sale
        | {name: sale[name] or None for name in ("buyer_username", "order_id")}
        | {"status": "sold"}
    )


def _relist(row: dict, edit: dict) -> dict:
    list_date = f"{edit['edited_at']:%Y-%m-%d}"
    return {
        "status": "listed",
        "relist_count": (row["relist_count"] or 0) + 1,
        "list_date": list_date,
    }


_EDIT_HANDLERS = {
    "add": _save_form,
    "edit": _save_form,
    "metrics": _update_metrics,
    "sold": _sell,
    "relist": _relist,
}


def find_connected_components(nodes, edges) -> set[frozenset]:
    """Return the connected components of a graph by merging the components of each edge's endpoints."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())
