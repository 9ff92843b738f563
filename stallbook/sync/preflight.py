"""Adapters that simulate marketplace validation without sending requests. Also examples for custom adapters."""

from stallbook.session import register_pickle_by_value

register_pickle_by_value(__name__)


def push_item(local: dict, remote: dict | None) -> bool | str:
    """Simulate an upsert: reject an item without a price, and skip one whose title matches the remote title."""
    if local.get("list_price") in (None, ""):
        raise ValueError("no price")
    if (
        remote
        and local.get("title") is not None
        and local["title"] == remote.get("title")
    ):
        return "skipped"
    return True


def end_item(remote: dict) -> bool:
    """Simulate a delete: reject an item that has sales."""
    if (remote.get("sold_quantity") or 0) > 0:
        raise ValueError("has sales")
    return True
