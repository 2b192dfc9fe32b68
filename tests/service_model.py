"""A one-request-at-a-time model of the catalogue service's write rules.

It replays requests the way the service handles them, with plain Python, so
tests can check the bulk Spark operators against it.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

WS = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0                　"


def body_of(text):
    try:
        v = json.loads(text, parse_float=Decimal) if text is not None else None
    except ValueError:
        return {}
    return v if isinstance(v, dict) else {}


def py_text(v):
    if v is None:
        return "None"
    if v is True:
        return "True"
    if v is False:
        return "False"
    if isinstance(v, str):
        return v
    return json.dumps(v, default=str, separators=(", ", ": ")) if isinstance(v, (list, dict)) else str(v)


def as_int(v, booleans=False):
    """int() as the services use it; None when it would raise."""
    if isinstance(v, bool) or v is None:
        return int(v) if booleans and v is not None else None
    if isinstance(v, int):
        return v
    if isinstance(v, Decimal):
        return int(v)
    if isinstance(v, float):
        return int(v)
    if isinstance(v, str) and re.fullmatch(r"[\t\n\x0b\x0c\r ]*[+-]?[0-9]+[\t\n\x0b\x0c\r ]*", v):
        return int(v)
    return None


def as_decimal(v, booleans=False):
    if isinstance(v, bool) or v is None:
        return Decimal(int(v)) if booleans and v is not None else None
    if isinstance(v, (int, Decimal)):
        return Decimal(v)
    if isinstance(v, str):
        try:
            d = Decimal(v.strip(WS))
        except InvalidOperation:
            return None
        return d if d.is_finite() else None
    return None


def fits(d, digits):
    return d is not None and abs(d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) < Decimal(10) ** (digits - 2)


def categories(existing_slugs, reqs):
    taken, out = set(existing_slugs), {}
    for seq, body in reqs:
        b = body_of(body)
        name = py_text(b.get("name", "")).strip(WS)[:100]
        slug = py_text(b.get("slug", "")).strip(WS)[:100]
        if not name or not slug:
            out[seq] = 400
        elif slug in taken:
            out[seq] = 500
        else:
            taken.add(slug)
            out[seq] = 201
    return out


def products(category_ids, reqs):
    out = {}
    for seq, body in reqs:
        b = body_of(body)
        name = py_text(b.get("name", "")).strip(WS)[:100]
        if not name or b.get("price") is None:
            out[seq] = 400
            continue
        stock = as_int(b["stock"], True) if "stock" in b else 0
        disc = as_decimal(b["discount_pct"], True) if "discount_pct" in b else Decimal(0)
        price = as_decimal(b["price"])
        cat = b.get("category_id")
        cat_ok = True
        if cat is not None:
            c = as_int(cat) if not isinstance(cat, Decimal) or cat == cat.to_integral_value() else None
            if isinstance(cat, str):
                c = as_int(cat.strip(WS)) if re.fullmatch(r"[+-]?[0-9]+", cat.strip(WS)) else None
            cat_ok = c is not None and c in category_ids
        bad = stock is None or not (-(2**31) <= stock < 2**31) or not fits(disc, 5) or not fits(price, 10) or not cat_ok
        out[seq] = 500 if bad else 201
    return out


def reviews(product_ids, reqs):
    out = {}
    for seq, pid, body in reqs:
        b = body_of(body)
        rating = as_int(b["rating"], True) if "rating" in b else 0
        if rating is None:
            out[seq] = 500
        elif not 1 <= rating <= 5:
            out[seq] = 400
        elif pid not in product_ids:
            out[seq] = 404
        else:
            out[seq] = 201
    return out


def orders(stock, reqs):
    """stock: product id -> stock; reqs: (seq, body) in seq order. Returns (codes, final stock)."""
    stock, out = dict(stock), {}
    for seq, body in reqs:
        b = body_of(body)
        q = as_int(b["quantity"]) if "quantity" in b else 1
        if q is None:
            out[seq] = 500
            continue
        pid = b.get("product_id")
        if not pid or q < 1:
            out[seq] = 400
            continue
        key = None
        if isinstance(pid, bool):
            key = None
        elif isinstance(pid, int):
            key = pid
        elif isinstance(pid, Decimal) and pid == pid.to_integral_value():
            key = int(pid)
        elif isinstance(pid, str) and re.fullmatch(r"[+-]?[0-9]+", pid.strip(WS)):
            key = int(pid.strip(WS))
        if isinstance(pid, bool) or (key is None and not isinstance(pid, Decimal)):
            out[seq] = 500
        elif key not in stock:
            out[seq] = 404
        elif stock[key] < q:
            out[seq] = 409
        else:
            stock[key] -= q
            out[seq] = 201
    return out, stock


def deletes(product_ids, ordered_ids, reqs):
    alive, out = set(product_ids), {}
    for seq, pid in reqs:
        if pid not in alive:
            out[seq] = 404
        elif pid in ordered_ids:
            out[seq] = 500
        else:
            alive.discard(pid)
            out[seq] = 204
    return out
