"""The validation rules of a raw transaction, as column predicates.

Every rule is a predicate over the *raw* columns that is true when the row
breaks the rule, and never null, so rules can be counted, combined and listed
without three-valued logic leaking through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import full_match, is_boolean_word, parse_date

# Well-formedness patterns (Java regex bodies, matched against the whole value).
TRANSACTION_ID_PATTERN = r"T[A-Z0-9]{2}_[A-Z0-9]{7}"
CUSTOMER_ID_PATTERN = r"CUST_[A-Z0-9]{2,}"
# \p{Nd} is any Unicode decimal digit; [A-Z] is ASCII capitals only.
ITEM_PATTERN = r"Item_\p{Nd}+_[A-Z]+"

# Allowed sales channels, compared exactly.
ALLOWED_LOCATIONS = ("Online", "In-store")

# Inclusive bounds of a valid unit price, and the least valid quantity.
PRICE_MIN = 0.0
PRICE_MAX = 10000.0
QUANTITY_MIN = 0.0


def valid_transaction_id(c: Column) -> Column:
    return full_match(c, TRANSACTION_ID_PATTERN)


def valid_customer_id(c: Column) -> Column:
    return full_match(c, CUSTOMER_ID_PATTERN)


def valid_item(c: Column) -> Column:
    return full_match(c, ITEM_PATTERN)


def outside_range(c: Column, low: float | None = None, high: float | None = None) -> Column:
    """True when a value lies strictly outside the given bounds; null and NaN pass."""
    if low is None and high is None:
        raise ValueError("outside_range needs at least one bound")
    tests = []
    if low is not None:
        tests.append(c < F.lit(low))
    if high is not None:
        tests.append(c > F.lit(high))
    broken = tests[0] if len(tests) == 1 else (tests[0] | tests[1])
    return F.coalesce(broken & ~F.isnan(c), F.lit(False))


def not_allowed(c: Column, allowed: tuple[str, ...]) -> Column:
    """True when the value is null or not one of ``allowed`` (exact comparison)."""
    return ~F.coalesce(c.isin(*allowed), F.lit(False))


def _raw(name: str) -> Column:
    return F.col(name)


# Rule name -> predicate over raw columns that is true when the row breaks it.
# Names are listed in code-point order, the order of a row's violation list.
RULES: dict[str, Callable[[], Column]] = {
    "customer_id_format": lambda: ~valid_customer_id(_raw("customer_id")),
    "date_parse": lambda: parse_date(_raw("transaction_date")).isNull(),
    "discount_boolean": lambda: F.coalesce(~is_boolean_word(_raw("discount_applied")), F.lit(False)),
    "item_format": lambda: ~valid_item(_raw("item")),
    "location_allowed": lambda: not_allowed(_raw("location"), ALLOWED_LOCATIONS),
    "price_range": lambda: outside_range(_raw("price_per_unit"), PRICE_MIN, PRICE_MAX),
    "quantity_range": lambda: outside_range(_raw("quantity"), low=QUANTITY_MIN),
    "transaction_id_format": lambda: ~valid_transaction_id(_raw("transaction_id")),
}

RULE_NAMES = list(RULES)


def rule(name: str) -> Column:
    """The predicate of one rule by name."""
    return RULES[name]()


def violations(names: list[str] | None = None) -> Column:
    """Sorted array of the names of the rules a raw row breaks (empty if none)."""
    chosen = sorted(names or RULE_NAMES)
    return F.array_compact(F.array(*[F.when(RULES[n](), F.lit(n)) for n in chosen]))


def breaks_any() -> Column:
    """True when the raw row breaks at least one rule."""
    combined = None
    for name in RULE_NAMES:
        combined = rule(name) if combined is None else (combined | rule(name))
    return combined
