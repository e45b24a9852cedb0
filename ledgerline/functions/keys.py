"""Column expressions for the dirty business keys of the fact and its dimensions.

Every function here returns a Spark ``Column`` built from built-in expressions,
so it stays inside whole-stage code generation and can be pushed into any
projection, filter or aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The payment facilitator's tax id: its MAIN rows carry the real sub-merchant
# in ``sponsored_code``.  The override tax id is a company whose rows are all
# forced to one product.
FACILITATOR_TAX_ID = "20990000171"
OVERRIDE_TAX_ID = "20990000252"

# Business lines that are value-added services (loans and top-ups).
VAS_LINES = ("LOANS", "TOPUPS")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_key(text: Column | str) -> Column:
    """Normalise a text code to a bigint key.

    Outer spaces are removed; the result is the code as ``bigint`` when it is
    1 to 18 ASCII digits (leading zeros dropped, so ``'000123'`` and ``'123'``
    meet), and NULL for anything else: junk, ``''``, NULL or longer codes.
    Junk keeps its row; it only loses its key.
    """
    t = F.trim(_col(text))
    usable = (F.length(t) >= 1) & (F.length(t) <= 18) & ~t.rlike("[^0-9]")
    return F.when(usable, t.cast("bigint"))


def is_vas(business_line: Column | str = "business_line") -> Column:
    """True for value-added-service rows; NULL when the business line is NULL."""
    return _col(business_line).isin(*VAS_LINES)


def is_blank_product(product: Column | str = "product") -> Column:
    """A product code that carries no information: NULL, ``''`` or ``'0'``."""
    p = _col(product)
    return p.isNull() | (p == "") | (p == "0")


def raw_product_key(product: Column | str = "product", subproduct: Column | str = "subproduct") -> Column:
    """``product-subproduct`` untrimmed; NULL when either part is NULL."""
    return F.concat(_col(product), F.lit("-"), _col(subproduct))


def repaired_product_key(
    period: Column | str = "period",
    source: Column | str = "source",
    tax_id: Column | str = "tax_id",
    product: Column | str = "product",
    subproduct: Column | str = "subproduct",
    override_tax_id: str = OVERRIDE_TAX_ID,
) -> Column:
    """Repair product and sub-product into one ``product-subproduct`` key.

    Both parts follow first-match rule lists that read the raw values; a rule
    whose condition is unknown (compares a NULL) does not fire.  Each part is
    trimmed and the key is NULL when either part is NULL.
    """
    period, source, tax_id = _col(period), _col(source), _col(tax_id)
    product, subproduct = _col(product), _col(subproduct)
    blank = is_blank_product(product)
    override = tax_id == override_tax_id
    product_part = (
        F.when(override, F.lit("VL"))
        .when((source != "SUB") & (blank | (subproduct == "BP")), F.lit("BS"))
        .when((source == "SUB") & (blank | (subproduct == "PR")), F.lit("PK"))
        .otherwise(product)
    )
    sub_part = (
        F.when(override, F.lit("5"))
        .when(((subproduct == "") & (product != "")) | (subproduct == "20"), product)
        .when((source != "SUB") & blank, F.lit("BP"))
        .when((source == "SUB") & blank, F.lit("BA"))
        .when((period >= 202401) & (product == "VD") & (subproduct == "2"), F.lit("8"))
        .otherwise(subproduct)
    )
    return F.concat(F.trim(product_part), F.lit("-"), F.trim(sub_part))


def sponsored_merchant_text(
    source: Column | str = "source",
    tax_id: Column | str = "tax_id",
    merchant_code: Column | str = "merchant_code",
    sponsored_code: Column | str = "sponsored_code",
    facilitator_tax_id: str = FACILITATOR_TAX_ID,
) -> Column:
    """The merchant text with the facilitator's MAIN rows credited to the sub-merchant.

    There is deliberately no fallback: a facilitator row without a sponsored
    code gets a NULL merchant rather than the facilitator's own code.
    """
    credited = (_col(source) == "MAIN") & (_col(tax_id) == facilitator_tax_id)
    return F.when(credited, _col(sponsored_code)).otherwise(_col(merchant_code))


def month_index(period: Column | str = "period") -> Column:
    """``YYYYMM`` as a running month number, so neighbouring months differ by one."""
    p = _col(period)
    return (p / 100).cast("int") * 12 + p % 100 - 1


def previous_month(period: Column | str = "period") -> Column:
    """The ``YYYYMM`` of the calendar month before ``period``."""
    p = _col(period)
    return F.when(p % 100 == 1, p - 89).otherwise(p - 1)


def next_month(period: Column | str = "period") -> Column:
    """The ``YYYYMM`` of the calendar month after ``period``."""
    p = _col(period)
    return F.when(p % 100 == 12, p + 89).otherwise(p + 1)


def is_valid_month(period: Column | str = "period") -> Column:
    """A non-NULL ``YYYYMM`` between 190001 and 299912 with a month 1..12."""
    p = _col(period)
    return p.isNotNull() & p.between(190001, 299912) & (p % 100).between(1, 12)


def late_load_cutoff(period: Column | str = "period", grace_days: int = 30) -> Column:
    """First instant (UTC) of the month after ``period``, plus ``grace_days`` days; NULL for an invalid month.

    Built from epoch seconds so the result does not depend on the session time
    zone or on daylight-saving changes.
    """
    nxt = next_month(period)
    first = F.make_timestamp(
        (nxt / 100).cast("int"), nxt % 100, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    return F.when(is_valid_month(period), F.timestamp_seconds(F.unix_seconds(first) + F.lit(grace_days * 86400)))


def is_late_load(
    loaded_at: Column | str = "loaded_at", period: Column | str = "period", grace_days: int = 30
) -> Column:
    """A row loaded at or after its month's close plus the grace period."""
    return _col(loaded_at) >= late_load_cutoff(period, grace_days)


def six_digit_period(text: Column | str) -> Column:
    """A text period read as int when it is exactly six ASCII digits, else NULL."""
    t = _col(text)
    return F.when((F.length(t) == 6) & ~t.rlike("[^0-9]"), t.cast("int"))
