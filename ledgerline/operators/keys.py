"""DataFrame operators that derive the normalised keys of fact and dimension rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerline.functions.keys import (
    FACILITATOR_TAX_ID,
    OVERRIDE_TAX_ID,
    numeric_key,
    repaired_product_key,
    sponsored_merchant_text,
)


def normalize_keys(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add bigint keys from text codes: ``{new_column: text_column}``.

    Junk, empty or over-long codes give NULL and the row stays.
    """
    return df.withColumns({new: numeric_key(text) for new, text in columns.items()})


def sponsored_merchant_key(
    df: DataFrame, enabled: bool = True, column: str = "merchant", facilitator_tax_id: str = FACILITATOR_TAX_ID
) -> DataFrame:
    """Add the merchant key, crediting the facilitator's MAIN rows to the sub-merchant when enabled."""
    text = sponsored_merchant_text(facilitator_tax_id=facilitator_tax_id) if enabled else "merchant_code"
    return df.withColumn(column, numeric_key(text))


def product_key(df: DataFrame, column: str = "product_key", override_tax_id: str = OVERRIDE_TAX_ID) -> DataFrame:
    """Add the repaired ``product-subproduct`` key."""
    return df.withColumn(column, repaired_product_key(override_tax_id=override_tax_id))
