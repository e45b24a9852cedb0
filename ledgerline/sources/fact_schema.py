"""The declared schema of the monthly profitability fact.

Measure families are numbered series, so the schema is generated from a short
family list rather than typed out column by column.  The order is the
table's column order.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC2 = "decimal(18,2)"
DEC4 = "decimal(19,4)"

_KEYS = [
    ("period", "int"), ("source", "string"), ("merchant_code", "string"), ("sponsored_code", "string"),
    ("tax_id", "string"), ("product", "string"), ("subproduct", "string"), ("business_line", "string"),
    ("mcc", "int"), ("document_number", "bigint"), ("document_type", "int"), ("loaded_at", "timestamp"),
]


def _series(prefix: str, n: int, dtype: str) -> list[tuple[str, str]]:
    return [(f"{prefix}{i:02d}", dtype) for i in range(1, n + 1)]


def _named(names: str, dtype: str) -> list[tuple[str, str]]:
    return [(n, dtype) for n in names.split()]


def _portfolio() -> list[tuple[str, str]]:
    out = []
    for segment in ("pdv", "ret", "pro", "gro", "hot", "ps", "taw"):
        out += [(f"portfolio_code_{segment}", "double"), (f"portfolio_cuc_{segment}", "double")]
    return out + [("portfolio_ads", "double")]


def fact_columns() -> list[tuple[str, str]]:
    """``(name, type)`` of every fact column, in table order."""
    cols = list(_KEYS)
    cols += [
        ("volume", DEC2), ("txns", "bigint"), ("total_commission", DEC2), ("acquirer_commission", DEC2),
        ("movement", "int"), ("status", "int"), ("vas_txns", "bigint"), ("vas_volume", DEC2),
        ("pos_billable", "int"), ("sas_post_txns", "bigint"), ("sas_pre_txns", "bigint"),
    ]
    cols += _named(
        "rev_txn_data rev_pos_active rev_cards rev_setup rev_other rev_government rev_transport_fee "
        "rev_vending rev_campaign_incentive foreign_adj_1 foreign_adj_2 foreign_adj_3 foreign_adj_4 "
        "collect_pay_cost collect_pay_revenue collect_pay_legacy auth_cost_mpi auth_cost_verified "
        "dummy_acquirer_commission",
        "double",
    )
    cols += _series("fee_sa_fix_", 10, "double") + _series("fee_sa_ticket_", 14, "double")
    cols += _series("fee_sa_var_", 40, "double") + _series("fee_sb_fix_", 14, "double")
    cols += _series("fee_sb_ticket_", 44, "float") + _series("fee_sb_var_", 30, "double")
    cols += _named(
        "fee_retry_sa fee_retry_sb fee_retry_legacy fee_fines_sa fee_fines_sb fee_pipf_sa fee_pipf_sb "
        "fee_subs_sa fee_subs_sb fee_annual_sa fee_annual_sb",
        DEC4,
    )
    cols += _series("pp_fee_", 13, "double") + _series("dcc_fee_", 4, "double")
    cols += _named("dcc_revenue dcc_discount dcc_provider_cost dcc_risk_cost", DEC2)
    cols += _named(
        "rev_analytics rev_fraud rev_loans rev_topups cost_topups rev_funds_transfer rev_closed_brand "
        "rev_pifo cost_quota cost_fleets cost_closed_brand topup_rev_main topup_rev_sub topup_cost_main "
        "topup_cost_sub dummy_proc_services",
        "double",
    )
    cols += _series("oth_rev_", 24, "double") + [("dummy_other_services", "double")]
    cols += _series("oth_cost_", 8, "double")
    cols += _named(
        "aff_legacy_1 aff_legacy_2 aff_real aff_provision aff_reversal aff_call_center aff_multi_real "
        "aff_multi_provision aff_multi_reversal",
        DEC2,
    )
    cols += _series("opex_4_1_", 8, "double") + _portfolio()
    for section, n in (("2", 10), ("3", 12), ("4", 6), ("5", 8), ("7", 3), ("8", 3), ("9", 2)):
        cols += _series(f"opex_4_{section}_", n, "double")
    cols += _series("dep_4_6_", 5, "double")
    for section, n in (("1", 3), ("2", 6), ("3", 4), ("4", 2), ("5", 6), ("6", 3), ("7", 1), ("8", 2)):
        cols += _series(f"alloc_5_{section}_", n, "double")
    cols += _series("comm_", 18, DEC2) + [("card_share_rate", "float")]
    return cols


def fact_schema() -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in fact_columns()))


def schema_problems(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Declared columns that are missing or carry another type in ``actual``."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    return problems
