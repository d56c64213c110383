"""Builders for the DuckDB SQL that states what the report queries return.

The SQL is generated from the loan-application column lists by rule: one
``UNION ALL`` branch per column, over a cleaned view written once here.
"""

from __future__ import annotations

from typing import Iterable

from featurekit.presets import ATTRIBUTE_COLS, CONTACT_FLAG_COLS, DOCUMENT_FLAG_COLS, ID_COL, LABEL_COL

# The text columns of the application tables, in table order.
TEXT_COLS: tuple[str, ...] = (
    "name_contract_type", "code_gender", "flag_own_car", "flag_own_realty", "name_type_suite",
    "name_income_type", "name_education_type", "name_family_status", "name_housing_type",
    "organization_type", "occupation_type",
)
TRAIN_COLS: tuple[str, ...] = (ID_COL, LABEL_COL, *ATTRIBUTE_COLS, *CONTACT_FLAG_COLS, *DOCUMENT_FLAG_COLS)
HOLDOUT_COLS: tuple[str, ...] = tuple(c for c in TRAIN_COLS if c != LABEL_COL)
NUMERIC_FEATURES: tuple[str, ...] = tuple(c for c in TRAIN_COLS if c not in TEXT_COLS and c not in (ID_COL, LABEL_COL))
NUMERIC_COLS: tuple[str, ...] = tuple(c for c in TRAIN_COLS if c not in TEXT_COLS)

SENTINEL_REPLACE = (
    "REPLACE (CASE WHEN days_employed = 365243 THEN NULL ELSE days_employed END AS days_employed, "
    "CASE WHEN code_gender = 'XNA' THEN NULL ELSE code_gender END AS code_gender, "
    "CASE WHEN name_family_status = 'Unknown' THEN NULL ELSE name_family_status END AS name_family_status)"
)


def cleaned_cte(table: str = "loan_applications", name: str = "c") -> str:
    """Distinct rows of ``table`` with placeholder values nulled, as a CTE body."""
    return f"{name} AS (SELECT * {SENTINEL_REPLACE} FROM (SELECT DISTINCT * FROM {table}) d)"


def dedup_cte(table: str = "loan_applications", name: str = "c") -> str:
    return f"{name} AS (SELECT DISTINCT * FROM {table})"


def per_column(cols: Iterable[str], template: str) -> str:
    """``template`` filled with each column (``{c}``), joined by UNION ALL."""
    return "\nUNION ALL\n".join(template.format(c=c) for c in cols)


def filled_cte(source: str = "c", name: str = "f", modes_from: str = "c") -> str:
    """``source`` with each text column's gaps filled by the mode of ``modes_from`` (ties to the smallest)."""
    filled = ", ".join(
        f"coalesce({c}, (SELECT {c} FROM {modes_from} WHERE {c} IS NOT NULL GROUP BY {c} "
        f"ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"
        for c in TEXT_COLS
    )
    return f"{name} AS (SELECT * REPLACE ({filled}) FROM {source})"


def levels(c: str, source: str = "f") -> str:
    """Distinct values of a filled text column."""
    return f"(SELECT count(DISTINCT {c}) FROM {source})"


def frequency_codes_cte(source: str = "f", name: str = "q") -> str:
    """(column_name, category, is_rare, frequency) for the columns of ``source`` with more than five levels."""
    counts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS category, count(*) AS n FROM {source} GROUP BY {c}" for c in TEXT_COLS
    )
    return f"""k_{name} AS ({counts}),
t_{name} AS (SELECT column_name, count(*) AS levels, sum(n) AS total FROM k_{name} GROUP BY column_name),
s_{name} AS (SELECT k.column_name, k.category, k.n, t.total, CAST(k.n AS DOUBLE) / t.total < 0.02 AS is_rare
             FROM k_{name} k JOIN t_{name} t USING (column_name) WHERE t.levels > 5),
b_{name} AS (SELECT column_name, sum(CASE WHEN is_rare OR category = 'RARE' THEN n ELSE 0 END) AS bucket
             FROM s_{name} GROUP BY column_name),
{name} AS (SELECT s.column_name, s.category, s.is_rare,
                  CASE WHEN s.is_rare OR s.category = 'RARE' THEN CAST(b.bucket AS DOUBLE) / s.total
                       ELSE CAST(s.n AS DOUBLE) / s.total END AS frequency
           FROM s_{name} s JOIN b_{name} b USING (column_name))"""
