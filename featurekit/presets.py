"""The consumer-loan application preset: column roles, sentinels and thresholds.

Operators in this package are generic over any table; everything specific to
the loan-application tables lives here, so another dataset only needs another
``FeatureSpec``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

ID_COL = "sk_id_curr"
LABEL_COL = "target"

# The 44 modelling attributes kept by the feature selection, in output order.
ATTRIBUTE_COLS: tuple[str, ...] = (
    "name_contract_type",
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "cnt_children",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "name_type_suite",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "name_housing_type",
    "region_population_relative",
    "days_birth",
    "days_employed",
    "days_registration",
    "days_id_publish",
    "cnt_fam_members",
    "region_rating_client",
    "region_rating_client_w_city",
    "reg_region_not_live_region",
    "reg_region_not_work_region",
    "live_region_not_work_region",
    "reg_city_not_live_city",
    "reg_city_not_work_city",
    "live_city_not_work_city",
    "obs_30_cnt_social_circle",
    "def_30_cnt_social_circle",
    "obs_60_cnt_social_circle",
    "def_60_cnt_social_circle",
    "days_last_phone_change",
    "amt_req_credit_bureau_hour",
    "amt_req_credit_bureau_day",
    "amt_req_credit_bureau_week",
    "amt_req_credit_bureau_mon",
    "amt_req_credit_bureau_qrt",
    "amt_req_credit_bureau_year",
    "organization_type",
    "occupation_type",
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
)

# Contact-channel flags folded into contact_flags_sum.
CONTACT_FLAG_COLS: tuple[str, ...] = (
    "flag_mobil",
    "flag_emp_phone",
    "flag_work_phone",
    "flag_cont_mobile",
    "flag_phone",
    "flag_email",
)

# Document flags folded into document_flags_sum: flag_document_2 .. flag_document_21.
DOCUMENT_FLAG_COLS: tuple[str, ...] = tuple(f"flag_document_{i}" for i in range(2, 22))

# Placeholder values that mean "unknown"; matched exactly (case and spaces matter).
SENTINELS: dict[str, tuple] = {
    "days_employed": (365243,),
    "code_gender": ("XNA",),
    "name_family_status": ("Unknown",),
}

EXT_SOURCE_COLS: tuple[str, ...] = ("ext_source_1", "ext_source_2", "ext_source_3")

# Affordability ratios: output name -> (numerator, denominator).
RATIOS: dict[str, tuple[str, str]] = {
    "credit_income_ratio": ("amt_credit", "amt_income_total"),
    "credit_annuity_ratio": ("amt_credit", "amt_annuity"),
    "goods_credit_ratio": ("amt_goods_price", "amt_credit"),
    "income_per_family_member": ("amt_income_total", "cnt_fam_members"),
    "children_family_ratio": ("cnt_children", "cnt_fam_members"),
    "employed_to_age_ratio": ("days_employed", "days_birth"),
}

# Money columns clipped to their own 1% and 99% quantiles.
CLIP_COLS: tuple[str, ...] = ("amt_credit", "amt_income_total", "amt_annuity", "amt_goods_price")

# History aggregates attached by the enrichment, in output order.
HISTORY_COLS: tuple[str, ...] = ("payment_delay_count", "payment_diff_count", "credit_day_overdue_sum")

APPLICATION_TABLES: tuple[str, ...] = ("loan_applications", "holdout_applications")


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles and thresholds of one feature-preparation run."""

    id_cols: tuple[str, ...] = (ID_COL,)
    label_cols: tuple[str, ...] = (LABEL_COL,)
    attribute_cols: tuple[str, ...] = ATTRIBUTE_COLS
    contact_flag_cols: tuple[str, ...] = CONTACT_FLAG_COLS
    document_flag_cols: tuple[str, ...] = DOCUMENT_FLAG_COLS
    sentinels: dict = field(default_factory=lambda: dict(SENTINELS))
    missing_threshold: float = 0.15
    ext_source_cols: tuple[str, ...] = EXT_SOURCE_COLS
    ratios: dict = field(default_factory=lambda: dict(RATIOS))
    clip_cols: tuple[str, ...] = CLIP_COLS
    clip_lower: float = 0.01
    clip_upper: float = 0.99
    max_one_hot: int = 5
    rare_threshold: float = 0.02
    rare_label: str = "RARE"
    indicator_suffix: str = "_missing_indicator"

    def for_table(self, columns) -> "FeatureSpec":
        """The spec restricted to label columns that the table has (holdouts have none)."""
        present = set(columns)
        return FeatureSpec(
            id_cols=self.id_cols,
            label_cols=tuple(c for c in self.label_cols if c in present),
            attribute_cols=self.attribute_cols,
            contact_flag_cols=self.contact_flag_cols,
            document_flag_cols=self.document_flag_cols,
            sentinels=dict(self.sentinels),
            missing_threshold=self.missing_threshold,
            ext_source_cols=self.ext_source_cols,
            ratios=dict(self.ratios),
            clip_cols=self.clip_cols,
            clip_lower=self.clip_lower,
            clip_upper=self.clip_upper,
            max_one_hot=self.max_one_hot,
            rare_threshold=self.rare_threshold,
            rare_label=self.rare_label,
            indicator_suffix=self.indicator_suffix,
        )


LOAN_SPEC = FeatureSpec()
