"""Column layout and rules of the prescriber drug-spending feed.

The operators are written against a :class:`FeedSpec`, so the same code can
serve any entity x item x period feed; :data:`PRESCRIBER_FEED` is the one
this project ships.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeedSpec:
    """Names and rules that tie the generic operators to one feed."""

    # Raw columns in file order, lower-cased as they are landed.
    raw_columns: tuple[str, ...]
    # (raw column, clean column) pairs, in silver column order.
    column_map: tuple[tuple[str, str], ...]
    period_column: str
    raw_period_column: str
    raw_state_column: str
    id_column: str
    whole_number_columns: tuple[str, ...]
    decimal_columns: tuple[str, ...]
    text_columns: tuple[str, ...]
    upper_columns: tuple[str, ...]
    key_columns: tuple[str, ...]
    null_rate_thresholds: tuple[tuple[str, float], ...]
    negative_column: str
    count_column: str
    money_column: str
    item_column: str
    brand_column: str
    vaccine_words: tuple[str, ...]
    vaccine_fragments: tuple[str, ...]
    id_pattern: str

    @property
    def clean_columns(self) -> tuple[str, ...]:
        return tuple(clean for _, clean in self.column_map)

    @property
    def silver_columns(self) -> tuple[str, ...]:
        return self.clean_columns + (self.period_column,)


# The 18 columns of a yearly file, in header order.
RAW_COLUMNS = (
    "prscrbr_npi",
    "prscrbr_last_org_name",
    "prscrbr_first_name",
    "prscrbr_city",
    "prscrbr_state_abrvtn",
    "prscrbr_state_fips",
    "prscrbr_type",
    "prscrbr_type_src",
    "brnd_name",
    "gnrc_name",
    "tot_clms",
    "tot_30day_fills",
    "tot_day_suply",
    "tot_drug_cst",
    "tot_benes",
    "ge65_sprsn_flag",
    "ge65_tot_clms",
    "ge65_tot_drug_cst",
)

# Raw column -> clean column for the 13 columns silver keeps, in silver order.
COLUMN_MAP = (
    ("prscrbr_npi", "npi"),
    ("prscrbr_last_org_name", "last_org_name"),
    ("prscrbr_first_name", "first_name"),
    ("prscrbr_city", "city"),
    ("prscrbr_state_abrvtn", "state"),
    ("prscrbr_type", "specialty"),
    ("brnd_name", "brand_name"),
    ("gnrc_name", "generic_name"),
    ("tot_clms", "total_claims"),
    ("tot_30day_fills", "total_30day_fills"),
    ("tot_day_suply", "total_day_supply"),
    ("tot_drug_cst", "total_drug_cost"),
    ("tot_benes", "total_beneficiaries"),
)

# Data-quality thresholds: a null-rate check passes when the rate is at most this.
NULL_RATE_THRESHOLDS = (
    ("npi", 0.0),
    ("brand_name", 0.0),
    ("generic_name", 0.0),
    ("total_claims", 0.0),
    ("total_drug_cost", 0.0),
    ("specialty", 0.01),
)

# Vaccine rule on the upper-cased generic name: these whole words ...
VACCINE_WORDS = ("VAC", "VACC", "VACINE", "VACCINE", "TOX", "TOXOID", "TOXOIDS")
# ... or these fragments anywhere in the name.
VACCINE_FRAGMENTS = ("ANTIGEN", "AS01")

PRESCRIBER_FEED = FeedSpec(
    raw_columns=RAW_COLUMNS,
    column_map=COLUMN_MAP,
    period_column="year",
    raw_period_column="feed_year",
    raw_state_column="prscrbr_state_abrvtn",
    id_column="npi",
    whole_number_columns=("total_claims", "total_day_supply", "total_beneficiaries"),
    decimal_columns=("total_30day_fills", "total_drug_cost"),
    text_columns=(
        "last_org_name",
        "first_name",
        "city",
        "state",
        "specialty",
        "brand_name",
        "generic_name",
    ),
    upper_columns=("state", "brand_name", "generic_name"),
    key_columns=("npi", "brand_name", "generic_name"),
    null_rate_thresholds=NULL_RATE_THRESHOLDS,
    negative_column="total_drug_cost",
    count_column="total_claims",
    money_column="total_drug_cost",
    item_column="generic_name",
    brand_column="brand_name",
    vaccine_words=VACCINE_WORDS,
    vaccine_fragments=VACCINE_FRAGMENTS,
    # Exactly ten ASCII digits, nothing before or after (a trailing newline fails).
    id_pattern=r"\A[0-9]{10}\z",
)

FEED_YEARS = (2021, 2022, 2023, 2024)
FEATURE_YEAR = 2023
LABEL_YEAR = 2024
TOP_FRACTION = "0.10"
DEFAULT_STATES = ("CT", "RI", "DE")
