"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a complete query over views named after the landed tables
(``rx_drug_rows``, ``rx_revision_lines``, ``rx_state_codes``). The SQL is a
second, independent statement of the rules, written the plain way (global
sorts and windows), used by the tests to check the Spark plans.
"""

from __future__ import annotations

from spendlens.profile import COLUMN_MAP, RAW_COLUMNS, VACCINE_FRAGMENTS, VACCINE_WORDS

_WS = "'[ \\t\\n\\r\\f\\v]+'"
_NUMBER = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
VACCINE_REGEX = (
    "(^|[^\\p{L}\\p{Nd}_])(" + "|".join(VACCINE_WORDS) + ")([^\\p{L}\\p{Nd}_]|$)|" + "|".join(VACCINE_FRAGMENTS)
)
_TEXT = ("last_org_name", "first_name", "city", "specialty")
_UPPER = ("state", "brand_name", "generic_name")
_WHOLE = ("total_claims", "total_day_supply", "total_beneficiaries")
_DOUBLE = ("total_30day_fills", "total_drug_cost")
SILVER_COLS = [clean for _, clean in COLUMN_MAP] + ["year"]
_CLEAN = ", ".join(c for _, c in COLUMN_MAP)


def _num_text(c: str) -> str:
    t = f"replace(trim({c}, ' '), ',', '')"
    return f"(CASE WHEN regexp_full_match({t}, {_NUMBER}) THEN {t} END)"


def _text(c: str, upper: bool) -> str:
    t = f"NULLIF(trim(regexp_replace({c}, {_WS}, ' ', 'g'), ' '), '')"
    return f"upper({t})" if upper else t


def _typed_select(src: str, year_expr: str | None) -> str:
    parts = []
    for raw, clean in COLUMN_MAP:
        if clean == "npi":
            parts.append(f"trim({raw}, ' ') AS npi")
        elif clean in _TEXT or clean in _UPPER:
            parts.append(f"{_text(raw, clean in _UPPER)} AS {clean}")
        elif clean in _WHOLE:
            parts.append(f"TRY_CAST(trunc(TRY_CAST({_num_text(raw)} AS DECIMAL(38,18))) AS BIGINT) AS {clean}")
        else:
            d = f"TRY_CAST({_num_text(raw)} AS DOUBLE)"
            parts.append(f"(CASE WHEN isfinite({d}) THEN {d} END) AS {clean}")
    if year_expr:
        parts.append(f"CAST({year_expr} AS INTEGER) AS year")
    return "SELECT " + ",\n  ".join(parts) + f"\nFROM {src}"


_VALID = (
    "regexp_full_match(npi, '[0-9]{10}') AND brand_name IS NOT NULL AND generic_name IS NOT NULL "
    "AND total_claims > 0 AND total_drug_cost >= 0"
)


def _csv_fields(line: str) -> str:
    """Split a CSV line into its fields: quoted fields lose quotes, doubled quotes become one."""
    return f"regexp_extract_all({line} || ',', '(\"(?:[^\"]|\"\")*\"|[^,\"]*),', 1)"


def _csv_field(fields: str, i: int | str) -> str:
    f = f"{fields}[{i}]"
    return (
        f"(CASE WHEN len({fields}) < {i} OR {f} = '' OR {f} = '\"\"' THEN NULL "
        f"WHEN starts_with({f}, '\"') THEN replace({f}[2:-2], '\"\"', '\"') ELSE {f} END)"
    )


REVISION_RECORDS = (
    "SELECT file_name, line_no, "
    + ", ".join(f"{_csv_field('f', i + 1)} AS {c}" for i, c in enumerate(RAW_COLUMNS))
    + f" FROM (SELECT file_name, line_no, {_csv_fields('line')} AS f FROM rx_revision_lines WHERE line_no <> 1)"
)

# Common table expressions shared by the statements below.
CTE_TYPED = f"typed AS (\n{_typed_select('rx_drug_rows', 'feed_year')}\n)"
CTE_SILVER = f"silver AS (SELECT DISTINCT * FROM typed WHERE {_VALID})"


def _gold_cte(name: str, silver: str) -> str:
    brand = f"(brand_name <> generic_name AND NOT regexp_matches(generic_name, '{VACCINE_REGEX}'))"
    return f"""{name}_modes AS (
  SELECT npi, year,
    (SELECT v FROM (SELECT specialty AS v, count(*) AS c FROM {silver} s2
       WHERE s2.npi = g.npi AND s2.year = g.year AND specialty IS NOT NULL GROUP BY 1) ORDER BY c DESC, v LIMIT 1) AS specialty,
    (SELECT v FROM (SELECT state AS v, count(*) AS c FROM {silver} s2
       WHERE s2.npi = g.npi AND s2.year = g.year AND state IS NOT NULL GROUP BY 1) ORDER BY c DESC, v LIMIT 1) AS state
  FROM (SELECT DISTINCT npi, year FROM {silver}) g
),
{name}_sums AS (
  SELECT npi, year,
    CAST(SUM(total_claims) AS BIGINT) AS total_claims,
    CAST(SUM(CAST(total_drug_cost AS DECIMAL(38,2))) AS DOUBLE) AS total_cost,
    CAST(SUM(CASE WHEN {brand} THEN total_claims ELSE 0 END) AS BIGINT) AS brand_claims,
    CAST(SUM(CASE WHEN {brand} THEN CAST(total_drug_cost AS DECIMAL(38,2)) ELSE 0 END) AS DOUBLE) AS brand_cost,
    CAST(count(DISTINCT generic_name) AS BIGINT) AS distinct_drugs
  FROM {silver} GROUP BY npi, year
),
{name} AS (
  SELECT s.npi, CAST(s.year AS INTEGER) AS year, m.specialty, m.state, total_claims, total_cost,
    CASE WHEN total_claims > 0 THEN total_cost / total_claims END AS cost_per_claim,
    brand_claims, brand_cost,
    CASE WHEN total_claims > 0 THEN brand_claims / total_claims END AS brand_claim_share,
    CASE WHEN total_cost > 0 THEN brand_cost / total_cost END AS brand_cost_share,
    distinct_drugs
  FROM {name}_sums s JOIN {name}_modes m ON s.npi = m.npi AND s.year = m.year
)"""


CTE_GOLD = _gold_cte("gold", "silver")
WITH_SILVER = f"WITH {CTE_TYPED},\n{CTE_SILVER}\n"
WITH_GOLD = f"WITH {CTE_TYPED},\n{CTE_SILVER},\n{CTE_GOLD}\n"
GOLD_COLS = (
    "npi, year, specialty, state, total_claims, total_cost, cost_per_claim, brand_claims, brand_cost, "
    "brand_claim_share, brand_cost_share, distinct_drugs"
)

RAW_COLS = ", ".join(RAW_COLUMNS)

# -- conform ------------------------------------------------------------------
FILTER_STATES_SQL = "SELECT * FROM rx_drug_rows WHERE prscrbr_state_abrvtn IN ('CT', 'RI', 'DE')"
SELECT_RENAME_SQL = "SELECT " + ", ".join(f"{r} AS {c}" for r, c in COLUMN_MAP) + " FROM rx_drug_rows"
PARSE_NUMBERS_SQL = "SELECT " + ", ".join(
    f"{r} AS {c}" if c not in _WHOLE + _DOUBLE else
    (f"TRY_CAST(trunc(TRY_CAST({_num_text(r)} AS DECIMAL(38,18))) AS BIGINT) AS {c}" if c in _WHOLE else
     f"(CASE WHEN isfinite(TRY_CAST({_num_text(r)} AS DOUBLE)) THEN TRY_CAST({_num_text(r)} AS DOUBLE) END) AS {c}")
    for r, c in COLUMN_MAP
) + " FROM rx_drug_rows"
NORMALIZE_TEXT_SQL = "SELECT " + ", ".join(
    f"trim({r}, ' ') AS {c}" if c == "npi" else
    (f"{_text(r, c in _UPPER)} AS {c}" if c in _TEXT + _UPPER else f"{r} AS {c}")
    for r, c in COLUMN_MAP
) + " FROM rx_drug_rows"
FILTER_VALID_ROWS_SQL = f"WITH {CTE_TYPED}\nSELECT {_CLEAN} FROM typed WHERE {_VALID}"
SILVER_ALL_SQL = WITH_SILVER + "SELECT * FROM silver"
SILVER_2023_SQL = WITH_SILVER + "SELECT * FROM silver WHERE year = 2023"
CSV_SCAN_RAW_SQL = REVISION_RECORDS
PREVIEW_COUNT_SQL = "SELECT count(*) AS n FROM rx_drug_rows WHERE feed_year = 2023"

# -- quality --------------------------------------------------------------------
_NULL_COLS = ("npi", "brand_name", "generic_name", "total_claims", "total_drug_cost", "specialty")
_THRESH = {"specialty": 0.01}


def _report(rel: str, stage: str, by_year: bool) -> str:
    yr = ", year" if by_year else ""
    grp = "GROUP BY year" if by_year else ""
    nulls = ",\n".join(
        f"  SELECT '{stage}' AS stage, 'null_rate:{c}' AS \"check\", "
        f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} IS NULL) / count(*) ELSE 0.0 END AS value, "
        f"CAST({_THRESH.get(c, 0.0)} AS DOUBLE) AS threshold{yr} FROM {rel} {grp}"
        for c in _NULL_COLS
    ).replace(",\n  SELECT", "\n  UNION ALL SELECT")
    neg = (
        f"  UNION ALL SELECT '{stage}', 'negative_cost_rows', CAST(count(*) FILTER (WHERE total_drug_cost < 0) AS DOUBLE), "
        f"0.0{yr} FROM {rel} {grp}"
    )
    dup = (
        f"  UNION ALL SELECT '{stage}', 'duplicate_keys', CAST(count(*) FILTER (WHERE c > 1) AS DOUBLE), 0.0{yr} "
        f"FROM (SELECT count(*) AS c{yr} FROM {rel} GROUP BY npi, brand_name, generic_name{yr}) {grp}"
    )
    return f"{nulls}\n{neg}\n{dup}"


CTE_TYPED_2023 = "typed23 AS (SELECT * EXCLUDE (year) FROM typed WHERE year = 2023)"
CTE_SILVER_2023 = "silver23 AS (SELECT * EXCLUDE (year) FROM silver WHERE year = 2023)"
_WITH_23 = f"WITH {CTE_TYPED},\n{CTE_SILVER},\n{CTE_TYPED_2023},\n{CTE_SILVER_2023}\n"

CHECK_NULL_RATES_SQL = _WITH_23 + (
    "SELECT \"check\", value FROM (" + _report("typed23", "before_cleaning", False) + ") WHERE \"check\" LIKE 'null_rate:%'"
)
CHECK_NEGATIVE_COST_SQL = _WITH_23 + (
    "SELECT 'negative_cost_rows' AS \"check\", CAST(count(*) FILTER (WHERE total_drug_cost < 0) AS DOUBLE) AS value FROM typed23"
)
CHECK_DUPLICATE_KEYS_SQL = _WITH_23 + (
    "SELECT stage, \"check\", value FROM (" + _report("typed23", "before_cleaning", False) + "\n UNION ALL "
    + _report("silver23", "after_cleaning", False) + ") WHERE \"check\" = 'duplicate_keys'"
)
QUALITY_REPORT_SQL = _WITH_23 + (
    "SELECT stage, \"check\", value, threshold, value <= threshold AS passed FROM ("
    + _report("typed23", "before_cleaning", False) + "\n UNION ALL " + _report("silver23", "after_cleaning", False) + ")"
)
QUALITY_REPORT_ALL_YEARS_SQL = WITH_SILVER + (
    "SELECT stage, \"check\", value, threshold, value <= threshold AS passed, CAST(year AS INTEGER) AS year FROM ("
    + _report("typed", "before_cleaning", True) + "\n UNION ALL " + _report("silver", "after_cleaning", True) + ")"
)

# -- gold -------------------------------------------------------------------------
TOTAL_AND_BRAND_SUMS_SQL = WITH_GOLD + (
    "SELECT npi, year, total_claims, total_cost, brand_claims, brand_cost FROM gold"
)
DISTINCT_DRUGS_SQL = WITH_GOLD + "SELECT npi, year, distinct_drugs FROM gold"
MODAL_ATTRIBUTES_SQL = WITH_GOLD + "SELECT npi, year, specialty, state FROM gold"
GUARDED_RATIO_SQL = WITH_GOLD + "SELECT npi, year, cost_per_claim, brand_claim_share, brand_cost_share FROM gold"
GOLD_ALL_SQL = WITH_GOLD + f"SELECT {GOLD_COLS} FROM gold"
GOLD_2023_SQL = WITH_GOLD + f"SELECT {GOLD_COLS} FROM gold WHERE year = 2023"
ROWS_PER_YEAR_SQL = WITH_GOLD + "SELECT year, CAST(count(*) AS BIGINT) AS count FROM gold GROUP BY year ORDER BY year"
FLAG_GENERIC_SQL = WITH_SILVER + "SELECT npi, year, brand_name, generic_name, brand_name = generic_name AS is_generic FROM silver"
FLAG_VACCINE_SQL = WITH_SILVER + (
    f"SELECT generic_name, regexp_matches(generic_name, '{VACCINE_REGEX}') AS is_vaccine "
    "FROM (SELECT DISTINCT generic_name FROM silver)"
)
TOP_BRAND_SPENDERS_SQL = WITH_GOLD + (
    f"SELECT {GOLD_COLS}, CAST(rank AS INTEGER) AS rank FROM (SELECT *, row_number() OVER "
    "(ORDER BY brand_cost DESC, npi) AS rank FROM gold WHERE year = 2023) WHERE rank <= 20"
)

# -- reports ----------------------------------------------------------------------
_VAC = f"regexp_matches(generic_name, '{VACCINE_REGEX}')"
_PER_NPI_SPEND = f"""per_npi AS (
  SELECT year, npi,
    SUM(CASE WHEN brand_name <> generic_name THEN CAST(total_drug_cost AS DECIMAL(38,2)) ELSE 0 END) AS nongeneric,
    SUM(CASE WHEN {_VAC} THEN CAST(total_drug_cost AS DECIMAL(38,2)) ELSE 0 END) AS vaccine,
    SUM(CASE WHEN brand_name <> generic_name AND NOT {_VAC} THEN CAST(total_drug_cost AS DECIMAL(38,2)) ELSE 0 END) AS brand,
    bool_or({_VAC}) AS has_vaccine
  FROM silver GROUP BY year, npi
)"""
VACCINE_COST_SUMMARY_SQL = WITH_SILVER.rstrip("\n") + ",\n" + _PER_NPI_SPEND + """
SELECT CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS prescribers,
  CAST(count(*) FILTER (WHERE has_vaccine) AS BIGINT) AS vaccine_prescribers,
  CAST(SUM(vaccine) AS DOUBLE) AS vaccine_cost,
  CASE WHEN SUM(nongeneric) > 0 THEN CAST(SUM(vaccine) AS DOUBLE) / CAST(SUM(nongeneric) AS DOUBLE) END AS vaccine_share,
  CASE WHEN SUM(vaccine) > 0 THEN CAST(MAX(vaccine) AS DOUBLE) / CAST(SUM(vaccine) AS DOUBLE) END AS top_vaccine_share
FROM per_npi GROUP BY year"""
VACCINE_HEAVY_SPENDERS_SQL = WITH_SILVER.rstrip("\n") + ",\n" + _PER_NPI_SPEND + """
SELECT CAST(rank AS INTEGER) AS rank, npi, nongeneric_cost, vaccine_cost,
  CASE WHEN nongeneric_cost > 0 THEN vaccine_cost / nongeneric_cost END AS vaccine_share, brand_cost
FROM (SELECT npi, CAST(nongeneric AS DOUBLE) AS nongeneric_cost, CAST(vaccine AS DOUBLE) AS vaccine_cost,
        CAST(brand AS DOUBLE) AS brand_cost,
        row_number() OVER (ORDER BY CAST(nongeneric AS DOUBLE) DESC, npi) AS rank
      FROM per_npi WHERE year = 2023)
WHERE rank <= 20"""
DUPLICATE_KEY_GROUPS_SQL = WITH_SILVER + """SELECT CAST(year AS INTEGER) AS year, npi, brand_name, generic_name,
  CAST(count(*) AS BIGINT) AS rows, CAST(SUM(total_claims) AS BIGINT) AS total_claims,
  CAST(SUM(CAST(total_drug_cost AS DECIMAL(38,2))) AS DOUBLE) AS total_drug_cost,
  MIN(total_drug_cost) AS min_cost, MAX(total_drug_cost) AS max_cost
FROM silver GROUP BY year, npi, brand_name, generic_name HAVING count(*) > 1"""
SPEND_BY_STATE_YEAR_SQL = WITH_GOLD + """SELECT g.year, g.state, c.state_name, c.region, g.prescribers, g.total_cost, g.brand_cost,
  CASE WHEN g.total_cost > 0 THEN g.brand_cost / g.total_cost END AS brand_cost_share
FROM (SELECT year, state, CAST(count(*) AS BIGINT) AS prescribers,
        CAST(SUM(CAST(total_cost AS DECIMAL(38,2))) AS DOUBLE) AS total_cost,
        CAST(SUM(CAST(brand_cost AS DECIMAL(38,2))) AS DOUBLE) AS brand_cost
      FROM gold GROUP BY year, state) g
LEFT JOIN rx_state_codes c ON c.state_code = g.state"""

_REV_TYPED = f"rev_typed AS (\n{_typed_select('(' + REVISION_RECORDS + ')', '2022')}\n)"
_REV_SILVER = f"rev_silver AS (SELECT DISTINCT * FROM rev_typed WHERE {_VALID})"
_WITH_REVISION = (
    f"WITH {CTE_TYPED},\n{CTE_SILVER},\n{CTE_GOLD},\n{_REV_TYPED},\n{_REV_SILVER},\n"
    + _gold_cte("rev_gold", "rev_silver") + "\n"
)
APPLY_REVISION_YEAR_SQL = _WITH_REVISION + f"SELECT {GOLD_COLS} FROM rev_gold"
TABLE_REPLACE_YEAR_SQL = _WITH_REVISION + "SELECT * FROM silver WHERE year <> 2022 UNION ALL SELECT * FROM rev_silver"
REVISION_CHANGES_SQL = _WITH_REVISION + """SELECT coalesce(b.npi, a.npi) AS npi,
  CASE WHEN b.npi IS NULL THEN 'added' WHEN a.npi IS NULL THEN 'removed' ELSE 'changed' END AS change,
  b.total_cost AS total_cost_before, a.total_cost AS total_cost_after,
  b.brand_cost AS brand_cost_before, a.brand_cost AS brand_cost_after
FROM (SELECT * FROM gold WHERE year = 2022) b FULL OUTER JOIN rev_gold a ON a.npi = b.npi
WHERE b.npi IS NULL OR a.npi IS NULL OR b.total_claims <> a.total_claims OR b.brand_claims <> a.brand_claims
  OR b.distinct_drugs <> a.distinct_drugs OR round(b.total_cost, 2) <> round(a.total_cost, 2)
  OR round(b.brand_cost, 2) <> round(a.brand_cost, 2)"""

# -- cutoffs and labels -----------------------------------------------------------
_CUTOFFS = """cutoffs AS (
  SELECT year, n, brand_cost AS cutoff FROM (
    SELECT year, brand_cost, row_number() OVER (PARTITION BY year ORDER BY brand_cost) AS rn,
           count(*) OVER (PARTITION BY year) AS n FROM gold)
  WHERE rn = CEIL(CAST(n AS DECIMAL(20,0)) * 0.9)
)"""
WITH_CUTOFFS = WITH_GOLD.rstrip("\n") + ",\n" + _CUTOFFS + "\n"
CUTOFF_BY_YEAR_SQL = WITH_CUTOFFS + """SELECT c.year, CAST(c.n AS BIGINT) AS n, c.cutoff,
  CAST((SELECT count(*) FROM gold g WHERE g.year = c.year AND g.brand_cost > c.cutoff) AS BIGINT) AS above
FROM cutoffs c"""
TOP_FRACTION_CUTOFF_SQL = WITH_CUTOFFS + "SELECT CAST(n AS BIGINT) AS n, cutoff FROM cutoffs WHERE year = 2024"
_LABELS = """labels AS (
  SELECT g.*, CAST(coalesce(nx.brand_cost > c.cutoff, false) AS INTEGER) AS label, c.cutoff
  FROM gold g
  LEFT JOIN gold nx ON nx.npi = g.npi AND nx.year = g.year + 1
  LEFT JOIN cutoffs c ON c.year = g.year + 1
)"""
WITH_LABELS = WITH_CUTOFFS.rstrip("\n") + ",\n" + _LABELS + "\n"
LABEL_NEXT_YEAR_SQL = WITH_LABELS + f"SELECT {GOLD_COLS}, label FROM labels WHERE year = 2023"
LABEL_ALL_YEAR_PAIRS_SQL = WITH_LABELS + "SELECT npi, year, brand_cost, cutoff, label FROM labels WHERE year IN (2021, 2022, 2023)"
TOP_GROUP_TRANSITIONS_SQL = WITH_LABELS + """SELECT l.year, coalesce(l.brand_cost > c.cutoff, false) AS in_top, l.label = 1 AS in_top_next,
  CAST(count(*) AS BIGINT) AS prescribers
FROM labels l LEFT JOIN cutoffs c ON c.year = l.year
WHERE l.year IN (2021, 2022, 2023) GROUP BY 1, 2, 3"""


# -- model inputs and the baseline ------------------------------------------------
def _murmur_bucket(src: str) -> str:
    """CTEs computing Spark's 32-bit Murmur3 hash (seed 42) of a ten-byte ASCII ``npi``, and its bucket."""
    m = "4294967296"

    def mul(a: str, b: str) -> str:
        return f"(({a}) * ({b}) % {m})"

    def rotl(x: str, r: int) -> str:
        return f"(((({x}) << {r}) | (({x}) >> {32 - r})) & 4294967295)"

    def mixk(k: str) -> str:
        return mul(rotl(mul(k, "3432918353::UBIGINT"), 15), "461845907::UBIGINT")

    def byte(i: int) -> str:
        return f"CAST(ascii(substr(npi, {i + 1}, 1)) AS UBIGINT)"

    def block(i: int) -> str:
        return f"({byte(i)} + {byte(i + 1)} * 256 + {byte(i + 2)} * 65536 + {byte(i + 3)} * 16777216)"

    steps = [f"h0 AS (SELECT *, 42::UBIGINT AS h, {block(0)} AS k1, {block(4)} AS k2, {byte(8)} AS k3, {byte(9)} AS k4 FROM {src})"]
    prev = "h0"
    for j, k in enumerate(("k1", "k2", "k3", "k4"), start=1):
        mixed = f"((({mul(rotl(f'xor(h, {mixk(k)})', 13), '5::UBIGINT')}) + 3864292196) % {m})"
        steps.append(f"h{j} AS (SELECT * REPLACE ({mixed} AS h) FROM {prev})")
        prev = f"h{j}"
    steps.append(f"f1 AS (SELECT * REPLACE (xor(xor(h, 10::UBIGINT), xor(h, 10::UBIGINT) >> 16) AS h) FROM {prev})")
    steps.append(f"f2 AS (SELECT * REPLACE ({mul('h', '2246822507::UBIGINT')} AS h) FROM f1)")
    steps.append("f3 AS (SELECT * REPLACE (xor(h, h >> 13) AS h) FROM f2)")
    steps.append(f"f4 AS (SELECT * REPLACE ({mul('h', '3266489909::UBIGINT')} AS h) FROM f3)")
    steps.append("f5 AS (SELECT * REPLACE (xor(h, h >> 16) AS h) FROM f4)")
    steps.append(
        "hashed AS (SELECT * EXCLUDE (h, k1, k2, k3, k4), "
        "CAST(((CAST(h AS BIGINT) - CASE WHEN h >= 2147483648 THEN 4294967296 ELSE 0 END) % 100 + 100) % 100 AS INTEGER) AS bucket "
        "FROM f5)"
    )
    return ",\n".join(steps)


_PREPARED = """prepared AS (
  SELECT npi, coalesce(specialty, 'Unknown') AS specialty, label, cost_per_claim, brand_cost,
    coalesce(ln(1 + total_claims), 0.0) AS log_total_claims,
    coalesce(ln(1 + total_cost), 0.0) AS log_total_cost,
    coalesce(ln(1 + cost_per_claim), 0.0) AS log_cost_per_claim,
    coalesce(ln(1 + brand_claims), 0.0) AS log_brand_claims,
    coalesce(ln(1 + brand_cost), 0.0) AS log_brand_cost,
    coalesce(ln(1 + distinct_drugs), 0.0) AS log_distinct_drugs,
    coalesce(brand_claim_share, 0.0) AS brand_claim_share,
    coalesce(brand_cost_share, 0.0) AS brand_cost_share
  FROM labels WHERE year = 2023
)"""
WITH_SPLIT = (
    WITH_LABELS.rstrip("\n") + ",\n" + _PREPARED + ",\n" + _murmur_bucket("prepared")
    + ",\nsplit AS (SELECT *, CASE WHEN bucket < 20 THEN 'test' ELSE 'train' END AS part FROM hashed),\n"
    + "scored AS (SELECT npi, label, CAST(brand_cost AS DOUBLE) AS score FROM split WHERE part = 'test')\n"
)
LOG_AND_IMPUTE_SQL = WITH_SPLIT + """SELECT npi, specialty, label, cost_per_claim, log_total_claims, log_total_cost,
  log_cost_per_claim, log_brand_claims, log_brand_cost, log_distinct_drugs, brand_claim_share, brand_cost_share FROM prepared"""
HASH_SPLIT_SQL = WITH_SPLIT + "SELECT npi, bucket, part FROM split"
SPLIT_SUMMARY_SQL = WITH_SPLIT + """SELECT CAST(count(*) FILTER (WHERE part = 'train') AS BIGINT) AS n_train,
  CAST(count(*) FILTER (WHERE part = 'test') AS BIGINT) AS n_test,
  avg(label) FILTER (WHERE part = 'test') AS test_positive_rate FROM split"""
SCORE_BASELINE_SQL = WITH_SPLIT + "SELECT npi, label, score FROM scored"
_PRECISION = """prec AS (
  SELECT CAST(n AS BIGINT) AS n, CAST(k AS BIGINT) AS k,
    CASE WHEN n > 0 THEN (SELECT sum(label) FROM (SELECT label, row_number() OVER (ORDER BY score DESC, npi) AS r FROM scored) WHERE r <= k) / k END AS precision
  FROM (SELECT n, greatest(1, CEIL(CAST(n AS DECIMAL(20,0)) * 0.10)) AS k FROM (SELECT count(*) AS n FROM scored))
)"""
_AUROC = """auc AS (
  SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auroc
  FROM (SELECT score, pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
        FROM (SELECT score, CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) AS pos,
                     CAST(count(*) FILTER (WHERE label <> 1) AS DOUBLE) AS neg FROM scored GROUP BY score))
)"""
WITH_METRICS = WITH_SPLIT.rstrip("\n") + ",\n" + _PRECISION + ",\n" + _AUROC + "\n"
PRECISION_AT_TOP_SQL = WITH_METRICS + "SELECT n, k, precision FROM prec"
AUROC_SQL = WITH_METRICS + "SELECT auroc FROM auc"
EVALUATE_BASELINE_SQL = WITH_METRICS + (
    "SELECT 'baseline' AS model, auc.auroc, prec.precision AS precision_at_top_10pct FROM auc, prec"
)
ENCODE_CATEGORY_SQL = WITH_SPLIT + """, cats AS (
  SELECT specialty, CAST(row_number() OVER (ORDER BY count(*) DESC, specialty) - 1 AS INTEGER) AS idx
  FROM split WHERE part = 'train' GROUP BY specialty
), k AS (SELECT CAST(count(*) AS INTEGER) AS k FROM cats)
SELECT s.npi, s.part, s.specialty, coalesce(c.idx, k.k) AS specialty_index,
  list_transform(range(k.k), lambda i: CASE WHEN i = coalesce(c.idx, k.k) THEN 1.0 ELSE 0.0 END) AS specialty_vec
FROM split s CROSS JOIN k LEFT JOIN cats c ON c.specialty = s.specialty"""

# -- stored tables -----------------------------------------------------------------
STAGE_BRONZE_SQL = """SELECT y.year, 'bronze_' || y.year AS bronze_table, CAST(count(r.feed_year) AS BIGINT) AS rows
FROM (VALUES (2021), (2022), (2023), (2024)) y(year) LEFT JOIN rx_drug_rows r ON r.feed_year = y.year
GROUP BY y.year"""
INGEST_YEAR_BRONZE_SQL = """SELECT 2023 AS year, 'bronze_2023' AS bronze_table, CAST(count(*) AS BIGINT) AS rows
FROM rx_drug_rows WHERE feed_year = 2023"""
STAGE_SILVER_SQL = WITH_SILVER + """SELECT CAST(t.year AS INTEGER) AS year, CAST(t.n AS BIGINT) AS bronze_rows,
  CAST(coalesce(s.n, 0) AS BIGINT) AS silver_rows
FROM (SELECT year, count(*) AS n FROM typed GROUP BY year) t
LEFT JOIN (SELECT year, count(*) AS n FROM silver GROUP BY year) s ON s.year = t.year"""
TABLE_OVERWRITE_SQL = f"SELECT {RAW_COLS} FROM rx_drug_rows WHERE feed_year = 2023"
STREAM_INGEST_BRONZE_SQL = "SELECT CAST(feed_year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS rows FROM rx_drug_rows GROUP BY 1"
STREAM_GOLD_TOTALS_SQL = WITH_GOLD + (
    "SELECT npi, year, total_claims, total_cost, brand_claims, brand_cost, distinct_drugs FROM gold"
)
_STORED_COUNTS = """silver_counts AS (SELECT 'silver' AS table_name, year, count(*) AS n FROM silver GROUP BY year),
gold_counts AS (SELECT 'gold' AS table_name, year, count(*) AS n FROM gold GROUP BY year)"""
RERUN_YEAR_IDEMPOTENT_SQL = WITH_GOLD.rstrip("\n") + ",\n" + _STORED_COUNTS + """
SELECT table_name, CAST(year AS INTEGER) AS year, CAST(n AS BIGINT) AS rows_after_rerun,
  CAST(CASE WHEN year = 2023 THEN 0 ELSE n END AS BIGINT) AS rows_after_empty
FROM (SELECT * FROM silver_counts UNION ALL SELECT * FROM gold_counts)"""
RESUME_AFTER_STOP_SQL = WITH_GOLD.rstrip("\n") + ",\n" + _STORED_COUNTS + """
SELECT table_name, CAST(year AS INTEGER) AS year, CAST(n AS BIGINT) AS rows FROM (
  SELECT * FROM silver_counts UNION ALL SELECT * FROM gold_counts
  UNION ALL SELECT 'bronze', feed_year, count(*) FROM rx_drug_rows GROUP BY feed_year)"""

SPECIALTY_CUTOFFS_SQL = WITH_GOLD + """SELECT year, specialty, CAST(n AS BIGINT) AS prescribers,
  CASE WHEN total > 0 THEN brand / total END AS brand_cost_share, cutoff,
  CAST(above AS BIGINT) AS above
FROM (
  SELECT g.year, g.specialty, count(*) AS n, sum(g.total_cost) AS total, sum(g.brand_cost) AS brand, c.cutoff,
    count(*) FILTER (WHERE g.brand_cost > c.cutoff) AS above
  FROM gold g JOIN (
    SELECT year, specialty, brand_cost AS cutoff FROM (
      SELECT year, specialty, brand_cost,
        row_number() OVER (PARTITION BY year, specialty ORDER BY brand_cost) AS rn,
        count(*) OVER (PARTITION BY year, specialty) AS n
      FROM gold)
    WHERE rn = CEIL(CAST(n AS DECIMAL(20,0)) * 0.9)) c
  ON c.year = g.year AND c.specialty IS NOT DISTINCT FROM g.specialty
  GROUP BY g.year, g.specialty, c.cutoff)"""

# -- deliveries and savings -----------------------------------------------------
_EXPECTED = "[" + ", ".join(f"'{c}'" for c in RAW_COLUMNS) + "]"
_NEEDED = "[" + ", ".join(f"'{r}'" for r, _ in COLUMN_MAP) + "]"
ACCEPT_DELIVERY_SQL = f"""WITH split AS (SELECT file_name, line_no, {_csv_fields('line')} AS f FROM rx_revision_lines),
headers AS (
  SELECT DISTINCT file_name, len(f) AS width, [lower({_csv_field('f', 'i')}) FOR i IN range(1, len(f) + 1)] AS names
  FROM split WHERE line_no = 1
),
judged AS (
  SELECT *, list_sort([c FOR c IN {_EXPECTED} IF len([x FOR x IN names IF x = c]) <> 1]) AS missing,
    list_sort(list_distinct([x FOR x IN names IF x IS NOT NULL AND NOT list_contains({_EXPECTED}, x)])) AS extra
  FROM headers
),
raw AS (
  SELECT s.file_name, len(f) IS DISTINCT FROM width AS bad,
    {", ".join(f"{_csv_field('f', f'list_position(names, {chr(39)}{c}{chr(39)})')} AS {c}" for c in RAW_COLUMNS)}
  FROM split s LEFT JOIN judged USING (file_name) WHERE line_no <> 1
),
typed AS ({_typed_select('raw', None).replace('SELECT ', 'SELECT file_name, bad, ', 1)}),
sums AS (
  SELECT file_name, count(*) AS data_lines, count(*) FILTER (bad) AS bad_lines, count(*) FILTER ({_VALID}) AS valid_rows,
    coalesce(CAST(sum(CAST(total_drug_cost AS DECIMAL(38,2))) FILTER ({_VALID}) AS DOUBLE), 0) AS cost
  FROM typed GROUP BY file_name
),
files AS (SELECT DISTINCT file_name FROM rx_revision_lines)
SELECT file_name, coalesce(data_lines, 0) AS data_lines, coalesce(bad_lines, 0) AS bad_lines,
  coalesce(missing, list_sort({_EXPECTED})) AS missing, coalesce(extra, []) AS extra,
  coalesce(NOT list_has_any(missing, {_NEEDED}), false) AS accepted,
  CASE WHEN accepted THEN coalesce(valid_rows, 0) END AS valid_rows,
  CASE WHEN accepted THEN coalesce(cost, 0) END AS total_drug_cost
FROM files LEFT JOIN judged USING (file_name) LEFT JOIN sums USING (file_name)"""

_IS_BRAND = f"(brand_name <> generic_name AND NOT regexp_matches(generic_name, '{VACCINE_REGEX}'))"
GENERIC_SUBSTITUTION_SAVINGS_SQL = WITH_SILVER + f""",
usual AS (
  SELECT year, generic_name, quantile_disc(total_drug_cost / total_claims, 0.5) AS generic_cost_per_claim
  FROM silver WHERE brand_name = generic_name GROUP BY ALL
),
brand AS (
  SELECT year, npi, generic_name, CAST(sum(total_claims) AS BIGINT) AS brand_claims,
    CAST(sum(CAST(total_drug_cost AS DECIMAL(38,2))) AS DOUBLE) AS brand_cost
  FROM silver WHERE {_IS_BRAND} GROUP BY ALL
)
SELECT year, npi, generic_name, brand_claims, brand_cost, generic_cost_per_claim,
  brand_cost - brand_claims * generic_cost_per_claim AS saving
FROM brand JOIN usual USING (year, generic_name)"""

REFRESH_REVISED_PRESCRIBERS_SQL = _WITH_REVISION + """,
old AS (SELECT * EXCLUDE (year) FROM silver WHERE year = 2022),
new AS (SELECT * EXCLUDE (year) FROM rev_silver),
gone AS (SELECT npi, count(*) AS n FROM (SELECT * FROM old EXCEPT SELECT * FROM new) GROUP BY npi),
come AS (SELECT npi, count(*) AS n FROM (SELECT * FROM new EXCEPT SELECT * FROM old) GROUP BY npi)
SELECT coalesce(gone.npi, come.npi) AS npi,
  CASE WHEN coalesce(gone.npi, come.npi) NOT IN (SELECT npi FROM old) THEN 'added'
    WHEN coalesce(gone.npi, come.npi) NOT IN (SELECT npi FROM new) THEN 'removed' ELSE 'updated' END AS action,
  coalesce(gone.n, 0) AS rows_gone, coalesce(come.n, 0) AS rows_new
FROM gone FULL JOIN come ON gone.npi = come.npi"""

BRAND_COST_DRIVERS_SQL = WITH_SILVER + f""",
yearly AS (
  SELECT year, brand_name, generic_name, CAST(sum(total_claims) AS BIGINT) AS n,
    CAST(sum(CAST(total_drug_cost AS DECIMAL(38,2))) AS DOUBLE) AS cost
  FROM silver WHERE {_IS_BRAND} GROUP BY ALL
),
old AS (SELECT * REPLACE (year + 1 AS year) FROM yearly WHERE year < 2024),
new AS (SELECT * FROM yearly WHERE year > 2021)
SELECT year, brand_name, generic_name, coalesce(old.n, 0) AS claims_before, coalesce(new.n, 0) AS claims_after,
  coalesce(old.cost, 0) AS cost_before, coalesce(new.cost, 0) AS cost_after,
  coalesce((new.cost / new.n - old.cost / old.n) * (old.n + new.n) / 2, 0) AS price_effect,
  coalesce((new.n - old.n) * (old.cost / old.n + new.cost / new.n) / 2, coalesce(new.cost, 0) - coalesce(old.cost, 0)) AS volume_effect
FROM old FULL JOIN new USING (year, brand_name, generic_name)"""

_RAW = ", ".join(RAW_COLUMNS)
QUARANTINE_REJECTED_ROWS_SQL = f"""WITH raw AS (SELECT *, row_number() OVER () AS line FROM rx_drug_rows),
typed AS ({_typed_select("raw", None).replace("SELECT ", "SELECT line, ", 1)}),
tested AS (
  SELECT line, concat_ws(',',
    CASE WHEN regexp_full_match(npi, '[0-9]{{10}}') THEN NULL ELSE 'npi' END,
    CASE WHEN brand_name IS NULL THEN 'brand_name' END,
    CASE WHEN generic_name IS NULL THEN 'generic_name' END,
    CASE WHEN total_claims > 0 THEN NULL ELSE 'total_claims' END,
    CASE WHEN total_drug_cost >= 0 THEN NULL ELSE 'total_drug_cost' END) AS reasons
  FROM typed
)
SELECT feed_year, {_RAW}, string_split(reasons, ',') AS reasons FROM raw JOIN tested USING (line) WHERE reasons <> ''"""
