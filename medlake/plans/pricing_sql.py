"""Independent SQL statements (DuckDB dialect) of the pricing jobs."""

from medlake.plans.directory_sql import _COMPONENTS_CTE
from medlake.plans.terminology_sql import ALL_PRODUCTS_SQL

PRICE_SNAPSHOTS_SQL = """
SELECT DISTINCT ndc_description, ndc, CAST(nadac_per_unit AS DECIMAL(12,5)) AS nadac_per_unit, effective_date,
  pricing_unit, pharmacy_type_indicator, otc, explanation_code, classification_for_rate_setting,
  TRY_CAST(corresponding_generic_drug_nadac_per_unit AS DECIMAL(12,5)) AS corresponding_generic_drug_nadac_per_unit,
  corresponding_generic_drug_effective_date, as_of_date
FROM nadac_prices
"""

RELEASE_CALENDAR_SQL = """
SELECT date,
  CAST(date - CAST(((dayofweek(date) - 3 + 7) % 7) AS INTEGER) AS DATE) AS release_date,
  CAST(quarter(date) AS INTEGER) AS quarter,
  CAST(date_trunc('quarter', date) AS DATE) AS quarter_start,
  CAST(date_trunc('month', date) - INTERVAL 1 MONTH AS DATE) AS previous_month_start,
  strftime(date, '%Y%m') AS month_code
FROM (SELECT DISTINCT as_of_date AS date FROM nadac_prices WHERE as_of_date IS NOT NULL)
"""

_HISTORY_CTE = """
base AS (
  SELECT DISTINCT * FROM nadac_prices
  WHERE ndc IS NOT NULL AND nadac_per_unit IS NOT NULL AND effective_date IS NOT NULL AND as_of_date IS NOT NULL
), newest AS (
  SELECT ndc, ndc_description AS nadac_description, effective_date AS cutoff FROM (
    SELECT *, row_number() OVER (PARTITION BY ndc ORDER BY as_of_date DESC, effective_date DESC,
                                  nadac_per_unit DESC, ndc_description) AS rn FROM base)
  WHERE rn = 1
), iv AS (
  SELECT b.ndc, n.nadac_description, b.nadac_per_unit, b.pricing_unit, b.effective_date AS start_date,
         max(b.as_of_date) AS last_seen
  FROM base b JOIN newest n ON b.ndc = n.ndc
  WHERE b.effective_date <= n.cutoff
  GROUP BY b.ndc, n.nadac_description, b.nadac_per_unit, b.pricing_unit, b.effective_date
), ordered AS (
  SELECT *,
    lag(nadac_per_unit) OVER (PARTITION BY ndc ORDER BY start_date, last_seen, nadac_per_unit, pricing_unit NULLS FIRST) AS prev,
    lead(start_date) OVER (PARTITION BY ndc ORDER BY start_date, last_seen, nadac_per_unit, pricing_unit NULLS FIRST) AS next_start,
    row_number() OVER (PARTITION BY ndc ORDER BY last_seen, start_date, nadac_per_unit, pricing_unit NULLS FIRST) AS up,
    row_number() OVER (PARTITION BY ndc ORDER BY last_seen DESC, start_date DESC, nadac_per_unit DESC,
                       pricing_unit DESC NULLS LAST) AS down
  FROM iv
), history AS (
  SELECT ndc, nadac_description, nadac_per_unit, pricing_unit, start_date,
    CAST(coalesce(next_start - 1, last_seen + 6) AS DATE) AS end_date,
    up = 1 AS is_first_price, down = 1 AS is_last_price,
    CAST(nadac_per_unit - prev AS DECIMAL(13,5)) AS dollar_change,
    CAST(round(CASE WHEN prev <> 0 THEN CAST(nadac_per_unit - prev AS DOUBLE) / CAST(prev AS DOUBLE) END, 6)
         AS DECIMAL(18,6)) AS percent_change,
    CAST(sign(nadac_per_unit - prev) AS INTEGER) AS change_type
  FROM ordered
)"""

PRICE_HISTORY_SQL = f"WITH {_HISTORY_CTE}\nSELECT * FROM history"

CURRENT_PACK_COST_SQL = f"""WITH {_HISTORY_CTE}, {_COMPONENTS_CTE.replace('FROM fda_packages', "FROM fda_packages WHERE directory = 'listed'")},
sizes AS (
  SELECT a.ndc11, a.packagedescription, a.total_product, a.outer_unit AS outermost_unit,
         CASE WHEN strpos(b.inner_unit, 'KIT ') > 0 THEN 'KIT' ELSE b.inner_unit END AS innermost_unit
  FROM components a JOIN components b ON a.ndc11 = b.ndc11 AND a.packagedescription = b.packagedescription
  WHERE a.component_line = 1
    AND b.component_line = (SELECT max(component_line) FROM components c
                            WHERE c.ndc11 = a.ndc11 AND c.packagedescription = a.packagedescription)
)
SELECT s.ndc11, s.packagedescription, s.total_product, s.innermost_unit, s.outermost_unit,
       h.nadac_per_unit, h.pricing_unit, h.start_date,
       CAST(h.nadac_per_unit * s.total_product AS DECIMAL(38,13)) AS pack_cost,
       h.dollar_change, h.percent_change, h.change_type
FROM sizes s JOIN history h ON h.ndc = s.ndc11 AND h.is_last_price
"""

VALIDATE_PRICE_SNAPSHOTS_SQL = """
SELECT ndc, as_of_date, effective_date, CAST(nadac_per_unit AS DECIMAL(12,5)) AS nadac_per_unit,
  CASE WHEN ndc IS NULL OR NOT regexp_full_match(ndc, '[0-9]{11}') THEN 'bad_ndc'
       WHEN ndc_description IS NULL THEN 'no_description'
       WHEN effective_date IS NULL THEN 'no_effective_date'
       WHEN nadac_per_unit IS NULL OR nadac_per_unit < 0 THEN 'bad_price'
       ELSE 'bad_as_of_date' END AS reason
FROM nadac_prices
WHERE ndc IS NULL OR NOT regexp_full_match(ndc, '[0-9]{11}') OR ndc_description IS NULL OR effective_date IS NULL
   OR nadac_per_unit IS NULL OR nadac_per_unit < 0 OR as_of_date IS NULL OR as_of_date < effective_date
"""


def _enriched(base_cte: str) -> str:
    return f"""WITH {_HISTORY_CTE}, {base_cte},
one_product AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ndc ORDER BY TRY_CAST(product_rxcui AS DECIMAL(38,0)) NULLS FIRST,
      product_rxcui NULLS FIRST, (NOT active) NULLS FIRST, (NOT prescribable) NULLS FIRST, product_name NULLS FIRST,
      product_tty NULLS FIRST, clinical_product_rxcui NULLS FIRST, clinical_product_name NULLS FIRST,
      clinical_product_tty NULLS FIRST) AS rn
    FROM ndcs_to_products) WHERE rn = 1),
current_release AS (
  SELECT DISTINCT ndc, nadac_per_unit, effective_date FROM nadac_prices
  WHERE as_of_date = (SELECT max(as_of_date) FROM nadac_prices)),
enriched AS (
  SELECT h.*, p.product_rxcui, p.product_name, p.product_tty, p.clinical_product_rxcui, p.clinical_product_name,
    CASE WHEN p.product_tty IN ('SCD', 'GPCK') THEN 'generic' WHEN p.product_tty IN ('SBD', 'BPCK') THEN 'brand'
         ELSE 'unknown' END AS brand_vs_generic,
    EXISTS (SELECT 1 FROM current_release c WHERE c.ndc = h.ndc AND c.nadac_per_unit = h.nadac_per_unit
            AND c.effective_date = h.start_date) AS is_from_current_release,
    h.end_date >= DATE '2026-01-05' - 30 AS is_within_30_days,
    h.end_date >= DATE '2026-01-05' - 60 AS is_within_60_days,
    h.end_date >= DATE '2026-01-05' - 90 AS is_within_90_days,
    h.end_date >= DATE '2026-01-05' - 180 AS is_within_180_days,
    h.end_date >= DATE '2026-01-05' - 365 AS is_within_365_days
  FROM history h LEFT JOIN one_product p ON p.ndc = h.ndc)"""


def _terminology_base() -> str:
    from medlake.plans.terminology_sql import _BASE

    return _BASE.strip().rstrip(",")


ENRICH_PRICES_SQL = _enriched(_terminology_base()) + "\nSELECT * FROM enriched"

CURRENT_PRICES_SQL = _enriched(_terminology_base()) + """
SELECT ndc, nadac_description, nadac_per_unit, pricing_unit, start_date, end_date, product_rxcui, product_name,
       brand_vs_generic, is_from_current_release, is_within_30_days
FROM enriched WHERE is_last_price
"""

_RETAIL_CTE = """
retail AS (
  SELECT DISTINCT r.ndc, r.medication_name, r.unit_price, r.unit_billing_price FROM (
    SELECT unnest(json_transform(body, '{"results": [{"ndc": "VARCHAR", "medication_name": "VARCHAR",
      "unit_price": "VARCHAR", "unit_billing_price": "VARCHAR"}]}').results) AS r
    FROM responses WHERE source = 'retail' AND http_status = 200 AND body IS NOT NULL))"""

_SIZES_CTE = """
sizes AS (
  SELECT a.ndc11 AS ndc, a.total_product, a.outer_unit AS outermost_unit,
         CASE WHEN strpos(b.inner_unit, 'KIT ') > 0 THEN 'KIT' ELSE b.inner_unit END AS innermost_unit,
         a.packagedescription
  FROM components a JOIN components b ON a.ndc11 = b.ndc11 AND a.packagedescription = b.packagedescription
  WHERE a.component_line = 1 AND a.ndc11 IS NOT NULL
    AND b.component_line = (SELECT max(component_line) FROM components c
                            WHERE c.ndc11 = a.ndc11 AND c.packagedescription = a.packagedescription))"""


def _retail_value(col: str) -> str:
    return f"TRY_CAST(replace(replace({col}, '$', ''), ',', '') AS DECIMAL(16,6))"


PACK_PRICING_SQL = _enriched(_terminology_base()) + f""", {_COMPONENTS_CTE}, {_RETAIL_CTE}, {_SIZES_CTE},
survey AS (SELECT ndc, product_name, nadac_per_unit, nadac_description FROM enriched WHERE is_last_price),
codes AS (SELECT ndc FROM survey UNION SELECT ndc FROM retail)
SELECT c.ndc, s.product_name, s.nadac_per_unit,
  CAST(s.nadac_per_unit * z.total_product AS DECIMAL(38,13)) AS nadac_per_pack,
  r.unit_price AS mccpd_per_unit, r.unit_billing_price AS mccpd_per_billing_unit,
  CAST({_retail_value('r.unit_price')} * z.total_product AS DECIMAL(38,10)) AS mccpd_per_pack,
  CAST({_retail_value('r.unit_billing_price')} * z.total_product AS DECIMAL(38,10)) AS mccpd_per_billing_pack,
  z.total_product AS pack_size, z.innermost_unit AS unit_of_measure, z.outermost_unit AS saleable_unit,
  z.packagedescription AS fda_package_description, s.nadac_description, r.medication_name AS mccpd_description
FROM codes c LEFT JOIN survey s ON s.ndc = c.ndc LEFT JOIN retail r ON r.ndc = c.ndc LEFT JOIN sizes z ON z.ndc = c.ndc
"""

PACK_PRICING_HISTORY_SQL = f"""WITH {_HISTORY_CTE}, {_COMPONENTS_CTE}, {_RETAIL_CTE}, {_SIZES_CTE},
rows AS (
  SELECT ndc, nadac_per_unit, start_date, end_date, nadac_description FROM history
  UNION ALL
  SELECT DISTINCT ndc, NULL, NULL, NULL, NULL FROM retail WHERE ndc NOT IN (SELECT ndc FROM history))
SELECT w.ndc, w.nadac_per_unit, CAST(w.nadac_per_unit * z.total_product AS DECIMAL(38,13)) AS nadac_per_pack,
  w.start_date, w.end_date, r.unit_price AS mccpd_per_unit, r.unit_billing_price AS mccpd_per_billing_unit,
  CAST({_retail_value('r.unit_price')} * z.total_product AS DECIMAL(38,10)) AS mccpd_per_pack,
  CAST({_retail_value('r.unit_billing_price')} * z.total_product AS DECIMAL(38,10)) AS mccpd_per_billing_pack,
  z.total_product AS pack_size, z.innermost_unit AS unit_of_measure, z.outermost_unit AS saleable_unit,
  z.packagedescription AS fda_package_description, w.nadac_description, r.medication_name AS mccpd_description
FROM rows w LEFT JOIN retail r ON r.ndc = w.ndc LEFT JOIN sizes z ON z.ndc = w.ndc
"""

PRICE_CHANGE_SUMMARY_SQL = f"""WITH {_HISTORY_CTE}
SELECT f.ndc, s.n_intervals, s.n_increases, s.n_decreases, f.nadac_per_unit AS first_price, f.start_date AS first_start_date,
  l.nadac_per_unit AS current_price, l.start_date AS current_start_date,
  CAST(l.nadac_per_unit - f.nadac_per_unit AS DECIMAL(13,5)) AS total_change,
  CAST(round(CASE WHEN f.nadac_per_unit <> 0
                  THEN CAST(l.nadac_per_unit - f.nadac_per_unit AS DOUBLE) / CAST(f.nadac_per_unit AS DOUBLE) END, 6)
       AS DECIMAL(18,6)) AS total_percent_change
FROM (SELECT * FROM history WHERE is_first_price) f
JOIN (SELECT * FROM history WHERE is_last_price) l ON l.ndc = f.ndc
JOIN (SELECT ndc, count(*) AS n_intervals, count(*) FILTER (WHERE change_type = 1) AS n_increases,
             count(*) FILTER (WHERE change_type = -1) AS n_decreases FROM history GROUP BY ndc) s ON s.ndc = f.ndc
"""

PRICE_TRENDS_BY_PRODUCT_SQL = _enriched(_terminology_base()) + """,
months AS (
  SELECT h.ndc, h.pricing_unit, h.nadac_per_unit,
    unnest(generate_series(
      CASE WHEN day(h.start_date) = 1 THEN date_trunc('month', h.start_date)
           ELSE date_trunc('month', h.start_date) + INTERVAL 1 MONTH END,
      date_trunc('month', h.end_date), INTERVAL 1 MONTH)) AS month
  FROM history h)
SELECT p.clinical_product_rxcui, p.clinical_product_name, m.pricing_unit, CAST(m.month AS DATE) AS month,
  count(DISTINCT m.ndc) AS n_codes, min(m.nadac_per_unit) AS min_price, max(m.nadac_per_unit) AS max_price,
  CAST((CAST(sum(m.nadac_per_unit) * 100000 AS HUGEINT) * 20 + count(*)) // (2 * count(*)) AS DECIMAL(18,0))
    * CAST(0.000001 AS DECIMAL(18,6)) AS mean_price
FROM months m JOIN one_product p ON p.ndc = m.ndc
WHERE p.clinical_product_rxcui IS NOT NULL
GROUP BY p.clinical_product_rxcui, p.clinical_product_name, m.pricing_unit, m.month
"""

# Prices on the first day of every month, each joined with the month before.
PRICE_INDEX_SQL = f"""WITH enriched AS ({ENRICH_PRICES_SQL}),
months AS (SELECT CAST(m AS date) AS month FROM generate_series(DATE '1990-01-01', DATE '2060-01-01', INTERVAL 1 MONTH) t(m)),
priced AS (
  SELECT DISTINCT brand_vs_generic, ndc, month, nadac_per_unit AS price, pricing_unit
  FROM enriched JOIN months ON month BETWEEN start_date AND end_date WHERE nadac_per_unit > 0
),
monthly AS (
  SELECT n.brand_vs_generic, n.month, count(*) AS code_count, avg(ln(CAST(n.price AS double) / CAST(o.price AS double))) AS growth
  FROM priced n JOIN priced o ON n.brand_vs_generic = o.brand_vs_generic AND n.ndc = o.ndc
    AND o.month = n.month - INTERVAL 1 MONTH AND n.pricing_unit IS NOT DISTINCT FROM o.pricing_unit
  GROUP BY ALL
)
SELECT brand_vs_generic, month, code_count, exp(growth) AS price_ratio,
  100 * exp(sum(growth) OVER (PARTITION BY brand_vs_generic ORDER BY month)) AS price_index
FROM monthly"""

# Every description against every name with the same words with digits.
MATCH_UNMAPPED_CODES_SQL = f"""WITH current AS ({CURRENT_PRICES_SQL}),
products AS ({ALL_PRODUCTS_SQL}),
names AS (SELECT DISTINCT rxcui AS product_rxcui, str AS name FROM rxn_atoms WHERE sab = 'RXNORM' AND rxcui IN (SELECT rxcui FROM products)),
texts AS (SELECT DISTINCT name AS text, true AS is_name FROM names
  UNION ALL SELECT DISTINCT nadac_description, false FROM current WHERE product_rxcui IS NULL AND nadac_description IS NOT NULL),
split AS (SELECT text, is_name, list_sort(list_distinct(regexp_extract_all(upper(text), '[A-Z0-9.]+'))) AS words FROM texts),
word_counts AS (SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word FROM split WHERE is_name) GROUP BY word),
each AS (SELECT text, is_name, unnest(words) AS word FROM split),
weighted AS (
  SELECT text, is_name, e.word, 1 + ln(((SELECT count(DISTINCT name) FROM names) + 1) / (coalesce(n, 0) + 1)) AS weight
  FROM each e LEFT JOIN word_counts USING (word)
),
totals AS (
  SELECT text, is_name, sum(weight) AS total, coalesce(string_agg(word, ' ' ORDER BY word) FILTER (regexp_matches(word, '[0-9]')), '') AS digits
  FROM weighted GROUP BY ALL
),
shared AS (
  SELECT d.text AS description, n.text AS name, sum(d.weight) AS weight
  FROM weighted d JOIN weighted n ON d.word = n.word AND n.is_name AND NOT d.is_name GROUP BY ALL
),
scored AS (
  SELECT description, name, weight / (d.total + n.total - weight) AS similarity
  FROM shared JOIN totals d ON d.text = description AND NOT d.is_name JOIN totals n ON n.text = name AND n.is_name AND n.digits = d.digits
),
best AS (SELECT description, max(similarity) AS best FROM scored GROUP BY description),
matches AS (
  SELECT description, product_rxcui, max(similarity) AS similarity
  FROM scored JOIN best USING (description) JOIN names USING (name) WHERE similarity >= best - 1e-9 GROUP BY ALL
)
SELECT c.ndc, c.nadac_description, m.product_rxcui, m.similarity
FROM current c LEFT JOIN matches m ON c.nadac_description = m.description WHERE c.product_rxcui IS NULL"""
