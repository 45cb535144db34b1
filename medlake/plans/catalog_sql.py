"""Independent SQL statements (DuckDB dialect) of the catalogue marts."""

from medlake.plans.directory_sql import ndc11_sql
from medlake.plans.enrichment_sql import _HISTORY_FLAT
from medlake.plans.terminology_sql import PRODUCT_INGREDIENTS_SQL, _BASE

_FDA_DESCRIPTION = """coalesce(nonproprietaryname, '') || ' ' || coalesce(active_numerator_strength, '') || ' ' ||
  coalesce(active_ingred_unit, '') || ' ' || coalesce(lower(dosageformname), '') ||
  CASE WHEN proprietaryname IS NOT NULL
       THEN ' [' || proprietaryname || CASE WHEN proprietarynamesuffix IS NOT NULL THEN ' ' || proprietarynamesuffix ELSE '' END || ']'
       ELSE '' END"""

_DESCRIBED = f"""
described AS (
  SELECT pk.directory, pk.productid, {ndc11_sql('pk.ndcpackagecode')} AS ndc11, {_FDA_DESCRIPTION} AS fda_description
  FROM fda_packages pk JOIN fda_products pr ON pr.directory = pk.directory AND pr.productid = pk.productid)"""

_DESCRIPTIONS = f"""{_BASE}, {_HISTORY_FLAT}, {_DESCRIBED},
latest_assignments AS (
  SELECT ndc, rxcui FROM (
    SELECT *, count(*) OVER (PARTITION BY ndc) AS k FROM (
      SELECT *, max(end_date) OVER (PARTITION BY ndc) AS m FROM ndc_history WHERE ndc IS NOT NULL)
    WHERE end_date = m) WHERE k = 1),
current_terms AS (
  SELECT ndc, product_rxcui, product_name, active, prescribable FROM (
    SELECT {ndc11_sql('ndc')} AS ndc, product_rxcui, product_name, active, prescribable,
      row_number() OVER (PARTITION BY {ndc11_sql('ndc')} ORDER BY TRY_CAST(product_rxcui AS DECIMAL(38,0)) NULLS FIRST,
        product_rxcui NULLS FIRST, product_name NULLS FIRST, active NULLS FIRST, prescribable NULLS FIRST) AS rn
    FROM ndcs_to_products) WHERE rn = 1 AND ndc IS NOT NULL),
history_terms AS (
  SELECT ndc, rxcui, name FROM (
    SELECT {ndc11_sql('l.ndc')} AS ndc, l.rxcui, n.name,
      row_number() OVER (PARTITION BY {ndc11_sql('l.ndc')} ORDER BY l.rxcui NULLS FIRST, n.name NULLS FIRST) AS rn
    FROM latest_assignments l
    LEFT JOIN (SELECT rxcui, min(str) AS name FROM rxn_atoms WHERE sab = 'RXNORM' AND tty IN ('SCD', 'SBD', 'GPCK', 'BPCK')
               GROUP BY rxcui) n ON n.rxcui = l.rxcui)
  WHERE rn = 1 AND ndc IS NOT NULL),
fda_terms AS (
  SELECT ndc11 AS ndc, fda_description FROM (
    SELECT *, row_number() OVER (PARTITION BY ndc11 ORDER BY
      CASE directory WHEN 'listed' THEN 1 WHEN 'excluded' THEN 2 WHEN 'unfinished' THEN 3 END NULLS FIRST,
      productid NULLS FIRST, fda_description NULLS FIRST) AS rn
    FROM described WHERE ndc11 IS NOT NULL) WHERE rn = 1),
descriptions AS (
  SELECT c.ndc,
    CASE WHEN t.ndc IS NOT NULL THEN t.product_rxcui ELSE h.rxcui END AS rxcui,
    CASE WHEN t.ndc IS NOT NULL THEN t.product_name ELSE h.name END AS rxnorm_description,
    f.fda_description, coalesce(t.active, false) AS active, coalesce(t.prescribable, false) AS prescribable
  FROM (SELECT ndc FROM current_terms UNION SELECT ndc FROM history_terms UNION SELECT ndc FROM fda_terms) c
  LEFT JOIN current_terms t ON t.ndc = c.ndc LEFT JOIN history_terms h ON h.ndc = c.ndc
  LEFT JOIN fda_terms f ON f.ndc = c.ndc)"""

ALL_NDC_DESCRIPTIONS_SQL = f"WITH {_DESCRIPTIONS} SELECT * FROM descriptions"

ALL_NDCS_TO_SOURCES_SQL = f"""WITH {_DESCRIPTIONS},
tagged AS (
  SELECT {ndc11_sql('ndc')} AS ndc, 'h' AS s FROM ndc_history
  UNION ALL SELECT {ndc11_sql('ndc')}, 'r' FROM concept_ndcs
  UNION ALL SELECT {ndc11_sql('ndcpackagecode')}, directory FROM fda_packages)
SELECT d.ndc,
  CAST(EXISTS (SELECT 1 FROM tagged t WHERE t.ndc = d.ndc AND t.s = 'h') AS INTEGER) AS rxnorm_historical_ndcs,
  CAST(EXISTS (SELECT 1 FROM tagged t WHERE t.ndc = d.ndc AND t.s = 'r') AS INTEGER) AS rxnorm_ndcs,
  CAST(EXISTS (SELECT 1 FROM tagged t WHERE t.ndc = d.ndc AND t.s = 'listed') AS INTEGER) AS fda_ndc_ndcs,
  CAST(EXISTS (SELECT 1 FROM tagged t WHERE t.ndc = d.ndc AND t.s = 'excluded') AS INTEGER) AS fda_excluded_ndcs,
  CAST(EXISTS (SELECT 1 FROM tagged t WHERE t.ndc = d.ndc AND t.s = 'unfinished') AS INTEGER) AS fda_unfinished_ndcs
FROM descriptions d
"""

PRODUCTS_MART_SQL = f"""WITH {_BASE}, ingredients AS ({PRODUCT_INGREDIENTS_SQL})
SELECT p.rxcui AS product_rxcui, p.name AS product_name, p.tty AS product_tty,
  (SELECT min(str) FROM rxn_atoms a WHERE a.sab = 'RXNORM' AND a.tty = 'PSN' AND a.rxcui = p.rxcui) AS prescribable_name,
  CASE WHEN p.tty IN ('SBD', 'BPCK') THEN 'brand' ELSE 'generic' END AS brand_vs_generic,
  CASE WHEN strpos(p.name, '[') > 0 AND strpos(p.name, ']') > 0
        AND length(p.name) - strpos(reverse(p.name), ']') + 1 > strpos(p.name, '[')
       THEN substr(p.name, strpos(p.name, '[') + 1,
                   length(p.name) - strpos(reverse(p.name), ']') + 1 - strpos(p.name, '[') - 1) END AS brand_name,
  p.clinical_product_rxcui, i.clinical_product_name, i.clinical_product_tty, i.ingredient_name, i.dose_form_name,
  i.ingredient_dose_form_name,
  (SELECT max(atv) FROM rxn_attrs s WHERE s.atn = 'RXN_AVAILABLE_STRENGTH' AND s.rxcui = p.rxcui) AS strength_name,
  p.active, p.prescribable
FROM all_products p LEFT JOIN ingredients i ON i.clinical_product_rxcui = p.clinical_product_rxcui
"""

PRODUCT_SYNONYMS_SQL = f"""WITH {_BASE}, {_DESCRIBED},
code_map AS (SELECT DISTINCT {ndc11_sql('ndc')} AS ndc, product_rxcui FROM ndcs_to_products),
names AS (
  SELECT a.str AS synonym, a.rxcui AS product_rxcui, 'rxnorm' AS source FROM rxn_atoms a
  WHERE a.sab = 'RXNORM' AND a.tty IN ('PSN', 'SY', 'TMSY', 'ET')
    AND a.rxcui IN (SELECT rxcui FROM rxn_atoms WHERE sab = 'RXNORM' AND tty IN ('SCD', 'SBD', 'GPCK', 'BPCK'))
  UNION ALL
  SELECT n.ndc_description, m.product_rxcui, 'nadac' FROM nadac_prices n JOIN code_map m ON m.ndc = n.ndc
  UNION ALL
  SELECT d.fda_description, m.product_rxcui, 'fda' FROM described d JOIN code_map m ON m.ndc = d.ndc11)
SELECT DISTINCT synonym, product_rxcui, source FROM names
WHERE product_rxcui IN (SELECT rxcui FROM all_products WHERE prescribable)
"""

_LISTED = f"""
listed AS (
  SELECT {ndc11_sql('pk.ndcpackagecode')} AS ndc11, pk.startmarketingdate AS package_startmarketingdate,
    pr.startmarketingdate AS product_startmarketingdate, pr.applicationnumber
  FROM (SELECT DISTINCT * FROM fda_packages WHERE directory = 'listed') pk
  LEFT JOIN (SELECT * FROM fda_products WHERE directory = 'listed') pr ON pr.productid = pk.productid)"""

BRAND_RELATED_NDCS_SQL = f"""WITH {_BASE}, {_LISTED},
dates AS (SELECT DISTINCT ndc11, product_startmarketingdate, package_startmarketingdate FROM listed WHERE ndc11 IS NOT NULL)
SELECT b.rxcui AS product_rxcui, b.name AS product_name, b.tty AS product_tty, n.product_rxcui AS ndc_product_rxcui,
  n.product_name AS ndc_product_name, n.product_tty AS ndc_product_tty, n.ndc, d.product_startmarketingdate,
  d.package_startmarketingdate
FROM brand_products b
LEFT JOIN ndcs_to_products n ON n.clinical_product_rxcui = b.clinical_product_rxcui
LEFT JOIN dates d ON d.ndc11 = n.ndc
"""

PRODUCT_APPLICATIONS_SQL = f"""WITH {_BASE}, {_LISTED}
SELECT DISTINCT l.ndc11 AS ndc, l.applicationnumber, n.product_rxcui, n.product_name
FROM listed l LEFT JOIN ndcs_to_products n ON {ndc11_sql('n.ndc')} = l.ndc11
WHERE l.applicationnumber LIKE 'ANDA%' OR l.applicationnumber LIKE 'NDA%'
"""
