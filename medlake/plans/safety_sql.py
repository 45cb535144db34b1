"""Independent SQL statements (DuckDB dialect) of the excipient and substance jobs."""

from medlake.plans.terminology_sql import ALL_NDCS_TO_RXCUIS_SQL, LABEL_SUBSTANCES_SQL

_FLAGS = """
flags AS (
  SELECT unii, display_name, rxcui, pubchem, rn, ncit, ncbi, dailymed,
    CASE WHEN display_name LIKE '% GLUTEN' THEN true END AS is_gluten,
    CASE WHEN display_name LIKE '% GLUTEN' THEN 1 END AS gluten_count,
    CASE WHEN display_name LIKE '% DYE' THEN true END AS is_dye,
    CASE WHEN display_name LIKE '% DYE' THEN 1 END AS dye_count
  FROM unii_substances)"""

FLAG_SUBSTANCES_SQL = f"WITH {_FLAGS} SELECT * FROM flags"

NDC_EXCIPIENT_FLAGS_SQL = f"""WITH {_FLAGS}, labels AS ({LABEL_SUBSTANCES_SQL}), codes AS ({ALL_NDCS_TO_RXCUIS_SQL}),
per_product AS (
  SELECT l.ndc9, l.ndc, l.product_rxcui, l.product_name, l.product_tty,
    bool_or(f.is_gluten) AS has_gluten, CAST(sum(f.gluten_count) AS BIGINT) AS gluten_count,
    bool_or(f.is_dye) AS has_dye, CAST(sum(f.dye_count) AS BIGINT) AS dye_count
  FROM labels l LEFT JOIN flags f ON f.unii = l.substance_unii
  WHERE l.role = 'inactive_ingredient'
  GROUP BY l.ndc9, l.ndc, l.product_rxcui, l.product_name, l.product_tty)
SELECT c.ndc11, p.ndc9, p.ndc, p.product_rxcui, p.product_name, p.product_tty, p.has_gluten, p.gluten_count,
       p.has_dye, p.dye_count
FROM per_product p LEFT JOIN (SELECT DISTINCT ndc11 FROM codes) c ON substr(c.ndc11, 1, 9) = p.ndc9
"""

PRODUCTS_TO_INACTIVE_INGREDIENTS_SQL = f"""WITH labels AS ({LABEL_SUBSTANCES_SQL}),
inactive AS (SELECT * FROM labels WHERE role = 'inactive_ingredient'),
by_rxcui AS (SELECT rxcui, unii FROM unii_substances WHERE rxcui IS NOT NULL),
keyed AS (
  SELECT i.*, CASE WHEN i.substance_unii IS NOT NULL AND i.substance_unii <> 'NOCODE' THEN i.substance_unii
                   ELSE b.unii END AS lookup_unii
  FROM inactive i LEFT JOIN by_rxcui b ON b.rxcui = i.substance_rxcui),
preservative_rns AS (
  SELECT DISTINCT rn FROM unii_substances
  WHERE (display_name LIKE '% PARABEN' OR display_name LIKE '% BENZOATE') AND rn IS NOT NULL)
SELECT k.ndc9, k.ndc, u.unii AS fda_unii_code, u.display_name AS fda_unii_display_name, u.pubchem AS pubchem_id,
  max(CASE WHEN u.rn IN (SELECT rn FROM preservative_rns) THEN 1 END) AS preservative,
  k.product_rxcui, string_agg(DISTINCT k.product_name, ' | ' ORDER BY k.product_name) AS product_name, k.product_tty,
  k.substance_unii AS inactive_ingredient_unii, k.substance_rxcui AS inactive_ingredient_rxcui,
  k.substance_name AS inactive_ingredient_name, k.substance_tty AS inactive_ingredient_tty, k.active, k.prescribable
FROM keyed k LEFT JOIN unii_substances u ON u.unii = k.lookup_unii
GROUP BY k.ndc9, k.ndc, u.unii, u.display_name, u.pubchem, k.product_rxcui, k.product_tty, k.substance_unii,
  k.substance_rxcui, k.substance_name, k.substance_tty, k.active, k.prescribable
"""


def _recall_exposure() -> str:
    from medlake.plans.directory_sql import ndc11_sql
    from medlake.plans.enrichment_sql import _RECALL_TEXT, _RECALLS
    from medlake.plans.terminology_sql import PRODUCT_INGREDIENTS_SQL, _BASE

    return f"""WITH {_BASE}, {_RECALLS}, {_RECALL_TEXT},
ingredients AS ({PRODUCT_INGREDIENTS_SQL}),
labels AS ({LABEL_SUBSTANCES_SQL}),
base AS (
  SELECT {ndc11_sql('ndc')} AS ndc11, substr({ndc11_sql('ndc')}, 1, 9) AS ndc9, product_rxcui, product_name, product_tty,
    clinical_product_rxcui, clinical_product_name, clinical_product_tty
  FROM ndcs_to_products),
recalled AS (
  SELECT DISTINCT recall_number, ndc9 FROM (
    SELECT recall_number, ndc9 FROM recall_text
    UNION ALL SELECT recall_number, substr(ndc11, 1, 9) FROM recall_json) WHERE ndc9 IS NOT NULL),
inactive AS (
  SELECT DISTINCT ndc9, substance_unii, substance_rxcui, substance_name, substance_tty FROM labels
  WHERE role = 'inactive_ingredient'),
listed AS (
  SELECT DISTINCT {ndc11_sql('pk.ndcpackagecode')} AS ndc11, pr.labelername, pr.applicationnumber
  FROM fda_packages pk JOIN fda_products pr ON pr.productid = pk.productid
  WHERE pk.directory = 'listed' AND pr.directory = 'listed'),
json_apps AS (SELECT ndc11, min(app_num) AS app FROM recall_json WHERE ndc11 IS NOT NULL GROUP BY ndc11)
SELECT DISTINCT b.ndc11, b.ndc9, b.product_rxcui, b.product_name, b.product_tty, b.clinical_product_rxcui,
  b.clinical_product_name, b.clinical_product_tty, i.ingredient_rxcui AS active_ingredient_rxcui,
  i.ingredient_name AS active_ingredient_name, i.ingredient_tty AS active_ingredient_tty,
  coalesce(l.applicationnumber, j.app) AS application_number, l.labelername AS labeler, r.recall_number,
  x.substance_unii AS inactive_ingredient_unii, x.substance_rxcui AS inactive_ingredient_rxcui,
  x.substance_name AS inactive_ingredient_name, x.substance_tty AS inactive_ingredient_tty
FROM base b
LEFT JOIN ingredients i ON i.clinical_product_rxcui = b.clinical_product_rxcui
LEFT JOIN recalled r ON r.ndc9 = b.ndc9
LEFT JOIN inactive x ON x.ndc9 = b.ndc9
LEFT JOIN listed l ON l.ndc11 = b.ndc11
LEFT JOIN json_apps j ON j.ndc11 = b.ndc11
"""


RECALL_EXPOSURE_SQL = _recall_exposure()
