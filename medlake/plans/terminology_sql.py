"""Independent SQL statements (DuckDB dialect) of the terminology jobs."""

from medlake.plans.directory_sql import ndc11_sql


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def _concept(ttys) -> str:
    return (
        "SELECT rxcui, rxaui, str AS name, tty, coalesce(suppress = 'N', false) AS active, "
        f"coalesce(cvf = '4096', false) AS prescribable FROM rxn_atoms WHERE sab = 'RXNORM' AND tty IN {_in(ttys)}"
    )


def _ids(ttys) -> str:
    return f"SELECT rxcui FROM rxn_atoms WHERE sab = 'RXNORM' AND tty IN {_in(ttys)}"


def _edge(rela, a_ttys=None, b_ttys=None) -> str:
    sql = f"SELECT DISTINCT rxcui2 AS a, rxcui1 AS b FROM rxn_rels WHERE sab = 'RXNORM' AND rela = '{rela}'"
    if a_ttys:
        sql += f" AND rxcui2 IN ({_ids(a_ttys)})"
    if b_ttys:
        sql += f" AND rxcui1 IN ({_ids(b_ttys)})"
    return sql


def _lowest(col: str) -> str:
    return f"arg_min({col}, TRY_CAST({col} AS DECIMAL(38,0)))"


# Building blocks shared by the statements below.
_BASE = f"""
scd AS ({_concept(['SCD'])}),
min_e AS (SELECT a, {_lowest('b')} AS m FROM ({_edge('has_ingredients', ['SCD'], ['MIN'])}) GROUP BY a),
in_e AS (
  SELECT s.a, {_lowest('i.b')} AS m
  FROM ({_edge('consists_of', ['SCD'], ['SCDC'])}) s JOIN ({_edge('has_ingredient', ['SCDC'], ['IN'])}) i ON s.b = i.a
  GROUP BY s.a),
df_e AS (SELECT a, {_lowest('b')} AS m FROM ({_edge('has_dose_form', ['SCD'], ['DF'])}) GROUP BY a),
if_e AS (SELECT a, {_lowest('b')} AS m FROM ({_edge('isa', ['SCD'], ['SCDF', 'SBDF'])}) GROUP BY a),
clinical_components AS (
  SELECT coalesce(min_e.m, in_e.m) AS ingredient_rxcui, df_e.m AS dose_form_rxcui, if_e.m AS ingredient_dose_form_rxcui,
         scd.rxcui, scd.name, scd.tty, scd.active, scd.prescribable
  FROM scd JOIN if_e ON if_e.a = scd.rxcui
  LEFT JOIN min_e ON min_e.a = scd.rxcui LEFT JOIN in_e ON in_e.a = scd.rxcui LEFT JOIN df_e ON df_e.a = scd.rxcui),
component_links AS (
  SELECT DISTINCT 'clinical' AS side, p.rxcui AS product_rxcui, coalesce(e.b, p.rxcui) AS component_rxcui
  FROM (SELECT DISTINCT rxcui FROM rxn_atoms WHERE sab = 'RXNORM' AND tty IN ('SCD', 'GPCK')) p
  LEFT JOIN ({_edge('contains', ['GPCK'], ['SCD'])}) e ON e.a = p.rxcui
  UNION
  SELECT DISTINCT 'brand', p.rxcui, coalesce(e.b, p.rxcui)
  FROM (SELECT DISTINCT rxcui FROM rxn_atoms WHERE sab = 'RXNORM' AND tty IN ('SBD', 'BPCK')) p
  LEFT JOIN ({_edge('contains', ['BPCK'], ['SBD', 'SCD'])}) e ON e.a = p.rxcui),
ingredient_components AS (
  SELECT l.ingredient_rxcui, l.ingredient_component_rxcui, c.name, c.tty, c.active, c.prescribable
  FROM (SELECT DISTINCT i.rxcui AS ingredient_rxcui, coalesce(p.b, i.rxcui) AS ingredient_component_rxcui
        FROM (SELECT DISTINCT rxcui FROM rxn_atoms WHERE sab = 'RXNORM' AND tty IN ('IN', 'MIN')) i
        LEFT JOIN ({_edge('has_part', ['MIN'], ['IN'])}) p ON p.a = i.rxcui) l
  JOIN ({_concept(['IN', 'MIN'])}) c ON c.rxcui = l.ingredient_component_rxcui),
strength_attrs AS (
  SELECT rxcui,
    max(CASE WHEN atn = 'RXN_BOSS_STRENGTH_NUM_VALUE' THEN atv END) AS numerator_value,
    max(CASE WHEN atn = 'RXN_BOSS_STRENGTH_NUM_UNIT' THEN atv END) AS numerator_unit,
    max(CASE WHEN atn = 'RXN_BOSS_STRENGTH_DENOM_VALUE' THEN atv END) AS denominator_value,
    max(CASE WHEN atn = 'RXN_BOSS_STRENGTH_DENOM_UNIT' THEN atv END) AS denominator_unit,
    max(CASE WHEN atn = 'RXN_STRENGTH' THEN atv END) AS text
  FROM rxn_attrs GROUP BY rxcui),
ingredient_strengths AS (
  SELECT c.rxcui, c.name, s.numerator_value, s.numerator_unit, s.denominator_value, s.denominator_unit, s.text,
         c.active, c.prescribable
  FROM ({_concept(['SCDC'])}) c LEFT JOIN strength_attrs s ON s.rxcui = c.rxcui),
strength_links AS (
  SELECT DISTINCT c.b AS clinical_product_component_rxcui, i.b AS ingredient_component_rxcui, c.a AS ingredient_strength_rxcui
  FROM ({_edge('constitutes', ['SCDC'], ['SCD'])}) c JOIN ({_edge('has_ingredient', ['SCDC'], ['IN'])}) i ON c.a = i.a),
precise_links AS (
  SELECT DISTINCT b AS ingredient_strength_rxcui, a AS precise_ingredient_rxcui
  FROM ({_edge('precise_ingredient_of', ['PIN'], ['SCDC'])})),
trade_generic AS ({_edge('tradename_of', None, ['SCD', 'GPCK'])}),
brand_products AS (
  SELECT t.b AS clinical_product_rxcui, x.rxcui, x.name, x.tty, x.active, x.prescribable
  FROM ({_concept(['SBD', 'BPCK'])}) x LEFT JOIN trade_generic t ON t.a = x.rxcui),
all_products AS (
  SELECT rxcui AS clinical_product_rxcui, rxcui, name, tty, active, prescribable FROM ({_concept(['SCD', 'GPCK'])})
  UNION ALL SELECT * FROM brand_products),
product_names AS (
  SELECT rxcui, name, tty FROM (
    SELECT rxcui, name, tty, row_number() OVER (PARTITION BY rxcui ORDER BY name, tty) AS rn
    FROM ({_concept(['SCD', 'SBD', 'GPCK', 'BPCK'])})) WHERE rn = 1),
concept_ndcs AS (
  SELECT a.atv AS ndc,
    CASE WHEN p.tty IN ('SBD', 'BPCK') THEN t.b ELSE p.rxcui END AS clinical_product_rxcui,
    CASE WHEN p.tty IN ('SBD', 'BPCK') THEN p.rxcui END AS brand_product_rxcui,
    coalesce(a.suppress = 'N', false) AS active, coalesce(a.cvf = '4096', false) AS prescribable
  FROM rxn_attrs a
  JOIN rxn_atoms p ON p.rxaui = a.rxaui AND p.sab = 'RXNORM' AND p.tty IN ('SCD', 'SBD', 'GPCK', 'BPCK')
  LEFT JOIN ({_edge('tradename_of')}) t ON t.a = p.rxcui AND p.tty IN ('SBD', 'BPCK')
  WHERE a.atn = 'NDC' AND a.sab = 'RXNORM'),
ndcs_to_products AS (
  SELECT DISTINCT c.ndc, coalesce(c.brand_product_rxcui, c.clinical_product_rxcui) AS product_rxcui,
    p.name AS product_name, p.tty AS product_tty, c.clinical_product_rxcui,
    q.name AS clinical_product_name, q.tty AS clinical_product_tty, c.active, c.prescribable
  FROM concept_ndcs c
  LEFT JOIN product_names p ON p.rxcui = coalesce(c.brand_product_rxcui, c.clinical_product_rxcui)
  LEFT JOIN product_names q ON q.rxcui = c.clinical_product_rxcui),
named AS (
  SELECT rxcui, tty, name FROM (
    SELECT rxcui, tty, str AS name, row_number() OVER (PARTITION BY rxcui, tty ORDER BY str) AS rn
    FROM rxn_atoms WHERE sab = 'RXNORM') WHERE rn = 1),
product_top AS (
  SELECT p.rxcui AS clinical_product_rxcui, p.name AS clinical_product_name, p.tty AS clinical_product_tty,
         p.active, p.prescribable, l.component_rxcui AS clinical_product_component_rxcui,
         cc.dose_form_rxcui, cc.ingredient_rxcui, cc.ingredient_dose_form_rxcui
  FROM ({_concept(['SCD', 'GPCK'])}) p
  LEFT JOIN component_links l ON l.side = 'clinical' AND l.product_rxcui = p.rxcui
  LEFT JOIN clinical_components cc ON cc.rxcui = l.component_rxcui),
hierarchy AS (
  SELECT t.clinical_product_rxcui, t.clinical_product_name, t.clinical_product_tty, t.clinical_product_component_rxcui,
    t.dose_form_rxcui, (SELECT min(name) FROM named n WHERE n.rxcui = t.dose_form_rxcui AND n.tty = 'DF') AS dose_form_name,
    t.ingredient_rxcui,
    (SELECT min(name) FROM named n WHERE n.rxcui = t.ingredient_rxcui AND n.tty IN ('IN', 'MIN')) AS ingredient_name,
    ic.ingredient_component_rxcui,
    (SELECT min(name) FROM named n WHERE n.rxcui = ic.ingredient_component_rxcui AND n.tty IN ('IN', 'MIN')) AS ingredient_component_name,
    sl.ingredient_strength_rxcui, st.name AS ingredient_strength_name,
    st.numerator_value AS strength_numerator_value, st.numerator_unit AS strength_numerator_unit,
    st.denominator_value AS strength_denominator_value, st.denominator_unit AS strength_denominator_unit,
    st.text AS strength_text, pl.precise_ingredient_rxcui,
    (SELECT min(name) FROM named n WHERE n.rxcui = pl.precise_ingredient_rxcui AND n.tty = 'PIN') AS precise_ingredient_name,
    t.active, t.prescribable
  FROM product_top t
  LEFT JOIN (SELECT DISTINCT ingredient_rxcui, ingredient_component_rxcui FROM ingredient_components) ic
    ON ic.ingredient_rxcui = t.ingredient_rxcui
  LEFT JOIN strength_links sl ON sl.clinical_product_component_rxcui = t.clinical_product_component_rxcui
    AND sl.ingredient_component_rxcui = ic.ingredient_component_rxcui
  LEFT JOIN ingredient_strengths st ON st.rxcui = sl.ingredient_strength_rxcui
  LEFT JOIN precise_links pl ON pl.ingredient_strength_rxcui = sl.ingredient_strength_rxcui)
"""

CONCEPTS_BY_TYPE_SQL = """
WITH kinds(kind, tty) AS (VALUES
  ('clinical_products', 'SCD'), ('clinical_products', 'GPCK'), ('ingredients', 'IN'), ('ingredients', 'MIN'),
  ('precise_ingredients', 'PIN'), ('dose_forms', 'DF'), ('dose_form_groups', 'DFG'),
  ('ingredient_dose_forms', 'SCDF'), ('ingredient_dose_forms', 'SBDF'), ('products', 'SCD'), ('products', 'SBD'),
  ('products', 'GPCK'), ('products', 'BPCK'), ('prescribable_names', 'PSN'))
SELECT k.kind, a.rxaui, a.rxcui, a.str AS name, a.tty,
       coalesce(a.suppress = 'N', false) AS active, coalesce(a.cvf = '4096', false) AS prescribable
FROM rxn_atoms a JOIN kinds k ON a.tty = k.tty
WHERE a.sab = 'RXNORM'
"""

BRAND_PRODUCTS_SQL = f"WITH {_BASE} SELECT * FROM brand_products"
ALL_PRODUCTS_SQL = f"WITH {_BASE} SELECT * FROM all_products"
PRODUCT_COMPONENT_LINKS_SQL = f"WITH {_BASE} SELECT * FROM component_links"
CLINICAL_COMPONENTS_SQL = f"WITH {_BASE} SELECT * FROM clinical_components"
INGREDIENT_COMPONENTS_SQL = f"WITH {_BASE} SELECT * FROM ingredient_components"
INGREDIENT_STRENGTHS_SQL = f"WITH {_BASE} SELECT * FROM ingredient_strengths"
INGREDIENT_STRENGTH_LINKS_SQL = f"WITH {_BASE} SELECT * FROM strength_links"
PRECISE_INGREDIENT_LINKS_SQL = f"WITH {_BASE} SELECT * FROM precise_links"
CONCEPT_NDCS_SQL = f"WITH {_BASE} SELECT * FROM concept_ndcs"
NDCS_TO_PRODUCTS_SQL = f"WITH {_BASE} SELECT * FROM ndcs_to_products"
PRODUCT_HIERARCHY_SQL = f"WITH {_BASE} SELECT * FROM hierarchy"

BRAND_COMPONENTS_SQL = f"""
WITH members AS (SELECT b AS rxcui FROM ({_edge('contains', ['BPCK'], ['SBD', 'SCD'])})),
comp AS (
  SELECT * FROM ({_concept(['SBD', 'SCD'])})
  WHERE rxcui IN ({_ids(['SBD'])}) OR rxcui IN (SELECT rxcui FROM members)),
trade AS ({_edge('tradename_of', ['SBD'], ['SCD'])}),
bn AS ({_edge('has_ingredient', ['SBD'], ['BN'])})
SELECT DISTINCT
  CASE WHEN comp.tty = 'SCD' THEN comp.rxcui ELSE trade.b END AS clinical_product_component_rxcui,
  CASE WHEN comp.tty = 'SCD' THEN NULL ELSE bn.b END AS brand_rxcui,
  comp.rxcui, comp.name, comp.tty, comp.active, comp.prescribable
FROM comp LEFT JOIN trade ON trade.a = comp.rxcui LEFT JOIN bn ON bn.a = comp.rxcui
"""

BRANDS_SQL = f"""
WITH used AS ({_edge('has_ingredient', ['SBD'], ['BN'])}),
bn AS (SELECT * FROM ({_concept(['BN'])}) WHERE rxcui IN (SELECT b FROM used)),
via_min AS (
  SELECT x.a AS rxcui, {_lowest('z.b')} AS m
  FROM ({_edge('ingredient_of', ['BN'], ['SBD'])}) x
  JOIN ({_edge('tradename_of', ['SBD'], ['SCD'])}) y ON x.b = y.a
  JOIN ({_edge('has_ingredients', ['SCD'], ['MIN'])}) z ON y.b = z.a
  GROUP BY x.a),
via_in AS (SELECT a AS rxcui, {_lowest('b')} AS m FROM ({_edge('tradename_of', ['BN'], ['IN'])}) GROUP BY a)
SELECT coalesce(via_min.m, via_in.m) AS ingredient_rxcui, bn.rxcui, bn.name, bn.tty, bn.active, bn.prescribable
FROM bn LEFT JOIN via_min ON via_min.rxcui = bn.rxcui LEFT JOIN via_in ON via_in.rxcui = bn.rxcui
"""

DOSE_FORM_GROUP_LINKS_SQL = f"""
SELECT DISTINCT a AS dose_form_rxcui, b AS dose_form_group_rxcui FROM ({_edge('isa', ['DF'], ['DFG'])})
"""

NDC_ATTRIBUTES_SQL = f"""
SELECT rxcui, rxaui, sab, atv AS ndc, {ndc11_sql('atv')} AS ndc11,
       coalesce(suppress = 'N', false) AS active, coalesce(cvf = '4096', false) AS prescribable
FROM rxn_attrs
WHERE atn = 'NDC' AND sab IN ('ATC', 'CVX', 'DRUGBANK', 'MSH', 'MTHCMSFRF', 'MTHSPL', 'RXNORM', 'USP', 'VANDF')
"""

ALL_NDCS_TO_RXCUIS_SQL = f"""
SELECT DISTINCT ndc11, rxcui FROM (
  SELECT {ndc11_sql('atv')} AS ndc11, rxcui FROM rxn_attrs
  WHERE atn = 'NDC' AND sab IN ('ATC', 'CVX', 'DRUGBANK', 'MSH', 'MTHCMSFRF', 'MTHSPL', 'RXNORM', 'USP', 'VANDF'))
WHERE ndc11 IS NOT NULL AND rxcui IN ({_ids(['SCD', 'SBD', 'GPCK', 'BPCK'])})
"""

HCPCS_PRODUCTS_SQL = """
SELECT DISTINCT a.rxcui, a.atv AS hcpcs_code, p.tty, p.str AS drug_name
FROM rxn_attrs a JOIN rxn_atoms p ON p.rxcui = a.rxcui AND p.tty IN ('SCD', 'SBD', 'GPCK', 'BPCK')
WHERE a.atn = 'DHJC' AND a.atv LIKE 'J%'
"""

LABEL_SUBSTANCES_SQL = """
SELECT DISTINCT
  CASE r.rela WHEN 'has_active_ingredient' THEN 'active_ingredient'
              WHEN 'has_active_moiety' THEN 'active_moiety' ELSE 'inactive_ingredient' END AS role,
  lpad(split_part(dp.code, '-', 1), 5, '0') || lpad(split_part(dp.code, '-', 2), 4, '0') AS ndc9,
  dp.code AS ndc, dp.rxcui AS product_rxcui, dp.str AS product_name, dp.tty AS product_tty,
  su.code AS substance_unii, su.rxcui AS substance_rxcui, su.str AS substance_name, su.tty AS substance_tty,
  coalesce(dp.suppress = 'N', false) AS active, coalesce(dp.cvf = '4096', false) AS prescribable
FROM rxn_rels r
JOIN rxn_atoms dp ON dp.rxaui = r.rxaui2 AND dp.sab = 'MTHSPL' AND dp.tty = 'DP'
JOIN rxn_atoms su ON su.rxaui = r.rxaui1 AND su.sab = 'MTHSPL' AND su.tty = 'SU'
WHERE r.rela IN ('has_active_ingredient', 'has_active_moiety', 'has_inactive_ingredient')
"""

ATC_HIERARCHY_SQL = """
WITH levels AS (SELECT DISTINCT code, atv AS level FROM rxn_attrs WHERE atn = 'ATC_LEVEL'),
classes AS (
  SELECT a.code, a.str, a.rxcui, a.tty, l.level FROM rxn_atoms a JOIN levels l ON l.code = a.code
  WHERE a.sab = 'ATC' AND a.tty NOT LIKE 'RXN%'),
l1 AS (SELECT DISTINCT code, str FROM classes WHERE level = '1'),
l2 AS (SELECT DISTINCT code, str FROM classes WHERE level = '2'),
l3 AS (SELECT DISTINCT code, str FROM classes WHERE level = '3'),
l4 AS (SELECT DISTINCT code, str FROM classes WHERE level = '4'),
l5 AS (SELECT DISTINCT code, str, rxcui, tty FROM classes WHERE level = '5')
SELECT DISTINCT l1.code AS atc_1_code, l1.str AS atc_1_name, l2.code AS atc_2_code, l2.str AS atc_2_name,
  l3.code AS atc_3_code, l3.str AS atc_3_name, l4.code AS atc_4_code, l4.str AS atc_4_name,
  l5.code AS atc_5_code, l5.str AS atc_5_name, l5.rxcui AS ingredient_rxcui, l5.str AS ingredient_name,
  l5.tty AS ingredient_tty
FROM l5
LEFT JOIN l4 ON l4.code = substr(l5.code, 1, 5)
LEFT JOIN l3 ON l3.code = substr(l4.code, 1, 4)
LEFT JOIN l2 ON l2.code = substr(l3.code, 1, 3)
LEFT JOIN l1 ON l1.code = substr(l2.code, 1, 1)
"""

PRODUCT_INGREDIENTS_SQL = f"""
WITH {_BASE},
rows AS (
  SELECT t.*,
    c.name AS clinical_product_component_name, c.tty AS clinical_product_component_tty,
    d.name AS dose_form_name, d.tty AS dose_form_tty,
    i.name AS ingredient_name, i.tty AS ingredient_tty,
    f.name AS ingredient_dose_form_name, f.tty AS ingredient_dose_form_tty
  FROM product_top t
  LEFT JOIN (SELECT rxcui, min(name) AS name, min(tty) AS tty FROM named WHERE tty IN ('SCD', 'GPCK') GROUP BY rxcui) c
    ON c.rxcui = t.clinical_product_component_rxcui
  LEFT JOIN (SELECT rxcui, min(name) AS name, min(tty) AS tty FROM named WHERE tty = 'DF' GROUP BY rxcui) d
    ON d.rxcui = t.dose_form_rxcui
  LEFT JOIN (SELECT rxcui, min(name) AS name, min(tty) AS tty FROM named WHERE tty IN ('IN', 'MIN') GROUP BY rxcui) i
    ON i.rxcui = t.ingredient_rxcui
  LEFT JOIN (SELECT rxcui, min(name) AS name, min(tty) AS tty FROM named WHERE tty IN ('SCDF', 'SBDF') GROUP BY rxcui) f
    ON f.rxcui = t.ingredient_dose_form_rxcui)
SELECT clinical_product_rxcui, clinical_product_name, clinical_product_tty,
""" + ",\n".join(
    f"  string_agg({c}, ' | ' ORDER BY TRY_CAST(clinical_product_component_rxcui AS DECIMAL(38,0))) AS {c}"
    for p in ("clinical_product_component", "dose_form", "ingredient", "ingredient_dose_form")
    for c in (f"{p}_rxcui", f"{p}_name", f"{p}_tty")
) + """,
  active, prescribable
FROM rows
GROUP BY clinical_product_rxcui, clinical_product_name, clinical_product_tty, active, prescribable
"""

CLINICAL_PRODUCTS_TO_NDCS_SQL = f"""
WITH {_BASE},
codes AS (
  SELECT DISTINCT clinical_product_rxcui,
    CASE WHEN product_rxcui <> clinical_product_rxcui THEN product_rxcui END AS brand_product_rxcui, ndc
  FROM ndcs_to_products WHERE clinical_product_rxcui IS NOT NULL)
SELECT t.clinical_product_rxcui, t.clinical_product_component_rxcui, t.dose_form_rxcui, t.ingredient_rxcui,
       c.brand_product_rxcui, c.ndc
FROM product_top t LEFT JOIN codes c ON c.clinical_product_rxcui = t.clinical_product_rxcui
"""
