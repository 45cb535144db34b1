"""Independent SQL statements (DuckDB dialect) of the saved-response jobs."""

from medlake.plans.directory_sql import ndc11_sql
from medlake.plans.pricing_sql import _HISTORY_CTE
from medlake.plans.terminology_sql import ATC_HIERARCHY_SQL


def _latest(source: str) -> str:
    return f"""SELECT url, body FROM (
    SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM responses WHERE source = '{source}' AND http_status = 200 AND body IS NOT NULL) WHERE rn = 1"""


_CLASSES = f"""
classes AS (
  SELECT DISTINCT d.minConcept.rxcui AS rxcui, coalesce(d.minConcept.name, '') AS name,
    coalesce(d.minConcept.tty, '') AS tty, coalesce(d.rela, '') AS rela,
    coalesce(d.rxclassMinConceptItem.classId, '') AS class_id,
    coalesce(d.rxclassMinConceptItem.className, '') AS class_name,
    coalesce(d.rxclassMinConceptItem.classType, '') AS class_type, coalesce(d.relaSource, '') AS rela_source
  FROM (
    SELECT unnest(json_transform(body, '{{"rxclassDrugInfoList": {{"rxclassDrugInfo": [{{
      "minConcept": {{"rxcui": "VARCHAR", "name": "VARCHAR", "tty": "VARCHAR"}},
      "rxclassMinConceptItem": {{"classId": "VARCHAR", "className": "VARCHAR", "classType": "VARCHAR"}},
      "rela": "VARCHAR", "relaSource": "VARCHAR"}}]}}}}').rxclassDrugInfoList.rxclassDrugInfo) AS d
    FROM ({_latest('rxclass')})))"""

_CROSSWALK = f"""
crosswalk AS (
  SELECT DISTINCT mesh_code, r.rootSource AS root_source, r.ui, r.name, r.obsolete FROM (
    SELECT 'D' || regexp_extract(url, '/MSH/D([0-9]+)', 1) AS mesh_code,
      unnest(json_transform(body, '{{"result": [{{"rootSource": "VARCHAR", "ui": "VARCHAR", "name": "VARCHAR",
        "obsolete": "BOOLEAN"}}]}}').result) AS r
    FROM ({_latest('umls_mesh')}))),
relations AS (
  SELECT regexp_extract(url, '/SNOMEDCT_US/([0-9]+)', 1) AS ui,
    unnest(json_transform(body, '{{"result": [{{"additionalRelationLabel": "VARCHAR", "relatedId": "VARCHAR",
      "relatedIdName": "VARCHAR"}}]}}').result) AS r
  FROM ({_latest('umls_snomed')})),
bridge AS (
  SELECT * FROM crosswalk
  UNION ALL
  SELECT c.mesh_code, 'ICD10CM', regexp_extract(x.r.relatedId, '/ICD10/(.*)$', 1), min(x.r.relatedIdName), false
  FROM crosswalk c JOIN relations x ON x.ui = c.ui
  WHERE c.root_source = 'SNOMEDCT_US' AND x.r.additionalRelationLabel = 'mapped_to' AND strpos(x.r.relatedId, '/ICD10/') > 0
  GROUP BY c.mesh_code, regexp_extract(x.r.relatedId, '/ICD10/(.*)$', 1))"""

CLASS_RESPONSES_FLATTEN_SQL = f"WITH {_CLASSES} SELECT * FROM classes"
CROSSWALK_FLATTEN_SQL = f"WITH {_CROSSWALK} SELECT * FROM crosswalk"
BRIDGE_CROSSWALK_SQL = f"WITH {_CROSSWALK} SELECT * FROM bridge"

INGREDIENT_CROSSWALK_SQL = f"""WITH {_CLASSES}, {_CROSSWALK}
SELECT DISTINCT c.rxcui AS ingredient_rxcui, c.name AS ingredient_name, c.tty AS ingredient_tty, c.rela, c.class_id,
  c.class_name, c.class_type, c.rela_source, 'MSH' AS from_source, b.mesh_code AS from_code, b.root_source AS to_source,
  b.ui AS to_code, b.name AS to_name
FROM classes c JOIN bridge b ON b.mesh_code = c.class_id
WHERE c.tty IN ('IN', 'MIN', 'PIN') AND b.obsolete = false
"""

LOOKUP_WORKLISTS_SQL = f"""WITH {_CLASSES}, {_CROSSWALK}
SELECT DISTINCT kind, key FROM (
  SELECT 'history' AS kind, rxcui AS key FROM rxn_atoms WHERE sab = 'RXNORM' AND tty IN ('SCD', 'SBD', 'GPCK', 'BPCK')
  UNION ALL
  SELECT 'class', rxcui FROM rxn_atoms WHERE sab = 'RXNORM' AND suppress = 'N' AND tty IN ('SCD', 'SBD', 'GPCK', 'BPCK',
    'IN', 'PIN', 'MIN', 'BN', 'SCDC', 'SCDF', 'SCDFP', 'SCDG', 'SCDGP', 'SBDC', 'SBDF', 'SBDFP', 'SBDG')
  UNION ALL
  SELECT 'disease', class_id FROM classes WHERE class_type = 'DISEASE'
  UNION ALL
  SELECT 'snomed', ui FROM crosswalk WHERE root_source = 'SNOMEDCT_US')
WHERE key IS NOT NULL
"""

NDC_CLASSES_SQL = f"""WITH {_CLASSES}
SELECT DISTINCT c.rela_source AS class_source, a.atv AS clinical_product_ndc, p.rxcui AS clinical_product_rxcui,
  p.str AS clinical_product_name, c.class_id AS clinical_product_class_code, c.class_name AS clinical_product_class_name
FROM rxn_attrs a JOIN rxn_atoms p ON p.rxaui = a.rxaui AND p.sab = 'RXNORM'
JOIN classes c ON c.rxcui = p.rxcui AND c.rela_source IN ('ATCPROD', 'CDC', 'RXNORM', 'VA')
WHERE a.atn = 'NDC' AND a.sab = 'RXNORM'
"""

ATC_TO_PRODUCTS_SQL = f"""WITH {_CLASSES}, atc AS ({ATC_HIERARCHY_SQL}),
levels AS (SELECT DISTINCT atc_1_code, atc_1_name, atc_2_code, atc_2_name, atc_3_code, atc_3_name, atc_4_code, atc_4_name
           FROM atc)
SELECT DISTINCT c.rxcui, c.name AS rxnorm_description, l.atc_1_code, l.atc_1_name, l.atc_2_code, l.atc_2_name,
  l.atc_3_code, l.atc_3_name, l.atc_4_code, l.atc_4_name
FROM classes c LEFT JOIN levels l ON l.atc_4_code = c.class_id
WHERE c.rela_source = 'ATCPROD'
"""

RETAIL_PRICES_SQL = """
SELECT DISTINCT r.ndc, r.medication_name, r.unit_price, r.unit_billing_price FROM (
  SELECT unnest(json_transform(body, '{"results": [{"ndc": "VARCHAR", "medication_name": "VARCHAR",
    "unit_price": "VARCHAR", "unit_billing_price": "VARCHAR"}]}').results) AS r
  FROM responses WHERE source = 'retail' AND http_status = 200 AND body IS NOT NULL)
"""

_RECALLS = """
recalls AS (
  SELECT DISTINCT r.recall_number, r.product_description, r.recall_initiation_date,
    to_json(r.openfda) AS openfda_json, r.openfda.package_ndc AS package_ndc, r.openfda.application_number AS application_number,
    r.status, r.classification, r.product_type, r.event_id, r.recalling_firm, r.address_1, r.address_2, r.city,
    r.state, r.postal_code, r.country, r.voluntary_mandated, r.initial_firm_notification, r.distribution_pattern,
    r.product_quantity, r.reason_for_recall, r.center_classification_date, r.report_date, r.code_info
  FROM (
    SELECT unnest(json_transform(body, '{"results": [{"recall_number": "VARCHAR", "status": "VARCHAR",
      "classification": "VARCHAR", "product_type": "VARCHAR", "event_id": "VARCHAR", "recalling_firm": "VARCHAR",
      "address_1": "VARCHAR", "address_2": "VARCHAR", "city": "VARCHAR", "state": "VARCHAR", "postal_code": "VARCHAR",
      "country": "VARCHAR", "voluntary_mandated": "VARCHAR", "initial_firm_notification": "VARCHAR",
      "distribution_pattern": "VARCHAR", "product_description": "VARCHAR", "product_quantity": "VARCHAR",
      "reason_for_recall": "VARCHAR", "recall_initiation_date": "VARCHAR", "center_classification_date": "VARCHAR",
      "report_date": "VARCHAR", "code_info": "VARCHAR",
      "openfda": {"package_ndc": ["VARCHAR"], "application_number": ["VARCHAR"]}}]}').results) AS r
    FROM responses WHERE source = 'enforcement' AND http_status = 200 AND body IS NOT NULL))"""

_RECALL_TEXT = f"""
text_tokens AS (
  SELECT recall_number, unnest(regexp_extract_all(product_description,
    '\\b([0-9]{{1,5}}-[0-9]{{1,4}}-[0-9]{{1,2}}|[0-9]{{11}})\\b', 1)) AS token
  FROM recalls),
recall_text AS (
  SELECT recall_number, ndc11, substr(ndc11, 1, 9) AS ndc9 FROM (
    SELECT recall_number, {ndc11_sql('token')} AS ndc11 FROM text_tokens) WHERE ndc11 IS NOT NULL),
recall_json AS (
  SELECT recall_number, ndc, {ndc11_sql('ndc')} AS ndc11, app_num FROM (
    SELECT recall_number, unnest(package_ndc) AS ndc, application_number FROM recalls) x,
    LATERAL (SELECT unnest(x.application_number) AS app_num))"""

RECALL_NDCS_FROM_TEXT_SQL = f"WITH {_RECALLS}, {_RECALL_TEXT} SELECT * FROM recall_text"
RECALL_NDCS_FROM_JSON_SQL = f"WITH {_RECALLS}, {_RECALL_TEXT} SELECT * FROM recall_json"

RECALLED_PRICE_CHANGES_SQL = f"""WITH {_HISTORY_CTE}, {_RECALLS}, {_RECALL_TEXT},
pairs AS (
  SELECT DISTINCT recall_number, ndc11 FROM (
    SELECT recall_number, ndc11 FROM recall_text UNION ALL SELECT recall_number, ndc11 FROM recall_json)
  WHERE ndc11 IS NOT NULL),
dated AS (
  SELECT DISTINCT recall_number, TRY_CAST(strptime(recall_initiation_date, '%Y%m%d') AS DATE) AS d
  FROM recalls WHERE regexp_full_match(recall_initiation_date, '[0-9]{{8}}')),
recalled AS (
  SELECT p.recall_number, p.ndc11, d.d FROM pairs p JOIN dated d ON d.recall_number = p.recall_number
  WHERE d.d IS NOT NULL AND p.ndc11 IN (SELECT ndc FROM history))
SELECT b.recall_number, b.ndc11, b.d AS recall_initiation_date,
  (SELECT h.nadac_per_unit FROM history h WHERE h.ndc = b.ndc11 AND h.start_date <= b.d - 1 AND h.end_date >= b.d - 1
   ORDER BY h.start_date DESC, h.nadac_per_unit DESC LIMIT 1) AS price_before,
  (SELECT h.nadac_per_unit FROM history h WHERE h.ndc = b.ndc11 AND h.is_last_price
   ORDER BY h.start_date DESC, h.nadac_per_unit DESC LIMIT 1) AS price_after
FROM recalled b
"""

_HISTORY_FLAT = f"""
hist_raw AS (
  SELECT nullif(regexp_extract(url, 'rxcui/([0-9]+)', 1), '') AS rxcui,
    unnest(json_transform(body, '{{"historicalNdcConcept": {{"historicalNdcTime": [{{"status": "VARCHAR",
      "rxcui": "VARCHAR", "ndcTime": [{{"ndc": ["VARCHAR"], "startDate": "VARCHAR", "endDate": "VARCHAR"}}]}}]}}}}')
      .historicalNdcConcept.historicalNdcTime) AS h
  FROM ({_latest('ndc_history')})),
hist_times AS (SELECT rxcui, h.status AS status, h.rxcui AS related_rxcui, unnest(h.ndcTime) AS t FROM hist_raw),
ndc_history AS (
  SELECT DISTINCT CASE WHEN len(t.ndc) = 1 THEN t.ndc[1] END AS ndc,
    CASE WHEN len(t.ndc) <> 1 THEN t.ndc END AS rxcui_list, t.startDate AS start_date, t.endDate AS end_date,
    status, related_rxcui, rxcui
  FROM hist_times)"""

NDC_HISTORY_FLATTEN_SQL = f"WITH {_HISTORY_FLAT} SELECT * FROM ndc_history"

LATEST_NDC_ASSIGNMENTS_SQL = f"""WITH {_HISTORY_FLAT},
latest AS (
  SELECT *, max(end_date) OVER (PARTITION BY ndc) AS m FROM ndc_history WHERE ndc IS NOT NULL),
at_latest AS (SELECT *, count(*) OVER (PARTITION BY ndc) AS k FROM latest WHERE end_date = m)
SELECT ndc, start_date, end_date, status, related_rxcui, rxcui FROM at_latest WHERE k = 1
"""


def _products_to_diseases() -> str:
    from medlake.plans.terminology_sql import PRODUCT_INGREDIENTS_SQL, _BASE

    return f"""WITH {_BASE}, {_CLASSES}, {_CROSSWALK},
ingredients AS ({PRODUCT_INGREDIENTS_SQL}),
crosswalk_rows AS (
  SELECT DISTINCT c.rxcui AS ingredient_rxcui, c.name AS ingredient_name, c.tty AS ingredient_tty, c.rela, c.class_id,
    c.class_name, c.class_type, c.rela_source, b.root_source AS to_source, b.ui AS to_code, b.name AS to_name
  FROM classes c JOIN bridge b ON b.mesh_code = c.class_id
  WHERE c.tty IN ('IN', 'MIN', 'PIN') AND b.obsolete = false),
keyed AS (
  SELECT clinical_product_rxcui, clinical_product_name, clinical_product_tty, ingredient_component_rxcui AS k, 'IN' AS tty
  FROM hierarchy
  UNION
  SELECT clinical_product_rxcui, clinical_product_name, clinical_product_tty, precise_ingredient_rxcui, 'PIN' FROM hierarchy
  UNION
  SELECT clinical_product_rxcui, clinical_product_name, clinical_product_tty, ingredient_rxcui, 'MIN' FROM ingredients)
SELECT DISTINCT k.clinical_product_rxcui, k.clinical_product_name, k.clinical_product_tty,
  x.ingredient_rxcui AS via_ingredient_rxcui, x.ingredient_name AS via_ingredient_name,
  x.ingredient_tty AS via_ingredient_tty, x.rela, x.rela_source, x.class_id, x.class_name, x.class_type,
  x.to_code AS disease_id, x.to_source AS disease_source, x.to_name AS disease_name
FROM keyed k JOIN crosswalk_rows x ON x.ingredient_rxcui = k.k AND x.ingredient_tty = k.tty
"""


PRODUCTS_TO_DISEASES_SQL = _products_to_diseases()


def _expand_value_sets() -> str:
    from medlake.operators.valuesets import CODE_SYSTEMS

    systems = ", ".join("('" + uri.replace("'", "''") + "', '" + name.replace("'", "''") + "')" for uri, name in CODE_SYSTEMS.items())
    return f"""WITH systems(uri, system_name) AS (VALUES {systems}),
sets AS (
  SELECT v.id AS oid, v.name, v.status, v.version, v.meta.lastUpdated AS last_updated, v.compose.include AS include
  FROM (SELECT json_transform(body, '{{"id": "VARCHAR", "name": "VARCHAR", "status": "VARCHAR", "version": "VARCHAR",
      "meta": {{"lastUpdated": "VARCHAR"}}, "compose": {{"include": [{{"system": "VARCHAR",
      "concept": [{{"code": "VARCHAR", "display": "VARCHAR"}}],
      "filter": [{{"property": "VARCHAR", "op": "VARCHAR", "value": "VARCHAR", "system": "VARCHAR"}}],
      "valueSet": ["VARCHAR"]}}]}}}}') AS v
    FROM ({_latest('vsac_valueset')}))
  WHERE v.id IS NOT NULL),
includes AS (SELECT oid, unnest(include) AS inc FROM sets),
visits AS (
  SELECT DISTINCT parent_oid, oid FROM (
    SELECT NULL AS parent_oid, oid FROM sets
    UNION ALL
    SELECT oid, split_part(ref, '/', -1) FROM (SELECT oid, unnest(inc.valueSet) AS ref FROM includes))),
concepts AS (SELECT oid, inc.system AS uri, unnest(inc.concept) AS c FROM includes),
filters AS (SELECT oid, unnest(inc.filter) AS f FROM includes),
found AS (
  SELECT regexp_extract(url, '/([^/]+)/descendants', 1) AS value, unnest(json_transform(body,
    '{{"result": [{{"ui": "VARCHAR"}}]}}').result).ui AS code
  FROM ({_latest('umls_descendants')})),
members AS (
  SELECT c.oid, c.c.code AS code, c.c.display AS display, coalesce(s.system_name, 'Unknown System') AS system
  FROM concepts c LEFT JOIN systems s ON s.uri = c.uri
  UNION ALL
  SELECT f.oid, d.code, '', f.f.system FROM filters f JOIN found d ON d.value = f.f.value WHERE f.f.op = 'descendantOf'),
rows AS (
  SELECT h.name, m.code, m.display, m.system, h.status, h.version, h.last_updated, v.oid, v.parent_oid
  FROM visits v JOIN sets h ON h.oid = v.oid JOIN members m ON m.oid = v.oid)
SELECT name, code, display, system, status, version, last_updated, oid, parent_oid FROM (
  SELECT *, row_number() OVER (PARTITION BY name, code, display ORDER BY oid NULLS FIRST, (parent_oid IS NOT NULL),
    parent_oid NULLS FIRST, system NULLS FIRST, status NULLS FIRST, version NULLS FIRST, last_updated NULLS FIRST) AS rn
  FROM rows) WHERE rn = 1
"""
