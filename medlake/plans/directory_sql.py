"""Independent SQL statements (DuckDB dialect) of the directory jobs, over the
raw tables registered as views under their names.  Tests compare each job
with its statement."""

# 11-digit form of a written package code, as a SQL expression over {c}.
NDC11_SQL_EXPR = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{11}}') THEN {c} "
    "WHEN regexp_full_match({c}, '([0-9]{{4}}-[0-9]{{4}}-[0-9]{{2}})|([0-9]{{5}}-[0-9]{{3}}-[0-9]{{2}})|([0-9]{{5}}-[0-9]{{4}}-[0-9]{{1,2}})') "
    "THEN lpad(split_part({c}, '-', 1), 5, '0') || lpad(split_part({c}, '-', 2), 4, '0') || lpad(split_part({c}, '-', 3), 2, '0') END"
)


def ndc11_sql(column: str) -> str:
    return "(" + NDC11_SQL_EXPR.format(c=column) + ")"


CLASSIFY_NDCS_SQL = """
SELECT ndc,
  CASE
    WHEN regexp_full_match(ndc, '[0-9]{10}') THEN '10 Digit'
    WHEN regexp_full_match(ndc, '[0-9]{11}') THEN '11 Digit'
    WHEN regexp_full_match(ndc, '[0-9]{4}-[0-9]{4}-[0-9]{2}') THEN '4-4-2'
    WHEN regexp_full_match(ndc, '[0-9]{5}-[0-9]{3}-[0-9]{2}') THEN '5-3-2'
    WHEN regexp_full_match(ndc, '[0-9]{5}-[0-9]{4}-[0-9]') THEN '5-4-1'
    WHEN regexp_full_match(ndc, '[0-9]{5}-[0-9]{4}-[0-9]{2}') THEN '5-4-2'
    WHEN regexp_full_match(ndc, '[0-9]{5}-[0-9]{5}') THEN '5-5'
    WHEN regexp_full_match(ndc, '[0-9]{4}-[0-9]{6}') THEN '4-6'
    ELSE 'Unknown' END AS ndc_format
FROM (SELECT DISTINCT ndcpackagecode AS ndc FROM fda_packages)
"""

NORMALIZE_NDCS_SQL = f"""
SELECT ndc, {ndc11_sql('ndc')} AS ndc11
FROM (SELECT DISTINCT ndcpackagecode AS ndc FROM fda_packages)
"""

CONVERT_NDCS_SQL = f"""
WITH codes AS (
  SELECT DISTINCT {ndc11_sql('ndcpackagecode')} AS ndc11 FROM fda_packages
), valid AS (SELECT ndc11 FROM codes WHERE ndc11 IS NOT NULL)
SELECT ndc11, '11 Digit' AS target_format, ndc11 AS ndc FROM valid
UNION ALL
SELECT ndc11, '5-4-2', substr(ndc11, 1, 5) || '-' || substr(ndc11, 6, 4) || '-' || substr(ndc11, 10, 2) FROM valid
UNION ALL
SELECT ndc11, '4-4-2', CASE WHEN substr(ndc11, 1, 1) = '0'
  THEN substr(ndc11, 2, 4) || '-' || substr(ndc11, 6, 4) || '-' || substr(ndc11, 10, 2) END FROM valid
UNION ALL
SELECT ndc11, '5-3-2', CASE WHEN substr(ndc11, 6, 1) = '0'
  THEN substr(ndc11, 1, 5) || '-' || substr(ndc11, 7, 3) || '-' || substr(ndc11, 10, 2) END FROM valid
UNION ALL
SELECT ndc11, '5-4-1', CASE WHEN substr(ndc11, 10, 1) = '0'
  THEN substr(ndc11, 1, 5) || '-' || substr(ndc11, 6, 4) || '-' || substr(ndc11, 11, 1) END FROM valid
"""

GTINS_SQL = f"""
WITH codes AS (
  SELECT ndc, {ndc11_sql('ndc')} AS ndc11,
         CASE WHEN regexp_full_match(replace(ndc, '-', ''), '[0-9]{{10}}') THEN replace(ndc, '-', '') END AS ndc10
  FROM (SELECT DISTINCT ndcpackagecode AS ndc FROM fda_packages)
), bodies AS (
  SELECT *, '003' || ndc10 AS body FROM codes WHERE ndc11 IS NOT NULL
), sums AS (
  SELECT ndc, ndc11, ndc10, body,
    (SELECT sum(CAST(substr(body, i, 1) AS INTEGER) * CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END)
       FROM range(1, 14) t(i)) AS s
  FROM bodies
)
SELECT ndc, ndc11, ndc10,
  CASE WHEN ndc10 IS NOT NULL THEN body || CAST((10 - s % 10) % 10 AS VARCHAR) END AS gtin14,
  CASE WHEN ndc10 IS NOT NULL THEN '3' || ndc10 || CAST((10 - s % 10) % 10 AS VARCHAR) END AS gtin12,
  CASE WHEN ndc10 IS NOT NULL THEN '03' || split_part(ndc, '-', 1) END AS gs1_company_prefix
FROM sums
"""

NDC_ASSOCIATIONS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT ndcpackagecode AS outer_ndc, packagedescription
  FROM fda_packages WHERE packagedescription IS NOT NULL
), tokens AS (
  SELECT outer_ndc, packagedescription,
         regexp_extract_all(packagedescription, '[0-9]+-[0-9]+-[0-9]+') AS toks
  FROM pairs
), numbered AS (
  SELECT outer_ndc, packagedescription, toks, unnest(generate_series(1, len(toks))) AS ndc_line FROM tokens
)
SELECT outer_ndc, {ndc11_sql('outer_ndc')} AS outer_ndc11, CAST(ndc_line AS INTEGER) AS ndc_line,
       toks[ndc_line] AS ndc, {ndc11_sql('toks[ndc_line]')} AS ndc11, packagedescription
FROM numbered
"""

PACKAGE_CONTAINMENT_CLOSURE_SQL = f"""
WITH RECURSIVE tokens AS (
  SELECT ndcpackagecode,
         unnest(regexp_extract_all(packagedescription, '[0-9]+-[0-9]+-[0-9]+')) AS tok
  FROM (SELECT DISTINCT ndcpackagecode, packagedescription FROM fda_packages WHERE packagedescription IS NOT NULL)
), edges AS (
  SELECT DISTINCT o AS src, i AS dst FROM (
    SELECT {ndc11_sql('ndcpackagecode')} AS o, {ndc11_sql('tok')} AS i FROM tokens)
  WHERE o IS NOT NULL AND i IS NOT NULL AND o <> i
), walk(src, dst, depth) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT w.src, e.dst, w.depth + 1 FROM walk w JOIN edges e ON w.dst = e.src
  WHERE w.depth < (SELECT count(*) FROM edges) + 1
)
SELECT src AS outer_ndc11, dst AS inner_ndc11, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY src, dst
"""

_COMPONENTS_CTE = f"""
pairs AS (
  SELECT DISTINCT {ndc11_sql('ndcpackagecode')} AS ndc11, packagedescription FROM fda_packages
), cut AS (
  SELECT ndc11, packagedescription,
    CASE WHEN strpos(packagedescription, '*') > 0 THEN substr(packagedescription, 1, strpos(packagedescription, '*') - 1)
         ELSE packagedescription END AS head,
    CASE WHEN strpos(packagedescription, '*') > 0 THEN substr(packagedescription, strpos(packagedescription, '*'))
         ELSE '' END AS tail
  FROM pairs
), pieces AS (
  SELECT ndc11, packagedescription, tail, string_split_regex(head, '[/|]') AS arr FROM cut
), lines AS (
  SELECT ndc11, packagedescription, tail, arr, unnest(generate_series(1, len(arr))) AS component_line FROM pieces
), comps AS (
  SELECT ndc11, packagedescription, CAST(component_line AS INTEGER) AS component_line,
    trim(CASE WHEN component_line = len(arr) THEN arr[component_line] || tail ELSE arr[component_line] END) AS component_text
  FROM lines
), texts AS (
  SELECT *,
    CASE WHEN strpos(component_text, ' in ') > 0 THEN trim(regexp_extract(component_text, '(?s)^(.*) in ', 1)) END AS inner_text,
    CASE WHEN strpos(component_text, ' in ') > 0 THEN trim(regexp_extract(component_text, '(?s) in (.*?)(?:\\(|$)', 1)) END AS outer_text,
    CASE WHEN regexp_matches(component_text, '(?s)\\((.+)\\)') THEN trim(regexp_extract(component_text, '(?s)\\((.+)\\)', 1)) END AS outer_ndc
  FROM comps
), vals AS (
  SELECT *,
    TRY_CAST(nullif(regexp_extract(inner_text, '(?s)^([^ ]+) (.+)$', 1), '') AS DECIMAL(18,6)) AS inner_value,
    TRY_CAST(nullif(regexp_extract(outer_text, '(?s)^([^ ]+) (.+)$', 1), '') AS DECIMAL(18,6)) AS outer_value
  FROM texts
), units AS (
  SELECT *,
    CASE WHEN inner_value IS NOT NULL THEN trim(regexp_extract(inner_text, '(?s)^([^ ]+) (.+)$', 2)) END AS inner_unit,
    CASE WHEN outer_value IS NOT NULL THEN trim(regexp_extract(outer_text, '(?s)^([^ ]+) (.+)$', 2)) END AS outer_unit
  FROM vals
), totals AS (
  SELECT ndc11, packagedescription,
    list_reduce(list_transform(list_sort(list(v)), lambda x: CAST(x AS DECIMAL(24,8))),
                lambda a, b: CAST(a * b AS DECIMAL(24,8))) AS total_product
  FROM (SELECT ndc11, packagedescription, inner_value AS v FROM units
        UNION ALL SELECT ndc11, packagedescription, outer_value FROM units)
  WHERE v > 0 AND ndc11 IS NOT NULL
  GROUP BY ndc11, packagedescription
), components AS (
  SELECT u.ndc11, u.packagedescription, component_line, component_text, inner_text, inner_value, inner_unit,
         outer_text, outer_value, outer_unit, outer_ndc, {ndc11_sql('outer_ndc')} AS outer_ndc11, t.total_product
  FROM units u LEFT JOIN totals t
    ON t.ndc11 = u.ndc11 AND t.packagedescription = u.packagedescription
)"""

PACKAGING_COMPONENTS_SQL = f"WITH {_COMPONENTS_CTE}\nSELECT * FROM components"

PACKAGING_PARTS_SQL = f"""WITH {_COMPONENTS_CTE}, kit AS (
  SELECT ndc11, packagedescription, component_line, string_split(component_text, '*') AS arr
  FROM components WHERE strpos(component_text, '*') > 0
), numbered AS (SELECT *, unnest(generate_series(1, len(arr))) AS part_line FROM kit)
SELECT ndc11, packagedescription, component_line, CAST(part_line AS INTEGER) AS part_line, trim(arr[part_line]) AS part_text
FROM numbered
"""

PACKAGING_SUBPARTS_SQL = f"""WITH {_COMPONENTS_CTE}, kit AS (
  SELECT ndc11, packagedescription, component_line, string_split(component_text, '*') AS arr
  FROM components WHERE strpos(component_text, '*') > 0
), parts AS (
  SELECT ndc11, packagedescription, component_line, part_line, trim(arr[part_line]) AS part_text
  FROM (SELECT *, unnest(generate_series(1, len(arr))) AS part_line FROM kit)
), multi AS (
  SELECT *, string_split(part_text, '/') AS sub FROM parts WHERE strpos(part_text, '/') > 0
)
SELECT ndc11, packagedescription, component_line, CAST(part_line AS INTEGER) AS part_line,
       CAST(subpart_line AS INTEGER) AS subpart_line, trim(sub[subpart_line]) AS subpart_text
FROM (SELECT *, unnest(generate_series(1, len(sub))) AS subpart_line FROM multi)
"""

PACK_SIZE_SQL = f"""WITH {_COMPONENTS_CTE}, ranked AS (
  SELECT *, max(component_line) OVER (PARTITION BY ndc11, packagedescription) AS last_line FROM components
)
SELECT a.ndc11, a.packagedescription, a.outer_unit AS outermost_unit, a.total_product,
       CASE WHEN strpos(b.inner_unit, 'KIT ') > 0 THEN 'KIT' ELSE b.inner_unit END AS innermost_unit
FROM ranked a JOIN ranked b
  ON a.ndc11 IS NOT DISTINCT FROM b.ndc11 AND a.packagedescription = b.packagedescription
WHERE a.component_line = 1 AND b.component_line = b.last_line
"""

PRODUCT_SUBSTANCES_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM fda_products
  WHERE substancename IS NOT NULL AND active_numerator_strength IS NOT NULL AND active_ingred_unit IS NOT NULL
), lists AS (
  SELECT directory, productid, string_split(substancename, '; ') AS s, string_split(active_numerator_strength, '; ') AS n,
         string_split(active_ingred_unit, '; ') AS u
  FROM rows
), numbered AS (
  SELECT *, unnest(generate_series(1, least(len(s), len(n), len(u)))) AS i FROM lists
)
SELECT DISTINCT directory, productid, CAST(i AS INTEGER) AS substance_line, s[i] AS substancename, n[i] AS strength, u[i] AS unit
FROM numbered
"""

PRODUCT_CLASSES_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM fda_products WHERE pharm_classes IS NOT NULL AND pharm_classes <> ''
), tokens AS (
  SELECT directory, productid, list_sort(string_split(pharm_classes, ','), 'DESC') AS t FROM rows
), numbered AS (
  SELECT directory, productid, t, unnest(generate_series(1, len(t))) AS i FROM tokens
)
SELECT directory, productid, CAST(i AS INTEGER) AS class_line,
  CASE WHEN strpos(t[i], '[') > 0 THEN trim(split_part(t[i], '[', 1)) ELSE trim(t[i]) END AS class_name,
  CASE WHEN strpos(t[i], '[') > 0 THEN split_part(substr(t[i], strpos(t[i], '[') + 1), ']', 1) END AS class_type
FROM numbered
"""

REFRESH_FDA_DIRECTORY_SQL = f"""
SELECT pk.directory, pk.productid, pk.productndc, pk.ndcpackagecode, {ndc11_sql('pk.ndcpackagecode')} AS ndc11,
  pk.packagedescription, pk.startmarketingdate AS package_startmarketingdate,
  pk.endmarketingdate AS package_endmarketingdate, pk.ndc_exclude_flag AS package_ndc_exclude_flag, pk.sample_package,
  pr.producttypename, pr.proprietaryname, pr.proprietarynamesuffix, pr.nonproprietaryname, pr.dosageformname,
  pr.routename, pr.startmarketingdate AS product_startmarketingdate, pr.endmarketingdate AS product_endmarketingdate,
  pr.marketingcategoryname, pr.applicationnumber, pr.labelername, pr.substancename, pr.active_numerator_strength,
  pr.active_ingred_unit, pr.pharm_classes, pr.deaschedule, pr.ndc_exclude_flag AS product_ndc_exclude_flag
FROM (SELECT DISTINCT * FROM fda_packages) pk
LEFT JOIN fda_products pr ON pr.directory = pk.directory AND pr.productid = pk.productid
"""
