"""Independent SQL statements (DuckDB dialect) of the quality and hospital jobs."""

from medlake.plans.pricing_sql import _HISTORY_CTE

CHECK_NOT_NULL_SQL = f"""WITH {_HISTORY_CTE}
SELECT ndc, nadac_per_unit, start_date, end_date,
  CASE WHEN ndc IS NULL THEN 'ndc' WHEN nadac_per_unit IS NULL THEN 'nadac_per_unit'
       WHEN start_date IS NULL THEN 'start_date' WHEN end_date IS NULL THEN 'end_date'
       WHEN is_first_price IS NULL THEN 'is_first_price' ELSE 'is_last_price' END AS failed_column
FROM history
WHERE ndc IS NULL OR nadac_per_unit IS NULL OR start_date IS NULL OR end_date IS NULL
   OR is_first_price IS NULL OR is_last_price IS NULL
"""

CHECK_UNIQUE_SQL = """
SELECT productid, count(*) AS n FROM fda_products
WHERE directory = 'listed' AND productid IS NOT NULL GROUP BY productid HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT rpt_rec_num, prvdr_ctrl_type_cd FROM hcris_reports
WHERE prvdr_ctrl_type_cd IS NOT NULL
  AND prvdr_ctrl_type_cd NOT IN ('1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '11', '12', '13')
"""

CHECK_RELATIONSHIPS_SQL = """
SELECT DISTINCT p.directory, p.productid FROM fda_packages p
WHERE p.productid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fda_products r WHERE r.directory = p.directory AND r.productid = p.productid)
"""

HOSPITAL_PROFILES_SQL = """
WITH t AS (
  SELECT rpt_rec_num,
    max(CASE WHEN line_num = '00300' AND clmn_num = '00100' THEN itm_alphnmrc_itm_txt END) AS hospital_name,
    max(CASE WHEN line_num = '00100' AND clmn_num = '00100' THEN itm_alphnmrc_itm_txt END) AS street_address,
    max(CASE WHEN line_num = '00200' AND clmn_num = '00100' THEN itm_alphnmrc_itm_txt END) AS city,
    max(CASE WHEN line_num = '00200' AND clmn_num = '00200' THEN itm_alphnmrc_itm_txt END) AS state,
    max(CASE WHEN line_num = '00200' AND clmn_num = '00300' THEN itm_alphnmrc_itm_txt END) AS zip
  FROM hcris_alpha WHERE wksht_cd = 'S200001' GROUP BY rpt_rec_num
), n AS (
  SELECT rpt_rec_num,
    max(CASE WHEN wksht_cd = 'S300001' AND line_num = '01400' AND clmn_num = '00200' THEN itm_val_num END) AS hosp_bed_count,
    max(CASE WHEN wksht_cd = 'S300001' AND line_num = '03200' AND clmn_num = '00200' THEN itm_val_num END) AS ld_bed_count,
    max(CASE WHEN wksht_cd = 'S300001' AND line_num = '01400' AND clmn_num = '00900' THEN itm_val_num END) AS resident_count,
    max(CASE WHEN wksht_cd = 'G300000' AND line_num = '00200' AND clmn_num = '00100' THEN itm_val_num END) AS total_revenue,
    max(CASE WHEN wksht_cd = 'G300000' AND line_num = '00300' AND clmn_num = '00100' THEN itm_val_num END) AS net_revenue
  FROM hcris_nmrc GROUP BY rpt_rec_num
)
SELECT r.prvdr_num AS cms_id, r.npi, r.prvdr_ctrl_type_cd AS ownership_code,
  CASE r.prvdr_ctrl_type_cd
    WHEN '1' THEN 'voluntary nonprofit-church' WHEN '2' THEN 'voluntary nonprofit-other'
    WHEN '3' THEN 'proprietary-individual' WHEN '4' THEN 'proprietary-corporation'
    WHEN '5' THEN 'proprietary-partnership' WHEN '6' THEN 'proprietary-other'
    WHEN '7' THEN 'governmental-federal' WHEN '8' THEN 'governmental-city-county'
    WHEN '9' THEN 'governmental-county' WHEN '10' THEN 'governmental-state'
    WHEN '11' THEN 'governmental-hospital district' WHEN '12' THEN 'governmental-city'
    WHEN '13' THEN 'governmental-other' ELSE 'unknown' END AS ownership_type,
  t.hospital_name, t.street_address, t.city, t.state, t.zip,
  CAST(n.hosp_bed_count AS DECIMAL(24,6)) AS hosp_bed_count, CAST(n.ld_bed_count AS DECIMAL(24,6)) AS ld_bed_count,
  CAST(coalesce(n.hosp_bed_count, 0) + coalesce(n.ld_bed_count, 0) AS DECIMAL(25,6)) AS total_bed_count,
  CAST(n.resident_count AS DECIMAL(24,6)) AS resident_count, CAST(n.total_revenue AS DECIMAL(24,6)) AS total_revenue,
  CAST(n.net_revenue AS DECIMAL(24,6)) AS net_revenue, r.rpt_rec_num
FROM hcris_reports r LEFT JOIN t ON t.rpt_rec_num = r.rpt_rec_num LEFT JOIN n ON n.rpt_rec_num = r.rpt_rec_num
"""
