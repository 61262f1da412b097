"""Reference SQL (DuckDB) for the travel warehouse, over the raw tables."""

from starling.sources.labels import EXTRACT_CODE_LABELS_SQL

_PAIRS = f"pairs AS ({EXTRACT_CODE_LABELS_SQL})"


def _code_table(section: str, key: str, value: str, integer: bool) -> str:
    code = "TRY_CAST(code AS INTEGER)" if integer else "code"
    return f"""
    SELECT {key}, {value} FROM (
      SELECT {code} AS {key}, label AS {value},
             row_number() OVER (PARTITION BY {code} ORDER BY file_name DESC, line_no DESC) AS rn
      FROM pairs WHERE section = '{section}' AND {code} IS NOT NULL) WHERE rn = 1"""


CODE_CTES = f"""{_PAIRS},
countries AS ({_code_table('I94CIT_I94RES', 'country_code', 'country_name', True)}),
ports AS ({_code_table('I94PORT', 'port_code', 'port_name', False)}),
states AS ({_code_table('I94ADDR', 'state_code', 'state_name', False)}),
modes AS ({_code_table('I94MODE', 'mode_id', 'mode_name', True)}),
visas AS ({_code_table('I94VISA', 'visa_id', 'visa_name', True)})"""

DIM_COUNTRIES_SQL = f"WITH {CODE_CTES} SELECT * FROM countries"
DIM_PORTS_SQL = f"WITH {CODE_CTES} SELECT * FROM ports"
DIM_STATES_SQL = f"WITH {CODE_CTES} SELECT * FROM states"
DIM_MODES_SQL = f"WITH {CODE_CTES} SELECT * FROM modes"
DIM_VISAS_SQL = f"WITH {CODE_CTES} SELECT * FROM visas"

_SAS = ("CASE WHEN {c} IS NULL OR {c} = 0 THEN DATE '9999-09-09' "
        "ELSE CAST(DATE '1960-01-01' + CAST(floor({c}) AS INTEGER) AS DATE) END")

FACT_ARRIVALS_SQL = f"""
SELECT CAST(trunc(cicid) AS BIGINT) AS cicid, CAST(trunc(i94yr) AS INTEGER) AS i94yr,
       CAST(trunc(i94mon) AS INTEGER) AS i94mon, CAST(trunc(i94cit) AS INTEGER) AS i94cit,
       CAST(trunc(i94res) AS INTEGER) AS i94res, i94port,
       {_SAS.format(c='arrdate')} AS arrival_date,
       CAST(trunc(i94mode) AS INTEGER) AS i94mode, coalesce(i94addr, 'NO ADDR') AS i94addr,
       {_SAS.format(c='depdate')} AS departure_date,
       CAST(trunc(i94visa) AS INTEGER) AS i94visa,
       coalesce(CAST(trunc(biryear) AS INTEGER), -999999) AS biryear,
       coalesce(gender, 'NA') AS gender, visatype
FROM arrivals WHERE i94mode = 1
"""

LAND_AIR_ARRIVALS_SQL = """
SELECT *, CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94mon) AS INTEGER) AS month
FROM arrivals WHERE i94mode = 1
"""

DIM_DEMOGRAPHICS_SQL = """
SELECT city, state, TRY_CAST(median_age AS DOUBLE) AS median_age,
       TRY_CAST(male_population AS INTEGER) AS male_population,
       TRY_CAST(female_population AS INTEGER) AS female_population,
       TRY_CAST(total_population AS INTEGER) AS total_population,
       coalesce(TRY_CAST(number_of_veterans AS INTEGER), -999) AS veterans_count,
       coalesce(TRY_CAST(foreign_born AS INTEGER), -999) AS foreign_born, race, state_code
FROM city_demographics
"""

DIM_AIRPORTS_SQL = """
SELECT ident, type, name,
       CASE WHEN TRY_CAST(trim(elevation_ft) AS DOUBLE) = floor(TRY_CAST(trim(elevation_ft) AS DOUBLE))
            THEN TRY_CAST(TRY_CAST(trim(elevation_ft) AS DOUBLE) AS INTEGER) END AS elevation_ft,
       iso_country, iso_region, municipality, gps_code, local_code, coordinates
FROM airport_codes WHERE iso_country = 'US'
"""

DIM_TEMPERATURES_SQL = """
SELECT CASE WHEN regexp_full_match(dt, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(dt AS DATE) END AS noted_date,
       city, country, TRY_CAST(average_temperature AS DOUBLE) AS average_temperature,
       TRY_CAST(average_temperature_uncertainty AS DOUBLE) AS average_temperature_uncertainty,
       latitude, longitude
FROM city_temperatures
WHERE country = 'United States' AND average_temperature IS NOT NULL
  AND average_temperature_uncertainty IS NOT NULL
"""

LAND_COUNTRY_TEMPERATURES_SQL = "SELECT * FROM city_temperatures WHERE country = 'United States'"

ARRIVALS_BY_MODE_SQL = f"""
WITH {CODE_CTES}
SELECT c.i94mode, m.mode_name, c.arrivals FROM (
  SELECT CAST(trunc(i94mode) AS INTEGER) AS i94mode, count(*) AS arrivals FROM arrivals GROUP BY 1) c
LEFT JOIN modes m ON m.mode_id = c.i94mode
"""

ARRIVALS_BY_PORT_MONTH_SQL = f"""
WITH {CODE_CTES}, fact AS ({FACT_ARRIVALS_SQL})
SELECT c.i94port, c.i94yr, c.i94mon, p.port_name, c.arrivals FROM (
  SELECT i94port, i94yr, i94mon, count(*) AS arrivals FROM fact GROUP BY 1, 2, 3) c
LEFT JOIN ports p ON p.port_code = c.i94port
"""

STAY_LENGTH_BY_VISA_SQL = """
WITH a AS (SELECT visatype, CASE WHEN depdate IS NOT NULL AND depdate <> 0 AND depdate >= arrdate
                               THEN depdate - arrdate END AS stay
           FROM arrivals WHERE i94mode = 1)
SELECT visatype, count(*) AS travellers, count(stay) AS usable, avg(stay) AS avg_stay_days,
       CAST(trunc(max(stay)) AS INTEGER) AS max_stay_days
FROM a GROUP BY visatype
"""

STATE_ARRIVALS_VS_DEMOGRAPHICS_SQL = f"""
WITH {CODE_CTES},
arr AS (SELECT i94addr AS state_code, count(*) AS n FROM arrivals WHERE i94mode = 1 GROUP BY 1),
per_city AS (SELECT state_code, city, max(TRY_CAST(foreign_born AS INTEGER)) AS fb
             FROM city_demographics GROUP BY 1, 2),
dem AS (SELECT state_code, count(*) AS cities, sum(fb) AS fb FROM per_city GROUP BY 1)
SELECT s.state_code, s.state_name, CAST(coalesce(arr.n, 0) AS BIGINT) AS arrivals,
       CAST(coalesce(dem.cities, 0) AS BIGINT) AS cities,
       CAST(coalesce(dem.fb, 0) AS BIGINT) AS foreign_born_total
FROM states s LEFT JOIN arr USING (state_code) LEFT JOIN dem USING (state_code)
WHERE s.state_code <> '99'
"""

CITY_MONTHLY_TEMPERATURES_SQL = f"""
WITH t AS ({DIM_TEMPERATURES_SQL})
SELECT city, latitude, longitude, CAST(month(noted_date) AS INTEGER) AS month, count(*) AS readings,
       avg(average_temperature) AS avg_temperature, min(average_temperature) AS min_temperature,
       max(average_temperature) AS max_temperature
FROM t WHERE noted_date IS NOT NULL GROUP BY 1, 2, 3, 4
"""

AIRPORTS_BY_REGION_SQL = f"""
WITH a AS ({DIM_AIRPORTS_SQL})
SELECT iso_region, type, count(*) AS airfields, count(local_code) AS with_local_code
FROM a GROUP BY 1, 2
"""

AIRPORTS_WITH_PORTS_SQL = f"""
WITH {CODE_CTES}, a AS ({DIM_AIRPORTS_SQL})
SELECT a.ident, p.port_name, a.name, a.iso_country, a.iso_region, a.municipality, a.local_code,
       a.coordinates
FROM a JOIN ports p ON p.port_code = a.local_code
"""

TEMPERATURE_COVERAGE_SQL = """
SELECT count(*) AS us_readings,
       count(*) FILTER (WHERE average_temperature IS NULL
                        AND average_temperature_uncertainty IS NULL) AS missing_both
FROM city_temperatures WHERE country = 'United States'
"""

LINK_GEOGRAPHY_SQL = """
WITH c AS (SELECT lower(trim(city, ' ')) AS k, min(city) AS city FROM city_temperatures
           WHERE country = 'United States' GROUP BY 1),
d AS (SELECT lower(trim(city, ' ')) AS k, count(DISTINCT state_code) AS n, min(state_code) AS one
      FROM city_demographics GROUP BY 1)
SELECT c.city, CAST(coalesce(d.n, 0) AS INTEGER) AS matched_states,
       CASE WHEN coalesce(d.n, 0) = 1 THEN d.one END AS state_code,
       coalesce(d.n, 0) > 1 AS ambiguous
FROM c LEFT JOIN d USING (k)
"""

DECODE_ARRIVALS_SQL = f"""
WITH {CODE_CTES}
SELECT CAST(trunc(a.cicid) AS BIGINT) AS cicid, c1.country_name AS citizenship,
       c2.country_name AS residence, p.port_name, s.state_name, m.mode_name, v.visa_name
FROM arrivals a
LEFT JOIN countries c1 ON c1.country_code = CAST(trunc(a.i94cit) AS INTEGER)
LEFT JOIN countries c2 ON c2.country_code = CAST(trunc(a.i94res) AS INTEGER)
LEFT JOIN ports p ON p.port_code = a.i94port
LEFT JOIN states s ON s.state_code = a.i94addr
LEFT JOIN modes m ON m.mode_id = CAST(trunc(a.i94mode) AS INTEGER)
LEFT JOIN visas v ON v.visa_id = CAST(trunc(a.i94visa) AS INTEGER)
"""

BUILD_TRAVEL_WAREHOUSE_SQL = f"""
WITH {CODE_CTES}
SELECT 'countries' AS table_name, (SELECT count(*) FROM countries) AS row_count
UNION ALL SELECT 'ports', (SELECT count(*) FROM ports)
UNION ALL SELECT 'states', (SELECT count(*) FROM states)
UNION ALL SELECT 'modes', (SELECT count(*) FROM modes)
UNION ALL SELECT 'visas', (SELECT count(*) FROM visas)
UNION ALL SELECT 'immigrants', (SELECT count(*) FROM ({FACT_ARRIVALS_SQL}))
UNION ALL SELECT 'us_city_demographics', (SELECT count(*) FROM ({DIM_DEMOGRAPHICS_SQL}))
UNION ALL SELECT 'airports', (SELECT count(*) FROM ({DIM_AIRPORTS_SQL}))
UNION ALL SELECT 'temperatures', (SELECT count(*) FROM ({DIM_TEMPERATURES_SQL}))
"""

CODE_LABELS_JSON_SQL = f"""
WITH {_PAIRS}
SELECT section, list({{'key': code, 'val': label}} ORDER BY file_name, line_no) AS pairs
FROM pairs GROUP BY section
"""

PORT_SEASONALITY_SQL = f"""
WITH {CODE_CTES}, fact AS ({FACT_ARRIVALS_SQL}),
m AS (SELECT i94port, i94yr, i94mon, count(*) AS arrivals FROM fact GROUP BY 1, 2, 3),
y AS (SELECT i94port, i94yr, sum(arrivals) AS total FROM m GROUP BY 1, 2)
SELECT m.i94port, p.port_name, m.i94yr, m.i94mon, m.arrivals, m.arrivals / y.total AS share_of_year
FROM m JOIN y USING (i94port, i94yr) LEFT JOIN ports p ON p.port_code = m.i94port
"""

VISA_OVERSTAY_RATE_SQL = """
WITH a AS (
  SELECT visatype, CAST(DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) AS DATE) AS dep,
         CASE WHEN regexp_full_match(dtaddto, '\\d{8}') THEN TRY_CAST(TRY_STRPTIME(dtaddto, '%m%d%Y') AS DATE) END AS lim
  FROM arrivals
  WHERE i94mode = 1 AND depdate IS NOT NULL AND depdate <> 0 AND depdate >= arrdate)
SELECT visatype, count(*) AS stays_with_limit, count(*) FILTER (WHERE dep > lim) AS overstays,
       count(*) FILTER (WHERE dep > lim) / count(*) AS overstay_rate
FROM a WHERE lim IS NOT NULL GROUP BY 1
"""

PLACEHOLDER_CODES_SQL = f"""
WITH {CODE_CTES},
entries AS (SELECT 'i94cit' AS reference, CAST(country_code AS VARCHAR) AS code, country_name AS label FROM countries
            UNION ALL SELECT 'i94res', CAST(country_code AS VARCHAR), country_name FROM countries
            UNION ALL SELECT 'i94port', port_code, port_name FROM ports)
SELECT reference, code, label,
       CASE reference WHEN 'i94cit' THEN (SELECT count(*) FROM arrivals WHERE i94cit = TRY_CAST(code AS DOUBLE))
                      WHEN 'i94res' THEN (SELECT count(*) FROM arrivals WHERE i94res = TRY_CAST(code AS DOUBLE))
                      ELSE (SELECT count(*) FROM arrivals WHERE i94port = code) END AS arrivals
FROM entries WHERE label LIKE '%INVALID%' OR label LIKE 'No Country Code%' OR label LIKE 'No PORT Code%'
"""

AIRPORT_COVERAGE_BY_STATE_SQL = f"""
WITH {CODE_CTES}, fact AS ({FACT_ARRIVALS_SQL}), fields AS ({DIM_AIRPORTS_SQL}),
c AS (SELECT state_code, state_name,
             (SELECT count(*) FROM fields WHERE iso_region = 'US-' || state_code AND type <> 'closed') AS airfields,
             (SELECT count(*) FROM fact WHERE i94addr = state_code) AS arrivals
      FROM states WHERE state_code <> '99')
SELECT *, CASE WHEN airfields > 0 THEN arrivals / airfields END AS arrivals_per_airfield FROM c
"""

PORT_CITY_PROFILE_SQL = f"""
WITH {CODE_CTES}, fact AS ({FACT_ARRIVALS_SQL}), d AS ({DIM_DEMOGRAPHICS_SQL}), t AS ({DIM_TEMPERATURES_SQL}),
m AS (SELECT i94port, i94yr, i94mon, count(*) AS arrivals FROM fact GROUP BY 1, 2, 3),
p AS (SELECT port_code, trim(regexp_extract(port_name, '^(.*),(.*)$', 1, 's')) AS city,
             trim(regexp_extract(port_name, '^(.*),(.*)$', 2, 's')) AS state_code FROM ports WHERE port_name LIKE '%,%')
SELECT m.*, p.city, p.state_code,
       (SELECT max(nullif(total_population, -999)) FROM d WHERE lower(trim(d.city)) = lower(p.city) AND d.state_code = p.state_code) AS total_population,
       (SELECT max(nullif(foreign_born, -999)) FROM d WHERE lower(trim(d.city)) = lower(p.city) AND d.state_code = p.state_code) AS foreign_born,
       CASE WHEN (SELECT list(DISTINCT state_code) FROM d WHERE lower(trim(d.city)) = lower(p.city)) = [p.state_code]
            THEN (SELECT avg(average_temperature) FROM t WHERE lower(trim(t.city)) = lower(p.city) AND month(noted_date) = m.i94mon)
            END AS avg_temperature
FROM m LEFT JOIN p ON p.port_code = m.i94port
"""

MONTHLY_ARRIVALS_UPDATE_SQL = f"""
WITH {CODE_CTES}, fact AS ({FACT_ARRIVALS_SQL}),
m AS (SELECT DISTINCT i94yr, i94mon FROM fact), r AS (SELECT DISTINCT i94res FROM fact),
c AS (SELECT r.i94res, m.i94yr, m.i94mon, count(f.i94yr) AS arrivals
      FROM r CROSS JOIN m LEFT JOIN fact f ON f.i94res = r.i94res AND f.i94yr = m.i94yr AND f.i94mon = m.i94mon GROUP BY 1, 2, 3)
SELECT c.i94res, c.i94yr, c.i94mon, country_name, c.arrivals, b.arrivals AS previous_arrivals, c.arrivals - b.arrivals AS change
FROM c LEFT JOIN c b ON b.i94res = c.i94res AND b.i94yr * 12 + b.i94mon = c.i94yr * 12 + c.i94mon - 1
LEFT JOIN countries ON country_code = c.i94res
"""
