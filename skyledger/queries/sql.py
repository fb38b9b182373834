"""Common table expressions (CTEs) and SQL fragments shared by the query modules."""

CORE_ELEMENTS_SQL = "('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')"
IS_FLAGGED = "coalesce(regexp_full_match(quality_flag, '[DGIKLMNORSTWXZ]'), false)"
YEAR = "TRY_CAST(regexp_extract(obs_date, '^[0-9]{4}') AS INTEGER)"


def valid_date(expr: str = "obs_date") -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001'
                    THEN try_strptime({expr}, '%Y%m%d')::DATE END"""


def distance(left: str = "a", right: str = "b") -> str:
    haversine = f"""(
        sin(radians({right}.latitude - {left}.latitude) / 2) ^ 2
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
          * sin(radians({right}.longitude - {left}.longitude) / 2) ^ 2)"""
    return f"""CASE WHEN {haversine} IS NOT NULL
        THEN 2 * 6373 * atan2(sqrt(greatest({haversine}, 0)), sqrt(greatest(1 - {haversine}, 0))) END"""


def _text_field(start: int, end: int) -> str:
    return f"nullif(trim(line[{start}:{end}], ' '), '')"


def _parse_decimal(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+([.][0-9]+)?') THEN {expr}::DOUBLE END"


def _parse_integer(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN {expr}::INTEGER END"
    )


STATIONS = f"""
listed AS MATERIALIZED (
    SELECT line, {_text_field(1, 11)} AS station_id,
           {_parse_decimal(_text_field(13, 20))} AS latitude, {_parse_decimal(_text_field(22, 30))} AS longitude,
           {_parse_decimal(_text_field(32, 37))} AS elevation, {_text_field(39, 40)} AS state_code,
           {_text_field(42, 71)} AS station_name, {_text_field(73, 75)} AS gsn_flag,
           {_text_field(77, 79)} AS hcn_crn_flag, {_text_field(81, 85)} AS wmo_id
    FROM station_lines),
stations AS (SELECT * EXCLUDE (line) FROM listed)"""

SITES = f"""{STATIONS},
sites AS MATERIALIZED (
    SELECT * FROM listed
    WHERE station_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY line) = 1)"""

SITE_PAIRS = f"""{SITES},
site_pairs AS (
    SELECT a.station_id, b.station_id AS neighbour_id, {distance()} AS distance_km
    FROM sites a JOIN sites b ON a.station_id <> b.station_id)"""

INVENTORY = f"""
inventory AS (
    SELECT {_text_field(1, 11)} AS station_id,
           {_parse_decimal(_text_field(13, 20))} AS latitude, {_parse_decimal(_text_field(22, 30))} AS longitude,
           {_text_field(32, 35)} AS element,
           {_parse_integer(_text_field(37, 40))} AS first_year, {_parse_integer(_text_field(42, 45))} AS last_year
    FROM inventory_lines)"""

COUNTRIES = f"""
countries AS (
    SELECT {_text_field(1, 2)} AS country_code, {_text_field(4, 50)} AS country_name FROM country_lines),
country_names AS (
    SELECT country_code, min(country_name) AS country_name FROM countries GROUP BY 1)"""

STATES = f"""
states AS (SELECT {_text_field(1, 2)} AS state_code, {_text_field(4, 50)} AS state_name FROM state_lines)"""

OBSERVATIONS = f"""
observations AS (
    SELECT *, station_id[1:2] AS country_code, {YEAR} AS year, {valid_date()} AS day,
           {IS_FLAGGED} AS flagged
    FROM daily)"""

READINGS = f"""{OBSERVATIONS},
readings AS MATERIALIZED (
    SELECT station_id, country_code, day AS obs_date, year, month(day)::INTEGER AS month, element,
           max(value) AS value
    FROM observations
    WHERE station_id IS NOT NULL AND value IS NOT NULL AND day IS NOT NULL AND NOT flagged
    GROUP BY ALL)"""

DELIVERED = f"""
delivered AS (
    SELECT file_name, nullif(f[1], '') AS station_id, {valid_date("f[2]")} AS obs_date,
           nullif(f[3], '') AS element, {_parse_decimal("f[4]")} AS value,
           nullif(f[5], '') AS measurement_flag, nullif(f[6], '') AS quality_flag,
           nullif(f[7], '') AS source_flag, nullif(f[8], '') AS obs_time,
           len(f) AS field_count, trim(line, ' ') = '' AS blank
    FROM (SELECT *, string_split(line, ',') AS f FROM daily_lines))"""

MESSAGES = "messages AS (SELECT DISTINCT * FROM daily_updates)"

LATEST_MESSAGES = """
winners AS (
    SELECT * FROM daily_updates
    WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND element IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, obs_date, element ORDER BY sent_at DESC, update_id DESC) = 1)"""

EXTRACT = f"""
extracted AS (
    SELECT *, {YEAR} AS year FROM daily
    WHERE element IN ('TMAX', 'TMIN') AND regexp_matches(station_id, 'NZ[A-Z][0-9]'))"""

YEARLY_PRECIPITATION = f"""{OBSERVATIONS}, {COUNTRIES},
yearly AS (
    SELECT country_name, year, count(value) AS value_count, avg(value) AS avg_prec
    FROM observations JOIN country_names USING (country_code)
    WHERE element = 'PRCP' AND year IS NOT NULL AND country_name IS NOT NULL
    GROUP BY ALL)"""

LONG_READINGS = READINGS.replace(
    "FROM daily)", "FROM (FROM daily UNION ALL FROM daily_history))"
)
