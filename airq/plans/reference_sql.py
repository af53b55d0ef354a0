"""Reference SQL (DuckDB dialect) for the wide-export reports and cleaning rules.

Each constant states what one query returns, over the input tables
registered as views under their names; tests run them with DuckDB and
compare with the Spark results. The readings rules (trimming, null words,
lenient numbers, wall-clock time formats) are spelled out once as SQL
expressions below and shared by the constants.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(13) || chr(10)"


def _clean(x: str) -> str:
    t = f"trim({x}, {_WS})"
    return f"(CASE WHEN {t} = '' OR lower({t}) IN ('null', 'none', 'nan') THEN NULL ELSE {t} END)"


def _num(x: str) -> str:
    c = _clean(x)
    return (
        f"(CASE WHEN regexp_matches({c}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN CAST({c} AS DOUBLE) "
        f"WHEN regexp_matches({c}, '^[+-]?(?i:inf|infinity)$') "
        f"THEN CASE WHEN starts_with({c}, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END)"
    )


_US = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2}):([0-9]{2})(?: ([AaPp][Mm]))?)?$"
_YMD = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{2}):([0-9]{2}))?$"


def _ts(x: str) -> str:
    c = _clean(x)

    def us(i: int) -> str:
        return f"regexp_extract({c}, '{_US}', {i})"

    def ymd(i: int) -> str:
        return f"regexp_extract({c}, '{_YMD}', {i})"

    us_hour = (
        f"(CASE WHEN {us(4)} = '' THEN 0 WHEN {us(7)} = '' THEN CAST({us(4)} AS INTEGER) "
        f"WHEN CAST({us(4)} AS INTEGER) BETWEEN 1 AND 12 "
        f"THEN CAST({us(4)} AS INTEGER) % 12 + CASE WHEN lower({us(7)}) = 'pm' THEN 12 ELSE 0 END END)"
    )
    us_text = (
        f"printf('%s-%02d-%02d %02d:%s:%s', {us(3)}, CAST({us(1)} AS INTEGER), CAST({us(2)} AS INTEGER), {us_hour}, "
        f"CASE WHEN {us(4)} = '' THEN '00' ELSE {us(5)} END, CASE WHEN {us(4)} = '' THEN '00' ELSE {us(6)} END)"
    )
    ymd_text = (
        f"printf('%s-%02d-%02d %02d:%s:%s', {ymd(1)}, CAST({ymd(2)} AS INTEGER), CAST({ymd(3)} AS INTEGER), "
        f"CASE WHEN {ymd(4)} = '' THEN 0 ELSE CAST({ymd(4)} AS INTEGER) END, "
        f"CASE WHEN {ymd(4)} = '' THEN '00' ELSE {ymd(5)} END, CASE WHEN {ymd(4)} = '' THEN '00' ELSE {ymd(6)} END)"
    )
    iso = f"regexp_replace({c}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '')"
    return (
        f"(CASE WHEN regexp_matches({c}, '{_US}') THEN "
        f"CASE WHEN {us_hour} IS NULL OR {us_hour} > 23 THEN NULL ELSE TRY_CAST({us_text} AS TIMESTAMP) END "
        f"WHEN regexp_matches({c}, '{_YMD}') THEN TRY_CAST({ymd_text} AS TIMESTAMP) "
        f"WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({iso} AS TIMESTAMP) END)"
    )


def _day(x: str) -> str:
    c = _clean(x)
    tok = f"regexp_extract({c}, '^(\\S+)', 1)"
    d = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    fallback = (
        f"(CASE WHEN regexp_matches({tok}, '{d}') THEN TRY_CAST(printf('%s-%02d-%02d', regexp_extract({tok}, '{d}', 3), "
        f"CAST(regexp_extract({tok}, '{d}', 1) AS INTEGER), CAST(regexp_extract({tok}, '{d}', 2) AS INTEGER)) AS DATE) END)"
    )
    return f"coalesce(CAST({_ts(x)} AS DATE), {fallback})"


def _mean(x: str) -> str:
    """The order-independent mean: decimal sum at six places, divided once."""
    return (
        f"(CASE WHEN max(abs({x})) < 1e12 THEN CAST(sum(TRY_CAST({x} AS DECIMAL(24,6))) AS DOUBLE) / count({x}) "
        f"ELSE avg({x}) END)"
    )


READINGS_SQL = f"""
SELECT {_clean('datasourceid')} AS sensor_id,
       {_clean('sensor_name')} AS sensor_name,
       "time" AS event_time,
       {_ts('"time"')} AS event_ts,
       CAST({_ts('"time"')} AS DATE) AS event_date,
       {_num('pm2_5concmassindividual_value')} AS pm25,
       {_num('no2concindividual_value')} AS no2,
       {_num('temperatureambientindividual_value')} AS temperature,
       {_num('relhumidambientindividual_value')} AS humidity,
       {_num('latitude')} AS latitude,
       {_num('longitude')} AS longitude
FROM air_measurements
"""

CLEAN_READINGS_SQL = f"""
SELECT * FROM ({READINGS_SQL})
WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL AND (pm25 IS NOT NULL OR no2 IS NOT NULL)
"""

DAILY_PM25_REPORT_SQL = f"""
SELECT event_date, {_mean('pm25')} AS avg_pm25 FROM ({CLEAN_READINGS_SQL})
WHERE pm25 IS NOT NULL GROUP BY event_date
"""

AVG_NO2_REPORT_SQL = f"""
SELECT sensor_id, {_mean('no2')} AS avg_no2 FROM ({CLEAN_READINGS_SQL})
WHERE no2 IS NOT NULL GROUP BY sensor_id
"""

TOP_PM25_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_pm25 DESC, sensor_id) AS INTEGER) AS rank, sensor_id, avg_pm25
FROM (SELECT sensor_id, {_mean('pm25')} AS avg_pm25 FROM ({CLEAN_READINGS_SQL}) WHERE pm25 IS NOT NULL GROUP BY sensor_id)
QUALIFY rank <= 10
"""

EXCEEDANCE_REPORT_SQL = f"""
SELECT sensor_id, count(*) AS exceedance_count FROM ({CLEAN_READINGS_SQL})
WHERE pm25 > 35.0 GROUP BY sensor_id
"""

SENSOR_MAP_REPORT_SQL = f"""
SELECT * FROM (
  SELECT sensor_id,
         arg_min(sensor_name, (event_ts, sensor_name)) FILTER (WHERE sensor_name IS NOT NULL) AS sensor_name,
         {_mean('pm25')} AS avg_pm25,
         {_mean('no2')} AS avg_no2,
         arg_min(latitude, (event_ts, latitude)) FILTER (WHERE latitude IS NOT NULL) AS latitude,
         arg_min(longitude, (event_ts, longitude)) FILTER (WHERE longitude IS NOT NULL) AS longitude
  FROM ({CLEAN_READINGS_SQL}) GROUP BY sensor_id)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

CLEAN_TEXT_VALUES_SQL = f"""
SELECT raw, {_clean('raw')} AS cleaned FROM (SELECT DISTINCT datasourceid AS raw FROM air_measurements)
"""

LENIENT_DOUBLES_SQL = f"""
SELECT raw, {_num('raw')} AS value FROM (SELECT DISTINCT pm2_5concmassindividual_value AS raw FROM air_measurements)
"""

PARSE_EVENT_TIMES_SQL = f"""
SELECT raw, {_ts('raw')} AS event_ts FROM (SELECT DISTINCT "time" AS raw FROM air_measurements)
"""

CALENDAR_DAYS_SQL = f"""
SELECT raw, {_day('raw')} AS event_date FROM (SELECT DISTINCT "time" AS raw FROM air_measurements)
"""

LOCATED_READINGS_SQL = f"""
SELECT * FROM ({READINGS_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

THRESHOLD_READINGS_SQL = f"""
SELECT * FROM ({CLEAN_READINGS_SQL}) WHERE pm25 > 35.0
"""

SERVING_FIRST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_key) AS INTEGER) AS rank, * FROM air_serving
QUALIFY rank <= 10
"""

SERVING_KEY_LOOKUP_SQL = """
SELECT * FROM air_serving
WHERE regexp_matches(row_key, '^REF-STATION-01_[0-9]{8}T[0-9]{6}$')
  AND row_key >= 'REF-STATION-01_20250701T000000' AND row_key < 'REF-STATION-01_20250702T000000'
"""


# Lake lines: data files only; a line is an event when it is one JSON object.
_NUMERIC = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')"


def _jnum(key: str) -> str:
    return (
        f"(CASE WHEN ok AND json_type(line, '$.{key}') IN {_NUMERIC} "
        f"THEN CAST(json_extract(line, '$.{key}') AS DOUBLE) END)"
    )


def _jtext(key: str) -> str:
    return f"(CASE WHEN ok THEN json_extract_string(line, '$.{key}') END)"


LAKE_SCAN_SQL = f"""
SELECT file_name,
       {_jtext('event_time')} AS event_time,
       {_jtext('ingestion_time')} AS ingestion_time,
       {_jtext('sensor_id')} AS sensor_id,
       {_jnum('pm25')} AS pm25, {_jnum('no2')} AS no2, {_jnum('temperature')} AS temperature,
       {_jnum('humidity')} AS humidity, {_jnum('latitude')} AS latitude, {_jnum('longitude')} AS longitude,
       (CASE WHEN ok AND json_type(line, '$.pm25_exceedance') IN ('UBIGINT', 'BIGINT')
             THEN CAST(json_extract(line, '$.pm25_exceedance') AS INTEGER) END) AS pm25_exceedance,
       (CASE WHEN NOT ok THEN line END) AS raw_value
FROM (
  SELECT file_name, line,
         coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS ok
  FROM lake_lines
  WHERE NOT regexp_matches(file_name, '(^|/)[_.]') AND starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'part')
)
"""

_LAKE_EVENTS = f"""
SELECT *, {_clean('sensor_id')} AS sid, {_ts('event_time')} AS ts FROM ({LAKE_SCAN_SQL}) WHERE raw_value IS NULL
"""

SERVING_LOAD_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE ok) AS written, count(*) FILTER (WHERE NOT ok) AS skipped
FROM (SELECT raw_value IS NULL AND {_clean('sensor_id')} IS NOT NULL AND {_ts('event_time')} IS NOT NULL AS ok
      FROM ({LAKE_SCAN_SQL}))
"""

_ROW_KEY = "regexp_replace(sid, '[^A-Za-z0-9_-]+', '_', 'g') || '_' || strftime(ts, '%Y%m%dT%H%M%S')"

SERVING_EXPORT_SQL = f"""
SELECT {_ROW_KEY} AS row_key, pm25, no2, latitude, longitude,
       strftime(ts, '%Y-%m-%d') AS date, strftime(ts, '%H') AS hour
FROM ({_LAKE_EVENTS}) WHERE sid IS NOT NULL AND ts IS NOT NULL
"""

SERVING_ROW_KEYS_SQL = f"""
SELECT DISTINCT sensor_id, event_time, {_ROW_KEY} AS row_key
FROM ({_LAKE_EVENTS}) WHERE sid IS NOT NULL AND ts IS NOT NULL
"""

DAY_HOUR_TEXT_SQL = f"""
SELECT DISTINCT event_time, strftime(ts, '%Y-%m-%d') AS date, strftime(ts, '%H') AS hour
FROM ({_LAKE_EVENTS}) WHERE ts IS NOT NULL
"""

LAKE_INDICATORS_SQL = f"""
WITH ev AS (SELECT sid, {_day('event_time')} AS d, pm25, no2 FROM ({_LAKE_EVENTS}))
SELECT 'avg_pm25_by_day' AS indicator, strftime(d, '%Y-%m-%d') AS key, {_mean('pm25')} AS value
FROM ev WHERE d IS NOT NULL AND pm25 IS NOT NULL GROUP BY d
UNION ALL
SELECT 'avg_no2_by_sensor', sid, {_mean('no2')} FROM ev WHERE sid IS NOT NULL AND no2 IS NOT NULL GROUP BY sid
UNION ALL
SELECT 'pm25_exceedances', sid, CAST(count(*) AS DOUBLE) FROM ev WHERE sid IS NOT NULL AND pm25 > 35.0 GROUP BY sid
"""

LAKE_SENSOR_MAP_SQL = f"""
SELECT sid AS sensor_id,
       arg_min(latitude, (ts IS NULL, ts, ingestion_time IS NULL, ingestion_time, latitude, longitude)) AS latitude,
       arg_min(longitude, (ts IS NULL, ts, ingestion_time IS NULL, ingestion_time, latitude, longitude)) AS longitude,
       {_mean('pm25')} AS avg_pm25, {_mean('no2')} AS avg_no2
FROM ({_LAKE_EVENTS}) WHERE sid IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY sid
"""


# Topic messages. DuckDB's JSON reader rejects bare NaN and Infinity, which the
# payload rules accept, so such tokens are first turned into marked strings.
_MARK = "'#nonfinite#'"


def _payloads(select: str) -> str:
    return f"""
SELECT *, coalesce(CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' END, false) AS ok FROM (
  SELECT *, regexp_replace(try(decode(value)), '(:\\s*)([+-]?Infinity|NaN)(\\s*[,}}])', '\\1"' || {_MARK} || '\\2"\\3', 'g') AS j
  FROM ({select}))
"""


def _marked(key: str) -> str:
    v = f"json_extract_string(j, '$.{key}')"
    return (
        f"(CASE WHEN {v} = {_MARK} || 'Infinity' OR {v} = {_MARK} || '+Infinity' THEN CAST('inf' AS DOUBLE) "
        f"WHEN {v} = {_MARK} || '-Infinity' THEN CAST('-inf' AS DOUBLE) END)"
    )


def _strict_num(key: str) -> str:
    return (
        f"(CASE WHEN NOT ok THEN NULL WHEN json_type(j, '$.{key}') IN {_NUMERIC} "
        f"THEN CAST(json_extract(j, '$.{key}') AS DOUBLE) ELSE {_marked(key)} END)"
    )


def _lenient_num(key: str) -> str:
    v = f"json_extract_string(j, '$.{key}')"
    return (
        f"(CASE WHEN NOT ok THEN NULL WHEN json_type(j, '$.{key}') IN {_NUMERIC} "
        f"THEN CAST(json_extract(j, '$.{key}') AS DOUBLE) "
        f"WHEN starts_with({v}, {_MARK}) THEN {_marked(key)} ELSE {_num(v)} END)"
    )


def _text(key: str) -> str:
    return f"(CASE WHEN ok THEN json_extract_string(j, '$.{key}') END)"


DECODE_PAYLOADS_SQL = f"""
SELECT topic, "partition", "offset",
       {_text('event_time')} AS event_time, {_text('ingestion_time')} AS ingestion_time, {_text('sensor_id')} AS sensor_id,
       {_strict_num('pm25')} AS pm25, {_strict_num('no2')} AS no2, {_strict_num('temperature')} AS temperature,
       {_strict_num('humidity')} AS humidity, {_strict_num('latitude')} AS latitude, {_strict_num('longitude')} AS longitude
FROM ({_payloads('SELECT * FROM sensor_messages')})
"""

_LIVE = f"""
SELECT topic, "partition", "offset", "timestamp",
       {_text('sensor_id')} AS sensor_id, {_text('event_time')} AS event_time,
       {_lenient_num('pm25')} AS pm25, {_lenient_num('no2')} AS no2,
       {_lenient_num('latitude')} AS latitude, {_lenient_num('longitude')} AS longitude
FROM ({_payloads('SELECT DISTINCT ON (topic, "partition", "offset") * FROM sensor_messages')})
"""

LIVE_DASHBOARD_KPIS_SQL = f"""
SELECT count(*) AS events, count(DISTINCT sensor_id) AS sensors, {_mean('pm25')} AS avg_pm25,
       count(*) FILTER (WHERE pm25 > 35.0) AS exceedances
FROM ({_LIVE})
"""

LIVE_KPI_TEXT_SQL = f"""
SELECT format('{{:,}}', events) AS events_text, format('{{:,}}', sensors) AS sensors_text,
       CASE WHEN avg_pm25 IS NULL THEN 'n/a' ELSE printf('%.2f', avg_pm25) END AS avg_pm25_text,
       format('{{:,}}', exceedances) AS exceedances_text
FROM ({LIVE_DASHBOARD_KPIS_SQL})
"""

LIVE_SENSOR_EXCEEDANCES_SQL = f"""
SELECT sensor_id, count(*) FILTER (WHERE pm25 > 35.0) AS exceedance FROM ({_LIVE})
WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""

LIVE_TOP_PM25_SENSORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_pm25 DESC, sensor_id) AS INTEGER) AS rank, sensor_id, avg_pm25
FROM (SELECT sensor_id, {_mean('pm25')} AS avg_pm25 FROM ({_LIVE})
      WHERE sensor_id IS NOT NULL AND pm25 IS NOT NULL GROUP BY sensor_id)
QUALIFY rank <= 10
"""

LIVE_TOP_EXCEEDANCE_SENSORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY exceedance DESC, sensor_id) AS INTEGER) AS rank, sensor_id, exceedance
FROM ({LIVE_SENSOR_EXCEEDANCES_SQL})
QUALIFY rank <= 10
"""

LIVE_MAP_POINTS_SQL = f"""
SELECT topic, "partition", "offset", sensor_id, latitude, longitude, pm25 FROM ({_LIVE})
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""


# Raw indicator lines: a trimmed line starting with { is a JSON event read by
# field alias; any other non-blank line is a CSV row read by position.
_SPAN = '"(?:[^"]|"")*"'
_OPEN = '"(?:[^"]|"")*$'
_FIELD_SEP = f'((?:[^,"]|{_SPAN}|{_OPEN})*)(?:,|$)'
_PIECE = '[^"]+|"(?:[^"]|"")*"?'


def _csv_field(i: int) -> str:
    f = f"fields[{i + 1}]"
    unquoted = (
        f"array_to_string(list_transform(regexp_extract_all({f}, '{_PIECE}'), "
        f"lambda p: CASE WHEN starts_with(p, '\"') THEN replace(regexp_replace(p, '^\"|\"$', '', 'g'), '\"\"', '\"') ELSE p END), '')"
    )
    return f"trim(CASE WHEN contains({f}, '\"') THEN {unquoted} ELSE {f} END, {_WS})"


def _hdr(x: str) -> str:
    return f"regexp_replace(lower({x}), '[^a-z0-9_]', '', 'g')"


def _jalias(*keys: str) -> str:
    parts = ", ".join(f"json_extract_string(j, '$.\"{k}\"')" for k in keys)
    return f"coalesce({parts})"


def _jalias_num(*keys: str) -> str:
    v = _jalias(*keys)
    plain = f"(CASE WHEN starts_with({v}, {_MARK}) THEN replace({v}, {_MARK}, '') ELSE {v} END)"
    return _num(plain)


MIXED_LINE_PARSE_SQL = f"""
WITH l AS (
  SELECT file_name, byte_offset, trim(line, {_WS}) AS t FROM measurement_lines WHERE trim(line, {_WS}) <> ''
), c AS (
  SELECT *, CASE WHEN contains(t, '"') THEN regexp_extract_all(t, '{_FIELD_SEP}', 1) ELSE string_split(t, ',') END AS fields,
         length(regexp_replace(t, '{_SPAN}|{_OPEN}', '', 'g')) - length(replace(regexp_replace(t, '{_SPAN}|{_OPEN}', '', 'g'), ',', '')) + 1 AS n,
         regexp_replace(t, '(:\\s*)([+-]?Infinity|NaN)(\\s*[,}}])', '\\1"' || {_MARK} || '\\2"\\3', 'g') AS j
  FROM l
), p AS (
  SELECT *, starts_with(t, '{{') AS is_json,
         coalesce(CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' END, false) AS ok,
         {_csv_field(0)} AS f0, {_csv_field(1)} AS f1, {_csv_field(22)} AS f22, {_csv_field(24)} AS f24
  FROM c
), k AS (
  SELECT *, n < 25 OR {_hdr('f0')} IN ('datasourceid', 'sensorid', 'sensor_id')
               OR {_hdr('f1')} IN ('time', 'timestamp', 'measurementtime') AS rejected
  FROM p
)
SELECT file_name, byte_offset,
       CASE WHEN is_json THEN CASE WHEN ok THEN 'json' ELSE 'bad_json' END
            ELSE CASE WHEN rejected THEN 'rejected' ELSE 'csv' END END AS line_kind,
       CASE WHEN is_json THEN CASE WHEN ok THEN {_clean(_jalias('event_time', 'timestamp', 'time', 'measurement_time'))} END
            WHEN NOT rejected THEN {_clean('f1')} END AS event_time,
       CASE WHEN is_json THEN CASE WHEN ok THEN {_clean(_jalias('sensor_id', 'datasourceid', 'node_id', 'site_id', 'device_id'))} END
            WHEN NOT rejected THEN {_clean('f0')} END AS sensor_id,
       CASE WHEN is_json THEN CASE WHEN ok THEN {_jalias_num('pm25', 'pm2_5', 'pm2.5', 'pm2_5_value')} END
            WHEN NOT rejected THEN {_num('f24')} END AS pm25,
       CASE WHEN is_json THEN CASE WHEN ok THEN {_jalias_num('no2', 'no2_value')} END
            WHEN NOT rejected THEN {_num('f22')} END AS no2
FROM k
"""

POSITIONAL_CSV_PARSE_SQL = f"""
SELECT file_name, byte_offset, line_kind = 'rejected' AS rejected, sensor_id, event_time, no2, pm25
FROM ({MIXED_LINE_PARSE_SQL}) WHERE line_kind IN ('csv', 'rejected')
"""

DECODE_JSON_ALIASES_SQL = f"""
SELECT file_name, byte_offset, line_kind = 'json' AS well_formed, event_time, sensor_id, pm25, no2
FROM ({MIXED_LINE_PARSE_SQL}) WHERE line_kind IN ('json', 'bad_json')
"""

_VALID = f"SELECT *, {_day('event_time')} AS d FROM ({MIXED_LINE_PARSE_SQL}) WHERE line_kind IN ('csv', 'json')"

DAILY_PM25_INDICATOR_SQL = f"""
SELECT d AS event_date, {_mean('pm25')} AS avg_pm25 FROM ({_VALID}) WHERE d IS NOT NULL AND pm25 IS NOT NULL GROUP BY d
"""

NO2_BY_SENSOR_INDICATOR_SQL = f"""
SELECT sensor_id, {_mean('no2')} AS avg_no2 FROM ({_VALID}) WHERE sensor_id IS NOT NULL AND no2 IS NOT NULL GROUP BY sensor_id
"""

PM25_THRESHOLD_INDICATOR_SQL = f"""
SELECT sensor_id, count(*) AS exceedance_count FROM ({_VALID})
WHERE sensor_id IS NOT NULL AND pm25 IS NOT NULL AND pm25 > 35.0 GROUP BY sensor_id
"""

BATCH_TOP_NO2_SENSORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_no2 DESC, sensor_id) AS INTEGER) AS rank, sensor_id, avg_no2
FROM ({NO2_BY_SENSOR_INDICATOR_SQL}) QUALIFY rank <= 10
"""

BATCH_TOP_EXCEEDANCE_SENSORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY exceedance_count DESC, sensor_id) AS INTEGER) AS rank, sensor_id, exceedance_count
FROM ({PM25_THRESHOLD_INDICATOR_SQL}) QUALIFY rank <= 10
"""

REJECTED_ROW_COUNTS_SQL = f"""
WITH m AS (SELECT *, {_day('event_time')} AS d FROM ({MIXED_LINE_PARSE_SQL})),
s AS (
  SELECT count(*) FILTER (WHERE line_kind = 'rejected') AS input,
         count(*) FILTER (WHERE line_kind <> 'rejected' AND NOT (line_kind IN ('csv', 'json') AND d IS NOT NULL AND pm25 IS NOT NULL)) AS daily,
         count(*) FILTER (WHERE line_kind <> 'rejected' AND NOT (line_kind IN ('csv', 'json') AND sensor_id IS NOT NULL AND no2 IS NOT NULL)) AS no2,
         count(*) FILTER (WHERE line_kind <> 'rejected' AND NOT (line_kind IN ('csv', 'json') AND sensor_id IS NOT NULL AND pm25 IS NOT NULL)) AS thr
  FROM m)
SELECT 'avg_pm25_by_day' AS indicator, 'InvalidInputRows' AS reason, input AS rows FROM s
UNION ALL SELECT 'avg_pm25_by_day', 'InvalidPM25Rows', daily FROM s
UNION ALL SELECT 'avg_no2_by_sensor', 'InvalidInputRows', input FROM s
UNION ALL SELECT 'avg_no2_by_sensor', 'InvalidNO2Rows', no2 FROM s
UNION ALL SELECT 'pm25_threshold_by_sensor', 'InvalidInputRows', input FROM s
UNION ALL SELECT 'pm25_threshold_by_sensor', 'InvalidPM25Rows', thr FROM s
"""
