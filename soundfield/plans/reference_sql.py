"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a complete query over the input tables registered as views
under their own names (``enriched_records``, ``gateway_messages``, ...). The
statements are deliberately naive -- window functions over whole groups,
all-pairs comparisons -- because they exist to check the Spark plans on small
tables, not to run at scale. Timestamps are returned as UTC wall-clock values.
"""

from __future__ import annotations

# A plain decimal number, as accepted by soundfield.functions.numeric.
_DECIMAL_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_INTEGER_RE = r"'[+-]?[0-9]+'"


def _num(doc: str, path: str) -> str:
    t = f"trim(json_extract_string({doc}, '{path}'))"
    return f"(CASE WHEN regexp_full_match({t}, {_DECIMAL_RE}) THEN TRY_CAST({t} AS DOUBLE) END)"


def _int(doc: str, path: str) -> str:
    t = f"trim(json_extract_string({doc}, '{path}'))"
    return f"(CASE WHEN regexp_full_match({t}, {_INTEGER_RE}) THEN TRY_CAST({t} AS BIGINT) END)"


def _flag(doc: str, path: str) -> str:
    t = f"lower(json_extract_string({doc}, '{path}'))"
    return f"(CASE {t} WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END)"


def _is_object(doc: str) -> str:
    return f"(odoc IS NOT NULL)"


def _object_doc(text: str) -> str:
    """The text when it is a complete JSON object, else null (checked in two
    steps so that no JSON function ever sees invalid text)."""
    valid = f"(CASE WHEN json_valid({text}) THEN {text} END)"
    return f"(CASE WHEN json_type({valid}) = 'OBJECT' THEN {valid} END)"


_POI_TYPE = """'[{"id":"BIGINT","lat":"DOUBLE","lon":"DOUBLE","name":"VARCHAR"}]'"""

DECODED_ENRICHED_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_ts AT TIME ZONE 'UTC' AS kafka_ts,
       {_num('odoc', '$.latitude')} AS lat,
       {_num('odoc', '$.longitude')} AS lon,
       {_num('odoc', '$.db')} AS db,
       {_flag('odoc', '$.exceeded')} AS exceeded,
       epoch_ms({_int('odoc', '$.timestamp')}) AS ts,
       from_json(json_extract(odoc, '$.pointOfInterest'), {_POI_TYPE}) AS pois,
       json_extract_string(odoc, '$.noiseLevel') AS noise_level,
       json_extract_string(odoc, '$.timeOfTheDay') AS time_of_day
FROM (SELECT *, {_object_doc('kafka_value')} AS odoc FROM enriched_records)
WHERE odoc IS NOT NULL
"""

DECODED_READINGS_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_key, kafka_ts AT TIME ZONE 'UTC' AS kafka_ts,
       {_num('odoc', '$.x')} AS lat,
       {_num('odoc', '$.y')} AS lon,
       {_num('odoc', '$.value')} AS db,
       {_flag('odoc', '$.exceeded')} AS exceeded,
       epoch_ms({_int('odoc', '$.timestamp')}) AS ts,
       odoc IS NULL AS malformed
FROM (SELECT *, {_object_doc('kafka_value')} AS odoc FROM reading_records)
"""

_NOISE = "json_extract_string(odoc, '$.Noise')"
DECODED_MESSAGES_SQL = f"""
SELECT msg_id, sensor_id, seq, ts, lat, lon, db, route,
       (NOT ok) OR (noise IS NOT NULL AND noise <> '' AND db IS NULL) AS malformed
FROM (
  SELECT msg_id, received_at AT TIME ZONE 'UTC' AS ts, odoc IS NOT NULL AS ok,
         json_extract_string(odoc, '$.Node_ID') AS sensor_id,
         {_int('odoc', '$."Seq #"')} AS seq,
         {_num('odoc', '$.Latitude')} AS lat,
         {_num('odoc', '$.Longitude')} AS lon,
         {_num('odoc', '$.Noise')} AS db,
         {_NOISE} AS noise,
         json_extract_string(odoc, '$."Def Route"') AS route
  FROM (SELECT *, {_object_doc('payload')} AS odoc FROM gateway_messages))
"""

JUDGED_MESSAGES_SQL = f"""
SELECT *, CASE WHEN malformed THEN 'malformed'
               WHEN db IS NULL OR db = 0 THEN 'missing'
               WHEN db < 0 THEN 'negative' END AS reject_reason
FROM ({DECODED_MESSAGES_SQL})
"""

DEDUPED_ENRICHED_SQL = f"""
SELECT * FROM ({DECODED_ENRICHED_SQL})
WHERE lat IS NOT NULL AND lon IS NOT NULL AND db IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lat, lon, db, ts
                           ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1
"""

PEAKS_SQL = f"""
SELECT p.id AS poi_id, p.name AS poi_name, p.lat AS poi_lat, p.lon AS poi_lon,
       noise_level, time_of_day, exceeded, ts, max(db) AS peak_db, count(*) AS n_events
FROM (SELECT *, unnest(pois) AS p FROM ({DEDUPED_ENRICHED_SQL}))
GROUP BY ALL
"""

_K = "poi_id, poi_name, poi_lat, poi_lon, noise_level, time_of_day"
_P = "poi_id, poi_name, poi_lat, poi_lon"
_RECENT = ("ts > TIMESTAMP '2026-01-11 18:00:00' - INTERVAL 1 HOUR "
           "AND ts <= TIMESTAMP '2026-01-11 18:00:00'")

DECODE_ENRICHED_SQL = DECODED_ENRICHED_SQL

FLATTEN_POIS_SQL = f"""
SELECT kafka_partition, kafka_offset, CAST(pos AS INTEGER) AS pos, p.id AS poi_id, p.name AS poi_name,
       p.lat AS poi_lat, p.lon AS poi_lon, ts, lat, lon, db, exceeded, noise_level, time_of_day
FROM (SELECT *, unnest(pois) AS p, unnest(range(1, len(pois) + 1)) AS pos FROM ({DECODED_ENRICHED_SQL}))
"""

DEDUPE_READINGS_SQL = f"""
SELECT lat, lon, db, ts, count(*) AS copies FROM ({DECODED_ENRICHED_SQL})
WHERE lat IS NOT NULL AND lon IS NOT NULL AND db IS NOT NULL AND ts IS NOT NULL
GROUP BY lat, lon, db, ts
"""

PEAK_NOISE_SQL = PEAKS_SQL

HOURLY_AVERAGE_SQL = f"""
SELECT {_K}, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       avg(peak_db) AS avg_db, count(*) AS n_peaks
FROM ({PEAKS_SQL}) GROUP BY ALL
"""

DAILY_AVERAGE_SQL = f"""
SELECT {_K}, CAST(ts AS DATE) AS date, avg(peak_db) AS avg_db, count(*) AS n_peaks
FROM ({PEAKS_SQL}) GROUP BY ALL
"""

WEEKLY_AVERAGE_SQL = f"""
SELECT {_K}, CAST(isoyear(ts) AS INTEGER) AS iso_year, CAST(weekofyear(ts) AS INTEGER) AS iso_week,
       avg(peak_db) AS avg_db, count(*) AS n_peaks
FROM ({PEAKS_SQL}) GROUP BY ALL
"""

PLACE_HOURLY_AVERAGE_SQL = f"""
SELECT {_P}, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       avg(peak_db) AS avg_db, count(*) AS n_peaks
FROM ({PEAKS_SQL}) GROUP BY ALL
"""

HOURLY_AGAINST_USUAL_SQL = f"""
WITH p AS (SELECT *, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour FROM ({PEAKS_SQL})),
h AS (SELECT {_P}, date, hour, avg(peak_db) AS avg_db, count(*) AS n_peaks FROM p GROUP BY ALL)
SELECT h.*, avg(p.peak_db) AS usual_db, count(p.peak_db) AS usual_peaks
FROM h LEFT JOIN p ON h.poi_id IS NOT DISTINCT FROM p.poi_id AND h.poi_name IS NOT DISTINCT FROM p.poi_name
  AND h.poi_lat IS NOT DISTINCT FROM p.poi_lat AND h.poi_lon IS NOT DISTINCT FROM p.poi_lon
  AND h.hour = p.hour AND h.date - p.date BETWEEN 1 AND 7 GROUP BY ALL
"""

PLACE_NOISE_SHIFTS_SQL = f"""
WITH d AS (SELECT {_P}, CAST(ts AS DATE) AS date, avg(peak_db) AS avg_db FROM ({PEAKS_SQL}) GROUP BY ALL),
s AS (SELECT {', '.join('a.' + c for c in _P.split(', '))}, a.date AS shift_date,
             count(*) FILTER (b.date < a.date) AS n_before, count(*) FILTER (b.date >= a.date) AS n_after,
             avg(b.avg_db) FILTER (b.date < a.date) AS before_db, avg(b.avg_db) FILTER (b.date >= a.date) AS after_db,
             n_before * var_pop(b.avg_db) FILTER (b.date < a.date) + n_after * var_pop(b.avg_db) FILTER (b.date >= a.date) AS apart,
             count(*) * var_pop(b.avg_db) AS squares
      FROM d a JOIN d b ON a.poi_id IS NOT DISTINCT FROM b.poi_id AND a.poi_name IS NOT DISTINCT FROM b.poi_name
        AND a.poi_lat IS NOT DISTINCT FROM b.poi_lat AND a.poi_lon IS NOT DISTINCT FROM b.poi_lon GROUP BY ALL)
SELECT {_P}, shift_date, before_db, after_db, CASE WHEN squares > 1e-9 THEN 1 - apart / squares END AS explained
FROM s WHERE n_before >= 7 AND n_after >= 7
QUALIFY row_number() OVER (PARTITION BY {_P} ORDER BY round(apart, 7), shift_date) = 1
"""

_LEVEL = "10 * log10(avg(pow(10, peak_db / 10)) FILTER (hour(ts) {hours}))"
PLACE_WEEKLY_LDEN_SQL = f"""
SELECT *, 10 * log10((12 * pow(10, day_db / 10) + 4 * pow(10, (evening_db + 5) / 10) + 8 * pow(10, (night_db + 10) / 10)) / 24) AS lden_db
FROM (SELECT {_P}, CAST(isoyear(ts) AS INTEGER) AS iso_year, CAST(weekofyear(ts) AS INTEGER) AS iso_week,
             {_LEVEL.format(hours="BETWEEN 7 AND 18")} AS day_db, {_LEVEL.format(hours="BETWEEN 19 AND 22")} AS evening_db,
             {_LEVEL.format(hours="IN (23, 0, 1, 2, 3, 4, 5, 6)")} AS night_db, count(*) AS n_peaks
      FROM ({PEAKS_SQL}) GROUP BY ALL)
"""

_SQUARE = "CAST(floor(CAST(CAST({c} AS VARCHAR) AS DECIMAL(30, 15)) * 100) AS INTEGER)"
DAILY_NOISE_MAP_SQL = f"""
SELECT CAST(ts AS DATE) AS date, {_SQUARE.format(c="lat")} AS cell_lat, {_SQUARE.format(c="lon")} AS cell_lon,
       count(*) AS readings, avg(db) AS avg_db, max(db) AS max_db
FROM (SELECT DISTINCT lat, lon, db, ts FROM ({DECODED_ENRICHED_SQL})
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND db IS NOT NULL AND ts IS NOT NULL) GROUP BY ALL
"""

PLACE_DAILY_AVERAGE_SQL = f"""
SELECT {_P}, CAST(ts AS DATE) AS date, avg(peak_db) AS avg_db, max(peak_db) AS max_db,
       count(*) AS n_peaks
FROM ({PEAKS_SQL}) GROUP BY ALL
"""

PLACE_WEEKLY_AVERAGE_SQL = f"""
SELECT {_P}, CAST(isoyear(ts) AS INTEGER) AS iso_year, CAST(weekofyear(ts) AS INTEGER) AS iso_week,
       avg(peak_db) AS avg_db, count(*) AS n_peaks
FROM ({PEAKS_SQL}) GROUP BY ALL
"""

RECENT_PEAKS_SQL = f"SELECT * FROM ({PEAKS_SQL}) WHERE {_RECENT}"

EXCEEDANCES_SQL = f"""
SELECT {_K}, ts, peak_db, n_events FROM ({PEAKS_SQL}) WHERE exceeded
"""

RECENT_AVERAGE_SQL = f"""
SELECT {_K}, avg(peak_db) AS avg_db, count(*) AS n_peaks
FROM ({PEAKS_SQL}) WHERE {_RECENT} GROUP BY ALL
"""

LAST_EXCEEDANCE_SQL = f"""
SELECT {_P}, max(ts) AS last_ts,
       max(peak_db) FILTER (WHERE ts = last_ts_w) AS db
FROM (SELECT *, max(ts) OVER (PARTITION BY {_P}) AS last_ts_w
      FROM ({PEAKS_SQL}) WHERE exceeded)
GROUP BY ALL
"""

LOUDEST_PLACES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_db DESC, poi_id ASC, poi_name ASC NULLS FIRST) AS INTEGER) AS rank,
       {_P}, avg_db, n_peaks
FROM (SELECT {_P}, avg(peak_db) AS avg_db, count(*) AS n_peaks
      FROM ({PEAKS_SQL}) WHERE {_RECENT} GROUP BY ALL)
ORDER BY rank LIMIT 10
"""

LONGEST_QUIET_STREAK_SQL = f"""
SELECT poi_id, poi_name, db,
       CAST(epoch(TIMESTAMP '2026-01-12 00:00:00') - floor(epoch(last_ts)) AS BIGINT) AS quiet_seconds
FROM (SELECT poi_id, poi_name, max(ts) AS last_ts,
             max(peak_db) FILTER (WHERE ts = last_ts_w) AS db
      FROM (SELECT *, max(ts) OVER (PARTITION BY poi_id, poi_name) AS last_ts_w
            FROM ({PEAKS_SQL}) WHERE exceeded AND ts <= TIMESTAMP '2026-01-12 00:00:00')
      GROUP BY ALL)
ORDER BY last_ts, poi_id, poi_name NULLS FIRST LIMIT 1
"""

DAILY_EXCEEDANCE_COUNT_SQL = f"""
SELECT {_P}, CAST(ts AS DATE) AS date, count(*) AS n_peaks,
       count(*) FILTER (WHERE exceeded) AS n_exceeded,
       CAST(count(DISTINCT hour(ts)) FILTER (WHERE exceeded) AS INTEGER) AS exceeded_hours,
       min(ts) FILTER (WHERE exceeded) AS first_exceeded
FROM ({PEAKS_SQL}) GROUP BY ALL
"""

BAND_DISTRIBUTION_SQL = f"""
SELECT CAST(isoyear(ts) AS INTEGER) AS iso_year, CAST(weekofyear(ts) AS INTEGER) AS iso_week,
       time_of_day, noise_level, count(*) AS readings, avg(db) AS avg_db
FROM ({DEDUPED_ENRICHED_SQL}) GROUP BY ALL
"""

FEED_LAG_BY_PARTITION_SQL = f"""
SELECT kafka_partition, date_trunc('hour', kafka_ts) AS arrival_hour, count(*) AS records,
       CAST(floor(max(epoch_us(kafka_ts) - epoch_us(ts)) / 1000) AS BIGINT) AS max_lag_ms,
       count(*) FILTER (WHERE epoch_us(kafka_ts) - epoch_us(ts) > 60000000) AS over_minute
FROM ({DECODED_ENRICHED_SQL}) WHERE ts IS NOT NULL GROUP BY ALL
"""

CHART_SERIES_SQL = f"""
SELECT concat_ws(' | ', coalesce(CAST(poi_id AS VARCHAR), ''), coalesce(poi_name, ''),
                 coalesce(noise_level, ''), coalesce(time_of_day, ''),
                 strftime(date, '%Y-%m-%d') || ' ' || lpad(CAST(hour AS VARCHAR), 2, '0') || ':00') AS label,
       avg_db AS value, CAST(0 AS BIGINT) AS batch_id
FROM ({HOURLY_AVERAGE_SQL})
"""

DECODE_READINGS_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_key, lat, lon, db, exceeded, ts, malformed
FROM ({DECODED_READINGS_SQL})
"""

STAMP_EVENT_TIME_SQL = f"""
SELECT kafka_partition, kafka_offset,
       coalesce(epoch_ms(ms), kafka_ts AT TIME ZONE 'UTC') AS ts,
       CASE WHEN ms IS NOT NULL THEN 'record' ELSE 'arrival' END AS stamped_from
FROM (SELECT *, {_int('odoc', '$.timestamp')} AS ms
      FROM (SELECT *, {_object_doc('kafka_value')} AS odoc FROM reading_records) WHERE odoc IS NOT NULL)
"""

_LOCAL = "(CASE WHEN {c} < 0 THEN '-' ELSE '' END)"


def _key_part(c: str) -> str:
    # six decimals of the shortest decimal text, rounded half away from zero
    six = f"CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38, 12)), 6) AS DECIMAL(38, 6))"
    whole = f"CAST(trunc(abs({six})) AS BIGINT)"
    frac = f"lpad(CAST(CAST(floor((abs({six}) - trunc(abs({six}))) * 100) AS BIGINT) AS VARCHAR), 2, '0')"
    return f"({_LOCAL.format(c=c)} || CAST({whole} AS VARCHAR) || {frac})"


GEO_KEY_SQL = f"""
SELECT kafka_partition, kafka_offset, lat, lon, {_key_part('lat')} || {_key_part('lon')} AS key
FROM ({DECODED_READINGS_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

LOAD_NOISE_BANDS_SQL = """
SELECT band_id, CAST(left_db AS DOUBLE) AS lo, CAST(right_db AS DOUBLE) AS hi, level AS label
FROM loudness_bands
"""

LOAD_DAY_PERIODS_SQL = """
SELECT period_id AS band_id, left_hour AS lo, right_hour AS hi, name AS label FROM day_periods
"""

LOAD_POIS_SQL = """
SELECT id AS poi_id, CAST(lan AS DOUBLE) AS poi_lat, CAST(lot AS DOUBLE) AS poi_lon, name AS poi_name
FROM poi_sites
"""

_NOISE_LEVEL = """coalesce((SELECT level FROM loudness_bands b
           WHERE r.db >= CAST(b.left_db AS DOUBLE) AND r.db <= CAST(b.right_db AS DOUBLE)
           ORDER BY band_id DESC LIMIT 1), 'Extremely loud')"""

CLASSIFY_NOISE_SQL = f"""
SELECT kafka_partition, kafka_offset, db, {_NOISE_LEVEL} AS noise_level
FROM ({DECODED_READINGS_SQL}) r WHERE NOT malformed AND db IS NOT NULL
"""

_WRAP_TOD = """coalesce((SELECT name FROM day_periods d
           WHERE (d.left_hour < d.right_hour AND r.hour >= d.left_hour AND r.hour < d.right_hour)
              OR (d.left_hour > d.right_hour AND (r.hour >= d.left_hour OR r.hour < d.right_hour))
           ORDER BY period_id DESC LIMIT 1), 'None')"""

_STRICT_TOD = """coalesce((SELECT name FROM day_periods d
           WHERE r.hour >= d.left_hour AND r.hour <= d.right_hour
           ORDER BY period_id DESC LIMIT 1), 'None')"""

CLASSIFY_TIME_OF_DAY_SQL = f"""
SELECT kafka_partition, kafka_offset, hour, {_WRAP_TOD} AS time_of_day
FROM (SELECT *, CAST(hour(ts) AS INTEGER) AS hour FROM ({DECODED_READINGS_SQL})
      WHERE NOT malformed AND ts IS NOT NULL) r
"""

CLASSIFY_TIME_OF_DAY_STRICT_SQL = f"""
SELECT kafka_partition, kafka_offset, hour, {_STRICT_TOD} AS time_of_day
FROM (SELECT *, CAST(hour(ts) AS INTEGER) AS hour FROM ({DECODED_READINGS_SQL})
      WHERE NOT malformed AND ts IS NOT NULL) r
"""

_NEAR = """coalesce((SELECT list({'id': p.id, 'lat': CAST(p.lan AS DOUBLE), 'lon': CAST(p.lot AS DOUBLE),
                         'name': p.name} ORDER BY p.id)
           FROM poi_sites p
           WHERE abs(r.lat - CAST(p.lan AS DOUBLE)) < 0.01 AND abs(r.lon - CAST(p.lot AS DOUBLE)) < 0.01),
          [{'id': CAST(0 AS BIGINT), 'lat': 0.0::DOUBLE, 'lon': 0.0::DOUBLE, 'name': 'UNKNOWN'}])"""

NEARBY_POIS_SQL = f"""
SELECT kafka_partition, kafka_offset, lat, lon, {_NEAR} AS pois
FROM ({DECODED_READINGS_SQL}) r WHERE NOT malformed AND lat IS NOT NULL AND lon IS NOT NULL
"""

ENRICH_READINGS_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_key, lat, lon, db, exceeded, ts,
       {_NOISE_LEVEL} AS noise_level, {_WRAP_TOD} AS time_of_day, {_NEAR} AS pois
FROM (SELECT *, CAST(hour(ts) AS INTEGER) AS hour FROM ({DECODED_READINGS_SQL})
      WHERE NOT malformed AND lat IS NOT NULL AND lon IS NOT NULL AND db IS NOT NULL
        AND ts IS NOT NULL) r
"""

READINGS_TO_HOURLY_REPORT_SQL = f"""
WITH dedup AS (
  SELECT * FROM (SELECT *, CAST(hour(ts) AS INTEGER) AS hour FROM ({DECODED_READINGS_SQL})
                 WHERE NOT malformed AND lat IS NOT NULL AND lon IS NOT NULL AND db IS NOT NULL
                   AND ts IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY lat, lon, db, ts
                             ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1),
enriched AS (
  SELECT lat, lon, db, ts, exceeded, {_NOISE_LEVEL} AS noise_level, {_WRAP_TOD} AS time_of_day,
         {_NEAR} AS pois FROM dedup r),
peaks AS (
  SELECT p.id AS poi_id, p.name AS poi_name, p.lat AS poi_lat, p.lon AS poi_lon,
         noise_level, time_of_day, exceeded, ts, max(db) AS peak_db
  FROM (SELECT *, unnest(pois) AS p FROM enriched) GROUP BY ALL)
SELECT {_K}, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       avg(peak_db) AS avg_db, count(*) AS n_peaks
FROM peaks GROUP BY ALL
"""

DECODE_SENSOR_MESSAGES_SQL = DECODED_MESSAGES_SQL

VALIDATE_READINGS_SQL = f"""
SELECT msg_id, sensor_id, seq, ts, lat, lon, db, reject_reason FROM ({JUDGED_MESSAGES_SQL})
"""

_VALID = f"SELECT msg_id, sensor_id, seq, ts, lat, lon, db FROM ({JUDGED_MESSAGES_SQL}) WHERE reject_reason IS NULL"
_SENSOR_W = "PARTITION BY sensor_id ORDER BY ts, seq, msg_id"

REPAIRED_SQL = f"""
SELECT msg_id, sensor_id, seq, ts,
       CASE WHEN abs(lat - m_lat) > 0.001 THEN m_lat ELSE lat END AS lat,
       CASE WHEN abs(lon - m_lon) > 0.001 THEN m_lon ELSE lon END AS lon,
       CASE WHEN abs(db - m_db) > 0.001 THEN m_db ELSE db END AS db,
       coalesce(abs(lat - m_lat) > 0.001, FALSE) OR coalesce(abs(lon - m_lon) > 0.001, FALSE)
         OR coalesce(abs(db - m_db) > 0.001, FALSE) AS repaired
FROM (SELECT *, avg(lat) OVER w AS m_lat, avg(lon) OVER w AS m_lon, avg(db) OVER w AS m_db,
             count(*) OVER w AS n
      FROM ({_VALID}) WINDOW w AS ({_SENSOR_W} ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING))
WHERE n = 10
"""

REPAIR_OUTLIERS_SQL = REPAIRED_SQL

SMOOTH_LEADING_SQL = f"""
SELECT msg_id, sensor_id, seq, ts,
       CASE WHEN m_db >= 50 THEN lat ELSE m_lat END AS lat,
       CASE WHEN m_db >= 50 THEN lon ELSE m_lon END AS lon,
       CASE WHEN m_db >= 50 THEN db ELSE m_db END AS db,
       coalesce(m_db >= 50, FALSE) AS exceeded
FROM (SELECT *, avg(lat) OVER w AS m_lat, avg(lon) OVER w AS m_lon, avg(db) OVER w AS m_db,
             count(*) OVER w AS n
      FROM ({REPAIRED_SQL}) WINDOW w AS ({_SENSOR_W} ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING))
WHERE n = 6
"""

ENCODE_READINGS_SQL = None  # checked by a decode round trip, not by SQL

MERGE_FEEDS_SQL = f"""
SELECT 'gateway' AS source, sensor_id, seq, CAST(NULL AS INTEGER) AS kafka_partition,
       CAST(NULL AS BIGINT) AS kafka_offset, ts, lat, lon, db, CAST(NULL AS BOOLEAN) AS exceeded
FROM ({_VALID})
UNION ALL
SELECT 'topic', NULL, NULL, kafka_partition, kafka_offset, ts, lat, lon, db, exceeded
FROM ({DECODED_READINGS_SQL}) WHERE NOT malformed
"""

SENSOR_NEIGHBOUR_LEVEL_SQL = f"""
WITH w AS (SELECT sensor_id, CAST(isoyear(ts) AS INTEGER) AS iso_year, CAST(weekofyear(ts) AS INTEGER) AS iso_week,
                  count(*) AS messages, avg(lat) AS lat, avg(lon) AS lon, avg(db) AS avg_db
           FROM ({_VALID}) WHERE sensor_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL)
SELECT a.*, count(b.sensor_id) AS neighbours, avg(b.avg_db) AS neighbours_db
FROM w a LEFT JOIN w b ON a.iso_year = b.iso_year AND a.iso_week = b.iso_week AND a.sensor_id <> b.sensor_id
  AND abs(a.lat - b.lat) < 0.01 AND abs(a.lon - b.lon) < 0.01 GROUP BY ALL
"""

SENSOR_DAILY_QUALITY_SQL = f"""
SELECT sensor_id, CAST(ts AS DATE) AS date, count(*) AS messages,
       count(*) FILTER (WHERE reject_reason IS NULL) AS valid,
       count(*) FILTER (WHERE reject_reason = 'missing') AS missing,
       count(*) FILTER (WHERE reject_reason = 'negative') AS negative,
       count(*) FILTER (WHERE reject_reason = 'malformed') AS malformed,
       avg(db) FILTER (WHERE reject_reason IS NULL) AS avg_db,
       max(db) FILTER (WHERE reject_reason IS NULL) AS max_db
FROM ({JUDGED_MESSAGES_SQL}) GROUP BY ALL
"""

WRITE_REJECTS_SQL = f"""
SELECT g.msg_id, g.received_at AT TIME ZONE 'UTC' AS received_at, g.mqtt_topic, g.payload, j.reject_reason
FROM gateway_messages g JOIN ({JUDGED_MESSAGES_SQL}) j USING (msg_id)
WHERE j.reject_reason IS NOT NULL
"""

_TRACE_FIELD = ("CASE WHEN n = 3 AND regexp_full_match(trim(f[{i}]), " + _DECIMAL_RE +
                ") THEN TRY_CAST(trim(f[{i}]) AS DOUBLE) END")

READ_TRACES_SQL = f"""
SELECT trace_file AS sensor_id, line_no AS seq,
       TIMESTAMP '2025-12-15 00:00:00' + to_seconds(line_no - 1) AS ts,
       {_TRACE_FIELD.format(i=1)} AS lat, {_TRACE_FIELD.format(i=2)} AS lon,
       {_TRACE_FIELD.format(i=3)} AS db, n <> 3 AS bad_line
FROM (SELECT *, string_split(line, ',') AS f, len(string_split(line, ',')) AS n FROM trace_lines
      WHERE trim(line) <> '')
"""

JUDGED_TRACES_SQL = f"""
SELECT *, CASE WHEN bad_line OR lat IS NULL OR lon IS NULL THEN 'malformed'
               WHEN db IS NULL OR db = 0 THEN 'missing'
               WHEN db < 0 THEN 'negative' END AS reject_reason
FROM ({READ_TRACES_SQL})
"""

TRACE_INGEST_SQL = f"""
SELECT sensor_id, seq, ts, lat, lon, db FROM ({JUDGED_TRACES_SQL}) WHERE reject_reason IS NULL
"""

_TRACE_W = "PARTITION BY sensor_id ORDER BY seq"

TRACE_CONDITIONING_SQL = f"""
WITH repaired AS (
  SELECT sensor_id, seq, ts,
         CASE WHEN abs(lat - m_lat) > 0.001 THEN m_lat ELSE lat END AS lat,
         CASE WHEN abs(lon - m_lon) > 0.001 THEN m_lon ELSE lon END AS lon,
         CASE WHEN abs(db - m_db) > 0.001 THEN m_db ELSE db END AS db
  FROM (SELECT *, avg(lat) OVER w AS m_lat, avg(lon) OVER w AS m_lon, avg(db) OVER w AS m_db,
               count(*) OVER w AS n
        FROM ({TRACE_INGEST_SQL}) WINDOW w AS ({_TRACE_W} ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING))
  WHERE n = 10)
SELECT sensor_id, seq, ts,
       CASE WHEN m_db >= 50 THEN lat ELSE m_lat END AS lat,
       CASE WHEN m_db >= 50 THEN lon ELSE m_lon END AS lon,
       CASE WHEN m_db >= 50 THEN db ELSE m_db END AS db,
       coalesce(m_db >= 50, FALSE) AS exceeded
FROM (SELECT *, avg(lat) OVER w AS m_lat, avg(lon) OVER w AS m_lon, avg(db) OVER w AS m_db,
             count(*) OVER w AS n
      FROM repaired WINDOW w AS ({_TRACE_W} ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING))
WHERE n = 6
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT 'gateway' AS source, reject_reason AS reason, count(*) AS rows
FROM ({JUDGED_MESSAGES_SQL}) WHERE reject_reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'trace', reject_reason, count(*) FROM ({JUDGED_TRACES_SQL})
WHERE reject_reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'readings', CASE WHEN malformed THEN 'malformed' ELSE 'incomplete' END, count(*)
FROM ({DECODED_READINGS_SQL})
WHERE malformed OR lat IS NULL OR lon IS NULL OR db IS NULL OR ts IS NULL GROUP BY ALL
"""

_REGION_NUM = ("(CASE WHEN regexp_full_match(trim(json_extract_string(v, '$.{f}')), " + _DECIMAL_RE +
               ") THEN TRY_CAST(trim(json_extract_string(v, '$.{f}')) AS DOUBLE) END)")

REGIONS_SQL = f"""
SELECT CAST(k AS BIGINT) AS region_id, config_id, json_extract_string(v, '$.name') AS region_name,
       CAST({_REGION_NUM.format(f='p')} AS INTEGER) AS persons,
       CAST({_REGION_NUM.format(f='v')} AS INTEGER) AS vehicles,
       {_REGION_NUM.format(f='ws')} AS x_start, {_REGION_NUM.format(f='we')} AS x_end,
       {_REGION_NUM.format(f='ls')} AS y_start, {_REGION_NUM.format(f='le')} AS y_end,
       {_REGION_NUM.format(f='np')} AS person_level, {_REGION_NUM.format(f='nv')} AS vehicle_level,
       {_REGION_NUM.format(f='dp')} AS person_radius, {_REGION_NUM.format(f='dv')} AS vehicle_radius,
       {_REGION_NUM.format(f='vp')} AS person_speed, {_REGION_NUM.format(f='vv')} AS vehicle_speed,
       {_REGION_NUM.format(f='thr')} AS threshold
FROM (SELECT config_id, unnest(json_keys(body)) AS k, body FROM region_configs)
     , LATERAL (SELECT json_extract(body, '$."' || k || '"') AS v)
"""

LOAD_REGIONS_SQL = REGIONS_SQL

ATTACH_REGION_SQL = f"""
SELECT e.region_id, e.tick, e.entity_id, e.kind, e.x, e.y,
       CASE e.kind WHEN 'person' THEN r.person_level WHEN 'vehicle' THEN r.vehicle_level END AS level,
       CASE e.kind WHEN 'person' THEN r.person_radius WHEN 'vehicle' THEN r.vehicle_radius END AS radius,
       r.threshold
FROM (SELECT DISTINCT * FROM entity_positions) e JOIN ({REGIONS_SQL}) r USING (region_id)
"""

EXPOSURE_SQL = f"""
SELECT a.region_id, a.tick, a.entity_id, a.kind, a.x, a.y, a.threshold,
       coalesce(sum(s.level) FILTER (WHERE sqrt((a.x - s.x) ^ 2 + (a.y - s.y) ^ 2) < s.radius), 0) AS db
FROM ({ATTACH_REGION_SQL}) a JOIN ({ATTACH_REGION_SQL}) s ON a.region_id = s.region_id AND a.tick = s.tick
GROUP BY ALL
"""

NOISE_EXPOSURE_SQL = f"SELECT region_id, tick, entity_id, kind, x, y, db FROM ({EXPOSURE_SQL})"

SMOOTHED_EXPOSURE_SQL = f"""
SELECT region_id, entity_id, tick,
       CASE WHEN m_db > threshold THEN x ELSE m_x END AS x,
       CASE WHEN m_db > threshold THEN y ELSE m_y END AS y,
       CASE WHEN m_db > threshold THEN db ELSE m_db END AS db,
       coalesce(m_db > threshold, FALSE) AS exceeded
FROM (SELECT *, avg(x) OVER w AS m_x, avg(y) OVER w AS m_y, avg(db) OVER w AS m_db, count(*) OVER w AS n
      FROM ({EXPOSURE_SQL}) WHERE threshold IS NOT NULL
      WINDOW w AS (PARTITION BY entity_id ORDER BY tick ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))
WHERE n = 6
"""

SMOOTH_TRAILING_SQL = SMOOTHED_EXPOSURE_SQL

REGION_EXPOSURE_SUMMARY_SQL = f"""
SELECT region_id, kind, count(*) AS entity_ticks, avg(db) AS avg_db, max(db) AS max_db,
       CASE WHEN max(threshold) IS NOT NULL THEN count(*) FILTER (WHERE db > threshold) END AS above
FROM ({EXPOSURE_SQL}) GROUP BY ALL
"""

EXPOSURE_WITHOUT_VEHICLES_SQL = f"""
WITH heard AS (
  SELECT a.region_id, a.tick, a.entity_id, a.threshold, coalesce(sum(s.level), 0) AS db,
         coalesce(sum(s.level) FILTER (WHERE s.kind = 'person'), 0) AS quiet_db
  FROM ({ATTACH_REGION_SQL}) a LEFT JOIN ({ATTACH_REGION_SQL}) s ON a.region_id = s.region_id AND a.tick = s.tick
    AND sqrt((a.x - s.x) ^ 2 + (a.y - s.y) ^ 2) < s.radius
  WHERE a.kind = 'person' GROUP BY ALL)
SELECT region_id, count(*) AS person_ticks, avg(db) AS avg_db, avg(quiet_db) AS avg_quiet_db,
       CASE WHEN max(threshold) IS NOT NULL THEN count(*) FILTER (WHERE db > threshold) END AS above,
       CASE WHEN max(threshold) IS NOT NULL THEN count(*) FILTER (WHERE quiet_db > threshold) END AS quiet_above
FROM heard GROUP BY ALL
"""

EXPOSURE_EXCEEDANCES_SQL = f"""
SELECT region_id, count(*) AS rows, count(*) FILTER (WHERE exceeded) AS flagged_rows,
       count(DISTINCT entity_id) FILTER (WHERE exceeded) AS flagged_entities,
       min(tick) FILTER (WHERE exceeded) AS first_tick
FROM ({SMOOTHED_EXPOSURE_SQL}) GROUP BY ALL
"""

MARKED_ENRICHED_SQL = f"""
SELECT *, newest_before - INTERVAL 1 MINUTE AS watermark,
       coalesce(ts < newest_before - INTERVAL 1 MINUTE, FALSE) AS late
FROM (SELECT *, max(ts) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM ({DECODED_ENRICHED_SQL}))
"""

STREAM_WATERMARK_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_ts, ts, watermark FROM ({MARKED_ENRICHED_SQL}) WHERE late
"""

_KEPT_FIRST = f"""
SELECT * FROM ({MARKED_ENRICHED_SQL})
WHERE NOT late AND lat IS NOT NULL AND lon IS NOT NULL AND db IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lat, lon, db, ts ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1
"""

STREAM_DEDUPE_SQL = f"SELECT lat, lon, db, ts, kafka_partition, kafka_offset FROM ({_KEPT_FIRST})"

STREAM_PEAK_SQL = f"""
SELECT p.id AS poi_id, p.name AS poi_name, p.lat AS poi_lat, p.lon AS poi_lon,
       noise_level, time_of_day, exceeded, ts, max(db) AS peak_db, count(*) AS n_events
FROM (SELECT *, unnest(pois) AS p FROM ({_KEPT_FIRST}))
GROUP BY ALL
"""

STREAM_HOURLY_AVERAGE_SQL = f"""
SELECT {_K}, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       avg(peak_db) AS avg_db, count(*) AS n_peaks
FROM ({STREAM_PEAK_SQL}) GROUP BY ALL
"""

STREAM_DAILY_AVERAGE_SQL = f"""
SELECT {_K}, date_trunc('day', ts) AS window_start, date_trunc('day', ts) + INTERVAL 1 DAY AS window_end,
       avg(peak_db) AS avg_db, count(*) AS n_peaks
FROM ({STREAM_PEAK_SQL}) GROUP BY ALL
"""

STREAM_WEEKLY_AVERAGE_SQL = f"""
SELECT {_K}, date_trunc('week', ts) AS window_start, date_trunc('week', ts) + INTERVAL 7 DAY AS window_end,
       avg(peak_db) AS avg_db, count(*) AS n_peaks
FROM ({STREAM_PEAK_SQL}) GROUP BY ALL
"""

STREAM_REPORTS_SQL = f"""
SELECT {_K}, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       avg(peak_db) AS avg_db, count(*) AS n_peaks
FROM ({STREAM_PEAK_SQL}) GROUP BY ALL
"""

_NEWEST = f"(SELECT max(ts) FROM ({DECODED_ENRICHED_SQL}))"

STREAM_LOUDEST_PLACES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_db DESC, poi_id ASC, poi_name ASC NULLS FIRST) AS INTEGER) AS rank,
       {_P}, avg_db, n_peaks
FROM (SELECT {_P}, avg(peak_db) AS avg_db, count(*) AS n_peaks
      FROM ({STREAM_PEAK_SQL}) WHERE ts > {_NEWEST} - INTERVAL 1 HOUR AND ts <= {_NEWEST} GROUP BY ALL)
ORDER BY rank LIMIT 10
"""

STREAM_QUIET_STREAK_SQL = f"""
SELECT poi_id, poi_name, db,
       CAST(floor(epoch({_NEWEST})) - floor(epoch(last_ts)) AS BIGINT) AS quiet_seconds
FROM (SELECT poi_id, poi_name, max(ts) AS last_ts, max(peak_db) FILTER (WHERE ts = last_ts_w) AS db
      FROM (SELECT *, max(ts) OVER (PARTITION BY poi_id, poi_name) AS last_ts_w
            FROM ({STREAM_PEAK_SQL}) WHERE exceeded)
      GROUP BY ALL)
ORDER BY last_ts, poi_id, poi_name NULLS FIRST LIMIT 1
"""

PLACE_HOURLY_ENERGY_AVERAGE_SQL = f"""
SELECT {_P}, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       10 * log10(avg(pow(10, peak_db / 10))) AS leq_db, avg(peak_db) AS avg_db, count(*) AS n_peaks
FROM ({PEAKS_SQL}) GROUP BY ALL
"""

PLACE_EXCEEDANCE_STREAKS_SQL = f"""
WITH hours AS (
  SELECT DISTINCT {_P}, date_trunc('hour', ts) AS hs FROM ({PEAKS_SQL}) WHERE exceeded),
weeks AS (
  SELECT *, CAST(isoyear(hs) AS INTEGER) AS iso_year, CAST(weekofyear(hs) AS INTEGER) AS iso_week FROM hours),
starts AS (
  SELECT *, CASE WHEN lag(hs) OVER (PARTITION BY {_P}, iso_year, iso_week ORDER BY hs) = hs - INTERVAL 1 HOUR
                 THEN 0 ELSE 1 END AS new_run FROM weeks),
numbered AS (
  SELECT *, sum(new_run) OVER (PARTITION BY {_P}, iso_year, iso_week ORDER BY hs
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM starts),
runs AS (
  SELECT {_P}, iso_year, iso_week, run, count(*) AS len, min(hs) AS first_hour FROM numbered GROUP BY ALL),
ranked AS (
  SELECT *, max(len) OVER (PARTITION BY {_P}, iso_year, iso_week) AS longest FROM runs)
SELECT {_P}, iso_year, iso_week, CAST(max(len) AS BIGINT) AS longest_streak_hours,
       min(first_hour) FILTER (WHERE len = longest) AS streak_start,
       CAST(sum(len) AS BIGINT) AS exceeded_hours, CAST(count(*) AS BIGINT) AS streaks
FROM ranked GROUP BY {_P}, iso_year, iso_week
"""

PLACE_COVERAGE_SQL = f"""
SELECT p.poi_id, p.poi_name, p.poi_lat, p.poi_lon, min(k.ts) AS first_seen, max(k.ts) AS last_seen,
       CAST(count(DISTINCT CAST(k.ts AS DATE)) AS BIGINT) AS days_observed,
       CAST(count(k.ts) AS BIGINT) AS n_peaks
FROM ({LOAD_POIS_SQL}) p LEFT JOIN ({PEAKS_SQL}) k ON k.poi_id = p.poi_id
GROUP BY p.poi_id, p.poi_name, p.poi_lat, p.poi_lon
"""

SENSOR_LONGEST_GAP_SQL = f"""
SELECT sensor_id, CAST(ts AS DATE) AS date, max(gap_s) AS longest_gap_s, count(*) AS gaps
FROM (SELECT sensor_id, ts,
             (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq, msg_id))) / 1e6 AS gap_s
      FROM ({_VALID}))
WHERE gap_s IS NOT NULL GROUP BY ALL
"""

SENSOR_MESSAGE_LOSS_SQL = f"""
WITH m AS (SELECT msg_id, sensor_id, seq, ts FROM ({DECODED_MESSAGES_SQL}) WHERE sensor_id IS NOT NULL AND seq BETWEEN 0 AND 65535),
near AS (SELECT a.msg_id, a.sensor_id, a.ts, (b.seq - a.seq + 65536) % 65536 AS step,
                step = 0 AND (b.ts < a.ts OR b.ts = a.ts AND b.msg_id < a.msg_id) AS again
         FROM m a JOIN m b ON a.sensor_id = b.sensor_id AND b.ts BETWEEN a.ts - INTERVAL 15 MINUTE AND a.ts + INTERVAL 15 MINUTE),
steps AS (SELECT msg_id, sensor_id, ts, min(step) FILTER (step BETWEEN 1 AND 60) AS n FROM near
          GROUP BY ALL HAVING NOT bool_or(again))
SELECT sensor_id, CAST(ts AS DATE) AS date, count(*) AS received, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS lost FROM steps GROUP BY ALL
"""

DASHBOARD_FEED_SQL = f"""
SELECT label, max({{'b': batch_id, 'v': value}}).v AS value, max({{'b': batch_id, 'v': value}}).b AS batch_id
FROM ({CHART_SERIES_SQL}) GROUP BY label
"""

_PLACE_LABEL = "concat_ws(' | ', coalesce(CAST(poi_id AS VARCHAR), ''), coalesce(poi_name, ''))"
_BAND_LABEL = f"concat_ws(' | ', {_PLACE_LABEL}, coalesce(noise_level, ''), coalesce(time_of_day, ''), {{period}})"

DASHBOARD_ALL_REPORTS_SQL = f"""
SELECT report, label, max(value) AS value FROM (
  SELECT 'hourly' AS report, {_BAND_LABEL.format(period="strftime(date, '%Y-%m-%d') || printf(' %02d:00', hour)")} AS label, avg_db AS value
  FROM ({HOURLY_AVERAGE_SQL})
  UNION ALL SELECT 'daily', {_BAND_LABEL.format(period="strftime(date, '%Y-%m-%d')")}, avg_db FROM ({DAILY_AVERAGE_SQL})
  UNION ALL SELECT 'weekly', {_BAND_LABEL.format(period="printf('%04d-W%02d', iso_year, iso_week)")}, avg_db FROM ({WEEKLY_AVERAGE_SQL})
  UNION ALL SELECT 'loudest', {_PLACE_LABEL}, avg_db FROM ({LOUDEST_PLACES_SQL})
  UNION ALL SELECT 'quiet', {_PLACE_LABEL}, db FROM ({LONGEST_QUIET_STREAK_SQL}))
GROUP BY ALL
"""

_BATCHED_DEDUP = f"""
SELECT *, CAST(date_diff('day', DATE '2025-12-15', CAST(kafka_ts AS DATE)) AS BIGINT) AS batch_id
FROM ({DECODED_ENRICHED_SQL})
WHERE lat IS NOT NULL AND lon IS NOT NULL AND db IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CAST(date_diff('day', DATE '2025-12-15', CAST(kafka_ts AS DATE)) AS BIGINT),
                                        lat, lon, db, ts
                           ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1
"""

LATEST_SERIES_SQL = f"""
WITH peaks AS (
  SELECT batch_id, p.id AS poi_id, p.name AS poi_name, p.lat AS poi_lat, p.lon AS poi_lon,
         noise_level, time_of_day, exceeded, ts, max(db) AS peak_db
  FROM (SELECT *, unnest(pois) AS p FROM ({_BATCHED_DEDUP})) GROUP BY ALL),
hourly AS (
  SELECT batch_id, {_K}, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, avg(peak_db) AS avg_db
  FROM peaks GROUP BY ALL),
series AS (
  SELECT concat_ws(' | ', coalesce(CAST(poi_id AS VARCHAR), ''), coalesce(poi_name, ''),
                   coalesce(noise_level, ''), coalesce(time_of_day, ''),
                   strftime(date, '%Y-%m-%d') || ' ' || lpad(CAST(hour AS VARCHAR), 2, '0') || ':00') AS label,
         avg_db AS value, batch_id
  FROM hourly)
SELECT label, max({{'b': batch_id, 'v': value}}).v AS value, max({{'b': batch_id, 'v': value}}).b AS batch_id
FROM series GROUP BY label
"""

#: Query name -> reference SQL, for the queries whose result SQL can state.
_REFERENCE_SQL = {
    "load_noise_bands": LOAD_NOISE_BANDS_SQL,
    "load_day_periods": LOAD_DAY_PERIODS_SQL,
    "load_pois": LOAD_POIS_SQL,
    "load_regions": LOAD_REGIONS_SQL,
    "read_traces": READ_TRACES_SQL,
    "decode_sensor_messages": DECODE_SENSOR_MESSAGES_SQL,
    "validate_readings": VALIDATE_READINGS_SQL,
    "stamp_event_time": STAMP_EVENT_TIME_SQL,
    "decode_readings": DECODE_READINGS_SQL,
    "decode_enriched": DECODE_ENRICHED_SQL,
    "flatten_pois": FLATTEN_POIS_SQL,
    "geo_key": GEO_KEY_SQL,
    "merge_feeds": MERGE_FEEDS_SQL,
    "classify_noise": CLASSIFY_NOISE_SQL,
    "classify_time_of_day": CLASSIFY_TIME_OF_DAY_SQL,
    "classify_time_of_day_strict": CLASSIFY_TIME_OF_DAY_STRICT_SQL,
    "nearby_pois": NEARBY_POIS_SQL,
    "enrich_readings": ENRICH_READINGS_SQL,
    "repair_outliers": REPAIR_OUTLIERS_SQL,
    "smooth_leading": SMOOTH_LEADING_SQL,
    "attach_region": ATTACH_REGION_SQL,
    "noise_exposure": NOISE_EXPOSURE_SQL,
    "smooth_trailing": SMOOTH_TRAILING_SQL,
    "region_exposure_summary": REGION_EXPOSURE_SUMMARY_SQL,
    "exposure_exceedances": EXPOSURE_EXCEEDANCES_SQL,
    "dedupe_readings": DEDUPE_READINGS_SQL,
    "peak_noise": PEAK_NOISE_SQL,
    "hourly_average": HOURLY_AVERAGE_SQL,
    "daily_average": DAILY_AVERAGE_SQL,
    "weekly_average": WEEKLY_AVERAGE_SQL,
    "place_hourly_average": PLACE_HOURLY_AVERAGE_SQL,
    "place_daily_average": PLACE_DAILY_AVERAGE_SQL,
    "place_weekly_average": PLACE_WEEKLY_AVERAGE_SQL,
    "recent_peaks": RECENT_PEAKS_SQL,
    "exceedances": EXCEEDANCES_SQL,
    "recent_average": RECENT_AVERAGE_SQL,
    "last_exceedance": LAST_EXCEEDANCE_SQL,
    "loudest_places": LOUDEST_PLACES_SQL,
    "longest_quiet_streak": LONGEST_QUIET_STREAK_SQL,
    "daily_exceedance_count": DAILY_EXCEEDANCE_COUNT_SQL,
    "band_distribution": BAND_DISTRIBUTION_SQL,
    "feed_lag_by_partition": FEED_LAG_BY_PARTITION_SQL,
    "readings_to_hourly_report": READINGS_TO_HOURLY_REPORT_SQL,
    "sensor_daily_quality": SENSOR_DAILY_QUALITY_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "write_rejects": WRITE_REJECTS_SQL,
    "trace_ingest": TRACE_INGEST_SQL,
    "trace_conditioning": TRACE_CONDITIONING_SQL,
    "chart_series": CHART_SERIES_SQL,
    "noise_reports": HOURLY_AVERAGE_SQL,
    "store_peaks": f"SELECT *, CAST(ts AS DATE) AS date FROM ({PEAKS_SQL})",
    "write_results": DAILY_AVERAGE_SQL,
    "read_results": HOURLY_AVERAGE_SQL,
    "place_hourly_energy_average": PLACE_HOURLY_ENERGY_AVERAGE_SQL,
    "sensor_message_loss": SENSOR_MESSAGE_LOSS_SQL,
    "sensor_longest_gap": SENSOR_LONGEST_GAP_SQL,
    "place_exceedance_streaks": PLACE_EXCEEDANCE_STREAKS_SQL,
    "place_coverage": PLACE_COVERAGE_SQL,
    "hourly_against_usual": HOURLY_AGAINST_USUAL_SQL,
    "place_noise_shifts": PLACE_NOISE_SHIFTS_SQL,
    "exposure_without_vehicles": EXPOSURE_WITHOUT_VEHICLES_SQL,
    "dashboard_all_reports": DASHBOARD_ALL_REPORTS_SQL,
    "place_weekly_lden": PLACE_WEEKLY_LDEN_SQL,
    "daily_noise_map": DAILY_NOISE_MAP_SQL,
    "sensor_neighbour_level": SENSOR_NEIGHBOUR_LEVEL_SQL,
    "dashboard_feed": DASHBOARD_FEED_SQL,
    "latest_series": LATEST_SERIES_SQL,
    "stream_watermark": STREAM_WATERMARK_SQL,
    "stream_dedupe": STREAM_DEDUPE_SQL,
    "stream_peak": STREAM_PEAK_SQL,
    "stream_hourly_average": STREAM_HOURLY_AVERAGE_SQL,
    "stream_daily_average": STREAM_DAILY_AVERAGE_SQL,
    "stream_weekly_average": STREAM_WEEKLY_AVERAGE_SQL,
    "stream_reports": STREAM_REPORTS_SQL,
    "stream_loudest_places": STREAM_LOUDEST_PLACES_SQL,
    "stream_quiet_streak": STREAM_QUIET_STREAK_SQL,
    "stream_enrich": ENRICH_READINGS_SQL,
    "stream_condition": SMOOTH_LEADING_SQL,
    "stream_trace_ingest": TRACE_INGEST_SQL,
    "stream_exposure_feed": None,
    "enrich_feed": ENRICH_READINGS_SQL,
    "gateway_ingest": None,
    "backfill_daily_report": f"SELECT * FROM ({DAILY_AVERAGE_SQL}) WHERE date BETWEEN DATE '2025-12-29' AND DATE '2026-01-04'",
}

REFERENCE_SQL = {name: sql for name, sql in _REFERENCE_SQL.items() if sql}
