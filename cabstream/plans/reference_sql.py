"""Reference SQL for the trip analytics, written for DuckDB over the raw tables.

Each constant states, in plain SQL over ``taxi_zone``, ``trip_records``,
``trip_messages`` and ``demo_test``, what the Spark job of the same name
returns. The test suite runs them in DuckDB and compares the results with
the Spark jobs; they are a second, independent statement of each analytic,
not an execution path.
"""

from __future__ import annotations

# Trip measures held as exact decimals.
_MEASURES = ["passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra", "mta_tax",
             "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
             "congestion_surcharge", "Airport_fee"]
_IDS = ["VendorID", "PULocationID", "DOLocationID", "payment_type"]
_ORDER = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
          "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
          "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
          "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee"]
TRIP_COLUMNS = ", ".join(c.lower() for c in _ORDER)


def _scan_column(name: str) -> str:
    if name in _MEASURES:
        return f"TRY_CAST({name} AS DECIMAL(18,4)) AS {name.lower()}"
    if name in _IDS:
        return f"CAST({name} AS BIGINT) AS {name.lower()}"
    return f"{name} AS {name.lower()}"


def _json_column(name: str) -> str:
    kind = f"json_type(o, '$.{name}')"
    text = f"json_extract_string(o, '$.{name}')"
    if name in _MEASURES:
        return (f"CASE WHEN {kind} IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
                f"THEN TRY_CAST({text} AS DECIMAL(18,4)) END AS {name.lower()}")
    if name in _IDS:
        return (f"CASE WHEN {kind} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({text} AS BIGINT) "
                f"END AS {name.lower()}")
    if name.startswith("tpep_"):
        return (f"CASE WHEN {kind} IN ('UBIGINT', 'BIGINT') "
                f"THEN epoch_ms(TRY_CAST({text} AS BIGINT)) END AS {name.lower()}")
    return f"CASE WHEN {kind} = 'VARCHAR' THEN {text} END AS {name.lower()}"


_WS = "' ' || chr(9) || chr(10) || chr(13)"

# Zones with lower-case names, and trips in the 19-column trip schema.
BASE = f"""
zones AS (SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone,
                 service_zone FROM taxi_zone),
trips AS (SELECT {", ".join(_scan_column(c) for c in _ORDER)} FROM trip_records)"""

# Messages whose payload is exactly one JSON object, decoded into trips.
DECODED = f"""
zones AS (SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone,
                 service_zone FROM taxi_zone),
msgs AS (SELECT "partition", "offset", "timestamp", try(decode(value)) AS v FROM trip_messages),
objs AS (SELECT "partition", "offset", "timestamp", trim(v, {_WS}) AS o FROM msgs
         WHERE v IS NOT NULL AND json_valid(trim(v, {_WS})) AND json_type(trim(v, {_WS})) = 'OBJECT'),
trips AS (SELECT "partition", "offset", "timestamp", {", ".join(_json_column(c) for c in _ORDER)}
          FROM objs)"""

ZONE_DIMENSION = "WITH" + BASE + "\nSELECT * FROM zones"

AIRPORT_ZONES = "WITH" + BASE + "\nSELECT * FROM zones WHERE zone LIKE '%Airport'"

SCAN_TRIP_PARQUET = "WITH" + BASE + "\nSELECT * FROM trips"

REBASE_TRIP_TIMES = "WITH" + BASE + """
SELECT vendorid,
       TIMESTAMP '2025-04-02 12:00:00' - (tpep_dropoff_datetime - tpep_pickup_datetime) AS tpep_pickup_datetime,
       TIMESTAMP '2025-04-02 12:00:00' AS tpep_dropoff_datetime,
       passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, airport_fee
FROM trips"""

DECODE_TRIP_MESSAGES = "WITH" + DECODED + f"""
SELECT "partition", "offset", {TRIP_COLUMNS} FROM trips"""

TRIP_MESSAGE_REJECTS = f"""
WITH msgs AS (SELECT "partition", "offset", "timestamp", try(decode(value)) AS v FROM trip_messages)
SELECT "partition", "offset", "timestamp", v AS value FROM msgs
WHERE v IS NULL OR NOT json_valid(trim(v, {_WS})) OR json_type(trim(v, {_WS})) <> 'OBJECT'"""

INGESTED_TRIP_COUNT = "WITH" + DECODED + "\nSELECT count(*) AS cnt FROM trips"

TRIP_STREAM_INGEST = "WITH" + DECODED + f"\nSELECT {TRIP_COLUMNS} FROM trips"

DEMO_APPEND_SINK = "SELECT seq_id, user_id, user_name FROM demo_test"

DEMO_LATEST_BY_KEY = """
SELECT seq_id, user_id, user_name
FROM (SELECT *, row_number() OVER (PARTITION BY seq_id ORDER BY row_seq DESC) AS rn FROM demo_test)
WHERE rn = 1"""


# Views over a trip CTE; each is a template over the CTE that defines ``trips``.

def _recent_1min(as_of: str) -> str:
    return f"""
recent AS (SELECT * FROM trips WHERE tpep_dropoff_datetime > {as_of} - INTERVAL 1 MINUTE)"""


LATEST_1MIN_BODY = """
SELECT pz.zone AS pickup_zone, dz.zone AS dropoff_zone, r.tpep_pickup_datetime, r.tpep_dropoff_datetime
FROM recent r JOIN zones pz ON r.pulocationid = pz.location_id
              JOIN zones dz ON r.dolocationid = dz.location_id"""

BUSIEST_1MIN_BODY = """
SELECT dz.zone AS dropoff_zone, count(*) AS last_1_min_dropoff_cnt
FROM recent r JOIN zones dz ON r.dolocationid = dz.location_id
GROUP BY dz.zone ORDER BY last_1_min_dropoff_cnt DESC, dropoff_zone ASC NULLS FIRST LIMIT 10"""

LONGEST_BODY = """
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, pz.zone AS pickup_zone,
       dz.zone AS dropoff_zone, t.trip_distance
FROM {source} t JOIN zones pz ON t.pulocationid = pz.location_id
                JOIN zones dz ON t.dolocationid = dz.location_id
ORDER BY t.trip_distance DESC NULLS FIRST, t.tpep_pickup_datetime ASC NULLS FIRST,
         t.tpep_dropoff_datetime ASC NULLS FIRST, pickup_zone ASC NULLS FIRST, dropoff_zone ASC NULLS FIRST
LIMIT 10"""

REPORT_CLOCK = "TIMESTAMP '2025-03-14 18:00:00'"
NEWEST_DROPOFF = "(SELECT max(tpep_dropoff_datetime) FROM trips)"


def _five_minutes(as_of: str) -> str:
    return f"""
recent5 AS (SELECT * FROM trips WHERE tpep_pickup_datetime > {as_of} - INTERVAL 5 MINUTE)"""


LATEST_1MIN_TRIP_DATA = "WITH" + BASE + "," + _recent_1min(REPORT_CLOCK) + LATEST_1MIN_BODY

RECENT_DROPOFFS_RAW = "WITH" + BASE + "," + _recent_1min(REPORT_CLOCK) + """
SELECT pulocationid, dolocationid, tpep_pickup_datetime, tpep_dropoff_datetime FROM recent"""

RECENT_TRIPS_LATEST_FIRST = "WITH" + BASE + "," + _recent_1min(REPORT_CLOCK) + """,
v AS (""" + LATEST_1MIN_BODY + """)
SELECT *, CAST(row_number() OVER (ORDER BY tpep_dropoff_datetime DESC NULLS FIRST,
       tpep_pickup_datetime DESC NULLS FIRST, pickup_zone ASC NULLS FIRST,
       dropoff_zone ASC NULLS FIRST) AS INTEGER) AS position FROM v"""

BUSIEST_ZONES_1_MIN = "WITH" + BASE + "," + _recent_1min(REPORT_CLOCK) + BUSIEST_1MIN_BODY

LONGEST_TRIP_1_MIN = "WITH" + BASE + "," + _five_minutes(REPORT_CLOCK) + LONGEST_BODY.format(source="recent5")

LONGEST_TRIPS_ALL_TIME = "WITH" + BASE + LONGEST_BODY.format(source="trips")

TOP_DROPOFF_BODY = """
SELECT dz.zone AS dropoff_zone, count(*) AS dropoff_cnt
FROM trips t JOIN zones dz ON t.dolocationid = dz.location_id
GROUP BY dz.zone ORDER BY dropoff_cnt DESC, dropoff_zone ASC NULLS FIRST LIMIT 10"""

TOP_DROPOFF_ZONES_ALL_TIME = "WITH" + BASE + TOP_DROPOFF_BODY

AIRPORT_PICKUP_TRIPS = "WITH" + BASE + """
SELECT z.zone, t.pulocationid, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.trip_distance, t.fare_amount
FROM trips t JOIN zones z ON t.pulocationid = z.location_id WHERE z.zone LIKE '%Airport'"""

TOTAL_AIRPORT_BODY = """
SELECT count(*) AS cnt, z.zone FROM trips t JOIN zones z ON t.pulocationid = z.location_id
WHERE z.zone LIKE '%Airport' GROUP BY z.zone"""

TOTAL_AIRPORT_PICKUPS = "WITH" + BASE + TOTAL_AIRPORT_BODY

AIRPORT_PU_CTE = """,
pu AS (SELECT t.tpep_pickup_datetime, t.pulocationid FROM trips t JOIN zones z ON t.pulocationid = z.location_id
       WHERE z.borough = 'Eastholm' AND z.zone = 'Kestrel Airport')"""

AIRPORT_PU = "WITH" + BASE + AIRPORT_PU_CTE + "\nSELECT * FROM pu"

LATEST_AIRPORT_PICKUP = "WITH" + BASE + AIRPORT_PU_CTE + "\nSELECT max(tpep_pickup_datetime) AS latest_pickup_time FROM pu"

ONE_HOUR_BODY = """
SELECT count(*) AS cnt FROM pu
WHERE tpep_pickup_datetime > (SELECT max(tpep_pickup_datetime) FROM pu) - INTERVAL 1 HOUR"""

AIRPORT_PICKUPS_1HR_BEFORE = "WITH" + BASE + AIRPORT_PU_CTE + ONE_HOUR_BODY

ENRICH_BODY = f"""
SELECT {", ".join("t." + c for c in TRIP_COLUMNS.split(", "))},
       pz.zone AS pickup_zone, pz.borough AS pickup_borough, dz.zone AS dropoff_zone, dz.borough AS dropoff_borough
FROM trips t JOIN zones pz ON t.pulocationid = pz.location_id JOIN zones dz ON t.dolocationid = dz.location_id"""

ENRICH_TRIPS_WITH_ZONES = "WITH" + BASE + ENRICH_BODY


def _fare_body(size: str, suffix: str) -> str:
    return f"""
SELECT avg(fare_amount) AS avg_fare_amount_per_{suffix}, count(*) AS num_rides_per_{suffix},
       time_bucket(INTERVAL 1 {size}, tpep_pickup_datetime) AS window_start,
       time_bucket(INTERVAL 1 {size}, tpep_pickup_datetime) + INTERVAL 1 {size} AS window_end
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY window_start"""


AVG_FARE_AMT = "WITH" + BASE + _fare_body("MINUTE", "min")

AVG_FARE_PER_HOUR = "WITH" + BASE + _fare_body("HOUR", "hour")

AVG_FARE_WINDOWS_BY_RIDES = "WITH" + BASE + ", w AS (" + _fare_body("MINUTE", "min") + """)
SELECT *, CAST(row_number() OVER (ORDER BY num_rides_per_min, window_start) AS INTEGER) AS position FROM w"""

LATEST_DROPOFF_BODY = """
SELECT z.zone AS taxi_zone, t.tpep_dropoff_datetime AS latest_dropoff_time
FROM trips t JOIN zones z ON t.dolocationid = z.location_id
WHERE t.tpep_dropoff_datetime = (SELECT max(tpep_dropoff_datetime) FROM trips)"""

LATEST_DROPOFF_TIME = "WITH" + BASE + LATEST_DROPOFF_BODY

BUSIEST_17H_BODY = """
SELECT z.zone AS pickup_zone, count(*) AS cnt FROM trips t JOIN zones z ON t.pulocationid = z.location_id
WHERE t.tpep_pickup_datetime >= (SELECT max(tpep_pickup_datetime) FROM trips) - INTERVAL 17 HOUR
GROUP BY z.zone ORDER BY cnt DESC, pickup_zone ASC NULLS FIRST LIMIT 3"""

BUSIEST_PICKUP_ZONES_17H = "WITH" + BASE + BUSIEST_17H_BODY

PAIRS_CTE = """,
pairs AS (
  SELECT pz.zone AS pickup_zone, dz.zone AS dropoff_zone,
         avg(s) AS avg_s, min(s) AS min_s, max(s) AS max_s, count(*) AS num_trips
  FROM (SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1000000.0 AS s FROM trips) t
  JOIN zones pz ON t.pulocationid = pz.location_id JOIN zones dz ON t.dolocationid = dz.location_id
  GROUP BY pz.zone, dz.zone)"""

PAIR_TIMES_BODY = "\nSELECT pickup_zone, dropoff_zone, avg_s, min_s, max_s FROM pairs"
SLOWEST_BODY = "\nSELECT pickup_zone, dropoff_zone, avg_s FROM pairs WHERE avg_s = (SELECT max(avg_s) FROM pairs)"
SLOWEST_COUNT_BODY = ("\nSELECT pickup_zone, dropoff_zone, avg_s, num_trips FROM pairs "
                      "WHERE avg_s = (SELECT max(avg_s) FROM pairs)")
ANOMALIES_BODY = "\nSELECT pickup_zone, dropoff_zone, avg_s, max_s FROM pairs WHERE avg_s > 0 AND max_s >= 10 * avg_s"

ZONE_PAIR_TRIP_TIMES = "WITH" + BASE + PAIRS_CTE + PAIR_TIMES_BODY
SLOWEST_ZONE_PAIR = "WITH" + BASE + PAIRS_CTE + SLOWEST_BODY
SLOWEST_ZONE_PAIR_COUNT = "WITH" + BASE + PAIRS_CTE + SLOWEST_COUNT_BODY
ZONE_PAIR_ANOMALIES = "WITH" + BASE + PAIRS_CTE + ANOMALIES_BODY

# The same views over the decoded trip topic, at the clock of its newest dropoff.
STREAM_ZONE_PAIR_TRIP_TIMES = "WITH" + DECODED + PAIRS_CTE + PAIR_TIMES_BODY
STREAM_SLOWEST_ZONE_PAIR = "WITH" + DECODED + PAIRS_CTE + SLOWEST_BODY
STREAM_SLOWEST_ZONE_PAIR_COUNT = "WITH" + DECODED + PAIRS_CTE + SLOWEST_COUNT_BODY
STREAM_ZONE_PAIR_ANOMALIES = "WITH" + DECODED + PAIRS_CTE + ANOMALIES_BODY
STREAM_LATEST_1MIN_TRIP_DATA = "WITH" + DECODED + "," + _recent_1min(NEWEST_DROPOFF) + LATEST_1MIN_BODY
STREAM_BUSIEST_ZONES_1_MIN = "WITH" + DECODED + "," + _recent_1min(NEWEST_DROPOFF) + BUSIEST_1MIN_BODY
STREAM_LONGEST_TRIP_1_MIN = ("WITH" + DECODED + "," + _five_minutes(NEWEST_DROPOFF)
                             + LONGEST_BODY.format(source="recent5"))
STREAM_TOP_DROPOFF_ZONES_ALL_TIME = "WITH" + DECODED + TOP_DROPOFF_BODY
STREAM_LONGEST_TRIPS_ALL_TIME = "WITH" + DECODED + LONGEST_BODY.format(source="trips")
STREAM_TOTAL_AIRPORT_PICKUPS = "WITH" + DECODED + TOTAL_AIRPORT_BODY
STREAM_AIRPORT_PU = "WITH" + DECODED + AIRPORT_PU_CTE + "\nSELECT * FROM pu"
STREAM_LATEST_AIRPORT_PICKUP = ("WITH" + DECODED + AIRPORT_PU_CTE
                                + "\nSELECT max(tpep_pickup_datetime) AS latest_pickup_time FROM pu")
STREAM_AIRPORT_PICKUPS_1HR_BEFORE = "WITH" + DECODED + AIRPORT_PU_CTE + ONE_HOUR_BODY
AIRPORT_PICKUP_LAYERS = "WITH" + DECODED + AIRPORT_PU_CTE + """
SELECT max(tpep_pickup_datetime) AS latest_pickup_time, count(*) AS airport_pickups,
       count(*) FILTER (WHERE tpep_pickup_datetime > (SELECT max(tpep_pickup_datetime) FROM pu) - INTERVAL 1 HOUR) AS cnt
FROM pu"""
STREAM_ENRICH_TRIPS = "WITH" + DECODED + ENRICH_BODY
STREAM_LATEST_DROPOFF_TIME = "WITH" + DECODED + LATEST_DROPOFF_BODY
STREAM_BUSIEST_PICKUP_ZONES_17H = "WITH" + DECODED + BUSIEST_17H_BODY
STREAM_AVG_FARE_AMT = "WITH" + DECODED + _fare_body("MINUTE", "min")
AIRPORT_PICKUPS_BACKFILL_FOLLOW = STREAM_TOTAL_AIRPORT_PICKUPS

BUSIEST_ZONES_FEED = "WITH" + DECODED + "," + _recent_1min(NEWEST_DROPOFF) + ", b AS (" + BUSIEST_1MIN_BODY + """)
SELECT CAST(row_number() OVER (ORDER BY last_1_min_dropoff_cnt DESC, dropoff_zone ASC NULLS FIRST) AS INTEGER) AS rank,
       dropoff_zone, last_1_min_dropoff_cnt FROM b"""

LONGEST_TRIPS_FEED = ("WITH" + DECODED + "," + _five_minutes(NEWEST_DROPOFF) + ", b AS ("
                      + LONGEST_BODY.format(source="recent5") + """)
SELECT CAST(row_number() OVER (ORDER BY trip_distance DESC NULLS FIRST, tpep_pickup_datetime ASC NULLS FIRST,
       tpep_dropoff_datetime ASC NULLS FIRST, pickup_zone ASC NULLS FIRST, dropoff_zone ASC NULLS FIRST) AS INTEGER) AS rank,
       tpep_pickup_datetime, tpep_dropoff_datetime, pickup_zone, dropoff_zone, trip_distance FROM b""")

# Per-minute fare windows delivered after each broker hour, and the sink keyed on both measures.
FARE_CHANGES_CTE = """,
part AS (SELECT time_bucket(INTERVAL 1 MINUTE, tpep_pickup_datetime) AS w,
                date_trunc('hour', "timestamp") AS batch_start,
                sum(fare_amount) AS fs, count(fare_amount) AS fn, count(*) AS r
         FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY w, batch_start),
log AS (SELECT CAST(sum(fs) OVER u AS DOUBLE) / NULLIF(sum(fn) OVER u, 0) AS avg_fare_amount_per_min,
               CAST(sum(r) OVER u AS BIGINT) AS num_rides_per_min, batch_start
        FROM part WINDOW u AS (PARTITION BY w ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

AVG_FARE_CHANGE_LOG = "WITH" + DECODED + FARE_CHANGES_CTE + "\nSELECT * FROM log"
AVG_FARE_SINK_TABLE = ("WITH" + DECODED + FARE_CHANGES_CTE
                       + "\nSELECT DISTINCT avg_fare_amount_per_min, num_rides_per_min FROM log")
AVG_FARE_SINK_EXTREMES = ("WITH" + DECODED + FARE_CHANGES_CTE + """
SELECT max(avg_fare_amount_per_min) AS max_avg_fare, min(avg_fare_amount_per_min) AS min_avg_fare
FROM (SELECT DISTINCT avg_fare_amount_per_min, num_rides_per_min FROM log)""")

STREAM_DEMO_LATEST_BY_KEY = DEMO_LATEST_BY_KEY
STREAM_FARE_CHANGE_LOG = AVG_FARE_CHANGE_LOG

# The stored history has its times in whole milliseconds.
HISTORICAL_TRIP_LOAD = "WITH" + BASE + """
SELECT * REPLACE (date_trunc('millisecond', tpep_pickup_datetime) AS tpep_pickup_datetime,
                  date_trunc('millisecond', tpep_dropoff_datetime) AS tpep_dropoff_datetime) FROM trips"""

# One message for each different payload.
REPLAY_FREE_TRIP_TABLE = "WITH" + DECODED.replace("FROM trip_messages", "FROM (SELECT DISTINCT ON (value) * FROM trip_messages)") + f"""
SELECT {TRIP_COLUMNS} FROM trips"""

# Live trips beside the averages of the trip history.
LIVE_TRIP_TIME_ALERTS = "WITH" + DECODED + f""",
history AS (SELECT * FROM ({"WITH" + BASE + PAIRS_CTE + PAIR_TIMES_BODY}) WHERE avg_s > 0)
SELECT t."partition", t."offset", pz.zone AS pickup_zone, dz.zone AS dropoff_zone, t.tpep_pickup_datetime, t.tpep_dropoff_datetime,
       t.s AS trip_s, h.avg_s
FROM (SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1000000.0 AS s FROM trips) t
JOIN zones pz ON t.pulocationid = pz.location_id JOIN zones dz ON t.dolocationid = dz.location_id
JOIN history h ON pz.zone IS NOT DISTINCT FROM h.pickup_zone AND dz.zone IS NOT DISTINCT FROM h.dropoff_zone
WHERE t.s >= 10 * h.avg_s"""

LIVE_VIEW_MISSES = "WITH" + DECODED + """,
late AS (SELECT date_trunc('hour', "timestamp") AS hour_start, epoch_us("timestamp") - epoch_us(tpep_dropoff_datetime) AS d,
                epoch_us("timestamp") - epoch_us(tpep_pickup_datetime) AS p FROM trips)
SELECT hour_start, count(*) AS num_trips, count(*) FILTER (WHERE d IS NULL OR d >= 60000000) AS missed_last_minute,
       count(*) FILTER (WHERE p IS NULL OR p >= 300000000) AS missed_longest,
       median(d) / 1000000.0 AS median_delay_s, max(d) / 1000000.0 AS max_delay_s
FROM late GROUP BY hour_start"""

# Reports on the trip history.
_CHARGES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
            "congestion_surcharge", "airport_fee", "total_amount")
DAILY_ZONE_REVENUE = "WITH" + BASE + f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, zone AS pickup_zone, count(*) AS num_trips,
       {", ".join(f"CAST(sum({c}) AS DECIMAL(28,4)) AS {c}" for c in _CHARGES)}
FROM trips JOIN zones ON pulocationid = location_id WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL"""

# Trips with both zone names and their time in seconds.
TIMED_CTE = """,
timed AS (SELECT t.*, pz.zone AS pickup_zone, dz.zone AS dropoff_zone,
                 (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1000000.0 AS trip_s
          FROM trips t JOIN zones pz ON pulocationid = pz.location_id JOIN zones dz ON dolocationid = dz.location_id)"""
HOURLY_ZONE_PAIR_TRIP_TIMES = "WITH" + BASE + TIMED_CTE + """
SELECT pickup_zone, dropoff_zone, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS num_trips,
       avg(trip_s) AS avg_s, min(trip_s) AS min_s, max(trip_s) AS max_s
FROM timed WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL"""
ZONE_PAIR_ANOMALY_TRIPS = "WITH" + BASE + TIMED_CTE + f"""
SELECT {TRIP_COLUMNS}, pickup_zone, dropoff_zone, trip_s, avg_s
FROM (SELECT *, avg(trip_s) OVER (PARTITION BY pickup_zone, dropoff_zone) AS avg_s FROM timed)
WHERE avg_s > 0 AND trip_s >= 10 * avg_s"""

HOURLY_ZONE_CAB_BALANCE = "WITH" + BASE + """,
ends AS (SELECT pulocationid AS id, tpep_pickup_datetime AS t, 1 AS p, 0 AS d FROM trips
         UNION ALL SELECT dolocationid, tpep_dropoff_datetime, 0, 1 FROM trips),
hours AS (SELECT zone, time_bucket(INTERVAL 1 HOUR, t) AS hour_start, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs
          FROM ends JOIN zones ON id = location_id WHERE t IS NOT NULL GROUP BY ALL)
SELECT *, dropoffs - pickups AS gained,
       CAST(sum(dropoffs - pickups) OVER (PARTITION BY zone, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT) AS gained_today
FROM hours"""

# Counts the trips under way at every instant at which the number may peak, and adds up each hour's overlaps.
HOURLY_FLEET_OCCUPANCY = "WITH" + BASE + """,
rides AS (SELECT tpep_pickup_datetime AS b, tpep_dropoff_datetime AS e FROM trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
hours AS (SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, b) AS h FROM rides),
instants AS (SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, b) AS h, b AS t FROM rides UNION SELECT h, h FROM hours),
levels AS (SELECT h, t, count(b) AS n FROM instants LEFT JOIN rides ON b <= t AND t < e GROUP BY h, t),
peaks AS (SELECT h, n, t FROM levels QUALIFY row_number() OVER (PARTITION BY h ORDER BY n DESC, t) = 1),
busy AS (SELECT h, sum(epoch_us(least(e, h + INTERVAL 1 HOUR)) - epoch_us(greatest(b, h))) / 3600000000.0 AS a
             FROM hours JOIN rides ON b < h + INTERVAL 1 HOUR AND e > h GROUP BY h)
SELECT h AS hour_start, n AS peak_occupied, t AS peak_time, a AS avg_occupied FROM peaks JOIN busy USING (h)"""

TRIP_FILE_SCREENING = "WITH" + BASE + f"""
SELECT {TRIP_COLUMNS}, list_filter([
    CASE WHEN vendorid NOT IN (1, 2) THEN 'vendor' END,
    CASE WHEN ratecodeid NOT IN (1, 2, 3, 4, 5, 6) THEN 'rate_code' END,
    CASE WHEN payment_type NOT IN (1, 2, 3, 4, 5, 6) THEN 'payment_type' END,
    CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'times' END,
    CASE WHEN pulocationid NOT IN (SELECT location_id FROM zones WHERE location_id IS NOT NULL) THEN 'pickup_zone' END,
    CASE WHEN dolocationid NOT IN (SELECT location_id FROM zones WHERE location_id IS NOT NULL) THEN 'dropoff_zone' END],
    lambda x: x IS NOT NULL) AS problems
FROM trips"""
