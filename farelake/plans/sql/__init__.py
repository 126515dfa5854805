"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is one query over the landing tables registered as views under their names
(``trips``, ``payments``, ``customers``, ``drivers``, ``vehicles``, ``locations``). Tests
run them in DuckDB and compare with the Spark jobs. Money is handled in whole cents with
integer division, as the jobs do, so rounded figures compare exactly. Jobs whose output
carries the run's clock (``process_timestamp``) are stated without that column
(``SILVER_BUSINESS_COLUMNS``) and are left out of ``reference_sql``.
"""

from __future__ import annotations

FLOOR = "TIMESTAMPTZ '1990-01-01 00:00:00+00'"
DAY = r"regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1)"


def _cents(x: str) -> str:
    return f"CAST(round({x} * 100) AS BIGINT)"


def _r2(num: str, den: str, scale: int = 1) -> str:
    """round(num * scale / den) half away from zero, divided by 100, NULL on a zero divisor."""
    return (
        f"(CASE WHEN ({den}) <> 0 THEN sign({num}) * sign({den}) * "
        f"((2 * {scale} * abs({num}) + abs({den})) // (2 * abs({den}))) / 100.0 END)"
    )


def _utc(ts: str) -> str:
    return f"timezone('UTC', {ts})"


def _desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


TRIP_TIES = [
    "driver_id", "customer_id", "vehicle_id", "pickup_location_id", "dropoff_location_id",
    "trip_start_time", "trip_end_time", "distance_km", "fare_amount", "source_file",
]
TRIP_COLS = (
    "trip_id, driver_id, customer_id, vehicle_id, trip_start_time, trip_end_time, distance_km, "
    "fare_amount, last_updated_timestamp"
)
DIM_TIES = {
    "customers": ["first_name", "last_name", "email", "phone_number", "city", "source_file"],
    "drivers": ["first_name", "last_name", "phone_number", "city", "vehicle_id", "driver_rating", "source_file"],
    "locations": ["city", "zone", "source_file"],
    "payments": ["trip_id", "payment_method", "payment_status", "amount", "source_file"],
    "vehicles": ["make", "model", "model_year", "vehicle_type", "source_file"],
}
DIM_KEYS = {
    "customers": "customer_id", "drivers": "driver_id", "locations": "location_id",
    "payments": "payment_id", "vehicles": "vehicle_id",
}
ONLINE = (
    "CASE WHEN payment_method = 'Card' AND payment_status = 'Success' THEN 'online-success' "
    "WHEN payment_method = 'Card' AND payment_status = 'Failed' THEN 'online-failed' "
    "WHEN payment_method = 'Card' AND payment_status = 'Pending' THEN 'online-pending' "
    "ELSE 'offline' END"
)


def _latest(table: str, key: str, ties: list[str], where: str = "TRUE") -> str:
    return (
        f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY last_updated_timestamp DESC NULLS LAST, {_desc(ties)}) AS rn FROM {table} "
        f"WHERE {where}) WHERE rn = 1)"
    )


# Latest version of every non-NULL trip id, all columns.
CURRENT_TRIPS = _latest("trips", "trip_id", TRIP_TIES, "trip_id IS NOT NULL")

# Silver trips after one high-water-mark run per arrival day.
SILVER_TRIPS_CTE = f"""
t AS (SELECT *, {DAY} AS day FROM trips),
per_day AS (SELECT day, max(last_updated_timestamp) AS m FROM t GROUP BY day),
runs AS (
  SELECT day, m, row_number() OVER (ORDER BY day) AS run,
         first_value(m) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS m1
  FROM per_day),
raised AS (
  SELECT day, run, max(CASE WHEN run = 1 OR m1 IS NOT NULL OR m > {FLOOR} THEN m END)
         OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
  FROM runs),
marks AS (
  SELECT day, CASE WHEN run > 1 THEN coalesce(lag(e) OVER (ORDER BY day), {FLOOR}) END AS mark FROM raised),
taken AS (SELECT t.* FROM t JOIN marks USING (day) WHERE mark IS NULL OR last_updated_timestamp > mark),
silver_trips AS (
  SELECT {TRIP_COLS} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trip_id, CASE WHEN trip_id IS NULL THEN day END
      ORDER BY day DESC, last_updated_timestamp DESC NULLS LAST, {_desc(TRIP_TIES)}) AS rn
    FROM taken) WHERE rn = 1)
"""


def _current_dim_cte(entity: str, name: str) -> str:
    """Open history versions, cleansed as the silver job does. Versions of NULL keys (one per run
    and later snapshot) only matter for payments, which are joined by trip."""
    key = DIM_KEYS[entity]
    ties = DIM_TIES[entity]
    cleanse = {
        "customers": "customer_id, email, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_number, city, "
        "last_updated_timestamp, string_split(email, '@')[2] AS domain, "
        "concat_ws(' ', first_name, last_name) AS full_name",
        "drivers": "driver_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_number, city, vehicle_id, "
        "driver_rating, last_updated_timestamp, concat_ws(' ', first_name, last_name) AS full_name",
        "locations": "location_id, city, zone, last_updated_timestamp",
        "payments": f"payment_id, trip_id, payment_method, payment_status, amount, last_updated_timestamp, "
        f"{ONLINE} AS online_payment_status",
        "vehicles": "vehicle_id, upper(make) AS make, model, model_year, vehicle_type, last_updated_timestamp",
    }[entity]
    unkeyed = f"""
  UNION ALL SELECT {cleanse} FROM (
    SELECT n.*, r.run, row_number() OVER (PARTITION BY r.run ORDER BY n.last_updated_timestamp DESC NULLS LAST,
      {_desc(ties)}) AS rn
    FROM {name}_r r JOIN (SELECT *, {DAY} AS day FROM {entity} WHERE {key} IS NULL) n ON n.day <= r.day) w,
    range((SELECT count(*) FROM {name}_r)) s WHERE rn = 1 AND s.range >= w.run - 1""" if entity == "payments" else ""
    return f"""
{name}_r AS (SELECT day, row_number() OVER (ORDER BY day) AS run FROM (SELECT DISTINCT {DAY} AS day FROM {entity})
  WHERE day IS NOT NULL),
{name}_d AS (SELECT *, {DAY} AS day FROM {entity} WHERE {key} IS NOT NULL),
{name}_f AS (SELECT *, min(day) OVER (PARTITION BY {key}) AS first_day FROM {name}_d),
{name}_s AS (
  SELECT *, max(CASE WHEN day = first_day THEN last_updated_timestamp END)
            OVER (PARTITION BY {key}) IS NULL AS stuck FROM {name}_f),
{name} AS (
  SELECT {cleanse} FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY CASE WHEN stuck THEN day END ASC NULLS LAST,
      last_updated_timestamp DESC NULLS LAST, day ASC, {_desc(ties)}) AS rn
    FROM {name}_s) WHERE rn = 1{unkeyed})
"""


def _silver_dim(entity: str) -> str:
    """First-load silver rows of a dimension without the run clock."""
    key = DIM_KEYS[entity]
    return _latest(entity, key, DIM_TIES[entity])


SILVER_TRIPS_FIRST_LOAD = f"SELECT {TRIP_COLS} FROM {_latest('trips', 'trip_id', TRIP_TIES)}"

SILVER_TRIPS_INCREMENTAL = f"WITH {SILVER_TRIPS_CTE} SELECT * FROM silver_trips"

LATEST_PER_COMPOSITE_KEY = (
    "SELECT payment_id, trip_id, payment_method, payment_status, amount, last_updated_timestamp, source_file "
    + "FROM "
    + _latest("payments", "trip_id, payment_method", ["payment_id", "payment_status", "amount", "source_file"])
)

SILVER_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) "
    f"AS row_count FROM {name}"
    for name, key in [*DIM_KEYS.items(), ("trips", "trip_id")]
)

DRIVER_PERFORMANCE = f"""
WITH {SILVER_TRIPS_CTE}, {_current_dim_cte('drivers', 'cur_drivers')},
g AS (
  SELECT driver_id, count(trip_id) AS total_trips,
         sum({_cents('fare_amount')}) AS fc, count(fare_amount) AS fn,
         sum({_cents('distance_km')}) AS dc, count(distance_km) AS dn,
         min(CAST({_utc('trip_start_time')} AS DATE)) AS first_trip_date,
         max(CAST({_utc('trip_start_time')} AS DATE)) AS last_trip_date
  FROM silver_trips GROUP BY driver_id)
SELECT d.driver_id, d.full_name AS driver_name, d.city AS driver_city, d.phone_number,
       g.total_trips, fc / 100.0 AS total_earnings, {_r2('fc', 'fn')} AS avg_fare_per_trip,
       dc / 100.0 AS total_distance_km, {_r2('dc', 'dn')} AS avg_distance_per_trip,
       {_r2('fc', 'dc', 100)} AS earnings_per_km, first_trip_date, last_trip_date,
       CAST(rank() OVER (ORDER BY fc DESC NULLS LAST) AS INTEGER) AS earnings_rank,
       CAST(rank() OVER (ORDER BY total_trips DESC NULLS LAST) AS INTEGER) AS trips_rank,
       CASE WHEN fc >= 1000000 THEN 'Platinum' WHEN fc >= 500000 THEN 'Gold'
            WHEN fc >= 100000 THEN 'Silver' ELSE 'Bronze' END AS driver_tier
FROM g LEFT JOIN cur_drivers d ON g.driver_id = d.driver_id
"""

CUSTOMER_SEGMENTS = f"""
WITH {SILVER_TRIPS_CTE}, {_current_dim_cte('customers', 'cur_customers')},
g AS (
  SELECT customer_id, count(trip_id) AS total_trips,
         sum({_cents('fare_amount')}) AS fc, count(fare_amount) AS fn, sum({_cents('distance_km')}) AS dc,
         min(CAST({_utc('trip_start_time')} AS DATE)) AS first_trip_date,
         max(CAST({_utc('trip_start_time')} AS DATE)) AS last_trip_date
  FROM silver_trips GROUP BY customer_id)
SELECT c.customer_id, c.full_name AS customer_name, c.city, c.domain AS email_domain, g.total_trips,
       fc / 100.0 AS total_spend, {_r2('fc', 'fn')} AS avg_spend_per_trip, dc / 100.0 AS total_distance_km,
       first_trip_date, last_trip_date,
       CAST(date_diff('day', first_trip_date, last_trip_date) AS INTEGER) AS customer_lifetime_days,
       {_r2('fc', "date_diff('day', first_trip_date, last_trip_date)")} AS revenue_per_lifetime_day,
       CASE WHEN total_trips >= 20 AND fc >= 50000 THEN 'VIP' WHEN total_trips >= 10 AND fc >= 20000 THEN 'Loyal'
            WHEN total_trips >= 5 THEN 'Regular' WHEN total_trips >= 2 THEN 'Occasional' ELSE 'New' END
         AS customer_segment,
       CAST(rank() OVER (ORDER BY fc DESC NULLS LAST) AS INTEGER) AS spend_rank
FROM g LEFT JOIN cur_customers c ON g.customer_id = c.customer_id
"""


def _monthly_revenue(partition: str, order_rest: str) -> str:
    return f"""
WITH {SILVER_TRIPS_CTE}, {_current_dim_cte('payments', 'cur_payments')},
j AS (SELECT t.*, p.payment_method, p.online_payment_status
      FROM silver_trips t LEFT JOIN cur_payments p ON t.trip_id = p.trip_id),
g AS (
  SELECT CAST(year({_utc('trip_start_time')}) AS INTEGER) AS trip_year,
         CAST(month({_utc('trip_start_time')}) AS INTEGER) AS trip_month,
         payment_method, online_payment_status, count(trip_id) AS total_trips,
         count(DISTINCT driver_id) AS active_drivers, count(DISTINCT customer_id) AS active_customers,
         sum({_cents('fare_amount')}) AS fc, count(fare_amount) AS fn,
         max({_cents('fare_amount')}) AS fmax, min({_cents('fare_amount')}) AS fmin,
         sum({_cents('distance_km')}) AS dc, count(distance_km) AS dn
  FROM j GROUP BY ALL),
w AS (SELECT *, lag(fc) OVER (PARTITION BY {partition}
        ORDER BY trip_year NULLS FIRST, trip_month NULLS FIRST{order_rest}) AS prev FROM g)
SELECT trip_year, trip_month, payment_method, online_payment_status, total_trips, active_drivers,
       active_customers, fc / 100.0 AS total_revenue, {_r2('fc', 'fn')} AS avg_fare, fmax / 100.0 AS max_fare,
       fmin / 100.0 AS min_fare, dc / 100.0 AS total_distance_km, {_r2('dc', 'dn')} AS avg_distance_km,
       {_r2('fc - prev', 'prev', 10000)} AS mom_revenue_growth_pct
FROM w
"""


MONTHLY_REVENUE = _monthly_revenue("payment_method", ", online_payment_status NULLS FIRST")
MONTHLY_REVENUE_BY_STATUS = _monthly_revenue("payment_method, online_payment_status", "")

PAYMENT_SUCCESS_RATE = f"""
WITH {SILVER_TRIPS_CTE}, {_current_dim_cte('payments', 'cur_payments')},
j AS (SELECT t.*, p.online_payment_status FROM silver_trips t LEFT JOIN cur_payments p ON t.trip_id = p.trip_id),
g AS (
  SELECT CAST(year({_utc('trip_start_time')}) AS INTEGER) AS trip_year,
         CAST(month({_utc('trip_start_time')}) AS INTEGER) AS trip_month,
         count(*) FILTER (WHERE online_payment_status IN ('online-success', 'online-failed', 'online-pending'))
           AS online_payments,
         count(*) FILTER (WHERE online_payment_status = 'offline') AS offline_payments,
         count(*) FILTER (WHERE online_payment_status = 'online-success') AS ok
  FROM j GROUP BY ALL)
SELECT trip_year, trip_month, online_payments, offline_payments,
       {_r2('online_payments', 'online_payments + offline_payments', 10000)} AS online_share_pct,
       {_r2('ok', 'online_payments', 10000)} AS online_success_pct
FROM g
"""

TRIP_REVENUE = f"""
WITH {SILVER_TRIPS_CTE}, {_current_dim_cte('drivers', 'cur_drivers')},
{_current_dim_cte('customers', 'cur_customers')}, {_current_dim_cte('locations', 'cur_locations')},
{_current_dim_cte('payments', 'cur_payments')}
SELECT t.trip_id, t.trip_start_time, t.trip_end_time, d.full_name AS driver_name, c.full_name AS customer_name,
       c.city AS customer_city, l.city AS pickup_city, t.distance_km, t.fare_amount, p.online_payment_status,
       {_r2(_cents('t.fare_amount'), _cents('t.distance_km'), 100)} AS revenue_per_km,
       date_sub('minute', t.trip_start_time, t.trip_end_time) AS trip_duration_minutes,
       CAST({_utc('t.trip_start_time')} AS DATE) AS trip_date,
       CAST(month({_utc('t.trip_start_time')}) AS INTEGER) AS trip_month,
       CAST(year({_utc('t.trip_start_time')}) AS INTEGER) AS trip_year,
       CAST(dayofweek({_utc('t.trip_start_time')}) + 1 AS INTEGER) AS day_of_week
FROM silver_trips t
LEFT JOIN cur_drivers d ON t.driver_id = d.driver_id
LEFT JOIN cur_customers c ON t.customer_id = c.customer_id
LEFT JOIN cur_locations l ON t.vehicle_id = l.location_id
LEFT JOIN cur_payments p ON t.trip_id = p.trip_id
"""

_MONTH = (
    f"CAST(year({_utc('trip_start_time')}) AS INTEGER) AS trip_year, "
    f"CAST(month({_utc('trip_start_time')}) AS INTEGER) AS trip_month"
)

REVENUE_BY_PICKUP_CITY = f"""
WITH ct AS {CURRENT_TRIPS}, loc AS {_silver_dim('locations')}
SELECT upper(trim(l.city)) AS pickup_city, {_MONTH}, count(*) AS trips,
       sum({_cents('fare_amount')}) / 100.0 AS revenue,
       {_r2(f"sum({_cents('fare_amount')})", 'count(fare_amount)')} AS avg_fare,
       sum({_cents('distance_km')}) / 100.0 AS total_distance_km
FROM ct LEFT JOIN loc l ON ct.pickup_location_id = l.location_id
GROUP BY ALL
"""

VEHICLE_MAKE_REVENUE = f"""
WITH ct AS {CURRENT_TRIPS}, veh AS {_silver_dim('vehicles')}
SELECT trim(upper(v.make)) AS make, count(*) AS trips, count(DISTINCT ct.vehicle_id) AS vehicles,
       sum({_cents('fare_amount')}) / 100.0 AS revenue,
       {_r2(f"sum({_cents('distance_km')})", 'count(distance_km)')} AS avg_distance_km
FROM ct LEFT JOIN veh v ON ct.vehicle_id = v.vehicle_id
GROUP BY ALL
"""

EMAIL_DOMAIN_SHARE = f"""
WITH c AS (SELECT lower(trim(string_split(email, '@')[2])) AS domain FROM {_silver_dim('customers')})
SELECT domain, count(*) AS customers, {_r2('count(*)', '(SELECT count(*) FROM c)', 10000)} AS share_pct
FROM c GROUP BY domain
"""

HOURLY_DEMAND_PROFILE = f"""
WITH ct AS (SELECT * FROM {CURRENT_TRIPS} WHERE trip_start_time IS NOT NULL)
SELECT CAST(dayofweek({_utc('trip_start_time')}) + 1 AS INTEGER) AS day_of_week,
       CAST(hour({_utc('trip_start_time')}) AS INTEGER) AS hour_of_day, count(*) AS trips,
       {_r2(f"sum({_cents('fare_amount')})", 'count(fare_amount)')} AS avg_fare,
       round(CAST(sum(CASE WHEN trip_end_time >= trip_start_time
                      THEN epoch_us(trip_end_time) - epoch_us(trip_start_time) END) AS DECIMAL(38, 0))
             / (count(CASE WHEN trip_end_time >= trip_start_time THEN 1 END) * 60000000.0), 2)::DOUBLE
         AS avg_duration_minutes
FROM ct GROUP BY ALL
"""

CUSTOMER_DRIVER_PAIRS = f"""
SELECT customer_id, driver_id, count(*) AS trips, min(trip_start_time) AS first_trip_start,
       max(trip_start_time) AS last_trip_start, sum({_cents('fare_amount')}) / 100.0 AS spend
FROM {CURRENT_TRIPS} ct WHERE customer_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY customer_id, driver_id HAVING count(*) >= 3
"""

DRIVER_MONTHLY_EARNINGS = f"""
WITH g AS (
  SELECT driver_id, {_MONTH}, count(*) AS trips, coalesce(sum({_cents('fare_amount')}), 0) AS c
  FROM {CURRENT_TRIPS} ct WHERE driver_id IS NOT NULL AND trip_start_time IS NOT NULL GROUP BY ALL)
SELECT driver_id, trip_year, trip_month, trips, c / 100.0 AS earnings,
       sum(c) OVER (PARTITION BY driver_id ORDER BY trip_year, trip_month
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 100.0 AS running_earnings
FROM g
"""

CITY_FLOW_MATRIX = f"""
WITH ct AS {CURRENT_TRIPS}, loc AS {_silver_dim('locations')}
SELECT upper(trim(p.city)) AS pickup_city, upper(trim(d.city)) AS dropoff_city, count(*) AS trips,
       {_r2(f"sum({_cents('ct.distance_km')})", 'count(ct.distance_km)')} AS avg_distance_km
FROM ct LEFT JOIN loc p ON ct.pickup_location_id = p.location_id
        LEFT JOIN loc d ON ct.dropoff_location_id = d.location_id
GROUP BY ALL
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH ct AS (SELECT customer_id, date_trunc('month', CAST({_utc('trip_start_time')} AS DATE)) AS m
            FROM {CURRENT_TRIPS} x WHERE customer_id IS NOT NULL AND trip_start_time IS NOT NULL),
co AS (SELECT customer_id, min(m) AS cohort_month FROM ct GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY cohort_month),
act AS (SELECT DISTINCT ct.customer_id, co.cohort_month,
          CAST((year(m) - year(co.cohort_month)) * 12 + month(m) - month(co.cohort_month) AS INTEGER)
            AS months_since
        FROM ct JOIN co USING (customer_id))
SELECT CAST(a.cohort_month AS DATE) AS cohort_month, months_since, s.cohort_size,
       count(*) AS active_customers, {_r2('count(*)', 's.cohort_size', 10000)} AS retention_pct
FROM act a JOIN sizes s USING (cohort_month)
GROUP BY a.cohort_month, months_since, s.cohort_size
"""

TOP_DRIVERS_MONTHLY = f"""
WITH g AS (
  SELECT {_MONTH}, driver_id, sum({_cents('fare_amount')}) AS c, count(*) AS trips
  FROM {CURRENT_TRIPS} ct WHERE driver_id IS NOT NULL AND trip_start_time IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY trip_year, trip_month
                     ORDER BY c DESC NULLS LAST, driver_id) AS INTEGER) AS position FROM g)
SELECT trip_year, trip_month, position, driver_id, c / 100.0 AS earnings, trips FROM r WHERE position <= 10
"""

LATE_TRIPS_REPORT = f"""
WITH t AS (SELECT *, {DAY} AS day FROM trips),
d AS (SELECT day, max(last_updated_timestamp) AS m FROM t GROUP BY day),
h AS (SELECT day, row_number() OVER (ORDER BY day) AS run,
             coalesce(max(m) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), {FLOOR})
               AS high_water_mark FROM d)
SELECT trip_id, last_updated_timestamp, source_file, high_water_mark
FROM t JOIN h USING (day)
WHERE run > 1 AND (last_updated_timestamp IS NULL OR last_updated_timestamp <= high_water_mark)
"""

ORPHAN_TRIPS_REPORT = f"""
WITH ct AS {CURRENT_TRIPS},
f AS (
  SELECT trip_id,
    driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL)
      AS missing_driver,
    customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
      AS missing_customer,
    vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
      AS missing_vehicle,
    pickup_location_id IS NOT NULL
      AND pickup_location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
      AS missing_pickup_location
  FROM ct)
SELECT * FROM f WHERE missing_driver OR missing_customer OR missing_vehicle OR missing_pickup_location
"""

DUPLICATE_ROWS_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM {name})) AS distinct_rows_without_file, "
    f"(SELECT count(DISTINCT {key}) FROM {name}) AS distinct_keys, "
    f"(SELECT count(*) FROM {name} WHERE {key} IS NULL) AS null_keys"
    for name, key in [("trips", "trip_id"), *[(e, DIM_KEYS[e]) for e in
                      ["payments", "customers", "drivers", "vehicles", "locations"]]]
)

MULTI_PAYMENT_TRIPS = f"""
WITH p AS (SELECT *, {ONLINE} AS online_payment_status FROM {_silver_dim('payments')})
SELECT trip_id, count(*) AS payments, count(*) FILTER (WHERE payment_status = 'Success') AS successful,
       count(*) FILTER (WHERE online_payment_status <> 'offline') AS online,
       sum({_cents('amount')}) / 100.0 AS total_amount
FROM p WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
"""

SAME_TIME_CONFLICTS = """
WITH t AS (SELECT *, max(last_updated_timestamp) OVER (PARTITION BY trip_id) AS mx
           FROM trips WHERE trip_id IS NOT NULL AND last_updated_timestamp IS NOT NULL),
v AS (SELECT DISTINCT * EXCLUDE (source_file, mx) FROM t WHERE last_updated_timestamp = mx)
SELECT trip_id, last_updated_timestamp, count(*) AS versions FROM v
GROUP BY trip_id, last_updated_timestamp HAVING count(*) > 1
"""

PAYMENT_AMOUNT_MISMATCH = f"""
WITH p AS {_silver_dim('payments')}, ct AS {CURRENT_TRIPS}
SELECT p.payment_id, p.trip_id, p.amount, ct.fare_amount,
       ({_cents('p.amount')} - {_cents('ct.fare_amount')}) / 100.0 AS difference
FROM p JOIN ct ON p.trip_id = ct.trip_id
WHERE p.payment_status = 'Success' AND p.amount IS NOT NULL AND ct.fare_amount IS NOT NULL
  AND {_cents('p.amount')} <> {_cents('ct.fare_amount')}
"""

TRIPS_QUARANTINE = """
SELECT * FROM (
  SELECT *, CASE WHEN trip_id IS NULL THEN 'null_trip_id'
                 WHEN last_updated_timestamp IS NULL THEN 'null_update_time'
                 WHEN trip_start_time IS NULL THEN 'null_start_time'
                 WHEN trip_end_time < trip_start_time THEN 'end_before_start'
                 WHEN distance_km < 0 THEN 'negative_distance'
                 WHEN fare_amount < 0 THEN 'negative_fare' END AS reason
  FROM trips) WHERE reason IS NOT NULL
"""

SILVER_DATA_TESTS = f"""
WITH st AS {_latest('trips', 'trip_id', TRIP_TIES)}, sp AS {_silver_dim('payments')},
sc AS {_silver_dim('customers')}, sd AS {_silver_dim('drivers')},
r AS (
  SELECT 'trips_trip_id_not_null' AS test_name, (SELECT count(*) FROM st WHERE trip_id IS NULL) AS failures
  UNION ALL SELECT 'trips_trip_id_unique', (SELECT coalesce(sum(n), 0) FROM
      (SELECT count(*) AS n FROM st WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1))
  UNION ALL SELECT 'trips_driver_id_exists', (SELECT count(*) FROM st WHERE driver_id IS NOT NULL
      AND driver_id NOT IN (SELECT driver_id FROM sd WHERE driver_id IS NOT NULL))
  UNION ALL SELECT 'trips_customer_id_exists', (SELECT count(*) FROM st WHERE customer_id IS NOT NULL
      AND customer_id NOT IN (SELECT customer_id FROM sc WHERE customer_id IS NOT NULL))
  UNION ALL SELECT 'payments_trip_id_exists', (SELECT count(*) FROM sp WHERE trip_id IS NOT NULL
      AND trip_id NOT IN (SELECT trip_id FROM st WHERE trip_id IS NOT NULL))
  UNION ALL SELECT 'trips_fare_not_negative', (SELECT count(*) FROM st WHERE fare_amount < 0)
  UNION ALL SELECT 'trips_end_not_before_start', (SELECT count(*) FROM st WHERE trip_end_time < trip_start_time))
SELECT test_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""

PAYMENT_METHOD_MIX_BY_CITY = f"""
WITH p AS {_silver_dim('payments')}, ct AS {CURRENT_TRIPS}, c AS {_silver_dim('customers')}
SELECT upper(trim(c.city)) AS customer_city, upper(trim(p.payment_method)) AS payment_method,
       count(*) AS payments, sum({_cents('p.amount')}) / 100.0 AS amount
FROM p LEFT JOIN ct ON p.trip_id = ct.trip_id LEFT JOIN c ON ct.customer_id = c.customer_id
GROUP BY ALL
"""

DRIVER_VEHICLE_HISTORY = f"""
WITH ct AS {CURRENT_TRIPS}, d AS {_latest('drivers', 'driver_id', DIM_TIES['drivers'])}
SELECT ct.driver_id, ct.vehicle_id, count(*) AS trips, min(trip_start_time) AS first_trip_start,
       max(trip_start_time) AS last_trip_start, coalesce(d.vehicle_id = ct.vehicle_id, FALSE) AS registered_vehicle
FROM ct LEFT JOIN d ON ct.driver_id = d.driver_id
WHERE ct.driver_id IS NOT NULL AND ct.vehicle_id IS NOT NULL
GROUP BY ct.driver_id, ct.vehicle_id, d.vehicle_id
"""


UNPAID_TRIPS = f"""
WITH ct AS {CURRENT_TRIPS}, p AS {_silver_dim('payments')}
SELECT ct.trip_id, ct.customer_id, ct.trip_start_time, ct.fare_amount, count(p.trip_id) AS payments_tried,
       (array_agg(p.payment_status ORDER BY p.last_updated_timestamp DESC NULLS LAST, p.payment_id DESC NULLS LAST))[1]
         AS last_status
FROM ct LEFT JOIN p ON p.trip_id = ct.trip_id
WHERE ct.fare_amount > 0
GROUP BY ALL HAVING coalesce(bool_or(p.payment_status = 'Success'), FALSE) = FALSE
"""

DRIVER_SHIFTS = f"""
WITH ct AS {CURRENT_TRIPS},
v AS (SELECT *, max(trip_end_time) OVER (PARTITION BY driver_id ORDER BY trip_start_time, trip_end_time, trip_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM ct WHERE driver_id IS NOT NULL AND trip_end_time >= trip_start_time),
n AS (SELECT *, sum(CASE WHEN seen IS NULL OR trip_start_time > seen + INTERVAL 4 HOUR THEN 1 ELSE 0 END)
        OVER (PARTITION BY driver_id ORDER BY trip_start_time, trip_end_time, trip_id) AS shift FROM v)
SELECT driver_id, min(trip_start_time) AS shift_start, max(trip_end_time) AS shift_end, count(*) AS trips,
       CAST(sum(greatest(0, epoch_us(trip_end_time) - epoch_us(greatest(trip_start_time, coalesce(seen, trip_start_time)))))
         // 60000000 AS BIGINT) AS busy_minutes,
       sum({_cents('fare_amount')}) / 100.0 AS earnings
FROM n GROUP BY driver_id, shift
"""

DOUBLE_BOOKED_TRIPS = f"""
WITH ct AS {CURRENT_TRIPS}, v AS (SELECT * FROM ct WHERE trip_end_time > trip_start_time),
c AS (SELECT a.trip_id, count(*) FILTER (a.driver_id = b.driver_id) AS driver_clashes,
             count(*) FILTER (a.vehicle_id = b.vehicle_id) AS vehicle_clashes
      FROM v a JOIN v b ON a.trip_start_time < b.trip_end_time AND b.trip_start_time < a.trip_end_time
        AND a.trip_id <> b.trip_id
      WHERE a.driver_id = b.driver_id OR a.vehicle_id = b.vehicle_id GROUP BY a.trip_id)
SELECT trip_id, driver_id, vehicle_id, trip_start_time, trip_end_time, driver_clashes, vehicle_clashes
FROM v JOIN c USING (trip_id)
"""

ACTIVE_USERS_BY_PERIOD = f"""
WITH ct AS {CURRENT_TRIPS}
SELECT p.period, CAST(date_trunc(p.period, {_utc('trip_start_time')}) AS DATE) AS period_start, count(*) AS trips,
       count(DISTINCT driver_id) AS active_drivers, count(DISTINCT customer_id) AS active_customers
FROM ct, (VALUES ('month'), ('quarter'), ('year')) p(period)
WHERE trip_start_time IS NOT NULL GROUP BY ALL
"""

REVENUE_RESTATEMENT = f"""
WITH t AS (SELECT *, date_trunc('month', CAST({DAY} AS DATE)) AS arrived FROM trips),
closes AS (SELECT CAST(unnest(generate_series(min(arrived), max(arrived), INTERVAL 1 MONTH)) AS DATE) AS close_month FROM t),
k AS (SELECT *, row_number() OVER (PARTITION BY close_month, trip_id
        ORDER BY last_updated_timestamp DESC NULLS LAST, {_desc(TRIP_TIES)}) AS rn
      FROM t JOIN closes ON arrived <= close_month WHERE trip_id IS NOT NULL),
b AS (SELECT close_month, CAST(date_trunc('month', {_utc('trip_start_time')}) AS DATE) AS trip_month, count(*) AS trips,
             coalesce(sum({_cents('fare_amount')}), 0) AS revenue
      FROM k WHERE rn = 1 AND trip_start_time IS NOT NULL GROUP BY ALL)
SELECT b.close_month, b.trip_month, b.trips, b.revenue / 100.0 AS revenue, (b.revenue - o.revenue) / 100.0 AS revenue_change
FROM b LEFT JOIN b o ON o.trip_month = b.trip_month AND o.close_month = b.close_month - INTERVAL 1 MONTH
"""

HISTORY_BACKFILL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, {key} AS record_key, valid_from,
       coalesce(lead(valid_from) OVER w, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to, first_arrival,
       coalesce(min(first_arrival) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < first_arrival, false) AS arrived_late
FROM (SELECT {key}, last_updated_timestamp AS valid_from, CAST(min({DAY}) AS DATE) AS first_arrival FROM {table}
      WHERE {key} IS NOT NULL AND last_updated_timestamp IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY {key} ORDER BY valid_from)"""
    for table, key in {**DIM_KEYS, "trips": "trip_id"}.items()
)


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "silver_trips_first_load": SILVER_TRIPS_FIRST_LOAD,
        "silver_trips_incremental": SILVER_TRIPS_INCREMENTAL,
        "silver_row_counts": SILVER_ROW_COUNTS,
        "latest_per_composite_key": LATEST_PER_COMPOSITE_KEY,
        "trip_revenue": TRIP_REVENUE,
        "driver_performance": DRIVER_PERFORMANCE,
        "monthly_revenue": MONTHLY_REVENUE,
        "monthly_revenue_by_status": MONTHLY_REVENUE_BY_STATUS,
        "customer_segments": CUSTOMER_SEGMENTS,
        "payment_success_rate": PAYMENT_SUCCESS_RATE,
        "revenue_by_pickup_city": REVENUE_BY_PICKUP_CITY,
        "vehicle_make_revenue": VEHICLE_MAKE_REVENUE,
        "email_domain_share": EMAIL_DOMAIN_SHARE,
        "hourly_demand_profile": HOURLY_DEMAND_PROFILE,
        "customer_driver_pairs": CUSTOMER_DRIVER_PAIRS,
        "driver_monthly_earnings": DRIVER_MONTHLY_EARNINGS,
        "city_flow_matrix": CITY_FLOW_MATRIX,
        "customer_cohort_retention": CUSTOMER_COHORT_RETENTION,
        "top_drivers_monthly": TOP_DRIVERS_MONTHLY,
        "late_trips_report": LATE_TRIPS_REPORT,
        "orphan_trips_report": ORPHAN_TRIPS_REPORT,
        "duplicate_rows_report": DUPLICATE_ROWS_REPORT,
        "multi_payment_trips": MULTI_PAYMENT_TRIPS,
        "same_time_conflicts": SAME_TIME_CONFLICTS,
        "payment_amount_mismatch": PAYMENT_AMOUNT_MISMATCH,
        "trips_quarantine": TRIPS_QUARANTINE,
        "silver_data_tests": SILVER_DATA_TESTS,
        "payment_method_mix_by_city": PAYMENT_METHOD_MIX_BY_CITY,
        "driver_vehicle_history": DRIVER_VEHICLE_HISTORY,
        "unpaid_trips": UNPAID_TRIPS,
        "driver_shifts": DRIVER_SHIFTS,
        "double_booked_trips": DOUBLE_BOOKED_TRIPS,
        "active_users_by_period": ACTIVE_USERS_BY_PERIOD,
        "revenue_restatement": REVENUE_RESTATEMENT,
        "history_backfill": HISTORY_BACKFILL,
    }


def _silver_business(entity: str) -> str:
    """First-load silver rows of a dimension, cleansed, without the run clock."""
    cleanse = {
        "customers": "customer_id, email, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_number, city, "
        "last_updated_timestamp, string_split(email, '@')[2] AS domain, "
        "concat_ws(' ', first_name, last_name) AS full_name",
        "drivers": "driver_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_number, city, vehicle_id, "
        "driver_rating, last_updated_timestamp, concat_ws(' ', first_name, last_name) AS full_name",
        "locations": "location_id, city, zone, last_updated_timestamp",
        "payments": f"payment_id, trip_id, payment_method, payment_status, amount, last_updated_timestamp, "
        f"{ONLINE} AS online_payment_status",
        "vehicles": "vehicle_id, upper(make) AS make, model, model_year, vehicle_type, last_updated_timestamp",
    }[entity]
    return f"SELECT {cleanse} FROM {_silver_dim(entity)}"


# Silver tables without process_timestamp (the run's clock has no reference value).
SILVER_BUSINESS_COLUMNS = {e: _silver_business(e) for e in DIM_KEYS}
