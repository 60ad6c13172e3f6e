"""Reference SQL (DuckDB dialect) for the bus jobs over ``bus_messages``. Jobs that
decode bodies need replacement of invalid UTF-8, which DuckDB lacks; they are
checked against plain-Python versions in the tests."""

BUS_READ = """
SELECT topic, "partition", "offset", "key", body, timezone('UTC', arrived_at) AS arrived_at
FROM bus_messages WHERE topic IN ('app-log', 'staff')
"""

BUS_REDELIVERIES = """
SELECT topic, day, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(*) FILTER (WHERE nth > 1) AS BIGINT) AS redeliveries
FROM (SELECT topic, CAST(timezone('UTC', arrived_at) AS DATE) AS day,
             row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY arrived_at) AS nth
      FROM bus_messages) t
GROUP BY topic, day
"""

REFERENCE_SQL = {
}
