"""The shared first steps, stated in DuckDB SQL.

The ``_sql`` modules say what each job returns in the plainest way, with no care for scale. The
tests compare the jobs with them.
"""


def parse_number_sql(text: str, precision: str = "DOUBLE") -> str:
    """SQL for text read as a finite decimal number, or null."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({text}, ' ') AS {precision})"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value}::DOUBLE END"


def deduplicate_sql(rows: str, keys: str, order: str = "request_id") -> str:
    """SQL for the first row of each value of some keys."""
    return f"SELECT * FROM ({rows}) QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1"


def clean_requests_sql(rows: str, within: str = "", order: str = "request_id") -> str:
    """SQL for the standard cleanup."""
    return deduplicate_sql(
        deduplicate_sql(rows, f"{within} lat, lon", order), f"{within} ts", order
    )


def with_position_sql(rows: str) -> str:
    """SQL for requests with their ``latitude`` and ``longitude``."""
    return f"SELECT *, {parse_number_sql('lat', 'FLOAT')} AS latitude, {parse_number_sql('lon', 'FLOAT')} AS longitude FROM ({rows})"


def parse_pois_sql(table: str) -> str:
    """SQL for a POI table with numeric coordinates."""
    return f"SELECT * REPLACE ({parse_number_sql('poi_lat')} AS poi_lat, {parse_number_sql('poi_lon')} AS poi_lon) FROM {table}"


def min_max_scale_sql(value: str, limit: int, over: str = "") -> str:
    """SQL for a value mapped from its own range onto ``-limit..limit``."""
    least = f"min({value}) OVER ({over})"
    greatest = f"max({value}) OVER ({over})"
    return f"""CASE WHEN {least} = {greatest} THEN 0 * {value}
               ELSE -{limit} + 2 * {limit} * ({value} - {least}) / ({greatest} - {least}) END"""


REQUESTS = "SELECT * FROM requests"
DATED_REQUESTS = "SELECT *, logged_at::DATE AS log_date FROM requests"
CLEAN_REQUESTS = clean_requests_sql(REQUESTS)
POIS = parse_pois_sql("pois")
CATALOG = parse_pois_sql("poi_catalog")
DISTANCE = "sqrt((latitude - poi_lat) * (latitude - poi_lat) + (longitude - poi_lon) * (longitude - poi_lon))"
DENSITY = "count(*) / nullif(3.14::DOUBLE * (max(distance) * max(distance)), 0)"
HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180"
SENT_AT = r"""CASE WHEN regexp_full_match(ts, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3} *')
              THEN try_cast(trim(ts) AS TIMESTAMP) END"""


def label_requests_sql(rows: str, pois: str = POIS, choice: int = 1) -> str:
    """SQL for requests with their nearest POI, or a later ``choice``, found by trying every POI."""
    return f"""
        WITH points AS ({with_position_sql(rows)}),
        tried AS (
            SELECT latitude, longitude, poi_id, poi_order, poi_lat, poi_lon, {DISTANCE} AS distance
            FROM (SELECT DISTINCT latitude, longitude FROM points), ({pois})),
        nearest AS (
            SELECT * FROM tried WHERE distance IS NOT NULL
            QUALIFY row_number() OVER (
                PARTITION BY latitude, longitude ORDER BY distance, poi_order, poi_id) = {choice})
        SELECT * FROM points LEFT JOIN nearest USING (latitude, longitude)"""


def profile_pois_sql(rows: str, by: str = "") -> str:
    """SQL for the measures of each POI that has labelled rows."""
    return f"""
        SELECT {by} poi_id, avg(distance) AS avg_distance, stddev_samp(distance) AS stddev_distance,
               max(distance) AS radius, count(*) AS request_count, {DENSITY} AS density
        FROM ({rows}) WHERE poi_id IS NOT NULL GROUP BY {by} poi_id"""


LABELLED_REQUESTS = (
    f"SELECT * FROM ({label_requests_sql(CLEAN_REQUESTS)}) WHERE poi_id IS NOT NULL"
)
