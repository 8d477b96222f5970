"""DuckDB SQL reference implementations of the sequence queries."""

_CELLS = f"[{', '.join(f't{step:02}' for step in range(50))}]"
_IS_VALID_SEQUENCE = (
    "len(points) > 0 AND len(list_filter(points, lambda x: isfinite(x))) = len(points)"
)

_POINTS = f"""
SELECT path_id, len(points)::INT AS n, list_avg(points) AS mean, unnest(points) AS x, unnest(range(len(points))) AS t
FROM price_paths WHERE {_IS_VALID_SEQUENCE}"""

STACKED_SAMPLES = f"SELECT sample_id, label, {_CELLS} AS points FROM sample_rows WHERE label IN (0, 1)"

SAMPLE_TEXTS = f"""
SELECT sample_id, label,
       array_to_string(list_transform({_CELLS}, lambda x: if(x IS NULL OR isnan(x), 'nan', x::VARCHAR)), ' ') AS text
FROM sample_rows"""

TIME_DOMAIN_FEATURES = f"""
SELECT path_id, n, mean, CASE WHEN n >= 2 THEN if(flat, 0, m2 * n / (n - 1)) END AS variance,
       CASE WHEN n >= 3 THEN if(flat, 0, sqrt(n * (n - 1.0)) / (n - 2) * m3 / pow(m2, 1.5)) END AS skewness,
       CASE WHEN n >= 4 THEN if(flat, 0, ((n + 1) * (m4 / pow(m2, 2) - 3) + 6) * (n - 1) / (n - 2) / (n - 3)) END
           AS kurtosis
FROM (SELECT path_id, n, mean, min(x) = max(x) AS flat, avg(pow(x - mean, 2)) AS m2, avg(pow(x - mean, 3)) AS m3,
             avg(pow(x - mean, 4)) AS m4
      FROM ({_POINTS}) GROUP BY ALL)"""

SPECTRAL_FEATURES = f"""
SELECT path_id, k::INT AS k, sum(x * cos(2 * pi() * k * t / n)) AS re, -sum(x * sin(2 * pi() * k * t / n)) AS im,
       (re * re + im * im) / n AS power
FROM (SELECT *, unnest(range(least(7, n // 2) + 1)) AS k FROM ({_POINTS})) GROUP BY path_id, n, k"""

SHAPE_FEATURES = f"""
SELECT path_id, count(*) FILTER (x > before AND x > after)::INT AS n_peaks,
       count(*) FILTER (x < before AND x < after)::INT AS n_troughs,
       count(*) FILTER (side != last_side)::INT AS n_crossings
FROM (SELECT *, lag(x) OVER w AS before, lead(x) OVER w AS after, lag(side IGNORE NULLS) OVER w AS last_side
      FROM (SELECT *, if(abs(x - mean) > 1e-9, x > mean, NULL) AS side FROM ({_POINTS}))
      WINDOW w AS (PARTITION BY path_id ORDER BY t))
GROUP BY path_id"""

EUCLIDEAN_PATTERN_MATCHES = f"""
SELECT path_id, pattern_id, b.label AS pattern_label,
       sqrt(list_sum(list_transform(a.points, lambda x, t: pow(x - b.points[t], 2)))) AS distance,
       row_number() OVER (PARTITION BY path_id ORDER BY distance, pattern_id)::INT AS rank
FROM (SELECT * FROM price_paths WHERE {_IS_VALID_SEQUENCE}) a
JOIN (SELECT * FROM pattern_library WHERE {_IS_VALID_SEQUENCE}) b ON len(a.points) = len(b.points)"""
